"""Contiguous shards of nearly equal size in bytes.

Documents keep the order in which their table gives them. The bytes of each
partition are summed, running sums over these totals say where each partition
begins among all bytes, and the whole is cut at equal targets. Only the partitions
that a target falls into are looked at row by row, so no text is shuffled.

A document is as large as its text in UTF-8 plus one byte; a null text counts as
empty. It goes to the shard that holds its middle, so a shard's size differs from
its target by no more than half of the documents at its two ends. A document longer
than several targets may leave shards beside it empty. No documents give no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.operators.ordered import stored_in_order, sum_before
from postlake.session import work_path


def text_size(text: Column | str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> DataFrame:
    """Write ``docs`` as a table with a folder for each shard, and read it back.

    Its columns are ``document`` (the row, all columns of ``docs``), ``slot`` (its
    place in the shard, from 0 on) and ``shard``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("document"), text_size(docs["text"]).alias("size"))
    rows = stored_in_order(rows, work_path(spark, "unsharded"))
    runs = F.broadcast(_runs(rows, shards))  # a row for each task that wrote, with a run for each cut in it
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("row")), -1)
    placed = rows.join(runs, "part").select("document", "row", run.alias("run")).select(
        "document", (F.col("run.slot") + F.col("row") - F.col("run.first")).alias("slot"), F.col("run.shard").alias("shard")
    )
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return read_shards(spark, path, docs)


def read_shards(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """The shards at ``path``; ``docs`` is any table with the columns of the documents."""
    document = docs.select(F.struct("*").alias("document")).schema["document"].dataType.simpleString()
    return spark.read.schema(f"document {document}, slot long, shard int").parquet(path)


def _runs(rows: DataFrame, shards: int) -> DataFrame:
    """Per ``part`` its runs of rows in one shard: the ``first`` row, its ``slot`` and the ``shard``."""

    def shard(twice_at: Column) -> Column:
        """Of the byte that lies at half of ``twice_at``."""
        return F.least(F.floor(twice_at.cast("decimal(38,0)") * shards / (2 * F.col("total"))), F.lit(shards - 1)).cast("int")

    parts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    parts = parts.withColumn("total", F.sum("bytes").over(Window.partitionBy()).cast("decimal(20,0)")).withColumn("start", sum_before("bytes", "part"))
    parts = parts.withColumn("shard", shard(2 * F.col("start"))).withColumn("last", shard(2 * (F.col("start") + F.col("bytes"))))
    whole = parts.filter("shard = last").select("part", F.lit(0).cast("long").alias("first"), "n", "shard")

    # at most two parts for each target, and of these only the sizes
    cut = rows.select("part", "row", "size").join(F.broadcast(parts.filter("shard < last").select("part", "start", "total")), "part")
    middle = 2 * (F.col("start") + sum_before("size", "row", within=("part",))) + F.col("size")
    cut = cut.withColumn("shard", shard(middle)).groupBy("part", "shard").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))

    runs = whole.unionByName(cut).withColumn("slot", sum_before("n", "part", "first", within=("shard",)))
    return runs.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("first", "slot", "shard"))).alias("runs"))


def shard_report(shards: DataFrame) -> DataFrame:
    """Where each document of stored shards lies, with the size and checksum of its text as read."""
    text = F.col("document.text")
    return shards.select(
        "document.doc_id",
        text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
