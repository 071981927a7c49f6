"""Loading an archive's own JSON-lines files into the document collection.

Every document keeps the file and the line that it came from. Spark reads a large file
in blocks, one task each, so a line's number isn't known where it is read. The lines
are therefore parsed once and stored with their block and their place in it. Counts per
block, a small table, then say at which line of its file each block begins. The numbers
follow from the files alone, however a run cuts them into blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import records as rec
from postlake.operators.ordered import sum_before
from postlake.session import work_path
from postlake.sinks import collection
from postlake.sources import archive

MONTH_GLOB = "2016/03/*/*/*.json"
ORIGIN = ["file_path", "line_no"]
BAD_LINE_SCHEMA = "file_path string, line_no bigint, reason string, value string"


def classified_lines(lines: DataFrame) -> DataFrame:
    """What an ingest needs of each line: its ``kind`` (doc, bad or other) and the document's columns.

    Bad lines have their ``reason`` and ``value``; of other lines the raw text is dropped.
    Further columns of ``lines`` stay.
    """
    reason = rec.bad_line_reason(rec.REC)
    kind = F.when(rec.is_complete_post(rec.REC), F.lit("doc")).when(reason.isNotNull(), F.lit("bad")).otherwise(F.lit("other"))
    kept = [c for c in lines.columns if c != "value"]
    return rec.parse_posts(lines, keep_value=True).select(
        *kept, kind.alias("kind"), reason.alias("reason"), F.when(reason.isNotNull(), F.col("value")).alias("value"), *rec.post_doc_columns()
    )


def split_file_lines(lines: DataFrame, staging_path: str) -> tuple[DataFrame, DataFrame]:
    """Documents and bad lines of text files, each with ``file_path`` and ``line_no``.

    ``lines`` comes from :func:`postlake.sources.archive.file_blocks`, whole files only.
    They are parsed once, into the folder ``staging_path``. Delete notices are neither
    documents nor bad lines but keep their place in the count, as empty lines do.
    """
    placed = lines.select("file_path", "block", F.monotonically_increasing_id().alias("place"), "value")
    parsed = classified_lines(placed)
    parsed.write.mode("errorifexists").option("compression", "zstd").partitionBy("kind").parquet(staging_path)
    staged = lines.sparkSession.read.schema(parsed.schema).parquet(staging_path)
    blocks = staged.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("file_path", "block", (sum_before("n", "block", within=("file_path",)) - F.col("first") + 1).alias("shift"))
    numbered = lambda rows: rows.join(blocks, ["file_path", "block"]).withColumn("line_no", F.col("place") + F.col("shift"))
    docs = numbered(staged.filter(F.col("kind") == "doc")).select(*ORIGIN, *rec.DOC_COLUMNS)
    return docs, numbered(staged.filter(F.col("kind") == "bad")).select(*ORIGIN, "reason", "value")


def load_archive_files(spark: SparkSession, root: str, table: str, location: str, quarantine: str, glob: str = MONTH_GLOB) -> DataFrame:
    """Append the documents of the files under ``root`` that match ``glob`` to a collection.

    The collection ``table`` is created at ``location`` if it is absent, with the columns
    ``file_path`` (relative to ``root``) and ``line_no``. Lines that can't be ingested are added to the
    table in the folder ``quarantine`` with the reason. Loading a file again appends its documents
    again. Returns the documents of this load.
    """
    lines = archive.file_blocks(spark.read, f"{root.rstrip('/')}/{glob}", root)
    docs, bad = split_file_lines(lines, work_path(spark, "load"))
    collection.ensure_doc_table(spark, table, location, with_origin=True)
    collection.append_docs(docs, table)
    bad.write.mode("append").parquet(quarantine)
    return docs
