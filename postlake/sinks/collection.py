"""The document collection: a Parquet table partitioned by UTC day.

The collection has the columns ``usr_id BIGINT, ttext STRING, ttimes DATE,
post_id BIGINT, ts_ms BIGINT`` and one folder per ``ttimes``. A bound on
``ttimes`` in a query is a partition filter, so a search from a start day reads
only the days on or after it.

Writes never rewrite what they read in the same step:

* appends add files to the day folders of the batch;
* merges, purges and repairs stage the new rows of the days they change, and replace a
  day only once its new files are complete. Files of other days stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.records import DOC_COLUMNS
from postlake.session import path_exists

DOC_SCHEMA_DDL = "usr_id BIGINT, ttext STRING, ttimes DATE, post_id BIGINT, ts_ms BIGINT"
ORIGIN_DDL = ", file_path STRING, line_no BIGINT"


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_doc_table(spark: SparkSession, name: str, location: str, with_origin: bool = False) -> DataFrame:
    """Create the typed collection, partitioned by ``ttimes``, unless a table of that name exists.

    An existing table is left unchanged. Creating over a location that already
    holds day folders registers them. ``with_origin`` adds columns for the archive file and line
    of each document. Returns the table.
    """
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_q(name)} ({DOC_SCHEMA_DDL}{ORIGIN_DDL if with_origin else ''}) USING parquet "
            f"PARTITIONED BY (ttimes) LOCATION '{location}'"
        )
        if path_exists(spark, location):
            spark.sql(f"ALTER TABLE {_q(name)} RECOVER PARTITIONS")
    return spark.table(name).select(*DOC_COLUMNS)


def scan_docs(spark: SparkSession, name: str) -> DataFrame:
    """Open a named collection for querying, with its five document columns."""
    return spark.table(name).select(*DOC_COLUMNS)


def _by_day(docs: DataFrame, columns: Sequence[str] = DOC_COLUMNS) -> DataFrame:
    """Documents grouped for a day-partitioned write.

    A rebalance on the day lets adaptive execution split a large day into
    several tasks and merge small ones, so each day folder gets files of about
    the advisory size instead of one small file from every task that saw a
    late post of that day.
    """
    return docs.select(*columns).hint("rebalance", "ttimes")


def append_docs(docs: DataFrame, name: str) -> None:
    """Append documents to the collection; each lands in the folder of its day.

    No key is sent, so appending the same batch twice stores it twice. A column of the
    table that ``docs`` lacks stays null.
    """
    table = docs.sparkSession.table(name)
    docs = docs.withColumns({c: F.lit(None).cast(kind) for c, kind in table.dtypes if c not in docs.columns})
    _by_day(docs, table.columns).write.mode("append").format("parquet").partitionBy("ttimes").saveAsTable(name)


def write_collection(docs: DataFrame, path: str, columns: Sequence[str] = DOC_COLUMNS) -> None:
    """Write documents as a new day-partitioned Parquet folder (fails if it exists)."""
    _by_day(docs, columns).write.mode("errorifexists").partitionBy("ttimes").parquet(path)


def merge_by_post(current: DataFrame, new_docs: DataFrame) -> DataFrame:
    """The collection after merging ``new_docs`` by post id.

    Rows whose post id is null or not among the new post ids stay as they are,
    repeats included; every row of a new post id is replaced by the new
    document; new documents with a null post id are added.
    """
    new_ids = new_docs.filter(F.col("post_id").isNotNull()).select("post_id")
    kept = current.join(new_ids, "post_id", "left_anti").select(*current.columns)
    return kept.unionByName(new_docs, allowMissingColumns=True)


def merge_docs_by_post(spark: SparkSession, name: str, new_docs: DataFrame, staging_path: str) -> DataFrame:
    """Merge into the named collection; only days with a new or a replaced document are rewritten."""
    new_docs = new_docs.select(*DOC_COLUMNS).checkpoint()
    docs = spark.table(name)
    replaced = docs.join(new_docs.select("post_id"), "post_id", "left_semi")
    days = _days(replaced.select("ttimes").unionByName(new_docs.select("ttimes")))
    if days:
        rewrite_days(spark, name, merge_by_post(docs.filter(F.col("ttimes").isin(days)), new_docs), days, staging_path)
    return scan_docs(spark, name)


def _days(rows: DataFrame) -> list:
    """The distinct days of some rows."""
    return [r["ttimes"] for r in rows.select("ttimes").distinct().collect()]


def rewrite_days(spark: SparkSession, name: str, rows: DataFrame, days: Sequence, staging_path: str) -> None:
    """Replace the given days of a table with ``rows``, which may be read from those days.

    All new rows are first written to ``staging_path``, where they stay in case a stop
    comes while the days are replaced.
    """
    columns = spark.table(name).columns
    write_collection(rows, staging_path, columns)
    staged = spark.read.schema(rows.select(*columns).schema).parquet(staging_path)
    _overwrite_days(spark, name, staged, days)


def days_to_repair(spark: SparkSession, name: str, small_file: int = 16 << 20) -> list:
    """Days with a document that was appended again, or with several files of under ``small_file`` bytes on average.

    Documents are compared by a hash here; should two be taken for equal by chance, their day is merely
    looked at more closely.
    """
    docs = spark.table(name)
    again = docs.filter("post_id is not null").groupBy("ttimes", "post_id", F.xxhash64("usr_id", "ttext", "ts_ms")).count().filter("count > 1")
    files = docs.select("ttimes", "_metadata.file_path", "_metadata.file_size").distinct()
    scattered = files.groupBy("ttimes").agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
    return _days(again.select("ttimes").unionByName(scattered.filter((F.col("files") > 1) & (F.col("bytes") < small_file * F.col("files"))).select("ttimes")))


def without_reappended(docs: DataFrame) -> DataFrame:
    """One of each group of documents equal in all columns. Those without a post id all stay.

    Without an id, a document that was appended again can't be told from a text that its user wrote twice.
    """
    known = docs.filter("post_id is not null").dropDuplicates(DOC_COLUMNS)
    return known.unionByName(docs.filter("post_id is null"))


def repair_docs(spark: SparkSession, name: str, staging_path: str, small_file: int = 16 << 20) -> list:
    """Drop documents that were appended again and merge each day's small files; returns the days rewritten."""
    days = days_to_repair(spark, name, small_file)
    if days:
        docs = spark.table(name).filter(F.col("ttimes").isin(days))
        rewrite_days(spark, name, without_reappended(docs), days, staging_path)
    return days


def purge_posts(spark: SparkSession, name: str, deleted_ids: DataFrame, staging_path: str) -> list:
    """Drop every row whose post id is among ``deleted_ids``, rewriting only affected days.

    The affected days are found with a semi-join (a short list: one entry per
    day). Their surviving rows are staged, then written over exactly those day
    folders with dynamic partition overwrite. Returns the rewritten days.
    """
    docs = spark.table(name)
    ids = deleted_ids.select("post_id").filter(F.col("post_id").isNotNull()).distinct().checkpoint()
    days = _days(docs.join(ids, "post_id", "left_semi"))
    if days:
        survivors = docs.filter(F.col("ttimes").isin(days)).join(ids, "post_id", "left_anti")
        rewrite_days(spark, name, survivors, days, staging_path)
    return days


def table_location(spark: SparkSession, name: str) -> str:
    """The storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {name} has no location")


def _overwrite_days(spark: SparkSession, name: str, rows: DataFrame, days: Sequence) -> None:
    """Replace the given day folders of a table with ``rows`` (which hold only those days).

    Written to the table's location with dynamic partition overwrite, so day
    folders without rows in ``rows`` are left alone; a day that ends up with
    no rows is first emptied, so that its files are gone too, then dropped.
    """
    loc = table_location(spark, name)
    _by_day(rows, rows.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ttimes").parquet(loc)
    present = set(_days(rows))
    for d in days:
        if d in present:
            spark.sql(f"ALTER TABLE {_q(name)} ADD IF NOT EXISTS PARTITION (ttimes = DATE '{d.isoformat()}')")
        else:
            columns = [c for c in spark.table(name).dtypes if c[0] != "ttimes"]
            nothing = ", ".join(f"CAST(NULL AS {kind}) AS {c}" for c, kind in columns)
            spark.sql(f"INSERT OVERWRITE {_q(name)} PARTITION (ttimes = DATE '{d.isoformat()}') SELECT {nothing} WHERE false")
            spark.sql(f"ALTER TABLE {_q(name)} DROP IF EXISTS PARTITION (ttimes = DATE '{d.isoformat()}')")
    spark.catalog.refreshTable(name)
