"""Named Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``:
the archive's lines (``feed_lines``), those of a second archive that follows topics
(``track_lines``), the object listing (``bucket_listing``),
the ingest log, the document collection (``doc_index``), the key-value
snapshot (``kv_hash``), stored search requests and ad hoc index records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LINES = "feed_lines"
TRACK = "track_lines"
LISTING = "bucket_listing"
INGEST_LOG = "ingest_log"
DOCS = "doc_index"
KV = "kv_hash"
REQUESTS = "search_requests"
PROBES = "index_probes"

PARTITIONS_SETTING = "spark.postlake.archive.partitions"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def archive_lines(spark: SparkSession, data_dir: str, glob: str | None = None, partitions: int | None = None, name: str = LINES) -> DataFrame:
    """Lines of the archive (``file_path, line_no, value``), optionally only files matching a glob.

    The glob uses the archive's object keys (``YYYY/MM/DD/HH/mm.json``); ``*``
    and ``?`` do not cross a ``/``. Lines are parsed where they are read. For a
    table stored as a few large row groups, which few tasks can read, give a number
    of ``partitions`` (or set ``spark.postlake.archive.partitions`` for all jobs of a
    session): the lines are then dealt out to so many tasks first, which costs a shuffle.
    """
    lines = read_table(spark, data_dir, name)
    if glob is not None:
        from postlake.sources.archive import glob_to_regex

        lines = lines.filter(lines["file_path"].rlike(glob_to_regex(glob)))
    partitions = partitions or int(spark.conf.get(PARTITIONS_SETTING, "0"))
    return lines.repartition(partitions) if partitions else lines
