"""Jobs that write tables: ingest, per-file outputs, reports, postings, snapshots.

Each takes ``(spark, data_dir)`` plus optional parameters, reads the folder's
tables, writes its output under a fresh folder inside the session's shared
checkpoint folder (``postlake.session.work_path``) and returns what it wrote,
read back. Functions that operate on an existing store take its name or path
instead (``ingest_into``, ``resume_ingest``...).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import session
from postlake.operators import aggregates as agg
from postlake.operators import quality, reports
from postlake.operators import records as rec
from postlake.operators import search
from postlake.sinks import collection, search_index, stores
from postlake.sources import tables

log = logging.getLogger(__name__)

MONTH_GLOB = "2016/03/*/*/*.json"
HOUR_GLOB = "2016/03/01/00/*.json"
FIRST_FILES = 9
EVOLVING_COLUMNS = {"timeStamp": "bigint", "wind": "string", "wban": "bigint", "gust": "bigint", "temp_c": "double"}


def _table_name(prefix: str) -> str:
    import uuid

    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def month_docs(lines: DataFrame) -> DataFrame:
    """Documents of every complete-post line (repeats and reposts included)."""
    return rec.post_docs(rec.parse_posts(lines), keep=())


def first_docs_per_user_day(lines: DataFrame) -> DataFrame:
    """The first complete post of each (user, UTC day) among the given lines, as documents."""
    firsts = agg.first_text_per_user_day(month_docs(lines))
    return firsts.select(*rec.DOC_COLUMNS)


def ingest_into(spark: SparkSession, docs: DataFrame, name: str, location: str) -> DataFrame:
    """Create the collection if absent and append ``docs``; returns the batch."""
    collection.ensure_doc_table(spark, name, location)
    collection.append_docs(docs, name)
    return docs.select(*rec.DOC_COLUMNS)


def ingest_month_docs(spark: SparkSession, data_dir: str, glob: str = MONTH_GLOB) -> DataFrame:
    """Archive lines of the files matching ``glob`` into a new day-partitioned collection."""
    lines = tables.archive_lines(spark, data_dir, glob)
    name = _table_name("docs")
    ingest_into(spark, month_docs(lines), name, session.work_path(spark, "docs"))
    # the collection is new, so its rows are exactly the rows appended
    return collection.scan_docs(spark, name)


def ingest_first_docs_per_user_day(spark: SparkSession, data_dir: str, glob: str | None = None) -> DataFrame:
    """The first post of each user and day among the files of ``glob`` (default all), appended."""
    lines = tables.archive_lines(spark, data_dir, glob)
    name = _table_name("firsts")
    ingest_into(spark, first_docs_per_user_day(lines), name, session.work_path(spark, "firsts"))
    return collection.scan_docs(spark, name)


def ingest_first_nine_files(spark: SparkSession, data_dir: str, n: int = FIRST_FILES) -> DataFrame:
    """Key the records of the first ``n`` listed objects by user, one output folder per file number.

    One scan reads only the chosen files' lines, whose ``n`` paths are filters on it, and
    one write splits them by ``file_no``. The number of files processed is logged.
    """
    listing = tables.read_table(spark, data_dir, tables.LISTING)
    numbered = quality.first_files(listing, n)
    chosen = {r["path"]: r["file_no"] for r in numbered.collect()}
    lines = tables.archive_lines(spark, data_dir).filter(F.col("file_path").isin(list(chosen)))
    file_no = F.create_map(*[F.lit(x) for pair in chosen.items() for x in pair]) if chosen else F.create_map().cast("map<string,int>")
    keyed = rec.key_by_user(rec.parse_posts(lines)).withColumn("file_no", F.try_element_at(file_no, F.col("file_path")))
    out = session.work_path(spark, "per-file")
    keyed = keyed.select("file_no", "user_key", "docs")
    keyed.write.mode("errorifexists").partitionBy("file_no").parquet(out)
    log.info("processed %d files", len(chosen))
    return spark.read.schema(keyed.schema).parquet(out).select(F.col("file_no").cast("int"), "user_key", "docs")


def dedupe_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per post id, written partitioned by day."""
    d = reports.dedupe_post_versions(rec.parse_posts(tables.archive_lines(spark, data_dir)))
    out = session.work_path(spark, "posts")
    d.hint("rebalance", "ttimes").write.mode("errorifexists").partitionBy("ttimes").parquet(out)
    return spark.read.schema(d.schema).parquet(out).select(*reports.DEDUPE_COLUMNS)


def validate_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file line report, written as a table."""
    r = quality.validate_archive_files(rec.parse_posts(tables.archive_lines(spark, data_dir), keep_value=True))
    out = session.work_path(spark, "file-report")
    r.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def split_good_and_bad(lines: DataFrame, staging_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and write good documents and bad lines to two folders of one table.

    Complete posts become documents (``kind=doc``); lines that are neither
    complete posts nor delete notices keep their raw value and reason
    (``kind=bad``); delete notices are neither. One parse and one write serve
    both outputs, and either may be empty. Returns the documents and the bad lines.
    """
    recs = rec.parse_posts(lines, keep_value=True)
    complete = rec.is_complete_post(rec.REC)
    reason = rec.bad_line_reason(rec.REC)
    kind = F.when(complete, F.lit("doc")).when(reason.isNotNull(), F.lit("bad"))
    out = recs.select(
        "file_path", "line_no", kind.alias("kind"), reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        # document columns; read back only from the kind=doc folder
        *rec.post_doc_columns(),
    ).filter(F.col("kind").isNotNull())
    out.write.mode("errorifexists").partitionBy("kind").parquet(staging_path)
    staged = lines.sparkSession.read.schema(out.schema).parquet(staging_path)
    bad = staged.filter("kind = 'bad'").select("file_path", "line_no", "reason", "value")
    return staged.filter("kind = 'doc'").select(*rec.DOC_COLUMNS), bad


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set bad lines aside with their reason and keep ingesting the good ones; return the quarantine.

    The archive is parsed once: good documents and bad lines are written in
    one pass, then the documents are appended to the collection from there.
    """
    good, bad = split_good_and_bad(tables.archive_lines(spark, data_dir), session.work_path(spark, "split"))
    ingest_into(spark, good, _table_name("docs"), session.work_path(spark, "docs"))
    return bad


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of the collection, written partitioned by day and sorted by term."""
    p = search.build_postings(tables.read_table(spark, data_dir, tables.DOCS))
    out = session.work_path(spark, "postings")
    stores.write_postings(p, out)
    return stores.read_postings(spark, out)


def search_published_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's first post of every day as a search index and answer all stored requests from it."""
    docs = ingest_first_docs_per_user_day(spark, data_dir)
    index = session.work_path(spark, "search-index")
    search_index.publish(docs, index)
    return search_index.answer_requests(spark, index, tables.read_table(spark, data_dir, tables.REQUESTS))


def upsert_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``retweet_min`` to each author's smallest reposter id; write a new hash snapshot."""
    mins = agg.min_retweeter(rec.retweet_edges(rec.parse_posts(tables.archive_lines(spark, data_dir))))
    updates = stores.sums_as_updates(mins, "retweet_min", value_col="min_retweeter")
    new = stores.upsert_kv(tables.read_table(spark, data_dir, tables.KV), updates)
    return stores.write_snapshot(new, session.work_path(spark, "kv"))


def retweet_sums_to_hash(spark: SparkSession, data_dir: str, glob: str = HOUR_GLOB) -> DataFrame:
    """Per-author sums of reposter ids over the chosen files, upserted into ``retweet_sums``."""
    edges = rec.retweet_edges(rec.parse_posts(tables.archive_lines(spark, data_dir, glob)))
    updates = stores.sums_as_updates(agg.retweeter_id_sum(edges), "retweet_sums")
    new = stores.upsert_kv(tables.read_table(spark, data_dir, tables.KV), updates)
    return stores.write_snapshot(new, session.work_path(spark, "kv"))


def write_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection written as JSON lines into a new folder, read back."""
    return stores.write_text_lines(tables.read_table(spark, data_dir, tables.DOCS).select(*rec.DOC_COLUMNS), session.work_path(spark, "lines"))


def append_evolving(spark: SparkSession, data_dir: str, index_name: str = "station_readings") -> DataFrame:
    """Append an index's records day by day, then read it back with every batch's fields merged.

    Each day of ``written_at`` is one batch; the driver loops over the (few)
    distinct days, and each append is a distributed write.
    """
    probes = tables.read_table(spark, data_dir, tables.PROBES).filter(F.col("index_name") == index_name)
    probes = probes.withColumn("_day", F.to_date("written_at"))
    path = session.work_path(spark, "index")
    days = sorted(r["_day"] for r in probes.select("_day").distinct().collect())
    for d in days:
        stores.append_evolving(probes.filter(F.col("_day") == F.lit(d)), path)
    if not days:
        return spark.createDataFrame([], "probe_id bigint, " + ", ".join(f"{k} {v}" for k, v in EVOLVING_COLUMNS.items()))
    return stores.read_evolving(spark, path, EVOLVING_COLUMNS)


def resume_ingest(spark: SparkSession, lines: DataFrame, log_path: str, table: str, location: str) -> DataFrame:
    """Restart an interrupted ingest: documents only for files not yet committed in the log.

    A file is done when the log holds a ``committed`` row for it. The pending
    files are logged ``started`` under a new run id, their documents are
    appended, and only then are they logged ``committed``. The collection keeps each
    document's file, so files whose documents were appended just before a stop are
    only logged. Returns the documents appended (empty on a rerun after success).
    """
    log_df = spark.read.parquet(log_path)
    committed = log_df.filter(F.col("status") == "committed").select("file_path")
    collection.ensure_doc_table(spark, table, location, with_origin=True)
    stored = spark.table(table).select("file_path").distinct() if "file_path" in spark.table(table).columns else committed.limit(0)
    pending_lines = lines.join(committed, "file_path", "left_anti")
    pending = pending_lines.select("file_path").distinct().checkpoint(eager=True)
    run_id = (log_df.agg(F.max("run_id")).first()[0] or 0) + 1

    def log_status(status: str) -> None:
        pending.select(
            F.lit(run_id).cast("bigint").alias("run_id"), "file_path", F.lit(status).alias("status"),
            F.current_timestamp().alias("logged_at"),
        ).write.mode("append").parquet(log_path)

    docs = rec.post_docs(rec.parse_posts(pending_lines.join(stored, "file_path", "left_anti"))).checkpoint()
    if pending.limit(1).count() > 0:
        log_status("started")
        collection.append_docs(docs, table)
        log_status("committed")
    return docs.select(*rec.DOC_COLUMNS)


def latest_docs_per_post(lines: DataFrame) -> DataFrame:
    """Documents of the lines reduced to one per non-null post id (the line last in file order).

    Documents with a null post id are kept unchanged: each is its own group,
    keyed by its line. One ``max_by`` aggregate over one parse does both, and
    it combines map-side, so a post delivered many times ships one candidate
    per task.
    """
    docs = rec.post_docs(rec.parse_posts(lines))
    pid = F.col("post_id")
    key = F.when(pid.isNotNull(), F.struct(pid.alias("p"), F.lit(None).cast("string").alias("f"), F.lit(None).cast("bigint").alias("l"))).otherwise(
        F.struct(F.lit(None).cast("bigint").alias("p"), F.col("file_path").alias("f"), F.col("line_no").alias("l"))
    )
    latest = docs.groupBy(key.alias("_k")).agg(
        F.max_by(F.struct(*rec.DOC_COLUMNS), F.struct("file_path", "line_no")).alias("d")
    )
    return latest.select(*[F.col(f"d.{c}").alias(c) for c in rec.DOC_COLUMNS])


def merge_into(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Merge the archive's documents into a collection by post id; reruns never duplicate a post.

    Only the days that the archive's posts belong to, or belonged to in the collection, are rewritten.
    """
    return collection.merge_docs_by_post(spark, table, latest_docs_per_post(lines), session.work_path(spark, "merge-staging"))


def purge_deleted(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Drop every post a delete notice names from a collection, rewriting only affected days."""
    deleted = rec.deleted_post_ids(rec.parse_posts(lines))
    collection.purge_posts(spark, table, deleted, session.work_path(spark, "purge-staging"))
    return collection.scan_docs(spark, table)


def append_and_refresh_postings(spark: SparkSession, lines: DataFrame, table: str, postings_path: str) -> DataFrame:
    """Append the lines' documents to a collection and rebuild the postings of the touched days only."""
    batch = month_docs(lines).checkpoint(eager=True)
    collection.append_docs(batch, table)
    days = [r["ttimes"] for r in batch.select("ttimes").distinct().collect()]
    stores.refresh_postings_days(spark, collection.scan_docs(spark, table), days, postings_path)
    return stores.read_postings(spark, postings_path)
