"""Structured Streaming jobs over archive lines as they land.

The stream source is the archive's own folder of JSON-lines files (``archive_file_stream``),
or one that receives its lines as Parquet files with the columns ``file_path, line_no,
value`` (``line_stream``). Files are picked up in arrival order, a bounded number per
micro-batch. Every job keeps its progress and state in its own checkpoint
folder, so stopping and restarting resumes without loss or duplicates.

Sinks:

* append-only results go to Spark's file sink, which commits each micro-batch
  exactly once through its own log;
* results of running aggregations (first posts, alerts, hash values) are written
  per micro-batch to a partition of its own, which a replayed batch replaces
  (see ``postlake.sinks.keyed``). Each has a reader here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.record import get_long
from postlake.functions.text import distinct_tokens
from postlake.functions.time import utc_timestamp
from postlake.operators import aggregates as agg
from postlake.operators import records as rec
from postlake.operators import search
from postlake.operators.quality import quarantine_bad_lines
from postlake.operators.reports import arrival_lag, dedupe_post_versions
from postlake.plans.archive_load import classified_lines, split_file_lines
from postlake.session import remove_work, work_path
from postlake.sinks import keyed, stores
from postlake.sources import archive

LINES_SCHEMA = "file_path string, line_no bigint, value string"
DOC_LINES_SCHEMA = "post_id bigint, file_path string, line_no bigint, usr_id bigint, ttext string, ttimes date, ts_ms bigint"


def line_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Archive lines arriving as Parquet files in ``source``, oldest file first."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source)
    )


def archive_file_stream(spark: SparkSession, root: str, files_per_batch: int = 1000, max_age: str = "366d") -> DataFrame:
    """Lines of the ``.json`` files landing anywhere under ``root``, for :func:`ingest_archive_files`.

    Other names are taken for unfinished uploads and picked up once renamed. A file that lands
    late is read too, unless its time of change lies more than ``max_age`` before the newest file's;
    the stream remembers the names of files up to that age.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    reader = reader.option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", max_age)
    return archive.file_blocks(reader, root, root)


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# ---- append-only sinks ----------------------------------------------------------------------


def ingest_docs(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append one document per complete-post line, partitioned by day, exactly once."""
    docs = rec.post_docs(rec.parse_posts(lines), keep=())
    return (
        docs.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .partitionBy("ttimes").outputMode("append").start(out)
    )


def quarantine(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Route bad lines (with their reason) to a quarantine table, exactly once."""
    q = quarantine_bad_lines(rec.parse_posts(lines, keep_value=True))
    return q.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").start(out)


def ingest_with_quarantine(lines: DataFrame, docs_out: str, quarantine_out: str, checkpoint: str) -> StreamingQuery:
    """Ingest good lines and quarantine bad ones from one parse per micro-batch.

    Each micro-batch is parsed once. Its documents and bad lines, not the whole
    records, are kept while two writes take what they need: documents
    (partitioned by batch and day) and bad lines with their
    reason (partitioned by batch). A replayed batch overwrites only its own
    batch partitions, so every line lands exactly once even across restarts,
    and a bad line never stops the stream.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = classified_lines(batch).persist()
        try:
            docs = parsed.filter("kind = 'doc'").select(*rec.DOC_COLUMNS, F.lit(batch_id).alias("batch_id"))
            bad = parsed.filter("kind = 'bad'").select("file_path", "line_no", "reason", "value", F.lit(batch_id).alias("batch_id"))
            (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id", "ttimes").parquet(docs_out))
            (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(quarantine_out))
        finally:
            parsed.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).start()


def ingest_archive_files(lines: DataFrame, docs_out: str, quarantine_out: str, checkpoint: str) -> StreamingQuery:
    """Ingest archive files as they land, each line once, with its file and line number.

    ``lines`` comes from :func:`archive_file_stream`. A file belongs to one micro-batch, so its
    lines can be numbered there. Documents go to ``docs_out``, partitioned by day and batch,
    and bad lines to ``quarantine_out``, partitioned by batch. A micro-batch that is repeated after a
    stop replaces what it wrote before.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        staging = work_path(batch.sparkSession, "landed")
        docs, bad = split_file_lines(batch, staging)
        for rows, path, parts in ((docs.hint("rebalance", "ttimes"), docs_out, ["ttimes", keyed.BATCH]), (bad, quarantine_out, [keyed.BATCH])):
            out = rows.withColumn(keyed.BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            out.partitionBy(*parts).parquet(path)
        remove_work(batch.sparkSession, staging)

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).start()


def read_archive_docs(spark: SparkSession, out: str) -> DataFrame:
    schema = "file_path string, line_no bigint, usr_id bigint, ttext string, ttimes date, post_id bigint, ts_ms bigint"
    return spark.read.schema(schema).parquet(out).select("file_path", "line_no", *rec.DOC_COLUMNS)


def windowed_activity(lines: DataFrame, out: str, checkpoint: str, window: str = "10 minutes", lateness: str = "1 hour") -> StreamingQuery:
    """Posts and distinct users per window, each window written once when the watermark passes it.

    Two chained stateful aggregations in append mode: per (window, user) and
    then per window. A window is final, and written, once the watermark (the
    largest event time seen minus ``lateness``) passes its end; posts behind
    the watermark are dropped. Windows still open when the stream stops stay
    in state until later data moves the watermark past them. To close the last
    windows of a stream that has ended, let one post of a much later time arrive.
    """
    posts = rec.complete_posts(rec.parse_posts(lines)).select(
        utc_timestamp(rec.time_string(rec.REC)).alias("ts"), get_long(rec.REC, rec.at("user.id")).alias("usr_id")
    )
    per_user = (
        posts.withWatermark("ts", lateness)
        .groupBy(F.window("ts", window).alias("w"), "usr_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_window = per_user.groupBy("w").agg(
        F.sum("n").cast("bigint").alias("posts"), F.count("usr_id").cast("bigint").alias("users")
    ).select(F.col("w.start").alias("window_start"), "posts", "users")
    return per_window.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").start(out)


# ---- running aggregations -------------------------------------------------------------------


def _write_changes(changed: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write the groups that each micro-batch changed to the batch's own partition."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch, out, batch_id)

    return changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle).start()


def _first_arrivals(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Of each key only the row that arrived first, given out in the micro-batch it arrived in.

    Rows of one micro-batch share their time of processing; among them the smallest in ``order`` is
    first. A key's state is its first row and the time it was last seen: when the two times
    differ, the row was given out before.
    """
    columns = [*order, *[c for c in rows.columns if c not in (*keys, *order)]]
    seen = rows.withColumn("_at", F.current_timestamp()).groupBy(*keys).agg(
        F.min(F.struct("_at", *columns)).alias("first"), F.max("_at").alias("last")
    )
    return seen.filter(F.col("first._at") == F.col("last")).select(*keys, *[F.col("first")[c].alias(c) for c in columns])


def dedupe_posts(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the first arrival of every post id; later deliveries, even days later, are dropped.

    The seen post ids live in the query's state store (in its checkpoint).
    Within one micro-batch the earliest line in (file_path, line_no) wins.
    """
    docs = rec.post_docs(rec.parse_posts(lines)).filter(F.col("post_id").isNotNull())
    docs = docs.select("post_id", "file_path", "line_no", "usr_id", "ttext", "ttimes", "ts_ms")
    return _write_changes(_first_arrivals(docs, ["post_id"], ["file_path", "line_no"]), out, checkpoint)


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    return keyed.read_batches(spark, out, DOC_LINES_SCHEMA).drop(keyed.BATCH)


POST_CHANGES_SCHEMA = (
    "post_id bigint, deleted boolean, file_path string, line_no bigint, usr_id bigint, ttext string, ttimes date, ts_ms bigint, "
    "retweet_count bigint, favorite_count bigint"
)


def current_posts(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep a table of the posts that stand: each in its newest version, none that a delete notice names.

    A micro-batch writes one row for each post that it touches: the post's newest line in it, or a mark
    if a notice deletes it. Marks stay, so a notice may come before its post. The query itself holds no state.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = rec.parse_posts(batch).persist()  # both steps read it
        try:
            versions = dedupe_post_versions(records).drop("versions").withColumn("deleted", F.lit(False))
            marks = rec.deleted_post_ids(records).distinct().withColumn("deleted", F.lit(True))
            keyed.write_batch(_standing(versions.unionByName(marks, allowMissingColumns=True)), out, batch_id)
        finally:
            records.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).start()


def _standing(changes: DataFrame) -> DataFrame:
    """One row per post: a mark if there is one, else the line last in (file_path, line_no)."""
    columns = [c for c in changes.columns if c not in ("post_id", keyed.BATCH)]
    newest = changes.groupBy("post_id").agg(F.max_by(F.struct(*columns), F.struct("deleted", "file_path", "line_no")).alias("row"))
    return newest.select("post_id", *[F.col("row")[c].alias(c) for c in columns])


def read_current_posts(spark: SparkSession, out: str) -> DataFrame:
    """The posts that stand after the last finished micro-batch."""
    return _standing(keyed.read_batches(spark, out, POST_CHANGES_SCHEMA)).filter("not deleted").drop("deleted", "file_path", "line_no")


def compact_current_posts(spark: SparkSession, out: str, target: str) -> None:
    """Write the table's posts and marks, one row each, as the start of a new table at ``target``.

    Stop the stream first and let it go on with ``target`` and its old checkpoint.
    """
    keyed.start_from(_standing(keyed.read_batches(spark, out, POST_CHANGES_SCHEMA)), target)


def late_arrival_alerts(lines: DataFrame, out: str, checkpoint: str, late_ms: int = 3_600_000) -> StreamingQuery:
    """Flag archive files with posts that arrive more than ``late_ms`` after their own time.

    Each micro-batch writes the files that got late lines in it, with their counts so far. A
    file's first such row has ``raised`` set, and only that one, also after a restart.
    """
    late = arrival_lag(rec.parse_posts(lines)).filter(F.col("lag_ms") > late_ms)
    files = late.withColumn("_at", F.current_timestamp()).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("late_lines"), F.max("lag_ms").alias("max_lag_ms"), (F.min("_at") == F.max("_at")).alias("raised")
    )
    return _write_changes(files, out, checkpoint)


LATE_FILES_SCHEMA = "file_path string, late_lines bigint, max_lag_ms bigint, raised boolean"


def read_late_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One row per flagged file: the batch that raised the alert, and the counts at that time."""
    return keyed.read_batches(spark, out, LATE_FILES_SCHEMA).filter("raised").drop("raised")


def read_late_files(spark: SparkSession, out: str) -> DataFrame:
    """The flagged files with their counts over all lines so far."""
    return keyed.latest(keyed.read_batches(spark, out, LATE_FILES_SCHEMA), ["file_path"]).drop("raised")


def first_text_per_user_day(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Maintain the first post of each (user, day); a late post with an earlier time replaces it.

    A streaming ``min`` aggregate keeps one row of state per group and is never
    dropped for lateness.
    """
    return _write_changes(agg.first_text_per_user_day(rec.post_docs(rec.parse_posts(lines))), out, checkpoint)


def read_first_texts(spark: SparkSession, out: str) -> DataFrame:
    schema = "usr_id bigint, ttimes date, ttext string, post_id bigint, ts_ms bigint"
    return keyed.latest(keyed.read_batches(spark, out, schema), ["usr_id", "ttimes"])


def retweet_sums_to_hash(lines: DataFrame, initial_kv: DataFrame, out: str, checkpoint: str, namespace: str = "retweet_sums") -> StreamingQuery:
    """Keep ``namespace`` of a hash current: per author, the exact sum of reposter ids so far.

    The running sums are streaming aggregation state; each micro-batch writes
    the new values of the authors it touched. The hash table starts as a copy of
    ``initial_kv``.
    """
    keyed.start_from(initial_kv.select("namespace", "field", "value"), out)
    edges = rec.retweet_edges(rec.parse_posts(lines)).filter(
        F.col("author_id").isNotNull() & F.col("retweeter_id").isNotNull()
    )
    return _write_changes(stores.sums_as_updates(agg.retweeter_id_sum(edges), namespace), out, checkpoint)


def read_kv(spark: SparkSession, out: str) -> DataFrame:
    return keyed.latest(keyed.read_batches(spark, out, "namespace string, field string, value string"), ["namespace", "field"])


def search_alerts(lines: DataFrame, requests: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Match arriving posts against stored requests as standing queries; one row per (request, post).

    A post matches a usable request when it shares a token with the request's
    text and is dated on or after its day. The request tokens are a static
    table, broadcast if its size in bytes allows it. ``first_seen`` is the file
    of the earliest matching line. Each match is written once.

    The query's state holds the posts as they arrived, not their matches, which can be thousands for each post.
    A post that comes again is written only for requests that none of its earlier lines match.
    """
    usable = search.usable_requests(requests).select("request_id", "since", "q_tokens").dropDuplicates(["request_id", "since", "q_tokens"])
    docs = rec.post_docs(rec.parse_posts(lines)).filter(F.col("post_id").isNotNull() & F.col("ttext").isNotNull())
    arrival = F.struct(F.current_timestamp().alias("at"), F.col("file_path").alias("first_seen"), "ttimes", "ttext")
    posts = docs.select("post_id", arrival.alias("arrival")).groupBy("post_id").agg(F.array_sort(F.collect_set("arrival")).alias("arrivals"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(_new_matches(batch, usable), out, batch_id)

    return posts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle).start()


def _new_matches(posts: DataFrame, usable: DataFrame) -> DataFrame:
    """Matches of the lines that came last with each post (``post_id, arrivals``), without those of its lines before."""
    lines = posts.select("post_id", "arrivals", F.posexplode("arrivals").alias("n", "line")).filter(F.col("line.at") == F.element_at("arrivals", -1)["at"])
    before = F.transform(F.slice("arrivals", 1, F.col("n")), lambda a: F.struct(a["ttimes"].alias("ttimes"), distinct_tokens(a["ttext"]).alias("tokens")))
    # made behind a generator, so that each text is cut into words once
    lines = lines.select("post_id", "line.first_seen", "line.ttimes", F.inline(F.array(F.struct(distinct_tokens("line.ttext").alias("tokens"), before.alias("before")))))
    words = usable.select("*", F.explode("q_tokens").alias("token"))
    found = lines.select("*", F.explode("tokens").alias("token")).join(words, "token").filter("ttimes >= since")
    # found by several words, a match counts where its first one is met
    found = found.filter((F.size("q_tokens") == 1) | (F.get(F.array_intersect("q_tokens", "tokens"), 0) == F.col("token")))
    known = F.exists("before", lambda b: (b["ttimes"] >= F.col("since")) & F.arrays_overlap(b["tokens"], F.col("q_tokens")))
    return found.filter(~known).select("request_id", "post_id", "first_seen")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return keyed.read_batches(spark, out, "request_id bigint, post_id bigint, first_seen string").drop(keyed.BATCH)
