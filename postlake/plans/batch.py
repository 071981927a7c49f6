"""Batch jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These bind the operators to the folder's named tables (see
``postlake.sources.tables``) with the parameters a team runs them with. They
only read; jobs that write tables live in ``postlake.plans.store_jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions import json as fjson
from postlake.functions import text as ftext
from postlake.functions import time as ftime
from postlake.operators import aggregates as agg
from postlake.operators import graph as graph_ops
from postlake.operators import histories
from postlake.operators import language as lang_ops
from postlake.operators import neardup as neardup_ops
from postlake.operators import quality, relevance, reports, search, sketches, topics
from postlake.operators import records as rec
from postlake.sources import archive, tables

# DuckDB statements of what some jobs return, over the tables registered as
# views under their own names; the tests compare the jobs with them.
SINCE_DATE_SQL = """
SELECT usr_id, ttext, ttimes, post_id, ts_ms FROM doc_index WHERE ttimes >= DATE '2016-02-15'
"""
LIMIT_HITS_SQL = """
SELECT usr_id, ttext, ttimes, post_id, ts_ms FROM doc_index
ORDER BY ttimes ASC NULLS LAST, post_id ASC NULLS LAST, usr_id ASC NULLS LAST, ttext ASC NULLS LAST, ts_ms ASC NULLS LAST
LIMIT 25
"""
SELECT_FIELDS_SQL = """
SELECT usr_id, ttext, ttimes FROM doc_index
"""
SPLIT_WORDS_SQL = """
SELECT usr_id, ttext, string_split(ttext, ' ') AS pieces FROM doc_index
"""
WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM feed_lines) GROUP BY word
"""
FIRST_FILES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS file_no, path, size
FROM bucket_listing ORDER BY path LIMIT 9
"""
LISTING_AUDIT_SQL = """
WITH per_file AS (
  SELECT file_path, count(*) AS lines, sum(strlen(value) + 1) AS line_bytes FROM feed_lines GROUP BY file_path
)
SELECT l.path, l.size, coalesce(p.lines, 0) AS lines, coalesce(p.line_bytes, 0) AS line_bytes,
       CASE WHEN NOT suffix(l.path, '.json') THEN 'partial'
            WHEN l.size = 0 THEN 'empty'
            WHEN l.size <> coalesce(p.line_bytes, 0) THEN 'mismatch'
            ELSE 'ok' END AS status
FROM bucket_listing l LEFT JOIN per_file p ON p.file_path = l.path
"""
# Parameters the search jobs use by default.
FLAGSHIP_TEXT = "With UND"
FLAGSHIP_SINCE = dt.date(2016, 3, 15)
DOC_SEARCH_TEXT = "coffee rain"
DOC_SEARCH_SINCE = dt.date(2016, 2, 10)
MATCH_TEXT = "Café  TRAIN #Derby"
SINCE_DAY = dt.date(2016, 2, 15)
COUNT_TEXT = "train"
COUNT_SINCE = dt.date(2016, 2, 20)
PRESENT_PATHS = ("retweeted_status.user.id", "timestamp_ms")
PROBE_INDEX = "station_readings"
PROBE_TEXT = "528"


def _records(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    return rec.parse_posts(tables.archive_lines(spark, data_dir), keep_value=keep_value)


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.post_docs(_records(spark, data_dir))


def _edges(spark: SparkSession, data_dir: str, with_day: bool = False) -> DataFrame:
    return rec.retweet_edges(_records(spark, data_dir), with_day=with_day)


def _collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.DOCS)


# ---- records -----------------------------------------------------------------


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive line as a record, with corrupt and delete-notice flags and the post id."""
    return _records(spark, data_dir).select("file_path", "line_no", "corrupt", "is_delete", "post_id", "record")


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose record has both a repost author id and a time key (null values count)."""
    return rec.filter_present(_records(spark, data_dir), PRESENT_PATHS).select("file_path", "line_no")


def complete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are complete posts, with their post id."""
    return rec.complete_posts(_records(spark, data_dir)).select("file_path", "line_no", "post_id")


def post_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per complete-post line, with its file and line."""
    return _docs(spark, data_dir)


def fallback_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per record with a user id; blank text when the record has no created_at."""
    return rec.fallback_docs(_records(spark, data_dir))


def key_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record keyed by user with a one-document list, or by '000' with an empty list."""
    return rec.key_by_user(_records(spark, data_dir))


def retweet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (original author, reposter) edge per repost line with a usable time."""
    return _edges(spark, data_dir)


def project_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo point of records having both created_at and geo keys."""
    return rec.project_geo(_records(spark, data_dir))


def project_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point arrays and the place polygon of records that carry any of them."""
    return rec.project_coordinates(_records(spark, data_dir))


def project_post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post id, user id, raw time and text of records with created_at."""
    return rec.project_post_fields(_records(spark, data_dir))


def scan_posts_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records in the declared post columns, with presence flags."""
    return rec.scan_posts_typed(_records(spark, data_dir))


def preview_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 smallest post ids of the archive, nulls last."""
    return rec.preview_ids(_records(spark, data_dir))


def _times(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _records(spark, data_dir)
    return r.filter(F.col(rec.REC).isNotNull()).select("file_path", "line_no", rec.raw_time(rec.REC).alias("raw"))


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's raw millisecond time and its first ten digits as seconds."""
    return _times(spark, data_dir).select("file_path", "line_no", "raw", ftime.epoch_seconds("raw").alias("seconds"))


def utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's time as a UTC instant in whole seconds."""
    return _times(spark, data_dir).select("file_path", "line_no", ftime.utc_timestamp("raw").alias("ts"))


def utc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's UTC calendar day."""
    return _times(spark, data_dir).select("file_path", "line_no", ftime.utc_day("raw").alias("day"))


def utc_day_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's UTC day written MM/dd/yyyy."""
    return _times(spark, data_dir).select("file_path", "line_no", ftime.utc_day_us("raw").alias("day_us"))


# ---- aggregates ----------------------------------------------------------------


def texts_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts of each user and UTC day, in time order."""
    return agg.texts_per_user_day(_docs(spark, data_dir))


def first_text_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first document of each user and UTC day."""
    return agg.first_text_per_user_day(_docs(spark, data_dir))


def retweeter_id_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original author, the exact sum of the reposters' user ids."""
    return agg.retweeter_id_sum(_edges(spark, data_dir))


def retweeters_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original author, the reposters' ids ascending with repeats, and their count."""
    return agg.retweeters_per_author(_edges(spark, data_dir))


def min_retweeter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original author, the smallest reposter id."""
    return agg.min_retweeter(_edges(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated piece of the raw lines."""
    return agg.word_count(tables.archive_lines(spark, data_dir))


def docs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user key, all its documents in one list."""
    return agg.docs_per_user(rec.key_by_user(_records(spark, data_dir)))


# ---- the document collection -----------------------------------------------------


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fields of every document, as a search hit shows them."""
    return rec.select_fields(_collection(spark, data_dir), search.HIT_FIELDS)


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text split on single spaces."""
    return _collection(spark, data_dir).select("usr_id", "ttext", ftext.split_words("ttext").alias("pieces"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's search tokens."""
    return _collection(spark, data_dir).select("ttext", ftext.tokenize("ttext").alias("tokens"))


def docs_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as one JSON object, nulls kept."""
    return fjson.docs_to_json(_collection(spark, data_dir).select(*rec.DOC_COLUMNS))


def match_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sharing a token with the configured text."""
    return search.match_text(_collection(spark, data_dir), MATCH_TEXT).select(*rec.DOC_COLUMNS)


def since_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dated on or after the configured day."""
    return search.since_date(_collection(spark, data_dir), SINCE_DAY).select(*rec.DOC_COLUMNS)


def count_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of documents matching the configured text and day."""
    return agg.count_hits(_collection(spark, data_dir), COUNT_TEXT, COUNT_SINCE)


def limit_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 25 documents in hit order; the time breaks exact ties so reruns agree."""
    return search.limit_hits(_collection(spark, data_dir).select(*rec.DOC_COLUMNS), search.HIT_ORDER + ("ts_ms",), 25)


def search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 25 documents matching the configured text and day, in hit order."""
    return search.search_docs(_collection(spark, data_dir), DOC_SEARCH_TEXT, DOC_SEARCH_SINCE)


def search_first_texts(spark: SparkSession, data_dir: str, text: str = FLAGSHIP_TEXT, since=FLAGSHIP_SINCE) -> DataFrame:
    """Among each user's first post of each day, up to 25 sharing a word with ``text`` since ``since``.

    The start-day bound is on a grouping key, so Catalyst applies it before the
    per-(user, day) reduction; the word match must wait for the first text.
    """
    firsts = agg.first_text_per_user_day(_docs(spark, data_dir))
    return search.search_docs(firsts, text, since)


def batch_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 25 ranked hits for every stored search request."""
    return search.batch_search_requests(tables.read_table(spark, data_dir, tables.REQUESTS), _collection(spark, data_dir))


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of matching documents for every stored search request."""
    return search.search_hit_counts(tables.read_table(spark, data_dir, tables.REQUESTS), _collection(spark, data_dir))


def rank_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most relevant documents for every stored search request, best first."""
    return relevance.rank_search_hits(tables.read_table(spark, data_dir, tables.REQUESTS), _collection(spark, data_dir))


def suggest_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar word in use for every searched word that no document has."""
    return relevance.suggest_search_terms(tables.read_table(spark, data_dir, tables.REQUESTS), _collection(spark, data_dir))


def match_any_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten probes of an ad hoc index whose values share a token with the configured word."""
    probes = tables.read_table(spark, data_dir, tables.PROBES).filter(F.col("index_name") == PROBE_INDEX)
    return search.match_any_field(probes, PROBE_TEXT).select("probe_id", "body")


def search_postings(spark: SparkSession, data_dir: str, postings: DataFrame) -> DataFrame:
    """The 25-hit search answered from the stored postings of the collection (see ``store_jobs.build_postings``)."""
    return search.search_postings(spark, _collection(spark, data_dir), postings, DOC_SEARCH_TEXT, DOC_SEARCH_SINCE)


# ---- reports ------------------------------------------------------------------------------


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20160301
HEAVY_HITTER_COUNTERS = 2000
HOLD_OUT_MOD = 10


def _deduped(spark: SparkSession, data_dir: str, extras: bool = True) -> DataFrame:
    return reports.dedupe_post_versions(_records(spark, data_dir), extras=extras)


def daily_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, reposts, delete notices, distinct authors and posts per UTC day."""
    return reports.daily_feed_activity(_records(spark, data_dir))


def heavy_posters_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most complete posts per day, with their share of the day's posts."""
    return reports.heavy_posters_per_day(_docs(spark, data_dir))


def delete_lag_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the post: posts later named by a delete notice, and how long until the first notice."""
    return reports.delete_lag_per_day(_records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, posts that reached their file over two minutes late."""
    return reports.late_arrival_report(_records(spark, data_dir))


def top_terms_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms in the most distinct posts per day."""
    return reports.top_terms_per_day(_deduped(spark, data_dir, extras=False))


def hashtag_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses and posts per day and lower-cased tag."""
    return reports.hashtag_counts_per_day(_deduped(spark, data_dir))


def geo_posts_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged posts per day and country code, with their mean point."""
    return reports.geo_posts_per_place(_deduped(spark, data_dir))


def mutual_retweeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pairs who reposted each other, with edge counts both ways."""
    return reports.mutual_retweeters(_edges(spark, data_dir))


def top_reposted_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most reposted authors per day."""
    return reports.top_reposted_authors(_edges(spark, data_dir, with_day=True))


def listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed object compared with the archive's lines."""
    return quality.listing_audit(tables.read_table(spark, data_dir, tables.LISTING), tables.archive_lines(spark, data_dir))


def first_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first nine listed objects in key order, numbered."""
    return quality.first_files(tables.read_table(spark, data_dir, tables.LISTING), 9)


def kv_hash_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh reposter-id sums compared with the stored hash values."""
    sums = agg.retweeter_id_sum(_edges(spark, data_dir)).filter(F.col("author_id").isNotNull() & F.col("id_sum").isNotNull())
    computed = sums.select(F.col("author_id").cast("string").alias("field"), F.col("id_sum").cast("string").alias("computed"))
    stored = tables.read_table(spark, data_dir, tables.KV).filter(F.col("namespace") == "retweet_sums").select(
        "field", F.col("value").alias("stored")
    )
    return quality.kv_hash_drift(computed, stored)


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The union schema of the archive's records, one row per path."""
    return archive.profile_schema(spark, _records(spark, data_dir))


def scan_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's records as a nested table with a schema inferred over all of them."""
    return archive.records_as_table(_records(spark, data_dir))


# ---- sketches and samples --------------------------------------------------------------------


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct posting users per UTC day."""
    return sketches.approx_distinct_per_group(_docs(spark, data_dir), "ttimes", "usr_id", "users")


def approx_repost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, quantiles of reposts per author."""
    per_author = (
        _edges(spark, data_dir, with_day=True)
        .filter(F.col("author_id").isNotNull())
        .groupBy("day", "author_id")
        .agg(F.count(F.lit(1)).alias("reposts"))
    )
    q = sketches.approx_quantiles_per_group(per_author, "day", "reposts")
    return q.select("day", F.col("_n").alias("authors"), "p50", "p90", "p99", F.col("_max").alias("max_reposts"))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Terms occurring in more than 1/1000 of all token occurrences, found with Misra-Gries summaries.

    With ``k`` = 2000 counters the estimate is at most N/2001 below the exact
    count, so keeping estimates above N/2000 returns every term above N/1000
    and none at or below N/2000.
    """
    tokens = _docs(spark, data_dir).select(F.explode(ftext.tokenize("ttext")).alias("term"))
    cand, n = sketches.heavy_hitters(tokens, "term", k)
    return cand.filter(F.col("est") * 2000 > n).select(F.col("item").alias("term"), F.col("est").cast("bigint").alias("est"))


def sample_docs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded one-percent sample of the stored documents."""
    return sketches.sample_rows(_collection(spark, data_dir).select(*rec.DOC_COLUMNS), SAMPLE_FRACTION, SAMPLE_SEED)


# ---- graphs ----------------------------------------------------------------------------------


def retweet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by repost connectivity, ignoring direction."""
    return graph_ops.retweet_components(_edges(spark, data_dir).checkpoint(eager=True))


def retweet_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of users over the repost graph."""
    return graph_ops.pagerank(_edges(spark, data_dir).checkpoint(eager=True))


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every post, the first post of its reply thread."""
    posts = _deduped(spark, data_dir).select("post_id", "reply_to").checkpoint(eager=True)
    return graph_ops.thread_roots(posts)


# ---- histories ---------------------------------------------------------------------------------


def _tracked(spark: SparkSession, data_dir: str, extras: bool | dict = True) -> DataFrame:
    """The current version of each post of the topic archive."""
    return reports.dedupe_post_versions(rec.parse_posts(tables.archive_lines(spark, data_dir, name=tables.TRACK)), extras)


def reply_depth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep reply threads go: threads and posts per day and depth."""
    return graph_ops.reply_depths(_tracked(spark, data_dir).select("post_id", "reply_to", "ttimes").checkpoint())


def hashtag_cooccurrence_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of hashtags used together in a post, per day."""
    return reports.hashtag_pairs_per_day(_tracked(spark, data_dir))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name, screen name and location each user had from when to when."""
    return histories.profile_history(_tracked(spark, data_dir, histories.profile_fields()))


def follower_growth_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's followers on every day, also on days without a post."""
    return histories.follower_growth(_tracked(spark, data_dir, histories.profile_fields()))


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, by how many users and how fast each original post was reposted."""
    return histories.repost_cascades(reports.dedupe_post_versions(_records(spark, data_dir), histories.repost_fields()))


def closest_contacts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accounts with which each account exchanges most posts."""
    return histories.closest_contacts(reports.dedupe_post_versions(_records(spark, data_dir), histories.address_fields()))


# ---- models ------------------------------------------------------------------------------------


def doc_language_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes language labels for the stored documents, trained on the archive's tags.

    Posts whose id is divisible by 10 are held out. The held-out accuracy is
    logged and written as a one-row report table next to the job's other
    outputs (``accuracy``, ``held_out``, ``labels``).
    """
    import logging

    from postlake import session

    posts = _deduped(spark, data_dir).filter(
        ~F.col("is_repost") & F.col("ttext").isNotNull() & F.col("lang").isNotNull() & (F.col("lang") != "und")
    ).select("post_id", F.col("ttext").alias("text"), F.col("lang").alias("label")).checkpoint(eager=True)
    held = F.col("post_id") % HOLD_OUT_MOD == 0
    grams, langs = lang_ops.train(posts.filter(~held))
    grams = grams.checkpoint(eager=True)
    test = posts.filter(held)
    acc = lang_ops.accuracy(lang_ops.predict(test, grams, langs), test.select("post_id", "label"))
    report = spark.createDataFrame([(float(acc), test.count(), langs.count())], "accuracy double, held_out bigint, labels bigint")
    report_path = session.work_path(spark, "language-report")
    report.write.mode("errorifexists").parquet(report_path)
    logging.getLogger(__name__).info("language model held-out accuracy %.4f (report %s)", acc, report_path)
    docs = _collection(spark, data_dir).filter(F.col("ttext").isNotNull() & F.col("post_id").isNotNull())
    docs = docs.select(F.monotonically_increasing_id().alias("_row"), "post_id", F.col("ttext").alias("text")).checkpoint(eager=True)
    pred = lang_ops.predict(docs, grams, langs, id_col="_row")
    return docs.join(pred, "_row").select("post_id", "lang")


def topic_model_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each original post's topic with its weight and heaviest words; the topics are learned from nine posts in ten.

    The model's perplexity over the tenth (ids divisible by 10) is logged. Reposts repeat their original and are left out.
    """
    import logging

    posts = _deduped(spark, data_dir).filter("not is_repost").select("post_id", "usr_id", "ttimes", "ttext").checkpoint()
    held = F.col("post_id") % HOLD_OUT_MOD == 0
    model = topics.train(posts.filter(~held))
    if model is None:
        return posts.select("post_id", "usr_id", "ttimes", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("weight"), F.lit(None).cast("array<string>").alias("words"))
    logging.getLogger(__name__).info("topic model: perplexity %.1f over held-out posts", topics.perplexity(posts.filter(held), model))
    # one row for each topic
    found = topics.assign(posts, model).join(F.broadcast(topics.topic_words(model)), "topic", "left")
    return found.select("post_id", "usr_id", "ttimes", "topic", "weight", "words")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups over the stored documents and the archive's documents together."""
    stored = _collection(spark, data_dir).select(F.lit("doc_index").alias("source"), "post_id", "usr_id", "ttext", "ttimes")
    fresh = _docs(spark, data_dir).select(F.lit("feed_lines").alias("source"), "post_id", "usr_id", "ttext", "ttimes")
    docs = stored.unionByName(fresh).filter(F.col("ttext").isNotNull()).withColumn(
        "doc_id", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    groups = neardup_ops.near_duplicate_groups(docs)
    return docs.join(groups, "doc_id").select("group_id", "group_size", "doc_id", "source", "post_id", "usr_id", "ttimes", "ttext")
