"""Summaries of the archive: versions, daily activity, terms, tags, places, lateness.

All are declarative aggregations and ranked windows. Per-day rankings use
``row_number() <= k`` over a window, which Spark turns into a map-side group
limit before the shuffle, so a day with millions of terms ships only its local
top candidates from each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.record import get_as, get_long, get_numbers, get_string, present
from postlake.functions.text import distinct_tokens
from postlake.functions.time import day_of_seconds, file_minute_millis, millis_or_null, utc_day
from postlake.operators.records import (
    REC,
    at,
    is_complete_post,
    post_doc_columns,
    time_string,
)

MINUTE_MS = 60_000
LATE_MS = 120_000


def post_extras() -> dict[str, Column]:
    """Fields of a post record used by the reports, typed."""
    return {
        "retweet_count": get_long(REC, at("retweet_count")),
        "favorite_count": get_long(REC, at("favorite_count")),
        "is_repost": present(REC, at("retweeted_status")),
        "lang": get_string(REC, at("lang")),
        "reply_to": get_long(REC, at("in_reply_to_status_id")),
        "country_code": get_string(REC, at("place.country_code")),
        "point": get_numbers(REC, at("coordinates.coordinates")),
        "hashtags": F.transform(get_as(REC, at("entities.hashtags"), "array<struct<text:string>>"), lambda h: h["text"]),
    }


DEDUPE_COLUMNS = ["post_id", "file_path", "line_no", "usr_id", "ttext", "ttimes", "ts_ms", "retweet_count", "favorite_count", "versions"]


def dedupe_post_versions(records: DataFrame, extras: bool | dict[str, Column] = False) -> DataFrame:
    """One row per post id: the complete-post line last in (file_path, line_no) order.

    ``versions`` counts the lines of the post id (exact repeats and
    redeliveries with other counts). A ``max_by`` aggregate keeps one candidate
    per task and post before the shuffle, so a post delivered many times costs
    one row per task. With ``extras`` the report fields of ``post_extras`` of
    the chosen line are kept too, or the fields given by name.
    """
    extra = post_extras() if extras is True else {
        "retweet_count": get_long(REC, at("retweet_count")),
        "favorite_count": get_long(REC, at("favorite_count")),
        **(extras or {}),
    }
    doc_cols = post_doc_columns(with_post_id=False)
    base = records.filter(is_complete_post(REC) & F.col("post_id").isNotNull()).select(
        "post_id", "file_path", "line_no", *doc_cols, *[v.alias(k) for k, v in extra.items()]
    )
    value_cols = [c for c in base.columns if c != "post_id"]
    agg = base.groupBy("post_id").agg(
        F.max_by(F.struct(*value_cols), F.struct("file_path", "line_no")).alias("_v"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    out_cols = ["post_id"] + [F.col(f"_v.{c}").alias(c) for c in value_cols] + ["versions"]
    res = agg.select(*out_cols)
    ordered = DEDUPE_COLUMNS + [c for c in extra if c not in DEDUPE_COLUMNS]
    return res.select(*ordered)


def event_days(records: DataFrame) -> DataFrame:
    """Per record line: the post day (complete posts) and the delete-notice day."""
    complete = is_complete_post(REC)
    return records.filter(F.col(REC).isNotNull()).select(
        F.when(complete, utc_day(time_string(REC))).alias("post_day"),
        F.when(F.col("is_delete"), utc_day(get_string(REC, at("delete.timestamp_ms")))).alias("delete_day"),
        complete.alias("is_post"),
        (complete & present(REC, at("retweeted_status"))).alias("is_repost"),
        F.col("is_delete"),
        F.when(complete, get_long(REC, at("user.id"))).alias("usr_id"),
        F.when(complete, F.col("post_id")).alias("post_id"),
    )


def daily_feed_activity(records: DataFrame) -> DataFrame:
    """Per UTC day: post lines, repost lines, delete notices, distinct authors and posts.

    Each record yields a post event on its post day and/or a delete event on
    its notice's day, from one pass over the parsed lines.
    """
    ev = event_days(records)
    nul = F.lit(None).cast("bigint")
    events = F.array(
        F.when(F.col("is_post"), F.struct(
            F.col("post_day").alias("day"), F.lit(1).alias("p"), F.col("is_repost").cast("int").alias("r"),
            F.lit(0).alias("d"), F.col("usr_id").alias("usr_id"), F.col("post_id").alias("post_id"),
        )),
        F.when(F.col("is_delete"), F.struct(
            F.col("delete_day").alias("day"), F.lit(0).alias("p"), F.lit(0).alias("r"),
            F.lit(1).alias("d"), nul.alias("usr_id"), nul.alias("post_id"),
        )),
    )
    both = ev.select(F.inline(F.filter(events, lambda e: e.isNotNull()))).filter(F.col("day").isNotNull())
    return both.groupBy("day").agg(
        F.sum("p").cast("bigint").alias("posts"),
        F.sum("r").cast("bigint").alias("reposts"),
        F.sum("d").cast("bigint").alias("deletes"),
        F.count_distinct("usr_id").alias("users"),
        F.count_distinct("post_id").alias("distinct_posts"),
    )


def arrival_lag(records: DataFrame) -> DataFrame:
    """Complete posts with a millisecond time, with their file minute and lag to its end."""
    ts = time_string(REC)
    base = records.filter(is_complete_post(REC)).select(
        "file_path", "line_no", millis_or_null(ts).alias("ts_ms"), utc_day(ts).alias("ttimes"),
        file_minute_millis("file_path").alias("file_minute"),
    )
    base = base.filter(F.col("ts_ms").isNotNull())
    return base.withColumn("lag_ms", F.col("file_minute") + MINUTE_MS - F.col("ts_ms")).withColumn(
        "arrival_day", day_of_seconds(F.floor(F.col("file_minute") / 1000))
    )


def late_arrival_report(records: DataFrame) -> DataFrame:
    """Per arrival day of the file: posts, posts over two minutes late, largest lag, posts of another day."""
    lag = arrival_lag(records).filter(F.col("file_minute").isNotNull())
    return lag.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("lag_ms") > LATE_MS).alias("late"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("ttimes") != F.col("arrival_day")).alias("other_day"),
    )


def top_terms_per_day(deduped: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms found in the most distinct posts per day; ties by term (code-point order).

    ``deduped`` holds one row per post id and each text contributes its
    distinct tokens once, so a plain count is the number of distinct posts and
    the aggregation combines map-side without a distinct step.
    """
    per = (
        deduped.filter(F.col("ttext").isNotNull())
        .select("ttimes", F.explode(distinct_tokens("ttext")).alias("term"))
        .groupBy("ttimes", "term")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("ttimes").orderBy(F.desc("posts"), F.asc("term"))
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "ttimes", F.col("rank").cast("int").alias("rank"), "term", "posts"
    )


def hashtag_counts_per_day(deduped: DataFrame) -> DataFrame:
    """Hashtag uses per day and lower-cased tag, with the number of distinct posts using it."""
    tags = deduped.select("ttimes", "post_id", F.explode("hashtags").alias("tag")).filter(F.col("tag").isNotNull())
    return tags.groupBy("ttimes", F.lower("tag").alias("tag")).agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("post_id").alias("posts")
    )


def hashtag_pairs_per_day(deduped: DataFrame) -> DataFrame:
    """Posts per day that use two hashtags together, for every pair of different lower-cased tags.

    Pairs are formed within a post and counted where they arise, so a tag that most posts
    use stays spread out over its partners.
    """
    lower = F.transform(F.filter("hashtags", lambda t: t.isNotNull()), F.lower)
    tags = deduped.select("ttimes", F.array_sort(F.array_distinct(lower)).alias("tags")).filter(F.size("tags") > 1)
    first = tags.select("ttimes", "tags", F.posexplode("tags").alias("i", "tag_a"))
    rest = F.slice("tags", F.col("i") + 2, F.size("tags"))
    return first.select("ttimes", "tag_a", F.explode(rest).alias("tag_b")).groupBy("ttimes", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def geo_posts_per_place(deduped: DataFrame) -> DataFrame:
    """Geotagged posts per day and place country code, with the mean point of those with coordinates."""
    g = deduped.filter(F.col("country_code").isNotNull()).select(
        "ttimes", "country_code", F.col("point").isNotNull().alias("has_point"),
        F.when(F.col("point").isNotNull(), F.get("point", 0)).alias("lon"),
        F.when(F.col("point").isNotNull(), F.get("point", 1)).alias("lat"),
    )
    return g.groupBy("ttimes", "country_code").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("has_point").alias("points"),
        F.avg("lon").alias("mean_lon"),
        F.avg("lat").alias("mean_lat"),
    )


def mutual_retweeters(edges: DataFrame) -> DataFrame:
    """Unordered user pairs (a < b) who each reposted the other, with edge counts both ways.

    One aggregation on the ordered pair; no self-join of the edge table.
    """
    e = edges.filter(
        F.col("author_id").isNotNull() & F.col("retweeter_id").isNotNull() & (F.col("author_id") != F.col("retweeter_id"))
    )
    a = F.least("author_id", "retweeter_id")
    b = F.greatest("author_id", "retweeter_id")
    pairs = e.groupBy(a.alias("a"), b.alias("b")).agg(
        F.count_if(F.col("author_id") < F.col("retweeter_id")).alias("a_by_b"),
        F.count_if(F.col("author_id") > F.col("retweeter_id")).alias("b_by_a"),
    )
    return pairs.filter((F.col("a_by_b") > 0) & (F.col("b_by_a") > 0))


def top_reposted_authors(edges_with_day: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` authors with most repost edges (ties by author id), with distinct reposters."""
    per = (
        edges_with_day.filter(F.col("author_id").isNotNull())
        .groupBy("day", "author_id")
        .agg(F.count(F.lit(1)).alias("reposts"), F.count_distinct("retweeter_id").alias("reposters"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("reposts"), F.asc("author_id"))
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "author_id", "reposts", "reposters"
    )


def heavy_posters_per_day(docs: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` users with the most complete-post lines and their share of the day.

    Finds relay accounts and bots that dominate a day (and so skew per-user
    groupings). Counts are combined map-side and checkpointed once, so the day
    totals and the ranking both read the small per-user table instead of the
    archive; the ranking keeps only each task's top candidates before the
    shuffle. Ties rank by user id; null user ids are not ranked.
    """
    per_user = (
        docs.filter(F.col("usr_id").isNotNull()).groupBy("ttimes", "usr_id").agg(F.count(F.lit(1)).alias("posts"))
        .checkpoint(eager=True)
    )
    totals = per_user.groupBy("ttimes").agg(F.sum("posts").alias("day_posts"))
    w = Window.partitionBy("ttimes").orderBy(F.desc("posts"), F.asc("usr_id"))
    top = per_user.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(totals, "ttimes").select(
        "ttimes", F.col("rank").cast("int").alias("rank"), "usr_id", "posts",
        (F.col("posts") / F.col("day_posts")).alias("share"),
    )


def delete_lag_per_day(records: DataFrame) -> DataFrame:
    """How fast posts get deleted: per UTC day of the post, deleted posts and the delay to deletion.

    A post counts when a delete notice names its id and the post itself is in
    the archive with a millisecond time (its last delivered version). The
    delay is from the post's time to the earliest notice naming it. Posts and
    notices are read in one pass and meet in one aggregation keyed by post id,
    so no join is needed: per day, ``deleted`` posts, ``notices`` naming them,
    the median delay (percentile sketch, rank error 1/10,000) and the longest.
    """
    complete = is_complete_post(REC)
    ts = time_string(REC)
    nul_long = F.lit(None).cast("bigint")
    events = F.array(
        F.when(complete & F.col("post_id").isNotNull(), F.struct(
            F.col("post_id").alias("pid"), millis_or_null(ts).alias("ts_ms"), utc_day(ts).alias("ttimes"),
            F.struct("file_path", "line_no").alias("pos"), nul_long.alias("del_ms"),
        )),
        F.when(F.col("is_delete"), F.struct(
            get_long(REC, at("delete.status.id")).alias("pid"), nul_long.alias("ts_ms"), F.lit(None).cast("date").alias("ttimes"),
            F.lit(None).cast("struct<file_path:string,line_no:bigint>").alias("pos"),
            millis_or_null(get_string(REC, at("delete.timestamp_ms"))).alias("del_ms"),
        )),
    )
    ev = records.select(F.inline(F.filter(events, lambda e: e.isNotNull()))).filter(F.col("pid").isNotNull())
    per_post = ev.groupBy("pid").agg(
        F.max_by(F.struct("ts_ms", "ttimes"), F.col("pos")).alias("post"),
        F.min("del_ms").alias("first_del"),
        F.count("del_ms").alias("notices"),
    )
    found = per_post.filter(F.col("post.ts_ms").isNotNull() & F.col("first_del").isNotNull()).select(
        F.col("post.ttimes").alias("ttimes"), "notices", (F.col("first_del") - F.col("post.ts_ms")).alias("lag_ms")
    )
    return found.groupBy("ttimes").agg(
        F.count(F.lit(1)).alias("deleted"),
        F.sum("notices").cast("bigint").alias("notices"),
        F.percentile_approx("lag_ms", 0.5, 10_000).alias("median_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
