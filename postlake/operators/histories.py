"""How accounts and posts develop over time: profiles, followers, contacts and reposts.

All take posts reduced to one version each (``reports.dedupe_post_versions``) with the
fields named here. An account or an original post may own a large part of the archive. What is
put in order per account or original is therefore first reduced per hour, day or minute, so
that no task has to sort all of its posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.record import get_as, get_long, get_string
from postlake.operators.ordered import sum_before
from postlake.operators.records import REC, at

PROFILE = ["name", "screen_name", "location"]
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def profile_fields() -> dict[str, Column]:
    """The account of a post's user as the post shows it."""
    return {**{c: get_string(REC, at(f"user.{c}")) for c in PROFILE}, "followers": get_long(REC, at("user.followers_count"))}


def _runs(rows: DataFrame, keys: Sequence[str], posts: Column) -> DataFrame:
    """Unbroken runs of rows with one profile in the order ``at``, numbered from 1 within ``keys``."""
    profile = F.struct(*PROFILE)
    order = Window.partitionBy(*keys).orderBy("at")
    begins = ~F.lag(profile).over(order).eqNullSafe(profile) | (F.row_number().over(order) == 1)
    runs = rows.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    return runs.groupBy(*keys, "run", *PROFILE).agg(F.min("at").alias("at"), F.sum(posts).alias("posts"))


def profile_history(posts: DataFrame) -> DataFrame:
    """Versions of each user's profile with the time from which and to which they held.

    ``posts`` has ``usr_id, ts_ms, post_id`` and the profile's fields. A profile that
    returns after another is a new version; the last version is still open (``valid_to`` null).
    """
    posts = posts.filter("usr_id is not null and ts_ms is not null")
    posts = posts.select("usr_id", *PROFILE, F.struct("ts_ms", "post_id").alias("at"), F.floor(F.col("ts_ms") / HOUR_MS).alias("hour"))
    versions = _runs(_runs(posts, ["usr_id", "hour"], F.lit(1)), ["usr_id"], F.col("posts"))
    later = Window.partitionBy("usr_id").orderBy("run")
    return versions.select(
        F.col("usr_id").alias("user_id"), F.col("run").cast("int").alias("version"), *PROFILE,
        F.col("at.ts_ms").alias("valid_from"), F.lead("at.ts_ms").over(later).alias("valid_to"), "posts",
    )


def follower_growth(posts: DataFrame) -> DataFrame:
    """Each account's followers on every day from its first post's to its last one's.

    ``posts`` has ``usr_id, ttimes, ts_ms, post_id, followers``. A day without posts keeps the
    number of the day before; ``gained`` is the change since then, null on the first day.
    """
    posts = posts.filter("usr_id is not null and ts_ms is not null and followers is not null")
    days = posts.groupBy("usr_id", F.col("ttimes").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.max_by("followers", F.struct("ts_ms", "post_id")).alias("followers")
    )
    order = Window.partitionBy("usr_id").orderBy("day")
    days = days.withColumn("before", F.lag("followers").over(order)).withColumn("last", F.coalesce(F.date_sub(F.lead("day").over(order), 1), "day"))
    filled = days.select("usr_id", "posts", "followers", "before", F.posexplode(F.sequence("day", "last")).alias("after", "day"))
    own = F.col("after") == 0
    return filled.select(
        "usr_id", "day", F.when(own, F.col("posts")).otherwise(0).alias("posts"), "followers",
        F.when(own, F.col("followers") - F.col("before")).otherwise(0).alias("gained"),
    )


def address_fields() -> dict[str, Column]:
    """The accounts that a post addresses: of its original, of the post it answers, and those it mentions."""
    mentions = F.transform(get_as(REC, at("entities.user_mentions"), "array<variant>"), lambda m: get_long(m, "id"))
    others = F.array(get_long(REC, at("retweeted_status.user.id")), get_long(REC, at("in_reply_to_user_id")))
    return {"addressed": F.concat(others, F.coalesce(mentions, F.array().cast("array<bigint>")))}


def closest_contacts(posts: DataFrame, k: int = 10) -> DataFrame:
    """Of each account the ``k`` others with which it exchanges most posts, in either direction.

    ``posts`` has ``usr_id`` and ``addressed``; an account addressed in several ways counts once per post.
    """
    to = posts.filter("usr_id is not null").select("usr_id", F.explode(F.array_distinct("addressed")).alias("contact"))
    to = to.filter("contact != usr_id").groupBy("usr_id", "contact").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("usr_id").alias("user_id"), F.col("contact").alias("contact_id"), F.col("n").alias("sent"), none.alias("received")),
        F.struct(F.col("contact").alias("user_id"), F.col("usr_id").alias("contact_id"), none.alias("sent"), F.col("n").alias("received")),
    )
    pairs = to.select(F.inline(sides)).groupBy("user_id", "contact_id").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    closest = Window.partitionBy("user_id").orderBy(F.desc(F.col("sent") + F.col("received")), "contact_id")
    ranked = pairs.withColumn("rank", F.row_number().over(closest)).filter(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "contact_id", "sent", "received")


def repost_fields() -> dict[str, Column]:
    return {"original_id": get_long(REC, at("retweeted_status.id")), "author_id": get_long(REC, at("retweeted_status.user.id"))}


def repost_cascades(posts: DataFrame) -> DataFrame:
    """How often, by how many and how fast each original was reposted.

    ``posts`` has ``post_id, usr_id, ts_ms, original_id, author_id``. The time by which half of the
    reposts had come is exact: counts per minute tell in which minute it lies, and those per
    millisecond in that minute tell when.
    """
    reposts = posts.filter("original_id is not null and ts_ms is not null").select("original_id", "author_id", "usr_id", "ts_ms", "post_id").checkpoint()
    stats = reposts.groupBy("original_id").agg(
        F.expr("max_by(author_id, struct(ts_ms, post_id)) filter (where author_id is not null)").alias("author_id"),
        F.count(F.lit(1)).alias("reposts"),
        F.count_distinct("usr_id").alias("reposters"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
    )
    minute = F.floor(F.col("ts_ms") / MINUTE_MS).alias("minute")
    times = reposts.groupBy("original_id", minute, "ts_ms").agg(F.count(F.lit(1)).alias("n"))
    wanted = stats.filter("reposts > 2").select("original_id", F.ceil(F.col("reposts") / 2).alias("wanted"))
    minutes = _holding(times.groupBy("original_id", "minute").agg(F.sum("n").alias("n")).join(wanted, "original_id"), "minute")
    halves = _holding(times.join(minutes.drop("n"), ["original_id", "minute"]), "ts_ms").select("original_id", F.col("ts_ms").alias("half_ms"))
    return stats.join(halves, "original_id", "left").select(
        "original_id", "author_id", "reposts", "reposters", "first_ms",
        (F.coalesce("half_ms", "first_ms") - F.col("first_ms")).alias("half_after_ms"),
        (F.col("last_ms") - F.col("first_ms")).alias("last_after_ms"),
    )


def _holding(counts: DataFrame, value: str) -> DataFrame:
    """Per original the row in which the repost number ``wanted`` lies, with its number within that row."""
    counts = counts.withColumn("before", sum_before("n", value, within=("original_id",)))
    return counts.filter("before < wanted and wanted <= before + n").withColumn("wanted", F.col("wanted") - F.col("before")).drop("before")
