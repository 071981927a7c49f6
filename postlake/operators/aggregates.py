"""Grouped reductions over documents, edges and lines.

Every reduction is a built-in aggregate, so Spark combines map-side before the
shuffle (a partial aggregate per task) and a hot key, such as a relay account
that writes a tenth of all lines, reaches its reducer as one partial row per
task rather than as raw rows. The only outputs that grow with a group are the
list-valued ones (``texts_per_user_day``, ``retweeters_per_author``,
``docs_per_user``), which by definition return one list per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import split_words
from postlake.operators.search import match_text, since_date


def nulls_last_key(*cols: str) -> Column:
    """A struct that sorts like ``cols`` ascending with nulls last in each column.

    Each column ``c`` appears as a null flag ``n_c`` followed by the value
    itself under its own name, so the struct both orders and carries the values.
    """
    fields = []
    for c in cols:
        fields.append(F.col(c).isNull().alias(f"n_{c}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


DOC_ORDER = ("ts_ms", "post_id", "ttext")


def texts_per_user_day(docs: DataFrame) -> DataFrame:
    """All texts of each (user, UTC day) in (ts_ms, post_id, ttext) order, nulls last.

    Null texts and repeated lines stay in the list; a null user id is its own
    group. Texts are collected inside their ordering structs, because a bare
    null would be skipped by ``collect_list``.
    """
    agg = docs.groupBy("usr_id", "ttimes").agg(F.collect_list(nulls_last_key(*DOC_ORDER)).alias("_l"))
    return agg.select("usr_id", "ttimes", F.transform(F.array_sort("_l"), lambda x: x["ttext"]).alias("texts"))


def first_text_per_user_day(docs: DataFrame) -> DataFrame:
    """The first document of each (user, UTC day): smallest (ts_ms, post_id, ttext), nulls last.

    A single ``min`` over the ordering struct, so no list is built and the
    reduction is combined map-side.
    """
    first = F.min(nulls_last_key(*DOC_ORDER))
    return docs.groupBy("usr_id", "ttimes").agg(first.alias("_f")).select(
        "usr_id", "ttimes", F.col("_f.ttext").alias("ttext"), F.col("_f.post_id").alias("post_id"), F.col("_f.ts_ms").alias("ts_ms")
    )


def retweeter_id_sum(edges: DataFrame) -> DataFrame:
    """Per author, the exact arithmetic sum of the reposters' user ids.

    Summed as ``DECIMAL(38,0)`` because a sum of 64-bit ids overflows BIGINT.
    Null reposter ids are skipped; an author with only nulls gets null.
    """
    return edges.groupBy("author_id").agg(F.sum(F.col("retweeter_id").cast("decimal(38,0)")).cast("decimal(38,0)").alias("id_sum"))


def retweeters_per_author(edges: DataFrame, distinct: bool = False) -> DataFrame:
    """Per author, the reposters' ids ascending (repeats kept unless ``distinct``) and their count.

    Edges are first counted per (author, reposter), so a reposter who reposts
    the same author thousands of times ships one row per task, not one per
    edge; the list is then rebuilt with each id repeated its count.
    """
    pairs = edges.groupBy("author_id", "retweeter_id").agg(F.count(F.lit(1)).alias("k"))
    rid = F.col("retweeter_id")
    if distinct:
        piece = F.when(rid.isNotNull(), F.array(rid))
    else:
        piece = F.when(rid.isNotNull(), F.array_repeat(rid, F.col("k").cast("int")))
    return (
        pairs.groupBy("author_id")
        .agg(F.array_sort(F.flatten(F.collect_list(piece))).alias("retweeters"))
        .select("author_id", "retweeters", F.size("retweeters").alias("n"))
    )


def min_retweeter(edges: DataFrame) -> DataFrame:
    """Per author, the smallest non-null reposter id."""
    return edges.groupBy("author_id").agg(F.min("retweeter_id").alias("min_retweeter"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every piece of the lines split on single spaces (case-sensitive)."""
    return (
        lines.select(F.explode(split_words(col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def docs_per_user(keyed: DataFrame) -> DataFrame:
    """Concatenate the keyed document lists per user key.

    Empty lists are never collected, so the reject key ``'000'`` (which holds
    every non-post record) costs one empty buffer instead of a list of empties.
    """
    agg = keyed.groupBy("user_key").agg(
        F.flatten(F.collect_list(F.when(F.size("docs") > 0, F.col("docs")))).alias("docs")
    )
    return agg.select("user_key", "docs", F.size("docs").alias("n"))


def count_hits(docs: DataFrame, text: str | None = None, since=None, field: str = "ttext") -> DataFrame:
    """Number of documents matching a text and a start day before any limit (one row)."""
    out = docs
    if since is not None:
        out = since_date(out, since)
    if text is not None:
        out = match_text(out, text, field)
    return out.agg(F.count(F.lit(1)).alias("hits"))
