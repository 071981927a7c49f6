"""Word search over document collections.

A document matches a text when the two share at least one token (see
``postlake.functions.text``); a start day keeps documents dated on or after it.
Both are filters without a score (``relevance`` ranks hits by one): hits come back in a stated
total order (day, post id, user id, text; ascending, nulls last) and are cut at
a size.

Three ways to answer a search are provided:

* ``search_docs`` scans the documents and tokenizes each text.
* ``build_postings`` / ``search_postings`` precompute ``(term, day, text hash)``
  rows, partitioned by day and sorted by term, so a search reads only the
  row groups holding its terms and then re-checks the few candidate texts.
* ``batch_search_requests`` answers many stored requests in one job: each word's
  first hits from each day on are listed once, and requests join these lists.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.text import distinct_tokens, text_hash, tokenize
from postlake.operators.ordered import sorted_by
from postlake.operators.search_blocks import count_hits

HIT_ORDER = ("ttimes", "post_id", "usr_id", "ttext")
HIT_FIELDS = ("usr_id", "ttext", "ttimes")
DEFAULT_SIZE = 10
FORM_SIZE = 25
# A search-form date must be exactly four-digit year, two-digit month and day.
FORM_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _date_lit(since) -> Column:
    if isinstance(since, Column):
        return since
    if isinstance(since, (_dt.date, _dt.datetime)):
        since = since.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(since)))


def query_tokens_col(text: str | None) -> Column:
    """The tokens of a query text as a constant array column."""
    return tokenize(F.lit(text).cast("string"))


def query_tokens(spark: SparkSession, text: str | None) -> list[str]:
    """The distinct tokens of a query text, computed with the same Spark expression."""
    if text is None:
        return []
    row = spark.range(1).select(F.array_distinct(tokenize(F.lit(text))).alias("t")).first()
    return list(row["t"] or [])


def match_text(docs: DataFrame, text: str | None, field: str = "ttext") -> DataFrame:
    """Keep documents whose text shares at least one token with ``text``, ignoring case.

    A null text never matches; a query without tokens matches nothing.
    """
    return docs.filter(F.coalesce(F.arrays_overlap(tokenize(field), query_tokens_col(text)), F.lit(False)))


def since_date(docs: DataFrame, since, field: str = "ttimes") -> DataFrame:
    """Keep documents dated on or after ``since`` (inclusive, no upper bound).

    On a collection partitioned by day this is a partition filter.
    """
    return docs.filter(F.col(field) >= _date_lit(since))


def order_columns(order_by: Sequence[str] = HIT_ORDER) -> list[Column]:
    return [F.asc_nulls_last(c) for c in order_by]


def limit_hits(df: DataFrame, order_by: Sequence[str] = HIT_ORDER, size: int = DEFAULT_SIZE) -> DataFrame:
    """The first ``size`` rows in a stated total order (ascending, nulls last)."""
    return df.orderBy(*order_columns(order_by)).limit(size)


def search_docs(docs: DataFrame, text: str | None, since, size: int = FORM_SIZE, fields: Sequence[str] = HIT_FIELDS) -> DataFrame:
    """Up to ``size`` documents sharing a word with ``text`` and dated on or after ``since``."""
    hits = match_text(since_date(docs, since), text)
    return limit_hits(hits, HIT_ORDER, size).select(*fields)


def match_any_field(records: DataFrame, text: str, body_col: str = "body", size: int = DEFAULT_SIZE, order_by: Sequence[str] = ("probe_id",)) -> DataFrame:
    """Match a word against every top-level value of a JSON body when no field is named.

    Each value is taken as its JSON text with strings unquoted; key names are
    not searched. Returns the first ``size`` matches in ``order_by`` order.
    """
    values = F.map_values(F.from_json(F.col(body_col), "map<string,string>"))
    q = query_tokens_col(text)
    hit = F.exists(values, lambda v: F.coalesce(F.arrays_overlap(tokenize(v), q), F.lit(False)))
    return limit_hits(records.filter(F.coalesce(hit, F.lit(False))), order_by, size)


def build_postings(docs: DataFrame) -> DataFrame:
    """Distinct ``(term, ttimes, text_hash)`` rows of documents with a non-null text.

    Repeated documents and repeated tokens give one row; texts without tokens
    give none.
    """
    return (
        docs.filter(F.col("ttext").isNotNull())
        .select(F.explode(distinct_tokens("ttext")).alias("term"), "ttimes", text_hash("ttext").alias("text_hash"))
        .distinct()
    )


def search_postings(spark: SparkSession, docs: DataFrame, postings: DataFrame, text: str | None, since, size: int = FORM_SIZE) -> DataFrame:
    """Answer ``search_docs`` from a postings table, with identical rows and order.

    The postings give the ``(day, text hash)`` pairs holding a query term; a
    semi-join keeps the documents with those pairs, and the token match is
    evaluated again on them so a hash collision cannot add a row.
    """
    terms = query_tokens(spark, text)
    since_col = _date_lit(since)
    keys = postings.filter((F.col("ttimes") >= since_col) & F.col("term").isin(terms)).select("ttimes", "text_hash").distinct()
    cand = since_date(docs, since).withColumn("text_hash", text_hash("ttext")).join(keys, ["ttimes", "text_hash"], "left_semi")
    return search_docs(cand.drop("text_hash"), text, since, size)


def usable_requests(requests: DataFrame) -> DataFrame:
    """Requests with a text that has tokens and a strict ``yyyy-MM-dd`` calendar date.

    Adds ``since DATE`` and ``q_tokens`` (distinct tokens of the text).
    """
    d = F.col("search_date")
    since = F.when(d.rlike(FORM_DATE_PATTERN), F.try_to_date(d, "yyyy-MM-dd"))
    out = requests.select("request_id", since.alias("since"), distinct_tokens("search_text").alias("q_tokens"))
    return out.filter(F.col("since").isNotNull() & (F.size("q_tokens") > 0))


def request_matches(requests: DataFrame, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """All (request, document) token matches dated on or after the request's day.

    Documents get a row identity first, so repeated documents count separately.
    Adaptive execution broadcasts the request tokens when their measured size
    allows it, and the documents are then not shuffled for the match. A document matching a request
    through several tokens yields several rows, all from the same input row.
    ``keep`` names further document columns to carry along.
    """
    req_tokens = usable_requests(requests).select("request_id", "since", F.explode("q_tokens").alias("token"))
    doc_tokens = docs.withColumn("_row", F.monotonically_increasing_id()).select(
        "_row", *HIT_ORDER, *keep, F.explode(distinct_tokens("ttext")).alias("token")
    )
    return doc_tokens.join(req_tokens, "token").filter(F.col("ttimes") >= F.col("since")).drop("token", "since")


def in_hit_order(docs: DataFrame) -> DataFrame:
    """The documents' hit fields, stored with ``place``: a number that grows in the order of hits, another for each row."""
    return sorted_by(docs.select(*HIT_ORDER), *order_columns()).withColumn("place", F.monotonically_increasing_id()).checkpoint()


def batch_search_requests(requests: DataFrame, docs: DataFrame, size: int = FORM_SIZE) -> DataFrame:
    """Answer every usable request: up to ``size`` hits each, with a 1-based ``rank``.

    The first hits of a word on each day are listed once, then joined to those of the next days up to
    ``size``. The list of a word's first day on or after a request's day holds all that the
    word can add to the answer, so a request reads ``size`` documents a word, however many match.
    """
    docs = in_hit_order(docs)
    words = usable_requests(requests).select("request_id", "since", F.explode("q_tokens").alias("token"))
    held = docs.filter("ttimes is not null").select("place", "ttimes", F.explode(distinct_tokens("ttext")).alias("token"))
    held = held.join(words.select("token").distinct(), "token", "left_semi")
    first = Window.partitionBy("token", "ttimes").orderBy("place")
    days = held.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= size)
    days = days.groupBy("token", "ttimes").agg(F.array_sort(F.collect_list("place")).alias("places"))
    # each day has a hit, so ``size`` days are enough
    by_day = Window.partitionBy("token").orderBy("ttimes")
    following = F.flatten(F.collect_list("places").over(by_day.rowsBetween(0, size - 1)))
    days = days.select("token", "ttimes", F.slice(F.array_sort(following), 1, size).alias("places"), F.lag("ttimes").over(by_day).alias("before"))

    hits = words.join(days, "token").filter("ttimes >= since and (before is null or before < since)").select("request_id", F.explode("places").alias("place"))
    # a document found by several words has one rank
    rank = F.dense_rank().over(Window.partitionBy("request_id").orderBy("place")).alias("rank")
    hits = hits.select("request_id", "place", rank).filter(F.col("rank") <= size).distinct()
    return hits.join(docs, "place").select("request_id", "rank", *HIT_FIELDS)


def search_hit_counts(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Per stored request, the number of matching documents with no limit (0 if unusable).

    Requests meet the documents block by block (see ``search_blocks``), and only counts are shuffled.
    """
    word = lambda t: F.struct(t.alias("token"), F.lit(0.0).alias("rarity"))
    words = usable_requests(requests).select("request_id", "since", F.transform("q_tokens", word).alias("words"))
    texts = docs.select(F.monotonically_increasing_id().alias("place"), "ttimes", distinct_tokens("ttext").alias("tokens"))
    counts = count_hits(words, texts.filter((F.size("tokens") > 0) & F.col("ttimes").isNotNull())).groupBy("request_id").agg(F.sum("hits").alias("hits"))
    return requests.select("request_id").join(counts, "request_id", "left").select(
        "request_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )
