"""A stored search index over a set of documents: written once, searched by many requests.

The index is a folder of three tables, each partitioned by day:

* ``docs``: the documents, numbered in the order in which hits are listed;
* ``postings``: for each term the numbers of the documents that have it, sorted by term;
* ``first``: of these only the first ``DEPTH`` per term and day.

As numbers follow the order of hits, a search compares numbers only and opens the
documents for the hits that it returns. No hit among the first 25 of a search can lie
beyond the first 25 of one of its terms on its day, so ``first`` answers such searches exactly, and
a term that most documents have costs a request no more than a few rows a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.text import distinct_tokens
from postlake.operators import search
from postlake.operators.ordered import sorted_by, stored_in_order, sum_before
from postlake.operators.records import DOC_COLUMNS
from postlake.session import work_path

DEPTH = 100
DOCS_SCHEMA = "doc_no bigint, usr_id bigint, ttext string, post_id bigint, ts_ms bigint, ttimes date"
POSTINGS_SCHEMA = "term string, doc_no bigint, ttimes date"
FIRST_SCHEMA = "term string, doc_no bigint, place int, ttimes date"


def publish(docs: DataFrame, path: str) -> None:
    """Write the index of ``docs`` to a new folder."""
    spark = docs.sparkSession
    ordered = stored_in_order(sorted_by(docs.select(*DOC_COLUMNS), *search.order_columns()), work_path(spark, "ordered-docs"))
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).withColumn("base", sum_before("n", "part")).drop("n")
    # a row for each task that wrote
    numbered = ordered.join(F.broadcast(parts), "part").withColumn("doc_no", F.col("base") + F.col("row"))
    numbered.select("doc_no", *DOC_COLUMNS).write.partitionBy("ttimes").parquet(f"{path}/docs")

    terms = _read(spark, path, "docs", DOCS_SCHEMA).select(F.explode(distinct_tokens("ttext")).alias("term"), "doc_no", "ttimes")
    _write(terms, f"{path}/postings")
    first = Window.partitionBy("term", "ttimes").orderBy("doc_no")
    postings = _read(spark, path, "postings", POSTINGS_SCHEMA).withColumn("place", F.row_number().over(first))
    _write(postings.filter(F.col("place") <= DEPTH), f"{path}/first")


def _read(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{table}")


def _write(postings: DataFrame, path: str) -> None:
    """Ranges of terms within a day, so that a search for a term skips the files and row groups of others."""
    keys = ["ttimes", "term", "doc_no"]
    postings.repartitionByRange(*keys).sortWithinPartitions(*keys).write.partitionBy("ttimes").parquet(path)


def _postings(spark: SparkSession, path: str, size: int) -> DataFrame:
    """Enough postings for the first ``size`` hits of any search."""
    if size > DEPTH:
        return _read(spark, path, "postings", POSTINGS_SCHEMA)
    return _read(spark, path, "first", FIRST_SCHEMA).filter(F.col("place") <= size).drop("place")


def answer_requests(spark: SparkSession, path: str, requests: DataFrame, size: int = search.FORM_SIZE) -> DataFrame:
    """Up to ``size`` hits of every usable request: ``request_id, rank`` and the hit's fields."""
    words = search.usable_requests(requests).select("request_id", "since", F.explode("q_tokens").alias("term"))
    hits = _postings(spark, path, size).join(words, "term").filter("ttimes >= since")
    # a document found by several words has one rank
    rank = F.dense_rank().over(Window.partitionBy("request_id").orderBy("doc_no")).alias("rank")
    hits = hits.select("request_id", "doc_no", "ttimes", rank).filter(F.col("rank") <= size).distinct()
    found = _read(spark, path, "docs", DOCS_SCHEMA).join(hits, ["ttimes", "doc_no"])
    return found.select("request_id", "rank", *search.HIT_FIELDS)


def find(spark: SparkSession, path: str, text: str | None, since, size: int = search.FORM_SIZE, fields: Sequence[str] = search.HIT_FIELDS) -> DataFrame:
    """Up to ``size`` documents sharing a word with ``text`` from the day ``since`` on, in the order of hits."""
    terms = search.query_tokens(spark, text)
    hits = search.since_date(_postings(spark, path, size), since).filter(F.col("term").isin(terms))
    hits = hits.select("doc_no", "ttimes").distinct().orderBy("doc_no").limit(size)
    docs = search.since_date(_read(spark, path, "docs", DOCS_SCHEMA), since)
    return docs.join(hits, ["ttimes", "doc_no"]).orderBy("doc_no").select(*fields)
