"""Search by relevance: hits ranked by how telling their words are, and spelling suggestions.

The score of a hit is BM25: a word counts more the fewer documents have it, and
the more often it stands in a short text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import distinct_tokens, tokenize
from postlake.operators.search import FORM_SIZE, HIT_FIELDS, in_hit_order, usable_requests
from postlake.operators.search_blocks import best_hits


def rank_search_hits(requests: DataFrame, docs: DataFrame, size: int = FORM_SIZE) -> DataFrame:
    """The ``size`` most relevant documents for every usable request, ``rank`` 1 first.

    Statistics cover all documents with a token. A request travels with the weights of all its
    words and meets the documents block by block (see ``search_blocks``); only the best hits of
    each block are shuffled. Equal scores are listed in the order of hits; repeated documents are hits of their own.
    """
    docs = in_hit_order(docs)
    texts = docs.select("place", "ttimes", tokenize("ttext").alias("tokens")).filter(F.size("tokens") > 0)
    n_docs, mean_length = texts.agg(F.count(F.lit(1)), F.avg(F.size("tokens"))).first()

    usable = usable_requests(requests).select("request_id", "since", F.explode("q_tokens").alias("token"))
    held = texts.select(F.explode(F.array_distinct("tokens")).alias("token"))
    held = held.join(usable.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = usable.join(held, "token").groupBy("request_id", "since").agg(
        # in a fixed order, so that sums don't depend on the order of words
        F.array_sort(F.collect_set(F.struct("token", rarity.alias("rarity")))).alias("words")
    ).checkpoint()

    hits = best_hits(weighted, texts.filter("ttimes is not null"), size, mean_length or 1.0)
    best = Window.partitionBy("request_id").orderBy(F.desc("score"), "place")
    ranked = hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size)
    return ranked.join(docs, "place").select("request_id", "rank", "score", *HIT_FIELDS)


def suggest_search_terms(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """For every searched word that no document has, the most similar word that one has.

    Words of 3 to 5 characters may differ by one edit, longer ones by two. A term is cut into one
    piece more than there may be edits, so at least one piece is whole in the searched word, at
    most as many places away as there are edits. Terms and words meet on such pieces, not each with
    each. Without a similar term, or for a shorter word, the suggestion is null.
    """
    terms = docs.select(F.explode(distinct_tokens("ttext")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    words = requests.select(F.explode(distinct_tokens("search_text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("requests"))
    unknown = words.join(terms, F.col("word") == F.col("term"), "left_anti")

    size, edits = F.char_length("word"), F.when(F.char_length("word") > 5, 2).otherwise(1)
    near = unknown.filter(size >= 3).select("word", edits.alias("edits"), F.explode(F.sequence(size - edits, size + edits)).alias("size"))
    near = near.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("piece"))
    begin, end = _piece(F.col("size"), F.col("edits"), F.col("piece"))
    near = near.select("*", begin.alias("begin"), (end - begin).alias("width"), F.explode(F.sequence(-F.col("edits"), F.col("edits"))).alias("shift"))
    at = F.col("begin") + F.col("shift")
    near = near.filter((F.col("width") > 0) & (at >= 0) & (at + F.col("width") <= size))
    near = near.select("word", "edits", "size", "piece", F.substring("word", at + 1, F.col("width")).alias("part")).distinct()

    length = F.char_length("term")
    cut = terms.select("term", "docs", length.alias("size"), F.explode(F.when(length < 4, F.array(F.lit(1))).when(length > 6, F.array(F.lit(2))).otherwise(F.array(F.lit(1), F.lit(2)))).alias("edits"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("piece"))
    begin, end = _piece(F.col("size"), F.col("edits"), F.col("piece"))
    cut = cut.select("term", "docs", "size", "edits", "piece", F.substring("term", begin + 1, end - begin).alias("part"))

    found = near.join(cut, ["edits", "size", "piece", "part"]).withColumn("distance", F.levenshtein("word", "term"))
    best = found.filter("distance <= edits").groupBy("word").agg(F.min(F.struct("distance", (-F.col("docs")).alias("rest"), "term")).alias("best"))
    return unknown.join(best, "word", "left").select(
        "word", "requests", F.col("best.term").alias("suggestion"), F.col("best.distance").alias("distance"), (-F.col("best.rest")).alias("docs")
    )


def _piece(size: Column, edits: Column, piece: Column) -> tuple[Column, Column]:
    """Where one of the ``edits + 1`` pieces of a term of ``size`` characters begins and ends."""
    parts = edits + 1
    return F.floor(piece * size / parts).cast("int"), F.floor((piece + 1) * size / parts).cast("int")
