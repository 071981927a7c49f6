"""Groups of near-copy texts via MinHash signatures, banding and connected components.

Each text becomes a set of word shingles (``SHINGLE`` consecutive tokens, or
the whole token list when shorter). ``NUM_HASHES`` MinHash values are computed
with built-in 64-bit hashes salted by the hash index. The signature is cut into
``BANDS`` bands; two texts that agree on every value of some band share a
bucket. Documents are then linked to the smallest document of each of their buckets
and grouped by connected components over these links, so no list of all document
pairs is ever built, even for a bucket holding thousands of exact copies.

With 8 bands of 4 values, two texts with Jaccard similarity s share a bucket
with probability ``1 - (1 - s^4)^8``: about 0.98 at s = 0.8 and 0.05 at s = 0.3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import tokenize
from postlake.operators.graph import connected_components

SHINGLE = 3
NUM_HASHES = 32
BANDS = 8
ROWS_PER_BAND = NUM_HASHES // BANDS


def shingles(tokens_col: str = "tokens", k: int = SHINGLE):
    """Distinct k-token shingles of a token array (the whole list when shorter)."""
    t = F.col(tokens_col)
    n = F.size(t)
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(n - k, F.lit(0))),
        lambda i: F.array_join(F.slice(t, i + 1, k), " "),
    )
    return F.when(n > 0, F.array_distinct(windows))


def _salted_hash(i: int):
    # a one-argument lambda: Spark reads a second parameter as the element index
    return lambda s: F.xxhash64(F.lit(i), s)


def minhash_signature(shingle_col: str = "sh"):
    """``NUM_HASHES`` MinHash values of a shingle set, as an array of BIGINT."""
    return F.array(*[F.array_min(F.transform(F.col(shingle_col), _salted_hash(i))) for i in range(NUM_HASHES)])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "ttext") -> DataFrame:
    """Group documents whose texts are near copies.

    ``docs`` needs a unique non-negative BIGINT ``id_col`` and a text. Returns
    ``id_col, group_id, group_size`` for documents in groups of two or more,
    where ``group_id`` is the smallest document id of the group.
    """
    # tokens and shingles are materialised behind generators so the array
    # lambdas below read a column instead of re-running the tokenizer per element
    tok = docs.select(F.col(id_col).alias("doc"), F.inline(F.array(F.struct(tokenize(text_col).alias("tokens")))))
    sh = tok.select("doc", F.inline(F.array(F.struct(shingles("tokens").alias("sh"))))).filter(F.col("sh").isNotNull())
    sig = sh.select("doc", minhash_signature("sh").alias("mh"))
    bands = sig.select(
        "doc",
        F.explode(
            F.array(*[F.xxhash64(F.lit(b), F.slice("mh", b * ROWS_PER_BAND + 1, ROWS_PER_BAND)) for b in range(BANDS)])
        ).alias("bucket"),
    )
    # each bucket's smallest document stands for it: one link for all buckets that two documents share so
    leaders = bands.groupBy("bucket").agg(F.min("doc").alias("dst"), F.count(F.lit(1)).alias("k")).filter(F.col("k") > 1)
    links = bands.join(leaders, "bucket").filter(F.col("doc") != F.col("dst")).select(F.col("doc").alias("src"), "dst").distinct().checkpoint()
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    comp = connected_components(both.select(F.col("src").alias("user_id")).distinct(), both)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(F.col("user_id").alias(id_col), F.col("component").alias("group_id"), "group_size")
