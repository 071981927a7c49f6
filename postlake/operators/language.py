"""Text-language labels learned from the archive's own language tags.

A multinomial naive Bayes model over character 1- to 3-grams of the
lower-cased text (padded with a space on each side). Training is two
aggregations (gram counts per language, documents per language). The model has
one row per gram with its gains in all languages, so scoring joins each document's
grams to it once and adds up one column per language. Grams a language never saw
get add-one smoothing.
Everything is deterministic: the same input gives the same labels.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_GRAM = 3


def char_grams(text_col: str = "text", max_n: int = MAX_GRAM):
    """All character n-grams (1..max_n) of `` lower(text) ``, repeats kept.

    Overlapping n-grams come from one regex pass per n: a lookahead that
    captures the next n characters at every position.
    """
    s = F.concat(F.lit(" "), F.lower(F.col(text_col)), F.lit(" "))
    arrays = [F.regexp_extract_all(s, F.lit("(?s)(?=(.{%d}))" % n), 1) for n in range(1, max_n + 1)]
    return F.concat(*arrays)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> tuple[DataFrame, DataFrame]:
    """Fit the model. Returns ``(grams, langs)``.

    ``grams(gram, gains)``: per seen gram, a map from each language that has it to
    the log-probability gain over an unseen gram. ``langs(label, base, unseen)``: log prior and the
    log-probability of an unseen gram for that language.
    """
    g = labelled.select(label_col, F.explode(char_grams(text_col)).alias("gram"))
    counts = g.groupBy("gram", label_col).agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    vocab = counts.select("gram").distinct().count()
    totals = counts.groupBy(label_col).agg(F.sum("c").alias("t"))
    docs = labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("d"))
    n_docs = labelled.count()
    langs = docs.join(totals, label_col).select(
        F.col(label_col).alias("label"),
        F.log(F.col("d") / F.lit(float(n_docs))).alias("base"),
        (-F.log(F.col("t") + F.lit(float(vocab)))).alias("unseen"),
    )
    gain = F.struct(F.col(label_col), F.log(F.col("c") + 1.0))
    grams = counts.groupBy("gram").agg(F.map_from_entries(F.collect_list(gain)).alias("gains"))
    return grams, langs


def predict(docs: DataFrame, grams: DataFrame, langs: DataFrame, id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """Label each document with its most probable language (ties by label name)."""
    # one row per language tag
    labels = [(r["label"], r["base"], r["unseen"]) for r in langs.collect()]
    if not labels:
        return docs.select(id_col, F.lit(None).cast("string").alias("lang")).limit(0)
    found = docs.select(F.col(id_col).alias("_id"), F.explode(char_grams(text_col)).alias("gram")).join(grams, "gram", "left")
    sums = [F.sum(F.lit(unseen) + F.coalesce(F.col("gains")[label], F.lit(0.0))).alias(f"s{i}") for i, (label, _, unseen) in enumerate(labels)]
    scores = [F.struct((F.lit(base) + F.col(f"s{i}")).alias("score"), F.lit(label).alias("label")) for i, (label, base, _) in enumerate(labels)]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return found.groupBy("_id").agg(*sums).select(F.col("_id").alias(id_col), best["label"].alias("lang"))


def accuracy(pred: DataFrame, truth: DataFrame, id_col: str = "post_id") -> float:
    """Share of ``truth(id, label)`` rows whose predicted ``lang`` equals the label."""
    j = truth.join(pred, id_col, "left").agg(
        F.avg(F.coalesce((F.col("lang") == F.col("label")).cast("double"), F.lit(0.0))).alias("acc")
    ).first()
    acc = j["acc"]
    return float(acc) if acc is not None and not math.isnan(acc) else 0.0
