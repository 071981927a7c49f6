"""Quality rules: a table of thresholds, compiled into one projection.

Each measure is a column expression over the whole text. A rule names a measure
and the range it may lie in; ``verdict`` turns all rules into one boolean
expression. Nothing but built-in functions runs, and nothing is shuffled.

Words repeated in runs are found by sorting a text's three-word windows by a
64-bit hash, so two different windows of one text are taken for the same with a
probability of about n^2 / 2^65.

A null text has no words; it fails the rule on length, as an empty one does. Where the
documents name their language and no stop words are listed for it, the rule on these is skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.columns import BLANK, WORD_CHAR, computed, let

#: Frequent function words by language, lower case.
STOP_WORDS = {
    "en": ["the", "of", "and", "a", "to", "in", "is", "that", "was", "for", "with", "on", "as", "are", "it"],
    "fr": ["le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "est", "pour", "dans", "au"],
    "de": ["der", "die", "das", "und", "in", "den", "von", "zu", "mit", "ist", "ein", "eine", "des", "im", "auf"],
    "es": ["el", "la", "los", "las", "de", "que", "y", "en", "un", "una", "se", "del", "con", "por", "para"],
}

#: (measure, least, most); None leaves a side open.
BASE_RULES = [("n_words", 50, None), ("repeat_word_share", None, 0.5)]
RULES = [
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("dup_line_share", None, 0.5),
    ("stop_word_share", 0.01, None),
]


def _covered_by_repeats(words: Column, k: int = 3) -> Column:
    """How many words lie in a window of ``k`` words that occurs twice or more in the array."""
    n = F.size(words)
    windows = F.transform(
        F.sequence(F.lit(0), n - k), lambda i: F.struct(F.xxhash64(*[F.get(words, i + j) for j in range(k)]).alias("h"), i.alias("i"))
    )

    def repeated(s: Column) -> Column:
        same = lambda x, other: F.coalesce(F.get(s, other)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, at: same(x, at - 1) | same(x, at + 1)), lambda x: x["i"]))

    def width(p: Column) -> Column:
        steps = F.transform(p, lambda x, at: F.least(F.lit(k), F.coalesce(F.get(p, at + 1) - x, F.lit(k))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return F.when(n < k, F.lit(0)).otherwise(let(F.sort_array(windows), lambda s: let(repeated(s), width)))


def measured(docs: DataFrame, text: str = "text", stop_words: dict[str, list[str]] = STOP_WORDS) -> DataFrame:
    """``docs`` with the counts that the rules read, and the ratios made of them, as new columns.

    ``stop_word_share`` is null for a document whose ``lang`` has no list in ``stop_words``.
    """
    # the first part of a tag such as en-GB; without a language all lists count
    language = F.nullif(F.lower(F.regexp_extract(F.col("lang").cast("string"), "^[A-Za-z]*", 0)), F.lit("")) if "lang" in docs.columns else F.lit(None)
    listed = F.coalesce(language.isin(*stop_words), F.lit(True))
    t = F.coalesce(F.col(text), F.lit(""))
    df = computed(docs, _words=F.array_remove(F.split(t, BLANK), ""), _lines=F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD_CHAR)))
    df = computed(
        df,
        n_words=F.size("_words").cast("long"),
        word_chars=F.length(F.regexp_replace(t, BLANK, "")).cast("long"),
        n_symbols=F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long"),
        n_lines=F.size("_lines").cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_repeat_words=let(F.col("_words"), _covered_by_repeats).cast("long"),
        n_stop_words=F.size(F.filter("_words", lambda w: F.lower(w).isin(*[w for ws in stop_words.values() for w in ws]))).cast("long"),
    ).drop("_words", "_lines")
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return df.withColumns(
        {
            "mean_word_chars": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "dup_line_share": F.col("n_dup_lines") / lines,
            "repeat_word_share": F.col("n_repeat_words") / words,
            "stop_word_share": F.when(listed, F.col("n_stop_words") / words),
        }
    )


def verdict(rules: list[tuple[str, float | None, float | None]]) -> Column:
    """True where every measure lies in its range; a null measure doesn't apply."""
    tests = [F.col(m) >= least for m, least, _ in rules if least is not None] + [F.col(m) <= most for m, _, most in rules if most is not None]
    return reduce(lambda a, b: a & b, [F.coalesce(t, F.lit(True)) for t in tests], F.lit(True))


def judged(docs: DataFrame, text: str = "text", stop_words: dict[str, list[str]] = STOP_WORDS) -> DataFrame:
    """``docs`` with all measures, ``base_failed`` and ``kept``.

    Added columns replace columns of the same name.
    """
    df = measured(docs.select([c for c in docs.columns if c not in ADDED]), text, stop_words)
    return df.withColumn("base_failed", ~verdict(BASE_RULES)).withColumn("kept", ~F.col("base_failed") & verdict(RULES))


ADDED = {
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "mean_word_chars",
    "symbols_per_word", "dup_line_share", "repeat_word_share", "stop_word_share", "base_failed", "kept", "_words", "_lines",
}


def passing(docs: DataFrame, text: str = "text", stop_words: dict[str, list[str]] = STOP_WORDS) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with the columns they came with."""
    lang = [c for c in docs.columns if c == "lang"]
    checked = judged(docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), *lang), "text", stop_words)
    return checked.filter("kept").select("row.*")
