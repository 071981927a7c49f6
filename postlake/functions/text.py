"""Text columns: word splitting and search tokens.

Search tokens follow a simple word analyzer: the text is lower-cased with
Unicode default full lower-casing (no locale), then cut into maximal matches of
``TOKEN_PATTERN``: runs of letters, marks, digits and underscores, optionally
joined by an apostrophe or a dot between two such runs (``don't``, ``u.s``).
There is no stemming, no stop-word list and no Unicode normalization, so NFC and
NFD spellings of the same word are different tokens. ``#Spark`` gives ``spark``;
a run of kana or kanji stays one token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word token: letters, combining marks, digits and underscore, with inner
# apostrophes (ASCII or U+2019) and dots allowed between two runs.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text: Column | str) -> Column:
    """Split on every single U+0020 space, keeping empty pieces (null stays null)."""
    return F.split(_col(text), " ", -1)


def tokenize(text: Column | str) -> Column:
    """Lower-cased word tokens in order, repeats kept; null for a null text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def distinct_tokens(text: Column | str) -> Column:
    """The set of tokens of a text as an array without repeats."""
    return F.array_distinct(tokenize(text))


def text_hash(text: Column | str) -> Column:
    """A 64-bit hash of a text, equal for equal texts."""
    return F.xxhash64(_col(text))
