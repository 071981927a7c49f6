"""Token counts of whole documents, huge ones included, for byte-level BPE tokenizers.

Such a tokenizer first splits a text by a pattern that is matched from left to
right and looks at most one character past a match, then merges inside each
match. Two facts follow.

* Where a match starts depends only on where the one before it ended. So when
  two overlapping chunks of a text both have a match start at one place, all that
  follows is the same for both, and the left chunk's tokens before that place plus
  the right chunk's from there on are those of the whole text. Huge documents are
  counted this way. Without a common start in the overlap, it is widened.
* A match always starts before a single space that a visible character follows.
  So shorter documents are cut there, and each word is encoded once.

A chunk's last few characters don't count as overlap, since a special token's
string could be cut off there. Null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.token_memo import load, memo

CHUNK, OVERLAP = 1 << 16, 512
GUARD = 64  # longer than any special token's string
_UNEVEN = re.compile(r" (?:\s|$)")
_WORD_START = re.compile(r"(?= \S)")


def _starts(path: str, text: str, a: int, b: int) -> tuple[dict[int, int], int]:
    """Of the chunk ``text[a:b]``: where each match starts and the tokens before it; and all its tokens."""
    e = load(path).encode(text[a:b], add_special_tokens=False)
    found, last = {}, None
    for k, (word, (at, _)) in enumerate(zip(e.word_ids, e.offsets, strict=True)):
        if word != last:
            found[a + at], last = k, word
    return found, len(e.ids)


def spliced_count(path: str, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text, encoded in overlapping chunks; ``overlap`` characters are tried first."""
    begin, end, done = 0, min(chunk, len(text)), 0
    left, n = _starts(path, text, begin, end)
    skipped = 0  # tokens of the left chunk before its first valid match
    while end < len(text):
        wide = overlap
        while True:
            start = max(begin, end - wide)
            stop = min(len(text), end + chunk)
            right, m = _starts(path, text, start, stop)
            common = [p for p in right if p in left and max(start, begin) < p <= end - GUARD and left[p] >= skipped]
            if common:
                p = max(common)
                done += left[p] - skipped
                begin, end, left, n, skipped = p, stop, right, m, right[p]
                break
            if start == begin:  # no match starts in all of the left chunk: take it in
                end, left, n, skipped = stop, right, m, right.get(begin, 0)
                break
            wide *= 2
    return done + n - skipped


def _word_count(path: str, texts: list[str]) -> Iterator[int]:
    words, firsts = memo(path, " "), memo(path)
    cut = []
    for t in texts:
        if _UNEVEN.search(t):
            first, *rest = _WORD_START.split(t)
            cut.append((first, [w[1:] for w in rest]))
        else:
            first, *rest = t.split(" ")
            cut.append((first, rest))
    firsts.learn({first for first, _ in cut})
    words.learn(set().union(*[rest for _, rest in cut]))
    for first, rest in cut:
        yield (len(firsts[first]) + sum([len(words[w]) for w in rest])) // 4


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library, readable on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            tokens = [0] * len(texts)
            short = [i for i, t in enumerate(texts) if len(t) <= chunk]
            for k in range(0, len(short), 200):
                part = short[k : k + 200]
                for i, n in zip(part, _word_count(tokenizer, [texts[i] for i in part]), strict=True):
                    tokens[i] = n
            for i, t in enumerate(texts):
                if len(t) > chunk:
                    tokens[i] = spliced_count(tokenizer, t, chunk, overlap)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
