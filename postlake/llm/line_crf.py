"""Document quality from a linear-chain conditional random field over lines.

Every line with words is good or bad. What speaks for either are measures of the
line and of its two neighbours, and which state the line before is in. Forward and
backward passes give each line's probability of being good; weighted by the lines'
lengths, these make a document's share of good text, and a logistic curve turns
that into a score.

Labels are known for documents only. So all lines first carry their document's
label; then lines of bad documents that the fitted chain takes for good are
relabelled, and the chain is fitted again. The training sample is bounded
(``TRAIN_DOCS``, those with the least hash of the id); its size doesn't change with
the corpus. Every document is scored on its whole text.

A text without words has no good line and gets the score of a share of 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.bytewords import Words, split_batch

TRAIN_DOCS = 3000
KEEP_FROM = 0.3  # a document is good from this score on
SEQUENCE = 16  # lines of a training sequence
MEASURES = 9


def _kinds() -> np.ndarray:
    of = np.zeros((4, 256), np.uint8)
    of[0, [ord(c) for c in "#*$%&|<>@^~=_{}[]\\"]] = 1
    of[1, ord("A") : ord("Z") + 1] = 1
    of[2, ord("0") : ord("9") + 1] = 1
    of[3, [ord(c) for c in "!?.,;:"]] = 1
    return of


KINDS = _kinds()


def line_measures(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures and word bytes of every line with words, and how many such lines each text has."""
    total = len(words.starts)
    if not total:
        return np.empty((0, MEASURES)), np.empty(0), np.zeros(len(words.offsets) - 1, np.int64)
    breaks = np.flatnonzero(words.data == 0x0A)
    # a word begins a line if a line break or the text's start stands between it and the word before
    begins = np.diff(np.searchsorted(breaks, words.starts), prepend=-1) > 0
    begins[words.offsets[:-1][words.offsets[:-1] < total]] = True
    first = np.flatnonzero(begins)
    n = np.diff(np.append(first, total))
    size = words.ends - words.starts
    chars = np.add.reduceat(size, first)
    spans = np.column_stack([words.starts[first], words.ends[np.append(first[1:], total) - 1]]).ravel()
    counts = [np.add.reduceat(kind[words.data], spans, dtype=np.int64)[::2] / chars for kind in KINDS]
    line = np.repeat(np.arange(len(first)), n)
    same = [np.add.reduceat(np.r_[np.zeros(k, bool), (words.hashes[k:] == words.hashes[:-k]) & (line[k:] == line[:-k])][:total].astype(np.int64), first) / n for k in (1, 2)]
    long = np.add.reduceat((size > 20).astype(np.int64), first) / n
    x = np.column_stack([*counts, *same, long, np.log1p(n), chars / n])
    return x, chars.astype(float), np.diff(np.searchsorted(first, words.offsets))


def with_neighbours(x: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's measures, then those of the lines before and after it in its text (its own at the ends)."""
    at, ends = np.arange(len(x)), np.cumsum(lines)
    low, high = np.repeat(ends - lines, lines), np.repeat(ends - 1, lines)
    return np.hstack([x, x[np.maximum(at - 1, low)], x[np.minimum(at + 1, high)]])


def forward_backward(odds: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of moves between states.

    ``odds`` has one sequence per row: the log odds that a line by itself is good.
    ``moves[i, j]`` is the weight of state j after state i (0: bad, 1: good).
    """
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    seen = np.stack([1 - good, good], 2)
    n, t, _ = seen.shape
    w = np.exp(moves)
    ahead, behind = np.empty_like(seen), np.ones_like(seen)
    ahead[:, 0] = seen[:, 0]
    for k in range(1, t):
        a = (ahead[:, k - 1] @ w) * seen[:, k]
        ahead[:, k] = a / a.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for k in range(t - 2, -1, -1):
        inside = (k + 1 < lengths)[:, None]
        after = seen[:, k + 1] * behind[:, k + 1]
        b = after @ w.T
        behind[:, k] = np.where(inside, b / b.sum(1, keepdims=True), 1)
        pair = ahead[:, k, :, None] * w * after[:, None, :] * inside[:, :, None]
        expected += (pair / np.maximum(pair.sum((1, 2), keepdims=True), 1e-300)).sum(0)
    p = ahead * behind
    return p[:, :, 1] / p.sum(2), expected


@dataclass
class LineCrf:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the bias
    moves: np.ndarray
    curve: tuple[float, float]

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -5, 5) @ self.weights[:-1] + self.weights[-1]

    def line_probabilities(self, x: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Of all lines of many texts, ``lines`` of each in turn."""
        odds, ends = self.odds(with_neighbours(x, lines)), np.cumsum(lines)
        out = np.empty(len(x))
        size = np.ceil(np.log2(np.maximum(lines, 1))).astype(int)  # texts of about the same length go together
        for s in np.unique(size[lines > 0]):
            texts = np.flatnonzero((size == s) & (lines > 0))
            k = np.arange(lines[texts].max())
            inside = k < lines[texts][:, None]
            at = np.where(inside, (ends - lines)[texts][:, None] + k, 0)
            out[at[inside]] = forward_backward(odds[at], self.moves, lines[texts])[0][inside]
        return out

    def good_shares(self, x: np.ndarray, chars: np.ndarray, lines: np.ndarray) -> np.ndarray:
        text = np.repeat(np.arange(len(lines)), lines)
        good = np.bincount(text, self.line_probabilities(x, lines) * chars, len(lines))
        return good / np.maximum(np.bincount(text, chars, len(lines)), 1)

    def scores(self, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] * self.good_shares(*line_measures(words)) + self.curve[1])))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam."""
    x, m, v = start.copy(), 0.0, 0.0
    for k in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return x


def fit(x: np.ndarray, chars: np.ndarray, lines: np.ndarray, labels: np.ndarray, rounds: int = 2, steps: int = 80) -> LineCrf:
    """A chain for texts whose measures stand one after the other; ``labels`` has 1 for good texts."""
    full = with_neighbours(x, lines)
    model = LineCrf(full.mean(0), full.std(0) + 1e-6, np.zeros(full.shape[1] + 1), np.zeros((2, 2)), (1.0, 0.0))
    z = np.hstack([np.clip((full - model.mean) / model.scale, -5, 5), np.ones((len(full), 1))])
    begins = np.concatenate([np.arange(e - n, e, SEQUENCE) for n, e in zip(lines, np.cumsum(lines), strict=True)] or [np.empty(0, int)]).astype(int)
    lengths = np.diff(np.append(begins, len(x)))
    k = np.arange(SEQUENCE)
    inside = k < lengths[:, None]
    at = np.where(inside, begins[:, None] + k, 0)
    of_line = np.repeat(labels, lines).astype(float)
    y = of_line
    for _ in range(rounds):
        states = y[at].astype(int)
        after = inside[:, 1:]
        observed = np.array([[((states[:, :-1] == i) & (states[:, 1:] == j) & after).sum() for j in (0, 1)] for i in (0, 1)])

        def gradient(p: np.ndarray, y=y, observed=observed) -> np.ndarray:
            found, expected = forward_backward((z @ p[:-4])[at], p[-4:].reshape(2, 2), lengths)
            lines_good = np.zeros(len(x))
            lines_good[at[inside]] = found[inside]
            return np.concatenate([z.T @ (y - lines_good), (observed - expected).ravel()]) / len(x) - 1e-3 * p

        p = _ascend(gradient, np.append(model.weights, model.moves), steps, 0.1) if len(x) else np.append(model.weights, model.moves)
        model.weights, model.moves = p[:-4], p[-4:].reshape(2, 2)
        y = np.where((of_line == 0) & (model.line_probabilities(x, lines) > 0.9), 1.0, of_line)
    share = np.column_stack([model.good_shares(x, chars, lines), np.ones(len(lines))])
    slope = lambda c: share.T @ (labels - 1 / (1 + np.exp(-share @ c))) / len(labels) - 1e-5 * c
    model.curve = tuple(_ascend(slope, np.array([4.0, -2.0]), 1500, 0.1).tolist())
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def trained(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> LineCrf:
    """A chain learnt from ``labels`` (``doc_id, quality``) outside the held-out fifth, ``most`` documents at most."""
    known = labels.filter("doc_id is not null and quality is not null").filter(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in split_batch(batch.column("text")):
                x, chars, lines = line_measures(words)
                ends = np.cumsum(lines)[:-1]
                packed = [pa.array([np.ascontiguousarray(p).tobytes() for p in np.split(a, ends)], pa.binary()) for a in (x, chars)]
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(first, len(lines)), *packed], ["quality", "x", "chars"])

    # at most ``most`` ids, so they can go to every task
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", F.col("quality").cast("int").alias("quality"))
    rows = sorted(chosen.mapInArrow(measure, "quality int, x binary, chars binary").collect())
    chars = [np.frombuffer(r["chars"]) for r in rows]
    lines = np.array([len(c) for c in chars], np.int64)
    x = np.concatenate([np.frombuffer(r["x"]) for r in rows] or [np.empty(0)]).reshape(-1, MEASURES)
    if not len(x):
        return LineCrf(np.zeros(3 * MEASURES), np.ones(3 * MEASURES), np.zeros(3 * MEASURES + 1), np.zeros((2, 2)), (1.0, 0.0))
    return fit(x, np.concatenate(chars), lines, np.array([r["quality"] for r in rows]))


def scored(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``; without any labels all scores are alike."""
    found = with_scores(docs.select("doc_id", "text"), trained(docs, labels, most))
    return found.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def with_scores(docs: DataFrame, model: LineCrf) -> DataFrame:
    """``document`` (all columns of ``docs``) and its ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(words) for _, words in split_batch(pc.struct_field(batch.column("document"), "text"))]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["document", "score"])

    rows = docs.select(F.struct("*").alias("document"))
    return rows.mapInArrow(run, rows.select("document", F.lit(0.0).alias("score")).schema)


def good_documents(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> DataFrame:
    """The rows of ``docs`` that the chain, learnt from ``labels``, takes for good."""
    return with_scores(docs, trained(docs, labels, most)).filter(F.col("score") >= KEEP_FROM).select("document.*")
