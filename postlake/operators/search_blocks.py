"""Many searches at once over blocks of documents.

Each search has to look at every document that shares a word with it, so the work grows with
searches times documents. What it costs for each such pair is therefore kept small. Spark deals
documents and searches into pieces and brings each piece of the one together with each of the
other. A task lists, for each word, the places of its documents in order of their days, as arrays,
and answers its searches from these lists. Only answers leave the task: a count, or the best hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_DOCS, BLOCK_SEARCHES = 1 << 16, 1 << 16
SATURATION, LENGTH_SHARE = 1.2, 0.75
DECIMALS = 6


class _Lists:
    """For each word of the searches the documents that have it, ``docs``, how often, ``times``, and where its list begins."""

    def __init__(self, docs: pa.Table, searches: pa.Table):
        docs = docs.sort_by([("ttimes", "ascending"), ("place", "ascending")])
        self.places = docs["place"].to_numpy()
        self.lengths = pc.list_value_length(docs["tokens"]).to_numpy().astype(np.float64)
        days = docs["ttimes"].cast(pa.int32()).to_numpy()

        asked = searches["words"].combine_chunks()
        words = asked.flatten()
        known = pc.unique(words.field("token"))
        self.words = pc.index_in(words.field("token"), known).to_numpy()
        self.rarity = np.zeros(len(known))
        self.rarity[self.words] = words.field("rarity").to_numpy(zero_copy_only=False)
        self.ends = np.concatenate([[0], np.cumsum(pc.list_value_length(asked).to_numpy(zero_copy_only=False))])
        self.begins = np.searchsorted(days, searches["since"].cast(pa.int32()).to_numpy())

        held = docs["tokens"].combine_chunks()
        token = pc.fill_null(pc.index_in(held.flatten(), known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        doc = pc.list_parent_indices(held).to_numpy(zero_copy_only=False).astype(np.int64)
        pairs, self.times = np.unique((token * len(docs) + doc)[token >= 0], return_counts=True)
        self.docs = pairs % max(len(docs), 1)
        self.starts = np.searchsorted(pairs, np.arange(len(known) + 1) * len(docs))

    def searches(self) -> Iterator[tuple[int, list[slice]]]:
        """Of each search the first document of its day or later, and its words' lists from there on; none without hits."""
        for i, begin in enumerate(self.begins):
            lists = []
            for word in self.words[self.ends[i] : self.ends[i + 1]]:
                start, end = self.starts[word], self.starts[word + 1]
                start += np.searchsorted(self.docs[start:end], begin)
                if start < end:
                    lists.append(slice(start, end))
            yield begin, lists


def _counts(lists: _Lists, searches: pa.Table) -> pa.Table:
    found = np.zeros(len(searches), dtype=np.int64)
    met = np.zeros(len(lists.places), dtype=bool)
    for i, (begin, parts) in enumerate(lists.searches()):
        if len(parts) == 1:
            found[i] = parts[0].stop - parts[0].start
        elif parts:
            for part in parts:
                met[lists.docs[part]] = True
            found[i] = np.count_nonzero(met[begin:])
            met[begin:] = False
    return pa.table({"request_id": searches["request_id"], "hits": found})


def _best(lists: _Lists, searches: pa.Table, size: int, mean_length: float) -> pa.Table:
    """The ``size`` highest scores of each search, equal ones by place. Scores are whole numbers of the last decimal."""
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * (lists.lengths / mean_length))
    rarity = np.repeat(lists.rarity, np.diff(lists.starts))
    gains = rarity * (SATURATION + 1) * lists.times / (lists.times + damping[lists.docs])
    n = len(lists.places)
    total = np.zeros(n)
    rows, docs, scores = [], [], []
    for i, (begin, parts) in enumerate(lists.searches()):
        if not parts:
            continue
        if len(parts) == 1:
            hits, score = lists.docs[parts[0]], gains[parts[0]]
        else:
            for part in parts:
                total[lists.docs[part]] += gains[part]
            hits = np.flatnonzero(total[begin:]) + begin
            score = total[hits]
            total[begin:] = 0
        # one number for score and place, so that the greatest are the best
        order = np.floor(score * 10**DECIMALS + 0.5).astype(np.int64) * n + (n - 1 - hits)
        if len(order) > size:
            order = np.partition(order, len(order) - size)[-size:]
        rows.append(np.full(len(order), i))
        docs.append(n - 1 - order % n)
        scores.append(order // n)
    join = lambda parts: np.concatenate([np.zeros(0, dtype=np.int64), *parts])
    return pa.table({"request_id": searches["request_id"].take(pa.array(join(rows))), "place": lists.places[join(docs)], "score": join(scores) / 10**DECIMALS})


def _answer(searches: DataFrame, docs: DataFrame, answer: Callable[[_Lists, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``answer`` for each piece of ``searches`` (``request_id, since, words``) over each of ``docs`` (``place, ttimes, tokens``)."""
    pieces = lambda rows, most: max(1, -(-rows.count() // most))
    n_docs, n_searches = pieces(docs, BLOCK_DOCS), pieces(searches, BLOCK_SEARCHES)
    deal = lambda n, *columns: F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    docs = docs.select("place", "ttimes", "tokens", deal(n_docs, "place").alias("block"), each(n_searches).alias("part"))
    searches = searches.select("request_id", "since", "words", deal(n_searches, "request_id", "since").alias("part"), each(n_docs).alias("block"))

    def piece(left: pa.Table, right: pa.Table) -> pa.Table:
        return answer(_Lists(left, right), right)

    # a number of its own: by their bytes, the pieces would go to few tasks
    keys = (4 * n_docs * n_searches, "block", "part")
    sides = [rows.repartition(*keys).groupBy("block", "part") for rows in (docs, searches)]
    return sides[0].cogroup(sides[1]).applyInArrow(piece, schema)


def count_hits(searches: DataFrame, docs: DataFrame) -> DataFrame:
    """How many of ``docs`` share a word with each search from its day on: ``request_id, hits``, one row for each block with hits."""
    return _answer(searches, docs, _counts, "request_id bigint, hits bigint").filter("hits > 0")


def best_hits(searches: DataFrame, docs: DataFrame, size: int, mean_length: float) -> DataFrame:
    """The hits of each search with the highest scores, ``size`` from each block: ``request_id, place, score``."""
    best = lambda lists, asked: _best(lists, asked, size, mean_length)
    return _answer(searches, docs, best, "request_id bigint, place bigint, score double")
