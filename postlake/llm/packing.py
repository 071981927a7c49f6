"""Best-fit packing of documents into training sequences of several permitted lengths.

A document longer than the longest sequence is cut into pieces of that length and
a rest, so no token is lost. Pieces are dealt at random, by a hash, into groups of
about ``GROUP`` tokens that are packed apart from each other; a group leaves a few
bins less than full, whatever the size of the corpus.

In a group, pieces go from the longest to the shortest into the open bin that they
fill best. When none has room, a new bin is opened. Which capacity to open is
chosen jointly for the group: each permitted length is tried as the least one to
open, every bin is then downsized to the shortest length that holds its contents,
and the plan with the least cost is kept. A sequence of n tokens costs
n + n^2 / ``attention``: the second part is what attention adds for long ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.token_memo import blank_free
from postlake.session import work_path

CAPACITIES = (512, 1024, 2048, 4096, 8192)
ATTENTION = 32768
GROUP = 1 << 24


def document_lengths(docs: DataFrame, tokenizer: str, end_tokens: int = 1) -> DataFrame:
    """``doc_id, n_tokens`` of every document, ``end_tokens`` for its end included; null counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [t.lengths + end_tokens for t in blank_free(tokenizer).tokens(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(n) if n else [], pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def _fill(sizes: list[int], capacities: tuple[int, ...], least: int) -> tuple[list[int], list[int]]:
    """The bin of each size (given in descending order), and what each bin holds.

    ``room`` has a bit for every free length that some open bin has, so the best
    fit is its lowest set bit from the wanted size on.
    """
    bins, held, full = [], [], []
    free: dict[int, list[int]] = {}
    room = 0
    for size in sizes:
        fits = room >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = free[left].pop()
            if not free[left]:
                room &= ~(1 << left)
        else:
            b, left = len(held), next(c for c in capacities if c >= max(size, least))
            held.append(0)
            full.append(left)
        bins.append(b)
        held[b] += size
        left -= size
        if left:
            free.setdefault(left, []).append(b)
            room |= 1 << left
    return bins, held


def pack(sizes: np.ndarray, capacities: tuple[int, ...] = CAPACITIES, attention: float = ATTENTION) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece, and the length of each bin, for the cheapest of the plans."""
    order = np.argsort(-sizes, kind="stable")
    falling, ends = sizes[order].tolist(), np.array(capacities)
    best = None
    for least in capacities:
        bins, held = _fill(falling, capacities, least)
        length = ends[np.searchsorted(ends, held)]
        cost = float((length + length.astype(float) ** 2 / attention).sum())
        if best is None or cost < best[0]:
            best = cost, bins, length
    out = np.empty(len(sizes), np.int64)
    out[order] = best[1]
    return out, best[2]


def packed(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES, attention: float = ATTENTION, group: int = GROUP) -> DataFrame:
    """Where each piece of each document goes.

    ``lengths`` has ``doc_id, n_tokens``; rows without tokens (null or 0) take no
    room and are left out. Returns ``doc_id, piece_start, piece_tokens, bin_id,
    bin_start, bin_length``: tokens ``piece_start`` to ``piece_start +
    piece_tokens`` of the document stand from ``bin_start`` on in the bin. A null
    ``doc_id`` is packed like any other.
    """
    capacities = tuple(sorted(capacities))
    longest = capacities[-1]
    path = work_path(lengths.sparkSession, "lengths")
    # numbered, so that documents without an id are dealt out too
    lengths.select("doc_id", "n_tokens", F.monotonically_increasing_id().alias("row")).write.parquet(path)
    lengths = lengths.sparkSession.read.schema("doc_id long, n_tokens long, row long").parquet(path).filter("n_tokens > 0")
    total = lengths.agg(F.sum("n_tokens")).first()[0] or 0
    groups = max(1, math.ceil(total / group))
    pieces = lengths.select("doc_id", "n_tokens", "row", F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(longest))).alias("piece_start")).select(
        "doc_id",
        "piece_start",
        F.least(F.col("n_tokens") - F.col("piece_start"), F.lit(longest)).alias("piece_tokens"),
        F.pmod(F.xxhash64("row", "piece_start"), F.lit(groups)).alias("part"),
    )

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece_start", "ascending")])
        sizes = table.column("piece_tokens").to_numpy()
        bins, length = pack(sizes, capacities, attention)
        order = np.argsort(bins, kind="stable")
        at = np.cumsum(sizes[order]) - sizes[order]
        first = np.searchsorted(bins[order], np.arange(len(length)))
        start = np.empty(len(sizes), np.int64)
        start[order] = at - at[first][bins[order]]
        part = table.column("part")[0].as_py()
        columns = [*table.select(["doc_id", "piece_start", "piece_tokens"]).columns, pa.array(bins + (part << 32)), pa.array(start), pa.array(length[bins])]
        return pa.Table.from_arrays(columns, ["doc_id", "piece_start", "piece_tokens", "bin_id", "bin_start", "bin_length"])

    return pieces.groupBy("part").applyInArrow(fill, "doc_id long, piece_start long, piece_tokens long, bin_id long, bin_start long, bin_length long")
