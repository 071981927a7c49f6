"""Token ids on disk as wavelet matrices, one per block of whole documents.

A wavelet matrix keeps a sequence of numbers as one plane of bits for each binary
digit, each plane in the order that sorting by the digits above it gives. With
counts of ones kept along each plane it answers, without unpacking: which id stands
at a place (``access``), how often an id occurs before a place (``rank``) and
where it occurs for the k-th time (``select``).

Documents are ranged by id over Spark's partitions. Each partition writes one file
of a Parquet table, one row per block, so a lost task is simply run again and
any store that Spark writes to will do. Order and equal ids: ascending
``doc_id``, nulls first, then by text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.token_memo import blank_free

BLOCK = 1 << 20  # a block ends with the texts, encoded together, that reach this many ids
STEP = 512  # bits between two kept counts
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
SCHEMA = "part int, start long, n long, doc_ids array<long>, lengths array<long>, planes array<binary>, counts array<binary>"


@dataclass
class WaveletMatrix:
    n: int
    planes: list[np.ndarray]  # from the highest digit on: bits, packed to bytes
    counts: list[np.ndarray]  # for each: ones before every STEP-th bit, then all of them

    @classmethod
    def of(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        planes, counts = [], []
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for d in reversed(range(digits)):
            ones = (ids >> d) & 1 == 1
            plane = np.packbits(ones, bitorder="little")
            padded = np.zeros(-(-len(plane) * 8 // STEP) * STEP // 8, np.uint8)
            padded[: len(plane)] = _ONES[plane]
            steps = padded.reshape(-1, STEP // 8).sum(1, dtype=np.uint32)
            planes.append(plane)
            counts.append(np.concatenate([[0], np.cumsum(steps)]).astype("<u4"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, counts)

    def unpack(self) -> np.ndarray:
        """All ids, in order."""
        ids = np.zeros(self.n, np.uint32 if len(self.planes) > 16 else np.uint16)
        for d, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            zeros = self.n - int(np.count_nonzero(ones))
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << d)
            ids = above
        return ids

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        step = i // STEP
        a, b = step * STEP // 8, i // 8
        plane = self.planes[level]
        rest = int(_ONES[plane[b] & ((1 << i % 8) - 1)]) if i % 8 else 0
        return int(self.counts[level][step]) + int(_ONES[plane[a:b]].sum()) + rest

    def _down(self, level: int, i: int, one: bool) -> int:
        ones = self._ones(level, i)
        return self.n - int(self.counts[level][-1]) + ones if one else i - ones

    def access(self, i: int) -> int:
        x = 0
        for level, plane in enumerate(self.planes):
            one = bool(plane[i // 8] >> (i % 8) & 1)
            x, i = x << 1 | one, self._down(level, i, one)
        return x

    def _range(self, x: int, i: int) -> tuple[int, int]:
        """Below the last plane: where the occurrences of ``x`` begin, and end for those before ``i``."""
        a, b = 0, i
        for level in range(len(self.planes)):
            one = bool(x >> (len(self.planes) - 1 - level) & 1)
            a, b = self._down(level, a, one), self._down(level, b, one)
        return a, b

    def rank(self, x: int, i: int) -> int:
        """How often ``x`` occurs among the first ``i`` ids."""
        a, b = self._range(x, i)
        return b - a

    def select(self, x: int, k: int) -> int:
        """The place of the ``k``-th occurrence of ``x``, from 0 on."""
        a, b = self._range(x, self.n)
        if not 0 <= k < b - a:
            raise IndexError(f"{x} occurs {b - a} times")
        i = a + k
        for level in reversed(range(len(self.planes))):
            zeros = self.n - int(self.counts[level][-1])
            one = i >= zeros
            want, low, high = i - zeros if one else i, 0, self.n
            while low < high:  # the last place with that many such bits before it
                mid = (low + high + 1) // 2
                ones = self._ones(level, mid)
                low, high = (mid, high) if (ones if one else mid - ones) <= want else (low, mid - 1)
            i = low
        return i

    @classmethod
    def read(cls, row: dict) -> WaveletMatrix:
        return cls(row["n"], [np.frombuffer(p, np.uint8) for p in row["planes"]], [np.frombuffer(c, "<u4") for c in row["counts"]])


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, digits: int = 16, block: int = BLOCK) -> None:
    """Encode every text, end it with ``end_id`` and write the ids to the table at ``path``.

    ``tokenizer`` is a file of the ``tokenizers`` library, of the kind that
    ``token_memo.BlankFree`` describes, readable on every executor; its ids must have ``digits`` binary digits at the most.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(ids), digits)
            values = {"part": part, "start": start, "n": matrix.n, "doc_ids": doc_ids, "lengths": np.concatenate(lengths)}
            values |= {"planes": [p.tobytes() for p in matrix.planes], "counts": [c.tobytes() for c in matrix.counts]}
            return pa.RecordBatch.from_pylist([values], BLOCKS)

        for batch in batches:
            first = 0
            for found in blank_free(tokenizer).tokens(batch.column("text")):
                doc_ids += batch.column("doc_id").slice(first, len(found.lengths)).to_pylist()
                first += len(found.lengths)
                ids.append(np.insert(found.ids, np.cumsum(found.lengths), end_id))
                lengths.append(found.lengths + 1)
                held += len(ids[-1])
                if held >= block:
                    yield row()
                    start += held
                    doc_ids, lengths, ids, held = [], [], [], 0
        if ids:
            yield row()

    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ranged.mapInArrow(pack, SCHEMA).write.option("compression", "zstd").parquet(path)


BLOCKS = pa.schema(
    [("part", pa.int32()), ("start", pa.int64()), ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))]
)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The table's blocks, ``start`` now counted from the first document of all."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    # one row per partition of the writing job
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("all")).select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base"))
    return blocks.join(parts, "part").withColumn("start", F.col("start") + F.col("base")).drop("base")


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read from the stored matrices: ``doc_id, start, n_tokens, ids_crc32``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                ids = WaveletMatrix.read(row).unpack().astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return read_blocks(spark, path).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")
