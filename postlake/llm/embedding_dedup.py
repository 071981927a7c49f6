"""Near-duplicate embeddings by tiled comparison in the order of principal components.

Vectors are compared within a label only. Equal vectors are compared once and
counted as often as they occur. The others are scaled to length 1 and turned so
that the first dimensions hold most of what they have in common or apart.

* Sorted by the first dimension, they are cut into tiles that fit a task. Two
  vectors with a cosine of at least t are at most sqrt(2 - 2t) apart, so tiles
  further apart than that in the first dimension are never compared.
* A pair of tiles adds up products dimension by dimension, the leading ones first.
  What the rest can still add is at most the product of the lengths of the two
  remainders. Vectors that cannot reach the threshold with any partner leave.
* For what is left, the cosine is computed from the original vectors in double precision.

Each pair of tiles returns link counts and links that join what it found linked,
at most one per vector, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.graph import connected_components
from postlake.session import work_path

THRESHOLD = 0.98
TILE = 1024
LEADING = (8, 16, 32)
SLACK = 1e-9  # far above the rounding errors of the bounds


def _moments(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum of the products of all dimensions over all vectors, added up in tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            u = _matrix(batch.column("embedding"), size)
            total += u.T @ u
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() % 16]), pa.array([total.tobytes()])], ["part", "total"])

    def add(t: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x) for x in t.column("total").to_pylist())
        return pa.table({"total": pa.array([total.tobytes()])})

    parts = vectors.select("embedding").mapInArrow(run, "part long, total binary").groupBy("part").applyInArrow(add, "total binary")
    return sum((np.frombuffer(r["total"]).reshape(size, size) for r in parts.collect()), np.zeros((size, size)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Rows of length 1, shorter vectors filled up with zeros."""
    x = np.zeros((len(column), size))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    x[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _tiles(vectors: DataFrame, axes: np.ndarray, path: str, tile: int) -> None:
    """Write tiles of vectors that follow each other by label, size and first component."""
    size = len(axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("first", pa.array(_matrix(batch.column("embedding"), size) @ axes[:, 0]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            keys = np.column_stack([batch.column("label").to_numpy(), batch.column("size").to_numpy()])
            begins = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)][: len(keys)])
            for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(keys)], strict=True):
                for k in range(a, b, tile):
                    t = batch.slice(k, min(tile, b - k))
                    first = t.column("first").to_numpy()
                    row = {"tile": (part << 32) + number, "label": int(keys[k, 0]), "size": int(keys[k, 1]), "low": first.min(), "high": first.max()}
                    row |= {"ids": t.column("vec_id").to_numpy().tobytes(), "copies": t.column("copies").to_numpy().tobytes(), "vectors": _matrix(t.column("embedding"), size).tobytes()}
                    number += 1
                    yield pa.RecordBatch.from_pylist([row])

    schema = "label long, size long, embedding array<double>, vec_id long, copies long, first double"
    projected = vectors.select("label", "size", "embedding", "vec_id", "copies").mapInArrow(project, schema)
    ranged = projected.repartitionByRange("label", "size", "first", "vec_id").sortWithinPartitions("label", "size", "first", "vec_id")
    ranged.mapInArrow(cut, "tile long, label long, size long, low double, high double, ids binary, copies binary, vectors binary").write.parquet(path)


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, leading: tuple[int, ...] = LEADING) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` that may have links, and which of them are linked with which."""
    x, y = a @ axes, b @ axes
    rows, columns = np.arange(len(a)), np.arange(len(b))
    done, total = 0, np.zeros((len(a), len(b)))
    for k in [k for k in leading if k < len(axes)]:
        total += x[:, done:k] @ y[:, done:k].T
        rest = np.sqrt((x[:, k:] ** 2).sum(1))[:, None] * np.sqrt((y[:, k:] ** 2).sum(1))
        open_ = total + rest >= threshold - SLACK
        r, c = open_.any(1), open_.any(0)
        rows, columns, x, y, total, done = rows[r], columns[c], x[r], y[c], total[np.ix_(r, c)], k
        if not len(rows):
            break
    return rows, columns, a[rows] @ b[columns].T >= threshold


def _joined(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column, the least row that its links lead to; -1 for columns without links."""
    row = np.arange(len(links))
    while True:
        column = np.where(links, row[:, None], len(links)).min(0, initial=len(links))
        lower = np.minimum(row, np.where(links, column, len(links)).min(1, initial=len(links)))
        if (lower == row).all():
            return row, np.where(column < len(links), column, -1)
        row = lower


def _compared(pairs: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """``vec_id, n, other``: links found for a vector in one pair of tiles, and a vector that they lead to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
            a, b = (np.frombuffer(row[f"vectors{s}"]).reshape(-1, len(axes)) for s in "ab")
            ids_a, ids_b, copies_a, copies_b = (np.frombuffer(row[f"{what}{s}"], np.int64) for what in ("ids", "copies") for s in "ab")
            rows, columns, links = linked(a, b, axes, threshold)
            to_row, to_column = _joined(links)
            if row["tilea"] == row["tileb"]:
                links = links & (rows[:, None] != columns)
            found = [(ids_a[rows], links @ copies_b[columns], to_row)]
            if row["tilea"] != row["tileb"]:
                found.append((ids_b[columns], copies_a[rows] @ links, to_column))
            for ids, n, to in found:
                some = n > 0
                if some.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some].astype(np.int64)), pa.array(ids_a[rows][to[some]])], ["vec_id", "n", "other"])

    return pairs.mapInArrow(run, "vec_id long, n long, other long")


def near_duplicates(embeddings: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``embeddings`` has ``vec_id, embedding, label``. A vector that is null, all
    zeros or holds a null or non-finite number, and one without label or id, has no
    links. Vectors of different lengths are not compared. The vector with the
    smallest id of each component is kept. Rows that share an id are compared each
    on its own.
    """
    spark = embeddings.sparkSession
    path = work_path(spark, "embeddings")
    rows = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.filter("vec_id is not null and label is not null").filter(finite & F.exists("embedding", lambda x: x != 0))
    distinct = sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    # equal vectors share a key from here on: an id of its own, as ids may repeat over different vectors
    distinct.select(F.xxhash64("label", "embedding").alias("key"), "vec_id", "copies", "label", F.size("embedding").cast("long").alias("size"), "embedding").write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    size = distinct.agg(F.max("size")).first()[0]
    if size is None:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    axes = np.linalg.eigh(_moments(distinct, size))[1][:, ::-1].copy()
    _tiles(distinct.withColumn("vec_id", F.col("key")), axes, f"{path}/tiles", tile)
    tiles = spark.read.parquet(f"{path}/tiles")
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    ends = tiles.select("tile", "label", "size", "low", "high")
    near = ends.toDF("tilea", "label", "size", "lowa", "higha").join(ends.toDF("tileb", "label", "size", "lowb", "highb"), ["label", "size"])
    near = near.filter("tilea <= tileb").filter((F.col("lowb") <= F.col("higha") + reach) & (F.col("lowa") <= F.col("highb") + reach)).select("tilea", "tileb")
    data = lambda s: tiles.select(*[F.col(c).alias(c + s) for c in ("tile", "ids", "copies", "vectors")])
    pairs = near.join(data("a"), "tilea").join(data("b"), "tileb")
    _compared(pairs, axes, threshold).write.parquet(f"{path}/found")
    found = spark.read.schema("vec_id long, n long, other long").parquet(f"{path}/found")

    links = found.filter("vec_id != other").select(F.col("vec_id").alias("src"), F.col("other").alias("dst"))
    links = links.union(links.select("dst", "src")).distinct().checkpoint()
    parts = connected_components(links.select(F.col("src").alias("user_id")), links).toDF("key", "component")
    counts = found.groupBy(F.col("vec_id").alias("key")).agg(F.sum("n").alias("n"))
    of_key = distinct.select("key", "vec_id", "copies").join(counts, "key", "left").join(parts, "key", "left")
    of_key = of_key.select("key", "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "key").alias("component"))
    least = of_key.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    of_key = of_key.join(least, "component").select("key", "n", "component_id")
    all_rows = rows.withColumn("key", F.when(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
    out = all_rows.join(of_key, "key", "left").select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
