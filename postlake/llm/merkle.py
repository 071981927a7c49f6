"""A Merkle manifest of a corpus: proofs that single documents belong to it unchanged.

A document's leaf is the SHA-256 of its fields. Leaves are put in order within their
language, and every ``FAN`` consecutive nodes get a parent, the SHA-256 of their digests
one after the other, until one node is left: the language's subroot. The subroots, in
order of language, are joined in the same way to the root. Digests are hashed as hex text.

The trees are cut into bands some levels high, so a task holds ``FAN ** levels`` nodes at
the most, however large a language is. In a band every parent keeps copies of its hash
state from before each child. To fold a replaced node upwards, the state before its place is
taken up again with the new digest and the siblings to its right; those to its left are not
hashed again. Above its band a leaf needs only the states along one path, which all leaves
of the band share.

Repeated documents are leaves of their own; equal ``doc_id`` are ordered by leaf, nulls
come first. An empty table has no leaves and gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.ordered import sorted_by, stored_in_order, sum_before
from postlake.session import work_path

FAN = 2
LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "path array<struct<left: binary, right: binary>>, subroot binary"


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields: each as its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Band:
    """Some levels of a tree above ``nodes``; without ``levels``, up to the level with one node."""

    def __init__(self, nodes: list[bytes], levels: int | None = None):
        self.levels, self.states = [nodes], []
        while len(self.levels[-1]) > 1 if levels is None else len(self.states) < levels:
            below, parents, states = self.levels[-1], [], []
            for first in range(0, len(below), FAN):
                state = sha256()
                for child in below[first : first + FAN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(parents)
            self.states.append(states)
        self.top = self.levels[-1][0]

    def siblings(self, i: int) -> list[tuple[bytes, bytes]]:
        """Going up from node ``i``: the digests to the left and to the right of each node passed."""
        out = []
        for nodes in self.levels[:-1]:
            first = i - i % FAN
            out.append((b"".join(nodes[first:i]), b"".join(nodes[i + 1 : first + FAN])))
            i //= FAN
        return out

    def folded(self, i: int, node: bytes) -> bytes:
        """The top as it would be with ``node`` in place ``i``."""
        for nodes, states in zip(self.levels, self.states, strict=False):
            state = states[i].copy()
            state.update(node)
            for right in nodes[i + 1 : i - i % FAN + FAN]:
                state.update(right)
            node, i = state.hexdigest().encode(), i // FAN
        return node


def _band(nodes: pa.Table, levels: int) -> tuple[pa.Table, Band]:
    """The group's nodes in order, and their band. Trees with more nodes go on above it."""
    nodes = nodes.sort_by("place")
    return nodes, Band(nodes.column("digest").to_pylist(), levels if nodes.column("n")[0].as_py() > FAN**levels else None)


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes at the upper edge of each band, as the next band's nodes."""

    def top(group: pa.Table) -> pa.Table:
        tree, place, n = (group.column(c)[0].as_py() for c in ("tree", "place", "n"))
        width = FAN**levels
        return pa.Table.from_pylist([{"tree": tree, "place": place // width, "n": -(-n // width), "digest": _band(group, levels)[1].top}], NODES)

    return nodes.select("tree", "place", "n", "digest").groupBy("tree", _above(levels)).applyInArrow(top, "tree int, place long, n long, digest binary")


def _above(levels: int) -> Column:
    """The place of the node at the upper edge of a node's band."""
    return F.floor(F.col("place") / FAN**levels).alias("above")


NODES = pa.schema([("tree", pa.int32()), ("place", pa.int64()), ("n", pa.int64()), ("digest", pa.binary())])


def _grown(nodes: DataFrame, most: int, levels: int) -> list[DataFrame]:
    """The nodes at the edges of the bands, from ``nodes`` up to one node for each tree."""
    edges = [nodes]
    while most > 1:
        edges.append(_tops(edges[-1], levels).checkpoint())
        most = -(-most // FAN**levels)
    return edges


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Each node's siblings up to the root; ``above`` has those of the nodes at the upper edge."""

    def extend(group: pa.Table, top: pa.Table) -> pa.Table:
        group, band = _band(group, levels)
        rest, subroot = top.column("path")[0].as_py(), top.column("subroot")[0].as_py()
        paths = [[{"left": a, "right": b} for a, b in band.siblings(i)] + rest for i in range(len(group))]
        columns = [group.column("tree"), group.column("place"), pa.array(paths, PATH), pa.array([subroot] * len(group), pa.binary())]
        return pa.Table.from_arrays(columns, ["tree", "place", "path", "subroot"])

    bands = nodes.select("tree", "place", "n", "digest").groupBy("tree", _above(levels))
    return bands.cogroup(above.groupBy("tree", "place")).applyInArrow(extend, f"tree int, place long, {_PATH}").checkpoint()


PATH = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))


def placed_leaves(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Leaves with the number of their language's tree, their ``place`` in it and its size ``n``.

    ``received`` is the leaf of each document's copy that is to be checked, by default of the row itself.
    """
    leaf = leaf_digest(*FIELDS)
    spark = docs.sparkSession
    path = work_path(spark, "manifest")
    leaves = docs.select("doc_id", "lang", F.encode(leaf, "UTF-8").alias("digest"), F.encode(leaf if received is None else received, "UTF-8").alias("received"))
    leaves = stored_in_order(leaves, f"{path}/leaves").drop("part", "row")
    leaves = stored_in_order(sorted_by(leaves, "lang", "doc_id", "digest"), f"{path}/ordered")
    # a row for each part and language in it
    runs = leaves.groupBy("lang", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    runs = runs.withColumn("before", sum_before("rows", "part", within=("lang",)))
    runs = runs.withColumn("n", F.sum("rows").over(Window.partitionBy("lang"))).withColumn("tree", (F.dense_rank().over(Window.orderBy("lang")) - 1).cast("int"))
    runs = runs.select(F.col("lang").alias("of"), F.col("part").alias("in"), "first", "before", "n", "tree")
    placed = leaves.join(F.broadcast(runs), (F.col("part") == F.col("in")) & F.col("lang").eqNullSafe(F.col("of")))
    return placed.select("doc_id", "digest", "received", "tree", (F.col("before") + F.col("row") - F.col("first")).alias("place"), "n")


def manifest(docs: DataFrame, received: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Every document's leaf, subroot, root and proof, and whether its received copy folds to the root.

    ``proof_sha256`` is the SHA-256 of the siblings on the way from the leaf to the root,
    each run from left to right. ``received`` as in :func:`placed_leaves`; a band has ``levels`` levels.
    """
    leaves = placed_leaves(docs, received)
    trees, most = leaves.agg(F.max("tree") + 1, F.max("n")).first()
    edges = _grown(leaves, most or 0, levels)
    subroots = edges[-1].select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"), F.lit(trees or 0).cast("long").alias("n"), "digest")
    above = _grown(subroots, trees or 0, levels)
    paths = above[-1].select("tree", "place", F.array().cast("array<struct<left: binary, right: binary>>").alias("path"), F.lit(None).cast("binary").alias("subroot"))
    for nodes in reversed(above[:-1]):
        paths = _paths(nodes, paths, levels)
    paths = paths.join(subroots.select("place", "digest"), "place").select(F.col("place").cast("int").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    for nodes in reversed(edges[1:-1]):
        paths = _paths(nodes, paths, levels)
    bands = leaves.groupBy("tree", _above(levels))
    return bands.cogroup(paths.groupBy("tree", "place")).applyInArrow(lambda group, top: _proofs(group, top, levels), "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def _proofs(leaves: pa.Table, top: pa.Table, levels: int) -> pa.Table:
    leaves, band = _band(leaves, levels)
    path, subroot = top.column("path")[0].as_py(), top.column("subroot")[0].as_py()
    rest = b"".join(p["left"] + p["right"] for p in path)
    states = [(sha256(p["left"]), p["right"]) for p in path]

    def to_root(node: bytes) -> bytes:
        for before, right in states:
            state = before.copy()
            state.update(node + right)
            node = state.hexdigest().encode()
        return node

    root = to_root(band.top)
    known = {band.top: root}
    rows = []
    for i, (doc_id, leaf, received) in enumerate(zip(*[leaves.column(c).to_pylist() for c in ("doc_id", "digest", "received")], strict=True)):
        top_node = band.folded(i, received)
        folded = known.get(top_node) or to_root(top_node)
        proof = sha256(b"".join(a + b for a, b in band.siblings(i)) + rest).hexdigest()
        rows.append((doc_id, leaf.decode(), subroot.decode(), root.decode(), proof, folded.decode(), folded == root))
    kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
