"""A trie of conversations: which beginnings they share, and what sharing them saves.

A node stands for a distinct sequence of first turns, the root for none. It is known
by a 128-bit digest of its turns, chained along each conversation, so equal beginnings
meet in one aggregation without comparing texts.

Sums over subtrees are rolled up in bands of ``height`` levels. A node adds its values to
its ancestors within the band only. The bands' roots then form a trie of their own, that
much lower, which is summed in the same way; their completed sums go on to the
nodes of the band above. So a node is copied ``height`` times at the most, and the number of
rounds grows with the logarithm of the longest conversation.

Turns are ordered by ``turn`` (nulls first), equal ones by role and text; a null role or
text counts as empty. Rows without ``conv_id`` belong to no conversation and are left
out. Without conversations there is no node, not even a root.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.columns import WORD_CHAR
from postlake.session import work_path

HEIGHT = 8
_WORD = re.compile(f"{WORD_CHAR}+")
ROOT = bytes(16)
_STEP = pa.struct([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()), ("chains", pa.list_(pa.list_(pa.binary())))])
_STEPS = "conv_id long, step struct<node: binary, parent: binary, depth: long, words: long, chains: array<array<binary>>>, ends boolean"


def _steps(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """The nodes along each conversation, from turns in order with a row of its own before the first.

    ``chains[k]`` has the ancestors to which a node hands its sums among the nodes at
    multiples of ``height ** k``: those in its band, or for a band's root the whole band above.
    """
    before: list = []  # the last step, which may turn out to be its conversation's end
    node, depth, bands = ROOT, 0, []

    def table(rows: list) -> pa.RecordBatch:
        conv_ids, steps, ends = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(conv_ids, pa.int64()), pa.array(steps, _STEP), pa.array(ends)], ["conv_id", "step", "ends"])

    for batch in batches:
        rows = []
        for conv_id, begins, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "begins", "role", "text")], strict=True):
            if before:
                rows.append((*before, begins))
            if begins:
                node, depth, bands = ROOT, 0, []
                before = [conv_id, {"node": ROOT, "parent": None, "depth": 0, "words": 0, "chains": []}]
                continue
            parent, role, text = node, (role or "").encode(), text or ""
            node = blake2b(b"%b%d:%b%b" % (parent, len(role), role, text.encode()), digest_size=16).digest()
            depth += 1
            chains, span = [], 1
            while depth % span == 0:
                if len(bands) == len(chains):
                    bands.append([ROOT])
                band = bands[len(chains)]
                chains.append(list(band))
                span *= height
                if depth % span == 0:
                    band.clear()
                band.append(node)
            before = [conv_id, {"node": node, "parent": parent, "depth": depth, "words": sum(1 for _ in _WORD.finditer(text)), "chains": chains}]
        if rows:
            yield table(rows)
    if before:
        yield table([(*before, True)])


def _digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there, ascending, with commas between.

    Ids are joined to runs of text where they are sorted; one task then hashes a node's
    runs in order as they pass, and holds one at a time.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = (batch.column(c).to_pylist() for c in ("node", "conv_id"))
            cuts = [0, *[i for i in range(1, len(nodes)) if nodes[i] != nodes[i - 1]], len(nodes)] if nodes else []
            runs = [(nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:], strict=False)]
            if runs:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*runs, strict=True)], ["node", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        row = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])
        for batch in batches:
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        yield row()
                    node, state = key, sha256()
                state.update(ids.encode())
        if node is not None:
            yield row()

    runs = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(joined, "node binary, first long, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node binary, ends_sha256 string")


def _summed(nodes: DataFrame, deepest: int, height: int, level: int = 0) -> DataFrame:
    """``node, leaves, saved`` summed over each subtree; ``nodes`` lie at multiples of ``height ** level``."""
    span = height ** (level + 1)
    chain = F.get("chains", level)
    is_root: Column = F.col("depth") % span == 0
    to_each = lambda df, keys: df.select(F.explode(keys).alias("node"), "leaves", "saved")
    add_up = lambda df: df.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    within = add_up(to_each(nodes, F.when(is_root, F.array("node")).otherwise(F.concat(F.array("node"), chain))))
    if deepest < span:
        return within
    within = within.checkpoint()
    roots = nodes.filter(is_root).drop("leaves", "saved")
    complete = _summed(roots.join(within, "node"), deepest, height, level + 1)
    passed_on = to_each(roots.filter("depth > 0").join(complete, "node"), chain)
    return add_up(within.unionByName(passed_on))


def _with_parents_id(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Parents of over a thousandth of all nodes, so under a thousand, are broadcast."""
    many = nodes.count() // 1000 + 1
    ids = lambda df: df.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(F.broadcast(ids(nodes.filter(F.col("n_children") > many))), "parent", "left")
    open_ = F.col("parent_conv_id").isNull() & F.col("parent").isNotNull()
    rest = found.filter(open_).drop("parent_conv_id").join(ids(nodes.filter(F.col("n_children").between(1, many))), "parent")
    return found.filter(~open_).unionByName(rest)


def trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per node.

    ``turns`` has ``conv_id, turn, role, text``. ``conversations`` has the ``conv_id`` of
    those that may have no turn; they begin and end at the root.
    Returns ``node, parent`` (digests), ``conv_id`` (the smallest of the conversations that
    begin so), ``depth, parent_conv_id, n_convs, n_children, n_leaves`` (nodes without children in
    the subtree), ``saved_tokens`` (words that the subtree's nodes spare by being stored once) and
    ``ends_sha256`` (digest of the ids of the conversations that end here).
    """
    spark = turns.sparkSession
    rows = turns.select("conv_id", F.lit(False).alias("begins"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    convs = turns.select("conv_id").unionByName((turns if conversations is None else conversations).select("conv_id")).distinct()
    begins = convs.select("conv_id", F.lit(True).alias("begins"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    rows = rows.unionByName(begins).filter("conv_id is not null").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.desc("begins"), "turn", "role", "text").select("conv_id", "begins", "role", "text")
    path = work_path(spark, "trie")
    rows.mapInArrow(lambda batches: _steps(batches, height), _STEPS).write.parquet(f"{path}/steps")
    steps = spark.read.schema(_STEPS).parquet(f"{path}/steps")

    # all of a step but the conversation follows from its node
    nodes = steps.groupBy("step").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("ended"))
    nodes = nodes.select("step.*", "conv_id", "n_convs", F.when(F.col("ended") == F.col("n_convs"), 1).otherwise(0).cast("long").alias("leaves"))
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).checkpoint()
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _summed(nodes.select("node", "depth", "chains", "leaves", "saved"), deepest, height)
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = _digests(steps.filter("ends").select("step.node", "conv_id"))
    full = nodes.drop("leaves", "saved", "chains", "words").join(sums, "node").join(children, "node", "left").join(ends, "node", "left")
    full = full.withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")).checkpoint()
    return _with_parents_id(full).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "node",
        "parent",
    )
