"""Graph jobs over the repost graph and reply links, as iterated DataFrame joins.

Each algorithm runs a loop of joins and aggregations on the driver's plan,
with one small action per round to test convergence. Each round's node table
is checkpointed to the session's shared checkpoint folder, so plans and
lineage stay one round deep and a lost executor recomputes at most one round.

* ``connected_components``: smallest labels handed to neighbours and along label trees.
* ``pagerank``: weighted PageRank with uniform teleport and dangling mass.
* ``thread_roots``: pointer jumping (path doubling) along reply links, so a
  thread of depth d needs about log2(d) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import checkpointed


def repost_graph_edges(edges: DataFrame) -> DataFrame:
    """Undirected edge list ``(src, dst)`` of the repost graph, both directions, ids non-null."""
    e = edges.filter(F.col("author_id").isNotNull() & F.col("retweeter_id").isNotNull()).select(
        F.col("author_id").alias("src"), F.col("retweeter_id").alias("dst")
    )
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).filter(
        F.col("src") != F.col("dst")
    ).distinct()


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct non-null user ids appearing in the repost edges."""
    return (
        edges.select(F.explode(F.array("author_id", "retweeter_id")).alias("user_id"))
        .filter(F.col("user_id").isNotNull())
        .distinct()
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its undirected connected component.

    ``nodes(user_id)``, ``links(src, dst)`` with both directions present; every
    round reads the links, so pass a stored or checkpointed table. In each round
    a node takes the smallest label among its neighbours, hands it on to the
    node that its old label names, and then takes the label of the node that its
    new label names. So labels travel along whole trees, and even a long chain
    needs few rounds. The loop ends when a round changes nothing.
    Returns ``user_id, component``.
    """
    labels = checkpointed(nodes.select("user_id", F.col("user_id").alias("component")).distinct())
    while True:
        seen = links.join(labels.withColumnRenamed("user_id", "src"), "src").groupBy(F.col("dst").alias("user_id")).agg(F.min("component").alias("seen"))
        own = labels.join(seen, "user_id", "left").select("user_id", F.col("component").alias("old"), F.least("component", "seen").alias("new"))
        kept = F.struct("user_id", "old", "new")
        handed = F.struct(F.col("old").alias("user_id"), F.lit(None).cast(labels.schema["component"].dataType).alias("old"), "new")
        both = own.select(F.inline(F.when(F.col("new") < F.col("old"), F.array(kept, handed)).otherwise(F.array(kept))))
        # stored, as the next join reads it twice
        lowered = checkpointed(both.groupBy("user_id").agg(F.max("old").alias("old"), F.min("new").alias("new")))
        target = lowered.select(F.col("user_id").alias("at"), F.col("new").alias("next"))
        labels = checkpointed(
            lowered.join(target, F.col("new") == F.col("at"), "left")
            .select("user_id", F.least("new", "next").alias("component"), (F.least("new", "next") < F.col("old")).alias("changed"))
        )
        if labels.filter("changed").isEmpty():
            return labels.select("user_id", "component")


def retweet_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected repost graph with their sizes."""
    links = repost_graph_edges(edges).checkpoint(eager=True)
    comp = connected_components(graph_nodes(edges), links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("user_id", "component", "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 500) -> DataFrame:
    """Weighted PageRank over the repost graph, attention flowing reposter -> author.

    Nodes are the non-null ids of the edges; an edge's weight is its multiplicity
    (self-reposts dropped). Teleport is uniform and the rank of nodes without
    out-edges is spread uniformly, so ranks sum to 1. Iterates until the L1
    change is below ``tol``. Returns ``user_id, rank``.
    """
    spark = edges.sparkSession
    nodes = graph_nodes(edges).persist()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "user_id bigint, rank double")
    w = (
        edges.filter(
            F.col("author_id").isNotNull() & F.col("retweeter_id").isNotNull() & (F.col("author_id") != F.col("retweeter_id"))
        )
        .groupBy(F.col("retweeter_id").alias("src"), F.col("author_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    out_w = w.groupBy("src").agg(F.sum("w").alias("out"))
    # stored without a partitioning of its own, so that each round's join can split a hub's edges
    trans = w.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    has_out = out_w.select(F.col("src").alias("user_id"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "user_id", "left").select(
        "user_id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    ).persist()
    dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        vec = ranks.select(F.col("user_id").alias("src"), "rank")
        contrib = trans.join(vec, "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("c")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib.withColumnRenamed("dst", "user_id"), "user_id", "left").select(
            "user_id", "has_out", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"), F.col("rank").alias("old")
        )
        new = new.checkpoint()
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("l1"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["l1"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['l1']} after {max_rounds} rounds")
    return ranks.select("user_id", "rank")


def _ends(links: DataFrame) -> DataFrame:
    """Follow ``links(post_id, next)`` to their ends by path doubling: ``post_id, root, depth``.

    Each round doubles the links that every post has followed. Once a round
    reaches as many posts as the one before, all chains are at their ends, or
    go round in a cycle.
    """
    state = links.select(
        "post_id", F.coalesce("next", "post_id").alias("root"), F.col("next").isNotNull().cast("bigint").alias("depth")
    ).checkpoint()
    before = None
    while (reached := state.agg(F.count_distinct("root")).first()[0]) != before:
        before = reached
        further = state.select(F.col("post_id").alias("root"), F.col("root").alias("end"), F.col("depth").alias("more"))
        state = state.join(further, "root").select(
            "post_id", F.col("end").alias("root"), (F.col("depth") + F.col("more")).alias("depth")
        ).checkpoint()
    return state


def thread_roots(posts: DataFrame) -> DataFrame:
    """Follow reply links to the first post of each thread within the set.

    ``posts(post_id, reply_to)``. A link counts while the parent is itself a
    post of the set. Returns ``post_id, root, depth, missing_parent``, where
    ``missing_parent`` marks chains that stop at a parent outside the set.
    A chain that runs into a reply cycle goes round it once and stops at the
    first post that it meets again: that post is the root, and ``depth`` counts
    the links up to the second meeting.
    """
    ids = posts.select(F.col("post_id").alias("pid"))
    links = posts.join(ids, posts["reply_to"] == ids["pid"], "left").select(
        "post_id", F.col("pid").alias("next"), (F.col("reply_to").isNotNull() & F.col("pid").isNull()).alias("missing_parent")
    ).checkpoint()
    ends = _ends(links)
    cycles = links.filter("next is not null").join(ends.select(F.col("root").alias("post_id")).distinct(), "post_id").checkpoint()
    if not cycles.isEmpty():
        both = cycles.select(F.col("post_id").alias("src"), F.col("next").alias("dst"))
        both = both.union(both.select("dst", "src")).distinct().checkpoint()
        rings = connected_components(cycles.select(F.col("post_id").alias("user_id")), both)
        around = rings.join(rings.groupBy("component").agg(F.count("*").alias("around")), "component")
        around = around.select(F.col("user_id").alias("root"), "around")
        opened = links.join(around.withColumnRenamed("root", "post_id"), "post_id", "left")
        ends = _ends(opened.select("post_id", F.when(F.col("around").isNull(), F.col("next")).alias("next")))
        ends = ends.join(around, "root", "left").select("post_id", "root", (F.col("depth") + F.coalesce("around", F.lit(0))).alias("depth"))
    missing = links.select(F.col("post_id").alias("root"), "missing_parent")
    return ends.join(missing, "root").select("post_id", "root", F.col("depth").cast("int").alias("depth"), "missing_parent")


def reply_depths(posts: DataFrame) -> DataFrame:
    """Threads and posts per day of the thread's first post and depth of the thread.

    ``posts`` has ``post_id, reply_to, ttimes``. A thread is as deep as its longest chain of
    replies. ``cut`` counts threads whose first post answers one outside the set. Posts whose chain
    runs into a cycle belong to no thread.
    """
    threads = thread_roots(posts).groupBy("root", "missing_parent").agg(F.max("depth").alias("depth"), F.count(F.lit(1)).alias("posts"))
    first = posts.select(F.col("post_id").alias("root"), "reply_to", F.col("ttimes").alias("day"))
    threads = threads.join(first, "root").filter("reply_to is null or missing_parent")
    return threads.groupBy("day", "depth").agg(
        F.count(F.lit(1)).alias("threads"), F.sum("posts").alias("posts"), F.count_if("missing_parent").alias("cut")
    )
