"""Graph jobs, sketches, the language model and near-copy groups."""

from __future__ import annotations

import collections
import os

import numpy as np
from pyspark.sql import functions as F

import brute
from postlake.operators import graph, neardup, sketches
from postlake.operators import language as lang
from postlake.operators import records as rec
from postlake.operators import reports
from postlake.sources import tables


def _edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "author_id bigint, retweeter_id bigint")


def test_components_match_union_find(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    edges = rec.retweet_edges(rec.parse_posts(tables.archive_lines(spark, d)))
    got = {r["user_id"]: (r["component"], r["size"]) for r in graph.retweet_components(edges).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in brute.edges(d):
        for u in (e["author_id"], e["retweeter_id"]):
            if u is not None:
                parent.setdefault(u, u)
        if e["author_id"] is not None and e["retweeter_id"] is not None:
            a, b = find(e["author_id"]), find(e["retweeter_id"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for u in parent:
        comps[find(u)].append(u)
    exp = {u: (min(m), len(m)) for m in comps.values() for u in m}
    assert got == exp


def test_components_on_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)]
    got = {r["user_id"]: r["component"] for r in graph.retweet_components(_edges_df(spark, pairs)).collect()}
    assert all(got[i] == 1 for i in range(1, 41)) and got[101] == 100


def test_pagerank_matches_power_iteration(spark):
    # a small made-up repost graph with a self-repost, repeats and a dangling author
    pairs = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 1), (4, 4), (5, 2)]
    got = {r["user_id"]: r["rank"] for r in graph.pagerank(_edges_df(spark, pairs)).collect()}
    nodes = sorted({x for p in pairs for x in p})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, r in pairs:
        if a != r:
            w[idx[r], idx[a]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = (1 - 0.85) / n + 0.85 * (contrib + dangling / n)
        if np.abs(new - r).sum() < 1e-12:
            r = new
            break
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for u in nodes:
        assert abs(got[u] - r[idx[u]]) <= 1e-4 * r[idx[u]]


def test_thread_roots(spark):
    posts = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, None)], "post_id bigint, reply_to bigint"
    )
    got = {r["post_id"]: (r["root"], r["depth"], r["missing_parent"]) for r in graph.thread_roots(posts).collect()}
    assert got == {1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False), 4: (1, 3, False),
                   5: (5, 0, True), 6: (5, 1, True), 7: (7, 0, False)}


def test_thread_roots_of_reply_cycles(spark):
    # 3 and 4 lead into the cycle of 1 and 2; 5 answers itself; 7 to 9 are a cycle of three
    links = [(1, 2), (2, 1), (3, 1), (4, 3), (5, 5), (6, None), (7, 8), (8, 9), (9, 7), (10, 6)]
    posts = spark.createDataFrame(links, "post_id bigint, reply_to bigint")
    got = {r["post_id"]: (r["root"], r["depth"], r["missing_parent"]) for r in graph.thread_roots(posts).collect()}
    assert got == {1: (1, 2, False), 2: (2, 2, False), 3: (1, 3, False), 4: (1, 4, False), 5: (5, 1, False), 6: (6, 0, False),
                   7: (7, 3, False), 8: (8, 3, False), 9: (9, 3, False), 10: (6, 1, False)}


def test_approx_distinct_and_quantiles_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    docs = rec.post_docs(rec.parse_posts(tables.archive_lines(spark, d)))
    est = {r["ttimes"]: r["users"] for r in sketches.approx_distinct_per_group(docs, "ttimes", "usr_id", "users").collect()}
    exact = collections.defaultdict(set)
    for x in brute.docs(d):
        if x["usr_id"] is not None:
            exact[x["ttimes"]].add(x["usr_id"])
    for day, users in exact.items():
        n = len(users)
        assert (est[day] == n) if n <= 100 else abs(est[day] - n) <= 0.05 * n
    per = rec.retweet_edges(rec.parse_posts(tables.archive_lines(spark, d)), with_day=True).filter(
        F.col("author_id").isNotNull()).groupBy("day", "author_id").count()
    q = sketches.approx_quantiles_per_group(per, "day", "count").collect()
    vals = collections.defaultdict(list)
    for e in brute.edges(d):
        if e["author_id"] is not None:
            vals[(e["day"], e["author_id"])].append(1)
    by_day = collections.defaultdict(list)
    for (day, _), v in vals.items():
        by_day[day].append(len(v))
    for r in q:
        xs = sorted(by_day[r["day"]])
        assert r["_n"] == len(xs) and r["_max"] == max(xs)
        for qq, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for x in xs if x < r[name])
            hi = sum(1 for x in xs if x <= r[name])
            target = qq * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_heavy_hitters_bounds(spark):
    # made-up token stream: a few heavy terms and a long tail
    items = ["a"] * 500 + ["b"] * 300 + ["c"] * 120 + [f"t{i}" for i in range(3000)]
    df = spark.createDataFrame([(x,) for x in items], "term string").repartition(4)
    cand, n = sketches.heavy_hitters(df, "term", 50)
    est = {r["item"]: r["est"] for r in cand.collect()}
    exact = collections.Counter(items)
    assert n == len(items)
    for t, e in est.items():
        assert exact[t] - n / 51 <= e <= exact[t]
    for t in ("a", "b", "c"):
        assert t in est


def test_sample_is_seeded_and_bounded(spark, data_root):
    docs = tables.read_table(spark, os.path.join(data_root, "sf0.1"), tables.DOCS)
    a = sketches.sample_rows(docs, 0.01, 7).collect()
    b = sketches.sample_rows(docs, 0.01, 7).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    per = collections.Counter(r["ttimes"] for r in a)
    totals = collections.Counter(r["ttimes"] for r in docs.select("ttimes").collect())
    for day, n in totals.items():
        assert abs(per.get(day, 0) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 2


def test_language_model_held_out_accuracy(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    dd = reports.dedupe_post_versions(rec.parse_posts(tables.archive_lines(spark, d)), extras=True)
    posts = dd.filter(~F.col("is_repost") & F.col("ttext").isNotNull() & F.col("lang").isNotNull() & (F.col("lang") != "und")).select(
        "post_id", F.col("ttext").alias("text"), F.col("lang").alias("label"))
    held = F.col("post_id") % 10 == 0
    grams, langs = lang.train(posts.filter(~held))
    test = posts.filter(held)
    acc = lang.accuracy(lang.predict(test, grams, langs), test.select("post_id", "label"))
    assert acc >= 0.8


def test_near_duplicates_group_prefixed_copies(spark):
    # made-up texts: reposts of one original with different prefixes, and unrelated texts
    base = "the quick brown fox jumps over the lazy dog near the river bank today"
    docs = spark.createDataFrame(
        [(0, base), (1, "RT @ana: " + base), (2, "RT @bo: " + base), (3, "completely different words about the weather in spring"),
         (4, "another unrelated sentence with several other words inside it"), (5, base)],
        "doc_id bigint, ttext string",
    )
    got = {r["doc_id"]: r["group_id"] for r in neardup.near_duplicate_groups(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 5: 0}


def test_top_terms_bounds_on_archive(spark, data_root):
    from postlake.plans import batch

    d = os.path.join(data_root, "sf0.01")
    got = {r["term"]: r["est"] for r in batch.approx_top_terms(spark, d).collect()}
    exact = collections.Counter(t for x in brute.docs(d) if x["ttext"] is not None for t in brute.tokens(x["ttext"]))
    n = sum(exact.values())
    for t, c in exact.items():
        if c > n / 1000:
            assert t in got
        if c <= n / 2000:
            assert t not in got
    for t, e in got.items():
        assert exact[t] - n / 2000 <= e <= exact[t]


def test_copies_are_linked_once(spark, monkeypatch):
    counts = []
    find = neardup.connected_components
    monkeypatch.setattr(neardup, "connected_components", lambda nodes, links: counts.append(links.count()) or find(nodes, links))
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("the same few words again and again").alias("ttext"))
    got = neardup.near_duplicate_groups(docs).collect()
    assert {(r["group_id"], r["group_size"]) for r in got} == {(0, 50)} and len(got) == 50
    assert counts == [2 * 49]


def test_components_of_few_nodes_are_stored_in_few_files(spark):
    few, settings = spark.sparkContext.defaultParallelism, {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        links = spark.createDataFrame([(a, b) for i in range(40) for a, b in ((i, i + 40), (i + 40, i))], "src bigint, dst bigint")
        found = graph.connected_components(links.select(F.col("src").alias("user_id")), links)
        assert found.rdd.getNumPartitions() <= few
        assert {tuple(r) for r in found.collect()} == {(i, i % 40) for i in range(80)}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_round_of_components_reads_the_links_once(spark, monkeypatch):
    tables, store = [], graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda rows: tables.append(rows._jdf.queryExecution().optimizedPlan().collectLeaves().size()) or store(rows))
    links = spark.createDataFrame([(a, b) for i in range(20) for a, b in ((i, i + 1), (i + 1, i))], "src bigint, dst bigint")
    found = graph.connected_components(links.select(F.col("src").alias("user_id")), links)
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(21)}
    assert max(tables) <= 3  # the links, and the labels of both their ends
