"""De-duplication steps against plain-Python versions of what they return. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from postlake.llm import embedding_dedup, jaccard_join, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string"


def components(links, n):
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        parent[root(a)] = root(b)
    return [root(i) for i in range(n)]


def similar(rows):
    """(doc_id, number of shingles, smallest linked doc_id) by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = components(pairs, len(rows))
    least = {}
    for r, (doc_id, _) in zip(root, rows, strict=True):
        least[r] = min(least.get(r, doc_id), doc_id)
    return Counter((doc_id, len(s), least[r]) for (doc_id, _), s, r in zip(rows, sets, root, strict=True))


def edited_copies(seed=3, n=350):
    rng = random.Random(seed)
    sources = [rng.choices([str(x) for x in range(400)], k=k) for k in (3, 5, 8, 9, 12, 14, 16, 18, 25, 60, 120)]
    rows = []
    for k in range(n):
        words = list(rng.choice(sources))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = str(rng.randrange(400))
        rows.append((k, " ".join(words[: len(words) - rng.choice([0, 0, 1, 3])])))
    return rows


def test_jaccard_join_finds_every_component(spark):
    rows = [*edited_copies(), (900, None), (901, ""), (902, " \n"), (903, "One"), (904, "oNE "), (5, "one"), (905, "É a b c d"), (906, "é a b c d")]
    assert Counter(map(tuple, jaccard_join.joined(spark.createDataFrame(rows, DOCS)).collect())) == similar(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_jaccard_join_of_copies_changed_too_much(spark, seed):
    """Many copies are just too far from their source, but some of them near each other."""
    rng = random.Random(seed)
    source = [f"w{i}" for i in range(130)]
    variants = [source, source[:60] + [f"v{i}" for i in range(12)] + source[60:], source[:105]]
    rows = []
    for k in range(300):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[], ["new"], [str(rng.randrange(500))]])
        rows.append((k, " ".join(words[: len(words) - rng.choice([0, 0, 5, 20])])))
    want = similar(rows)
    assert 20 < len({component for _, _, component in want}) < 250
    assert Counter(map(tuple, jaccard_join.joined(spark.createDataFrame(rows, DOCS)).collect())) == want


def test_jaccard_join_links_through_a_document_without_id(spark):
    source = [f"w{i}" for i in range(100)]
    changed = lambda *places: " ".join("new" if i in places else w for i, w in enumerate(source))
    rows = [(1, changed(20, 40)), (None, changed()), (2, changed(60, 80)), (3, "x y")]
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.joined(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: 1, None: 1, 2: 1, 3: 3}


def test_jaccard_join_compares_sets_once(spark, monkeypatch):
    plans, store = [], jaccard_join.checkpointed
    monkeypatch.setattr(jaccard_join, "checkpointed", lambda rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or store(rows))
    rows = edited_copies(n=60)
    assert Counter(map(tuple, jaccard_join.joined(spark.createDataFrame(rows, DOCS)).collect())) == similar(rows)
    assert max(plan.count("MapInArrow") for plan in plans) == 1


def test_jaccard_join_of_nothing(spark):
    assert jaccard_join.joined(spark.createDataFrame([], DOCS)).collect() == []


def test_one_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(2, "a b c d e f", 1), (1, "a b c d e f", 2), (3, "x y", 3), (None, "x y", 4)], DOCS + ", component_id long")
    assert sorted(r["component_id"] for r in jaccard_join.one_of_each(docs).collect()) == [2, 3]


def test_one_of_each_group_stays_where_ids_repeat_or_are_missing(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    a, b, c, d = texts
    # a comes twice and without id, b shares an id with a copy of a, c never has an id
    rows = [(1, a), (1, a), (None, a), (2, a + " end"), (2, b), (None, c), (None, c), (3, d), (4, None), (4, None), (None, "")]
    kept = jaccard_join.one_of_each(spark.createDataFrame(rows, DOCS))
    want = Counter([(1, a), (2, b), (None, c), (3, d), (4, None), (4, None), (None, "")])
    assert Counter(map(tuple, kept.collect())) == want
    assert Counter(map(tuple, substring_dedup.without_repeats(kept).collect())) == want


def test_small_and_large_sets_cost_least_at_the_boundary():
    assert jaccard_join.boundary({3: 10}, 80) >= 3
    assert jaccard_join.boundary({14: 1000}, 80) < 14


def without_repeats(rows, window=35):
    texts = [WORD.findall(text or "") for _, text in rows]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    out = Counter()
    for (doc_id, _), w in zip(rows, texts, strict=True):
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    return out


def passages(seed=5, n=120):
    rng = random.Random(seed)
    words = [str(i) for i in range(60)]
    shared = [rng.choices(words, k=k) for k in (34, 35, 36, 50, 90)]
    rows = []
    for k in range(n):
        text = rng.choices(words, k=rng.randint(0, 120))
        for _ in range(rng.randint(0, 2)):
            text += rng.choice(shared) + rng.choices(words, k=3)
        rows.append((k, " ".join(text)))
    return rows


def test_repeated_passages_go_whole(spark):
    rows = passages()
    rows += [(201, None), (202, ""), (203, "a " * 50), (204, "a b c d e " * 9), (205, "x y z u v " * 8), (None, rows[7][1]), rows[5], rows[5]]
    assert Counter(map(tuple, substring_dedup.removal_report(spark.createDataFrame(rows, DOCS)).collect())) == without_repeats(rows)


def test_cut_texts_keep_their_lines_and_columns(spark):
    shared = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"first\nline\n{shared}\nlast  one", 7), (2, shared, 8), (3, "left  as it\nis ", 9), (4, None, 0)], DOCS + ", places long")
    got = {r["doc_id"]: (r["text"], r["places"]) for r in substring_dedup.without_repeats(docs).collect()}
    assert got == {1: ("first\nline\nlast  one", 7), 2: ("", 8), 3: ("left  as it\nis ", 9), 4: (None, 0)}


def compared(rows, threshold=0.98):
    sound = [i for i, (v, x, label) in enumerate(rows) if None not in (v, x, label) and all(y is not None and np.isfinite(y) for y in x) and any(x)]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(i, j) for i in sound for j in sound if i < j and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]) and cosine(rows[i][1], rows[j][1]) >= threshold]
    root, n = components(links, len(rows)), Counter(x for pair in links for x in pair)
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None) for r in set(root) if any(rows[i][0] is not None for i in range(len(rows)) if root[i] == r)}
    return Counter((v, n[i], least.get(root[i]) if v is not None else None) for i, (v, _, _) in enumerate(rows))


@pytest.mark.parametrize("tile", [7, 1024])
def test_near_duplicate_embeddings(spark, tile):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    rows = [(k, (centres[rng.integers(12)] + rng.normal(size=24) * rng.choice([0, 0.05, 0.12])).tolist(), int(rng.integers(2))) for k in range(150)]
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [], [1.0], [2.0]]
    rows += [(200 + k, x, 0) for k, x in enumerate(odd)] + [(300, rows[0][1], None), (None, rows[0][1], 0)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.near_duplicates(docs, tile=tile).collect()
    assert Counter((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == compared(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got if r["vec_id"] is not None)


def test_no_embeddings(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
