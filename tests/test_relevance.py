"""Ranked hits and spelling suggestions against plain Python, on small tables and on odd ones."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

from postlake.functions.text import tokenize
from postlake.operators import relevance, search, search_blocks
from postlake.sources import tables

REQUESTS = "request_id bigint, search_text string, search_date string"
DOCS = "usr_id bigint, ttext string, ttimes date, post_id bigint"


@pytest.fixture(params=["sf0.001", "odd"])
def stored(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    return tables.read_table(spark, folder, tables.REQUESTS), tables.read_table(spark, folder, tables.DOCS)


def ranked(requests, docs, size=25):
    """(request, rank, score, user, text, day) by scoring every document for every request."""
    docs = [r for r in docs.select(*search.HIT_ORDER, tokenize("ttext").alias("tokens")).collect() if r["tokens"]]
    mean = sum(len(r["tokens"]) for r in docs) / len(docs)
    counts = [Counter(r["tokens"]) for r in docs]
    held = Counter(t for c in counts for t in c)
    out = []
    for q in search.usable_requests(requests).collect():
        hits = []
        for r, c in zip(docs, counts, strict=True):
            shared = [t for t in q["q_tokens"] if t in c]
            if shared and r["ttimes"] is not None and r["ttimes"] >= q["since"]:
                gains = [
                    math.log(1 + (len(docs) - held[t] + 0.5) / (held[t] + 0.5)) * 2.2 * c[t] / (c[t] + 1.2 * (0.25 + 0.75 * len(r["tokens"]) / mean))
                    for t in shared
                ]
                last = [(r[k] is None, r[k]) if r[k] is not None else (True, 0) for k in ("ttimes", "post_id", "usr_id")]
                hits.append((-round(sum(gains), 6), *last, r["ttext"].encode(), r))
        hits.sort(key=lambda h: h[:-1])
        out += [(q["request_id"], k, -h[0], *(h[-1][c] for c in search.HIT_FIELDS)) for k, h in enumerate(hits[:size], 1)]
    return out


def test_most_relevant_hits_come_first(stored):
    want = sorted(ranked(*stored), key=lambda r: r[:2])
    got = sorted(map(tuple, relevance.rank_search_hits(*stored).collect()), key=lambda r: r[:2])
    assert len(got) == len(want) > 0
    for a, b in zip(got, want, strict=True):
        assert a[:2] + a[3:] == b[:2] + b[3:] and a[2] == pytest.approx(b[2], abs=2e-6)


def test_word_order_case_and_repeats_do_not_matter(spark, stored):
    ask = lambda text: relevance.rank_search_hits(spark.createDataFrame([(1, text, "2016-01-01")], REQUESTS), stored[1]).collect()
    assert sorted(ask("coffee the rain und"), key=repr) == sorted(ask("UND rain The coffee rain COFFEE"), key=repr)


def test_nothing_to_rank(spark, stored):
    requests, docs = stored
    assert relevance.rank_search_hits(requests, docs.limit(0)).collect() == []
    assert relevance.rank_search_hits(requests.limit(0), docs).collect() == []


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def suggestions(requests, docs):
    words = Counter(t for r in requests.select(tokenize("search_text").alias("t")).collect() for t in set(r["t"] or []))
    terms = Counter(t for r in docs.select(tokenize("ttext").alias("t")).collect() for t in set(r["t"] or []))
    out = []
    for word, n in words.items():
        if word not in terms:
            most = 0 if len(word) < 3 else 1 if len(word) < 6 else 2
            near = [(distance(word, t), -docs_, t) for t, docs_ in terms.items() if abs(len(t) - len(word)) <= most]
            best = min((x for x in near if x[0] <= most), default=None)
            out.append((word, n, best and best[2], best and best[0], best and -best[1]))
    return sorted(out)


def test_suggestions_for_stored_requests(stored):
    assert sorted(map(tuple, relevance.suggest_search_terms(*stored).collect())) == suggestions(*stored)


def test_suggestions_for_misspelt_words(spark, stored):
    terms = sorted({t for r in stored[1].select(tokenize("ttext").alias("t")).limit(200).collect() for t in r["t"] or []})
    # misspellings made up for the test: a character lost, doubled, replaced or swapped, at every place in turn
    wrong = []
    for k, t in enumerate(terms[:150]):
        i = k % len(t)
        wrong += [t[:i] + t[i + 1 :], t[:i] + t[i] + t[i:], t[:i] + "q" + t[i + 1 :], t[:i] + t[i : i + 2][::-1] + t[i + 2 :]]
    requests = spark.createDataFrame([(k, w, None) for k, w in enumerate([*wrong, None, "", "?!", "zq"])], REQUESTS)
    want = suggestions(requests, stored[1])
    assert sum(r[2] is not None for r in want) > 100
    assert sorted(map(tuple, relevance.suggest_search_terms(requests, stored[1]).collect())) == want


def test_ties_go_to_the_more_frequent_then_the_first_term(spark):
    texts = ["rain", "ruin ruin", "ruin", "main", "train"]
    docs = spark.createDataFrame([(1, t, dt.date(2016, 3, 1), 1) for t in texts], DOCS)
    requests = spark.createDataFrame([(1, "RAIN rxin", None), (2, "maim", None), (3, "xx", None), (4, "rxin", None)], REQUESTS)
    got = {r["word"]: tuple(r)[1:] for r in relevance.suggest_search_terms(requests, docs).collect()}
    assert got == {"rxin": (2, "ruin", 1, 2), "maim": (1, "main", 1, 1), "xx": (1, None, None, None)}


def test_hits_from_several_blocks(spark, stored, monkeypatch):
    monkeypatch.setattr(search_blocks, "BLOCK_DOCS", 50)
    monkeypatch.setattr(search_blocks, "BLOCK_SEARCHES", 20)
    test_most_relevant_hits_come_first(stored)
