"""Aggregates and reports over the small tables, against plain-Python results."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import Decimal

import pytest

import brute
from postlake.operators import aggregates as agg
from postlake.operators import quality, reports
from postlake.operators import records as rec
from postlake.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    return rec.parse_posts(tables.archive_lines(spark, folder), keep_value=True)


def _groups(docs):
    g = collections.defaultdict(list)
    for d in docs:
        g[(d["usr_id"], d["ttimes"])].append(d)
    for v in g.values():
        v.sort(key=lambda d: brute.nulls_last(d["ts_ms"], d["post_id"], d["ttext"]))
    return g


def test_texts_and_first_text_per_user_day(records, folder):
    docs = rec.post_docs(records)
    g = _groups(brute.docs(folder))
    texts = {(r["usr_id"], r["ttimes"]): list(r["texts"]) for r in agg.texts_per_user_day(docs).collect()}
    assert texts == {k: [d["ttext"] for d in v] for k, v in g.items()}
    firsts = {(r["usr_id"], r["ttimes"]): (r["ttext"], r["post_id"], r["ts_ms"]) for r in agg.first_text_per_user_day(docs).collect()}
    assert firsts == {k: (v[0]["ttext"], v[0]["post_id"], v[0]["ts_ms"]) for k, v in g.items()}


def test_repost_reductions(records, folder):
    edges = rec.retweet_edges(records)
    by = collections.defaultdict(list)
    for e in brute.edges(folder):
        by[e["author_id"]].append(e["retweeter_id"])
    sums = {r["author_id"]: r["id_sum"] for r in agg.retweeter_id_sum(edges).collect()}
    exp = {a: (Decimal(sum(x for x in v if x is not None)) if any(x is not None for x in v) else None) for a, v in by.items()}
    assert sums == exp
    lists = {r["author_id"]: (list(r["retweeters"]), r["n"]) for r in agg.retweeters_per_author(edges).collect()}
    assert lists == {a: (sorted(x for x in v if x is not None), sum(x is not None for x in v)) for a, v in by.items()}
    mins = {r["author_id"]: r["min_retweeter"] for r in agg.min_retweeter(edges).collect()}
    assert mins == {a: min((x for x in v if x is not None), default=None) for a, v in by.items()}


def test_word_count_and_docs_per_user(spark, records, folder):
    wc = {r["word"]: r["count"] for r in agg.word_count(tables.archive_lines(spark, folder)).collect()}
    exp = collections.Counter(p for r in brute.read_lines(folder) for p in r["value"].split(" "))
    assert wc == dict(exp)
    per = {r["user_key"]: r["n"] for r in agg.docs_per_user(rec.key_by_user(records)).collect()}
    exp_n = collections.Counter()
    keys = set()
    for _, _, r, _ in brute.records(folder):
        if r is None:
            continue
        if brute.is_complete(r):
            uid = brute.as_long(brute.get(r, "user.id"))
            k = str(uid) if uid is not None else None
            exp_n[k] += 1
            keys.add(k)
        else:
            keys.add("000")
    assert per == {k: exp_n.get(k, 0) for k in keys}


def test_daily_activity(records, folder):
    got = {r["day"]: tuple(r)[1:] for r in reports.daily_feed_activity(records).collect()}
    acc = collections.defaultdict(lambda: [0, 0, 0, set(), set()])
    for _, _, r, _ in brute.records(folder):
        if r is None:
            continue
        if brute.is_complete(r):
            a = acc[brute.day_of(r["timestamp_ms"])]
            a[0] += 1
            a[1] += int("retweeted_status" in r)
            uid, pid = brute.as_long(brute.get(r, "user.id")), brute.as_long(brute.get(r, "id"))
            if uid is not None:
                a[3].add(uid)
            if pid is not None:
                a[4].add(pid)
        if "delete" in r:
            ts = brute.as_str(brute.get(r, "delete.timestamp_ms"))
            if brute.usable_time(ts) and len(ts) >= 10:
                acc[brute.day_of(ts)][2] += 1
    assert got == {d: (a[0], a[1], a[2], len(a[3]), len(a[4])) for d, a in acc.items()}


def test_dedupe_versions_and_file_report(records, folder):
    dd = {r["post_id"]: (r["file_path"], r["line_no"], r["versions"]) for r in reports.dedupe_post_versions(records).collect()}
    exp = {}
    for d in brute.docs(folder):
        if d["post_id"] is None:
            continue
        cur = exp.get(d["post_id"])
        key = (d["file_path"], d["line_no"])
        if cur is None:
            exp[d["post_id"]] = (key, 1)
        else:
            exp[d["post_id"]] = (max(cur[0], key), cur[1] + 1)
    assert dd == {k: (v[0][0], v[0][1], v[1]) for k, v in exp.items()}
    rep = {r["file_path"]: r for r in quality.validate_archive_files(records).collect()}
    for fp, r in rep.items():
        assert r["corrupt"] + r["incomplete"] + r["posts"] + r["deletes"] == r["lines"]
    seen = collections.defaultdict(set)
    repeated = collections.Counter()
    for row in sorted(brute.read_lines(folder), key=lambda x: (x["file_path"], x["line_no"])):
        if row["value"] in seen[row["file_path"]]:
            repeated[row["file_path"]] += 1
        seen[row["file_path"]].add(row["value"])
    assert {k: v["repeated"] for k, v in rep.items()} == {k: repeated.get(k, 0) for k in seen}


def test_top_terms_and_hashtags(records, folder):
    dd = reports.dedupe_post_versions(records, extras=True)
    top = collections.defaultdict(list)
    for r in reports.top_terms_per_day(dd).collect():
        top[r["ttimes"]].append((r["rank"], r["term"], r["posts"]))
    latest = {}
    for d in brute.docs(folder):
        if d["post_id"] is not None:
            k = (d["file_path"], d["line_no"])
            if d["post_id"] not in latest or latest[d["post_id"]][0] < k:
                latest[d["post_id"]] = (k, d)
    per = collections.defaultdict(collections.Counter)
    for _, d in latest.values():
        if d["ttext"] is not None:
            for t in set(brute.tokens(d["ttext"])):
                per[d["ttimes"]][t] += 1
    for day, cnt in per.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert sorted(top[day]) == [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    tags = {(r["ttimes"], r["tag"]): r["uses"] for r in reports.hashtag_counts_per_day(dd).collect()}
    assert all(t == t.lower() for _, t in tags)


def test_mutual_and_top_reposted(records, folder):
    edges = brute.edges(folder)
    pairs = collections.Counter((e["author_id"], e["retweeter_id"]) for e in edges
                                if e["author_id"] is not None and e["retweeter_id"] is not None and e["author_id"] != e["retweeter_id"])
    exp = {}
    for (a, b), n in pairs.items():
        if a < b and (b, a) in pairs:
            exp[(a, b)] = (n, pairs[(b, a)])
        elif a > b and (b, a) in pairs:
            exp[(b, a)] = (pairs[(b, a)], n)
    got = {(r["a"], r["b"]): (r["a_by_b"], r["b_by_a"]) for r in reports.mutual_retweeters(rec.retweet_edges(records)).collect()}
    assert got == exp
    top = reports.top_reposted_authors(rec.retweet_edges(records, with_day=True)).collect()
    per = collections.defaultdict(collections.Counter)
    for e in edges:
        if e["author_id"] is not None:
            per[e["day"]][e["author_id"]] += 1
    for r in top:
        assert per[r["day"]][r["author_id"]] == r["reposts"]
    for day, cnt in per.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        got_day = sorted((r["rank"], r["author_id"]) for r in top if r["day"] == day)
        assert got_day == [(i + 1, a) for i, (a, _) in enumerate(ranked)]


def test_late_arrivals(records, folder):
    got = {r["arrival_day"]: tuple(r)[1:] for r in reports.late_arrival_report(records).collect()}
    acc = collections.defaultdict(lambda: [0, 0, None, 0])
    for fp, _, r, _ in brute.records(folder):
        if not brute.is_complete(r):
            continue
        ms = brute.millis(r["timestamp_ms"])
        if ms is None:
            continue
        y, mo, d, h, mi = (int(x) for x in fp.replace(".json", "").split("/")[-5:])
        start = dt.datetime(y, mo, d, h, mi, tzinfo=dt.timezone.utc)
        fm = int(start.timestamp() * 1000)
        lag = fm + 60000 - ms
        a = acc[start.date()]
        a[0] += 1
        a[1] += lag > 120000
        a[2] = lag if a[2] is None else max(a[2], lag)
        a[3] += brute.day_of(r["timestamp_ms"]) != start.date()
    assert got == {k: tuple(v) for k, v in acc.items()}


def test_listing_audit(spark, folder):
    got = {r["path"]: (r["lines"], r["line_bytes"], r["status"]) for r in quality.listing_audit(
        tables.read_table(spark, folder, tables.LISTING), tables.archive_lines(spark, folder)).collect()}
    lines = collections.defaultdict(lambda: [0, 0])
    for r in brute.read_lines(folder):
        lines[r["file_path"]][0] += 1
        lines[r["file_path"]][1] += len(r["value"].encode("utf-8")) + 1
    for row in brute.read_table(folder, "bucket_listing"):
        n, b = lines.get(row["path"], [0, 0])
        status = "partial" if not row["path"].endswith(".json") else "empty" if row["size"] == 0 else "mismatch" if row["size"] != b else "ok"
        assert got[row["path"]] == (n, b, status)


def test_retweeter_lists_with_and_without_repeats(spark):
    edges = spark.createDataFrame(
        [(1, 5), (1, 3), (1, 5), (1, None), (2, None), (None, 7), (None, 7)], "author_id bigint, retweeter_id bigint"
    )
    rep = {r["author_id"]: (list(r["retweeters"]), r["n"]) for r in agg.retweeters_per_author(edges).collect()}
    dis = {r["author_id"]: (list(r["retweeters"]), r["n"]) for r in agg.retweeters_per_author(edges, distinct=True).collect()}
    assert rep == {1: ([3, 5, 5], 3), 2: ([], 0), None: ([7, 7], 2)}
    assert dis == {1: ([3, 5], 2), 2: ([], 0), None: ([7], 1)}


def test_heavy_posters(records, folder):
    got = {(r["ttimes"], r["rank"]): (r["usr_id"], r["posts"], r["share"]) for r in reports.heavy_posters_per_day(rec.post_docs(records)).collect()}
    per = collections.defaultdict(collections.Counter)
    for d in brute.docs(folder):
        if d["usr_id"] is not None:
            per[d["ttimes"]][d["usr_id"]] += 1
    exp = {}
    for day, cnt in per.items():
        total = sum(cnt.values())
        for i, (u, n) in enumerate(sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:10]):
            exp[(day, i + 1)] = (u, n, n / total)
    assert got.keys() == exp.keys()
    for k, (u, n, share) in exp.items():
        assert got[k][:2] == (u, n) and abs(got[k][2] - share) < 1e-12


def test_delete_lag(records, folder):
    got = {r["ttimes"]: (r["deleted"], r["notices"], r["max_lag_ms"], r["median_lag_ms"]) for r in reports.delete_lag_per_day(records).collect()}
    latest, dels = {}, collections.defaultdict(list)
    for fp, ln, r, _ in brute.records(folder):
        if r is None:
            continue
        pid = brute.as_long(brute.get(r, "id"))
        if brute.is_complete(r) and pid is not None:
            if pid not in latest or latest[pid][0] < (fp, ln):
                latest[pid] = ((fp, ln), brute.millis(r["timestamp_ms"]), brute.day_of(r["timestamp_ms"]))
        if "delete" in r:
            did = brute.as_long(brute.get(r, "delete.status.id"))
            ms = brute.millis(brute.as_str(brute.get(r, "delete.timestamp_ms")))
            if did is not None and ms is not None:
                dels[did].append(ms)
    per = collections.defaultdict(list)
    notices = collections.Counter()
    for pid, (_, ms, day) in latest.items():
        if ms is not None and dels.get(pid):
            per[day].append(min(dels[pid]) - ms)
            notices[day] += len(dels[pid])
    assert {d: v[:3] for d, v in got.items()} == {d: (len(l), notices[d], max(l)) for d, l in per.items()}
    for d, l in per.items():
        xs = sorted(l)
        m = got[d][3]
        assert sum(1 for x in xs if x < m) <= 0.5 * len(xs) + 1 and sum(1 for x in xs if x <= m) >= 0.5 * len(xs) - 1
