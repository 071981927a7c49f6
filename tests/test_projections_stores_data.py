"""Projections, per-record times, places, tags and hash updates on the small tables, against plain Python."""

from __future__ import annotations

import collections
import os

import pytest

import brute
from postlake.operators import aggregates as agg
from postlake.operators import records as rec
from postlake.operators import reports
from postlake.plans import batch
from postlake.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def recs(spark, folder):
    return rec.parse_posts(tables.archive_lines(spark, folder))


def test_record_times(spark, folder):
    got = {(r["file_path"], r["line_no"]): (r["raw"], r["seconds"]) for r in batch.epoch_seconds(spark, folder).collect()}
    days = {(r["file_path"], r["line_no"]): r["day"] for r in batch.utc_day(spark, folder).collect()}
    exp, exp_days = {}, {}
    for fp, ln, r, _ in brute.records(folder):
        if r is None:
            continue
        raw = brute.as_str(brute.get(r, "timestamp_ms"))
        if raw is None:
            raw = brute.as_str(brute.get(r, "delete.timestamp_ms"))
        secs = int(raw[:10]) if raw is not None and len(raw) >= 10 and all("0" <= c <= "9" for c in raw[:10]) else None
        exp[(fp, ln)] = (raw, secs)
        exp_days[(fp, ln)] = brute.day_of(raw) if secs is not None else None
    assert got == exp
    assert days == exp_days


def test_fallback_and_keys(recs, folder):
    fb = {(r["file_path"], r["line_no"]): (r["usr_id"], r["ttext"]) for r in rec.fallback_docs(recs).collect()}
    keys = {(r["file_path"], r["line_no"]): (r["user_key"], [tuple(d) for d in r["docs"]]) for r in rec.key_by_user(recs).collect()}
    exp_fb, exp_keys = {}, {}
    for fp, ln, r, _ in brute.records(folder):
        if r is None:
            continue
        if brute.present(r, "user.id"):
            text = brute.as_str(brute.get(r, "text")) if "created_at" in r else ""
            exp_fb[(fp, ln)] = (brute.as_long(brute.get(r, "user.id")), text)
        if brute.is_complete(r):
            uid = brute.as_long(brute.get(r, "user.id"))
            day = brute.day_of(r["timestamp_ms"]).strftime("%m/%d/%Y")
            exp_keys[(fp, ln)] = (str(uid) if uid is not None else None, [(uid, brute.as_str(r["text"]), day)])
        else:
            exp_keys[(fp, ln)] = ("000", [])
    assert fb == exp_fb
    assert keys == exp_keys


def test_typed_scan_and_projections(recs, folder):
    typed = {(r["file_path"], r["line_no"]): r for r in rec.scan_posts_typed(recs).collect()}
    fields = {(r["file_path"], r["line_no"]): tuple(r)[2:] for r in rec.project_post_fields(recs).collect()}
    exp_fields = {}
    n = 0
    for fp, ln, r, _ in brute.records(folder):
        if r is None:
            continue
        n += 1
        t = typed[(fp, ln)]
        assert t["id"] == brute.as_long(brute.get(r, "id"))
        assert t["user_id"] == brute.as_long(brute.get(r, "user.id"))
        assert t["author_id"] == brute.as_long(brute.get(r, "retweeted_status.user.id"))
        assert t["deleted_id"] == brute.as_long(brute.get(r, "delete.status.id"))
        assert (t["has_user_id"], t["has_time"], t["has_text"]) == (
            brute.present(r, "user.id"), brute.present(r, "timestamp_ms"), brute.present(r, "text"))
        if "created_at" in r:
            exp_fields[(fp, ln)] = (brute.as_long(brute.get(r, "id")), brute.as_long(brute.get(r, "user.id")),
                                    brute.as_str(brute.get(r, "timestamp_ms")), brute.as_str(brute.get(r, "text")))
    assert len(typed) == n
    assert fields == exp_fields


def test_places_and_tags(recs, folder):
    dd = reports.dedupe_post_versions(recs, extras=True)
    geo = {(r["ttimes"], r["country_code"]): (r["posts"], r["points"]) for r in reports.geo_posts_per_place(dd).collect()}
    tags = {(r["ttimes"], r["tag"]): (r["uses"], r["posts"]) for r in reports.hashtag_counts_per_day(dd).collect()}
    latest = {}
    for fp, ln, r, _ in brute.records(folder):
        if brute.is_complete(r) and brute.as_long(brute.get(r, "id")) is not None:
            pid = brute.as_long(brute.get(r, "id"))
            if pid not in latest or latest[pid][0] < (fp, ln):
                latest[pid] = ((fp, ln), r)
    exp_geo = collections.defaultdict(lambda: [0, 0])
    exp_tags = collections.defaultdict(lambda: [0, set()])
    for pid, (_, r) in latest.items():
        day = brute.day_of(r["timestamp_ms"])
        cc = brute.as_str(brute.get(r, "place.country_code"))
        if cc is not None:
            exp_geo[(day, cc)][0] += 1
            pt = brute.get(r, "coordinates.coordinates")
            exp_geo[(day, cc)][1] += isinstance(pt, list)
        hs = brute.get(r, "entities.hashtags")
        if isinstance(hs, list):
            for h in hs:
                if isinstance(h, dict) and isinstance(h.get("text"), str):
                    k = (day, h["text"].lower())
                    exp_tags[k][0] += 1
                    exp_tags[k][1].add(pid)
    assert geo == {k: tuple(v) for k, v in exp_geo.items()}
    assert tags == {k: (v[0], len(v[1])) for k, v in exp_tags.items()}


def test_thread_roots_on_archive(spark, folder):
    got = {r["post_id"]: (r["root"], r["depth"], r["missing_parent"]) for r in batch.reply_thread_roots(spark, folder).collect()}
    latest = {}
    for fp, ln, r, _ in brute.records(folder):
        if brute.is_complete(r) and brute.as_long(brute.get(r, "id")) is not None:
            pid = brute.as_long(brute.get(r, "id"))
            if pid not in latest or latest[pid][0] < (fp, ln):
                latest[pid] = ((fp, ln), brute.as_long(brute.get(r, "in_reply_to_status_id")))
    parent = {k: v[1] for k, v in latest.items()}
    exp = {}
    for p in parent:
        cur, depth, seen = p, 0, {p}
        while parent.get(cur) is not None and parent[cur] in parent:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                break
            seen.add(cur)
        exp[p] = (cur, depth, parent.get(cur) is not None and parent[cur] not in parent)
    assert got == exp


def test_inferred_table_keeps_every_record(spark, folder):
    t = batch.scan_json_inferred(spark, folder)
    n = sum(1 for _, _, r, _ in brute.records(folder) if r is not None)
    assert t.count() == n
    assert {"id", "text", "timestamp_ms", "user", "delete"} <= set(t.columns)
    ids = sorted((r["id"] for r in t.select("id").collect() if r["id"] is not None))
    exp = sorted(v for v in (brute.as_long(brute.get(r, "id")) for _, _, r, _ in brute.records(folder) if r is not None) if v is not None)
    assert ids == exp
