"""Collections, snapshots, postings, JSON lines and evolving indexes: laws and round trips."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import uuid

import pytest

import brute
from postlake.operators import records as rec
from postlake.operators import search
from postlake.plans import store_jobs
from postlake.sinks import collection
from postlake.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _name():
    return "t_" + uuid.uuid4().hex[:8]


@pytest.fixture()
def loaded(spark, small_dir, tmp_path):
    name, loc = _name(), str(tmp_path / "docs")
    collection.write_collection(tables.read_table(spark, small_dir, tables.DOCS), loc)
    collection.ensure_doc_table(spark, name, loc)
    return name, loc


def test_ensure_is_idempotent_and_keeps_rows(spark, small_dir, loaded):
    name, loc = loaded
    once = _rows(collection.scan_docs(spark, name))
    collection.ensure_doc_table(spark, name, loc)
    assert _rows(collection.scan_docs(spark, name)) == once
    assert len(once) == len(brute.read_table(small_dir, "doc_index"))
    fresh = _name()
    assert collection.ensure_doc_table(spark, fresh, loc + "-new").count() == 0


def test_append_twice_doubles(spark, small_dir, loaded):
    name, _ = loaded
    before = collection.scan_docs(spark, name).count()
    batch = store_jobs.month_docs(tables.archive_lines(spark, small_dir, "2016/03/0*/*/*.json")).checkpoint(eager=True)
    n = batch.count()
    collection.append_docs(batch, name)
    collection.append_docs(batch, name)
    assert collection.scan_docs(spark, name).count() == before + 2 * n


def test_merge_by_post_is_idempotent(spark, small_dir, loaded):
    name, _ = loaded
    lines = tables.archive_lines(spark, small_dir)
    first = _rows(store_jobs.merge_into(spark, lines, name))
    second = _rows(store_jobs.merge_into(spark, lines, name))
    assert first == second
    ids = collections.Counter(r[3] for r in first if r[3] is not None)
    feed = brute.docs(small_dir)
    new_ids = {d["post_id"] for d in feed if d["post_id"] is not None}
    assert all(ids[i] == 1 for i in new_ids)
    kept = [d for d in brute.read_table(small_dir, "doc_index") if d["post_id"] is None or d["post_id"] not in new_ids]
    assert len(first) == len(kept) + len(new_ids) + sum(1 for d in feed if d["post_id"] is None)


def test_purge_removes_deleted_ids_only(spark, small_dir, loaded):
    name, _ = loaded
    lines = tables.archive_lines(spark, small_dir)
    collection.append_docs(store_jobs.month_docs(lines), name)
    before = _rows(collection.scan_docs(spark, name))
    after = _rows(store_jobs.purge_deleted(spark, lines, name))
    deleted = set()
    for _, _, r, _ in brute.records(small_dir):
        if r is not None and "delete" in r:
            v = brute.as_long(brute.get(r, "delete.status.id"))
            if v is not None:
                deleted.add(v)
    assert after == sorted((r for r in before if r[3] is None or r[3] not in deleted), key=repr)


def day_files(loc):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(loc) for f in names if f.startswith("part-")}


def made_collection(spark, tmp_path, rows, parts=1):
    """A collection of made-up documents given as (user, text, day of February, post, ms)."""
    name, loc = _name(), str(tmp_path / "made")
    made_docs(spark, rows).repartition(parts).write.partitionBy("ttimes").parquet(loc)
    collection.ensure_doc_table(spark, name, loc)
    return name, loc


def test_merge_leaves_files_of_other_days_alone(spark, tmp_path):
    name, loc = made_collection(spark, tmp_path, [(1, "a", 1, 10, 5), (1, "b", 2, 11, 5), (1, "c", 3, 12, 5), (1, "d", 3, None, 5)])
    before = day_files(loc)
    new = spark.createDataFrame([(1, "B", dt.date(2016, 2, 4), 11, 6), (2, "e", dt.date(2016, 2, 3), 13, 6)], collection.DOC_SCHEMA_DDL)
    merged = collection.merge_docs_by_post(spark, name, new, str(tmp_path / "staging"))
    got = sorted((r["ttext"], r["ttimes"].day) for r in merged.collect())
    assert got == [("B", 4), ("a", 1), ("c", 3), ("d", 3), ("e", 3)]
    assert {p for p, t in day_files(loc).items() if before.get(p) == t} == {p for p in before if "02-01" in p}


def test_repair_drops_reappended_documents_and_merges_files(spark, tmp_path):
    a, b = (1, "a", 1, 10, 5), (None, None, 1, 11, None)
    rows = [a, a, a, b, b, (1, "A", 1, 10, 5), (1, "x", 1, None, 5), (1, "x", 1, None, 5), (2, "y", 2, 12, 5), (3, "z", 3, 13, 1), (3, "z", 3, 14, 1)]
    name, loc = made_collection(spark, tmp_path, rows[:-3])
    collection.append_docs(made_docs(spark, rows[-3:]), name)
    collection.append_docs(made_docs(spark, [(3, "more", 3, 15, 1)]), name)
    before = day_files(loc)
    days = collection.repair_docs(spark, name, str(tmp_path / "staging"))
    assert [d.day for d in sorted(days)] == [1, 3]
    want = sorted(map(repr, (tuple(r) for r in made_docs(spark, [a, b, *rows[5:], (3, "more", 3, 15, 1)]).collect())))
    stored = lambda: sorted(repr(tuple(r)) for r in collection.scan_docs(spark, name).collect())
    after = day_files(loc)
    assert stored() == want and len(after) == 3
    assert [p for p in after if p in before] == [p for p in before if "02-02" in p]
    assert collection.repair_docs(spark, name, str(tmp_path / "again")) == [] and stored() == want


def made_docs(spark, rows):
    return spark.createDataFrame([(u, t, dt.date(2016, 2, d), p, m) for u, t, d, p, m in rows], collection.DOC_SCHEMA_DDL)


def test_resume_after_a_stop_between_append_and_log(spark, small_dir, tmp_path):
    log = str(tmp_path / "log")
    tables.read_table(spark, small_dir, tables.INGEST_LOG).write.parquet(log)
    before = str(tmp_path / "before")
    spark.read.parquet(log).write.parquet(before)
    lines = tables.archive_lines(spark, small_dir)
    name, loc = _name(), str(tmp_path / "docs")
    n = store_jobs.resume_ingest(spark, lines, log, name, loc).count()
    # the log of a run that stopped before it could write its last rows
    assert store_jobs.resume_ingest(spark, lines, before, name, loc).count() == 0
    assert collection.scan_docs(spark, name).count() == n


def test_resume_ingest_skips_committed_files(spark, small_dir, tmp_path):
    log = str(tmp_path / "log")
    tables.read_table(spark, small_dir, tables.INGEST_LOG).write.parquet(log)
    lines = tables.archive_lines(spark, small_dir)
    done = {r["file_path"] for r in brute.read_table(small_dir, "ingest_log") if r["status"] == "committed"}
    name, loc = _name(), str(tmp_path / "docs")
    first = store_jobs.resume_ingest(spark, lines, log, name, loc).collect()
    exp = [d for d in brute.docs(small_dir) if d["file_path"] not in done]
    assert len(first) == len(exp)
    assert store_jobs.resume_ingest(spark, lines, log, name, loc).count() == 0
    assert collection.scan_docs(spark, name).count() == len(exp)


def test_first_nine_files_keyed_per_file(spark, small_dir):
    got = collections.Counter((r["file_no"], r["user_key"], len(r["docs"])) for r in store_jobs.ingest_first_nine_files(spark, small_dir).collect())
    listing = sorted(brute.read_table(small_dir, "bucket_listing"), key=lambda r: r["path"].encode("utf-8"))[:9]
    number = {r["path"]: i + 1 for i, r in enumerate(listing)}
    exp = collections.Counter()
    for fp, _, r, _ in brute.records(small_dir):
        if r is None or fp not in number:
            continue
        if brute.is_complete(r):
            uid = brute.as_long(brute.get(r, "user.id"))
            exp[(number[fp], str(uid) if uid is not None else None, 1)] += 1
        else:
            exp[(number[fp], "000", 0)] += 1
    assert got == exp


def test_split_good_and_bad_in_one_pass(spark, small_dir, tmp_path):
    from postlake.operators import quality

    lines = tables.archive_lines(spark, small_dir)
    good, bad = store_jobs.split_good_and_bad(lines, str(tmp_path / "split"))
    assert _rows(good) == _rows(store_jobs.month_docs(lines))
    assert _rows(bad) == _rows(quality.quarantine_bad_lines(rec.parse_posts(lines, keep_value=True)))
