"""Streaming jobs: files land in two waves with a restart in between; final tables equal the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlake.operators import aggregates as agg
from postlake.operators import quality, search
from postlake.operators import records as rec
from postlake.operators.reports import dedupe_post_versions
from postlake.plans import store_jobs
from postlake.sources import tables
from postlake.streaming import jobs


class Landing:
    """Lands the small archive table file by file, in key order, into a folder."""

    def __init__(self, data_dir, folder):
        self.folder = folder
        os.makedirs(folder)
        t = pq.read_table(os.path.join(data_dir, "feed_lines.parquet"), columns=["file_path", "line_no", "value"])
        t = t.sort_by([("file_path", "ascending"), ("line_no", "ascending")])
        keys = sorted(set(t.column("file_path").to_pylist()))
        self.parts = [t.filter(pa.compute.equal(t.column("file_path"), k)) for k in keys]
        self.n = 0

    def land(self, upto):
        while self.n < min(upto, len(self.parts)):
            p = os.path.join(self.folder, f"f{self.n:05d}.parquet")
            pq.write_table(self.parts[self.n], p)
            os.utime(p, (1_600_000_000 + self.n, 1_600_000_000 + self.n))
            self.n += 1


def run_twice(spark, landing, start):
    landing.land(len(landing.parts) // 2)
    jobs.drain(start(jobs.line_stream(spark, landing.folder)))
    landing.land(len(landing.parts))
    jobs.drain(start(jobs.line_stream(spark, landing.folder)))


@pytest.fixture()
def landing(small_dir, tmp_path):
    return Landing(small_dir, str(tmp_path / "landing"))


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_ingest_docs_exactly_once(spark, small_dir, landing, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_twice(spark, landing, lambda s: jobs.ingest_docs(s, out, ck))
    got = spark.read.parquet(out).select(*rec.DOC_COLUMNS)
    exp = store_jobs.month_docs(tables.archive_lines(spark, small_dir))
    assert _sorted(got.collect()) == _sorted(exp.collect())


def test_quarantine_and_dedupe(spark, small_dir, landing, tmp_path):
    q, qck = str(tmp_path / "q"), str(tmp_path / "qck")
    d, dck = str(tmp_path / "d"), str(tmp_path / "dck")

    def start(s):
        jobs.drain(jobs.quarantine(s, q, qck))
        return jobs.dedupe_posts(s, d, dck)

    run_twice(spark, landing, start)
    lines = tables.archive_lines(spark, small_dir)
    exp_q = quality.quarantine_bad_lines(rec.parse_posts(lines, keep_value=True))
    assert _sorted(spark.read.parquet(q).select("file_path", "line_no", "reason", "value").collect()) == _sorted(exp_q.collect())
    docs = rec.post_docs(rec.parse_posts(lines)).filter("post_id is not null").collect()
    first = {}
    for r in docs:
        if r["post_id"] not in first or (r["file_path"], r["line_no"]) < (first[r["post_id"]]["file_path"], first[r["post_id"]]["line_no"]):
            first[r["post_id"]] = r
    got = {r["post_id"]: (r["file_path"], r["line_no"]) for r in jobs.read_deduped(spark, d).collect()}
    assert jobs.read_deduped(spark, d).count() == len(first)
    assert got == {k: (v["file_path"], v["line_no"]) for k, v in first.items()}


def test_windowed_activity_within_lateness_bound(spark, small_dir, landing, tmp_path):
    import collections

    import brute

    out, ck = str(tmp_path / "w2"), str(tmp_path / "w2ck")
    start = lambda s: jobs.windowed_activity(s, out, ck)
    run_twice(spark, landing, start)
    # a post made up for the test, of the year 2100, closes all windows before it
    last = '{"id": 1, "timestamp_ms": "4102444800000", "text": "end", "user": {"id": 1}}'
    pq.write_table(pa.table({"file_path": ["end"], "line_no": pa.array([1], pa.int64()), "value": [last]}), os.path.join(landing.folder, "last.parquet"))
    jobs.drain(start(jobs.line_stream(spark, landing.folder)))
    written = spark.read.parquet(out).select(F.unix_timestamp("window_start").alias("w"), "posts", "users").collect()
    got = {r["w"]: (r["posts"], r["users"]) for r in written}
    assert len(got) == len(written)  # each window once
    # exact counts, and per window the posts that arrived over an hour behind the largest time seen before them
    posts = collections.Counter()
    users = collections.defaultdict(set)
    late = collections.Counter()
    max_seen = None
    lines = sorted(brute.read_lines(small_dir), key=lambda r: (r["file_path"], r["line_no"]))
    for row in lines:
        r = brute.parse(row["value"])
        if not brute.is_complete(r):
            continue
        secs = int(r["timestamp_ms"][:10])
        w = secs - secs % 600
        posts[w] += 1
        uid = brute.as_long(brute.get(r, "user.id"))
        if uid is not None:
            users[w].add(uid)
        if max_seen is not None and secs < max_seen - 3600:
            late[w] += 1
        max_seen = secs if max_seen is None else max(max_seen, secs)
    for w, n in posts.items():
        if late[w] == 0:
            assert got[w] == (n, len(users[w]))
        elif w in got:
            p, u = got[w]
            assert 0 <= n - p <= late[w] and 0 <= len(users[w]) - u <= late[w]


def test_ingest_with_quarantine_one_parse(spark, small_dir, landing, tmp_path):
    docs, bad, ck = str(tmp_path / "docs"), str(tmp_path / "bad"), str(tmp_path / "ck")
    run_twice(spark, landing, lambda s: jobs.ingest_with_quarantine(s, docs, bad, ck))
    lines = tables.archive_lines(spark, small_dir)
    exp_docs = store_jobs.month_docs(lines)
    exp_bad = quality.quarantine_bad_lines(rec.parse_posts(lines, keep_value=True))
    assert _sorted(spark.read.parquet(docs).select(*rec.DOC_COLUMNS).collect()) == _sorted(exp_docs.collect())
    assert _sorted(spark.read.parquet(bad).select("file_path", "line_no", "reason", "value").collect()) == _sorted(exp_bad.collect())


def test_ingest_with_quarantine_keeps_no_whole_records(spark, tmp_path, monkeypatch):
    # made-up lines: a post with much that no document needs, and one without a user
    post = '{"id": 1, "timestamp_ms": "1456790400000", "text": "hi", "user": {"id": 2}, "more": "' + "x" * 5000 + '"}'
    rows = [("a.json", 1, post), ("a.json", 2, '{"id": 3}')]
    spark.createDataFrame(rows, jobs.LINES_SCHEMA).write.parquet(str(tmp_path / "in"))
    kept = []
    frame = type(spark.range(0))
    persist = frame.persist

    def measured(df, *args):
        kept.extend(df.select(F.length(F.to_json(F.struct("*")))).collect())
        return persist(df, *args)

    monkeypatch.setattr(frame, "persist", measured)
    docs, bad = str(tmp_path / "docs"), str(tmp_path / "bad")
    jobs.drain(jobs.ingest_with_quarantine(jobs.line_stream(spark, str(tmp_path / "in"), 9), docs, bad, str(tmp_path / "ck")))
    assert len(kept) == 2 and all(r[0] < 1000 for r in kept)
    assert [tuple(r) for r in spark.read.parquet(docs).select("usr_id", "ttext", "post_id").collect()] == [(2, "hi", 1)]
    assert [tuple(r) for r in spark.read.parquet(bad).select("file_path", "line_no", "reason", "value").collect()] == [("a.json", 2, "no_user", '{"id": 3}')]


def test_late_files_are_flagged_once_with_counts_over_all_lines(spark, small_dir, tmp_path):
    import brute

    lines = brute.read_lines(small_dir)
    want: dict = {}
    for d in brute.docs(small_dir):
        minute = dt.datetime.strptime(d["file_path"], "%Y/%m/%d/%H/%M.json").replace(tzinfo=dt.timezone.utc)
        lag = int(minute.timestamp()) * 1000 + 60_000 - d["ts_ms"] if d["ts_ms"] is not None else 0
        if lag > 3_600_000:
            n, most = want.get(d["file_path"], (0, 0))
            want[d["file_path"]] = n + 1, max(most, lag)
    source, out, state = (str(tmp_path / x) for x in ("late", "out", "state"))
    os.makedirs(source)
    for k in range(3):  # each file's lines come in three pieces
        piece = [r for r in lines if r["line_no"] % 3 == k]
        pq.write_table(pa.Table.from_pylist(piece, pa.schema([("file_path", pa.string()), ("line_no", pa.int64()), ("value", pa.string())])), f"{source}/{k}.parquet")
        jobs.drain(jobs.late_arrival_alerts(jobs.line_stream(spark, source), out, state))
    assert want and {r["file_path"]: (r["late_lines"], r["max_lag_ms"]) for r in jobs.read_late_files(spark, out).collect()} == want
    assert sorted(r["file_path"] for r in jobs.read_late_alerts(spark, out).collect()) == sorted(want)


POST = '{"id": %d, "text": "%s", "timestamp_ms": "1456790400000", "created_at": "x", "user": {"id": 7}, "retweet_count": %d}'
NOTICE = '{"delete": {"status": {"id": %d, "user_id": 7}}}'


def test_current_posts_equal_the_batch_result(spark, small_dir, landing, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_twice(spark, landing, lambda s: jobs.current_posts(s, out, ck))
    records = rec.parse_posts(tables.archive_lines(spark, small_dir))
    want = dedupe_post_versions(records).join(rec.deleted_post_ids(records).distinct(), "post_id", "left_anti")
    got = jobs.read_current_posts(spark, out)
    assert got.columns == ["post_id", "usr_id", "ttext", "ttimes", "ts_ms", "retweet_count", "favorite_count"]
    assert got.count() > 0 and _sorted(got.collect()) == _sorted(want.select(*got.columns).collect())


def test_a_delete_is_final_whenever_it_comes(spark, tmp_path):
    # made-up posts, one list for each file
    files = [
        [POST % (1, "old", 1), POST % (2, "goes", 0), NOTICE % 3, "{broken"],
        [NOTICE % 2, POST % (3, "too late", 0), POST % (1, "new", 2)],
        [POST % (2, "again", 5), POST % (4, "first", 0), POST % (4, "second", 1), NOTICE % 99, NOTICE % 3],
        [POST % (3, "and again", 6), POST % (5, "gone at once", 0), NOTICE % 5],
    ]
    source, out, ck = (str(tmp_path / name) for name in ("in", "out", "ck"))
    os.makedirs(source)
    for k, lines in enumerate(files):
        table = pa.table({"file_path": [f"f{k}"] * len(lines), "line_no": pa.array(range(len(lines)), pa.int64()), "value": lines})
        pq.write_table(table, f"{source}/f{k}.parquet")
        os.utime(f"{source}/f{k}.parquet", (1_600_000_000 + k,) * 2)
        if k == 1:
            jobs.drain(jobs.current_posts(jobs.line_stream(spark, source), out, ck))
            jobs.compact_current_posts(spark, out, f"{out}-compact")
    jobs.drain(jobs.current_posts(jobs.line_stream(spark, source), f"{out}-compact", ck))
    got = {(r["post_id"], r["ttext"], r["retweet_count"]) for r in jobs.read_current_posts(spark, f"{out}-compact").collect()}
    assert got == {(1, "new", 2), (4, "second", 1)}


def test_alerts_of_a_post_that_comes_again(spark, tmp_path):
    import json

    # posts made up for the test: one comes again as it was, then with another text
    post = lambda text: json.dumps({"id": 7, "timestamp_ms": "1457000000000", "text": text, "user": {"id": 1}, "created_at": "x"})
    source, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(source)
    requests = spark.createDataFrame([(1, "rain or sun", "2016-01-01"), (2, "snow", "2016-01-01"), (3, "snow", "2017-01-01")], "request_id bigint, search_text string, search_date string")
    for n, text in enumerate(["rain today", "rain today", "sun and snow"]):
        pq.write_table(pa.table({"file_path": [f"f{n}"], "line_no": pa.array([1], pa.int64()), "value": [post(text)]}), f"{source}/{n}.parquet")
        jobs.drain(jobs.search_alerts(jobs.line_stream(spark, source), requests, out, ck))
    assert sorted(map(tuple, jobs.read_alerts(spark, out).collect())) == [(1, 7, "f0"), (2, 7, "f2")]
    assert spark.read.format("statestore").load(ck).count() == 1  # the post, not its matches
