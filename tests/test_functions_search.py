"""Time and text functions, and word search against plain-Python results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from postlake.functions import text as ftext
from postlake.functions import time as ftime
from postlake.operators import search
from postlake.sources import tables


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_time_functions_ignore_session_zone(spark, zone):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("1430524799999",), ("1430524800000",), ("143052480",), ("14305248x0000",), (None,), ("999999999000",)], "raw string"
        )
        rows = df.select(
            ftime.epoch_seconds("raw").alias("s"), ftime.utc_day("raw").alias("d"), ftime.utc_day_us("raw").alias("us"),
            F.unix_seconds(ftime.utc_timestamp("raw")).alias("ts"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert [r["s"] for r in rows] == [1430524799, 1430524800, None, None, None, 9999999990]
    assert [r["d"] for r in rows][:2] == [dt.date(2015, 5, 1), dt.date(2015, 5, 2)]
    assert [r["us"] for r in rows][:2] == ["05/01/2015", "05/02/2015"]
    assert [r["ts"] for r in rows][:2] == [1430524799, 1430524800]
    assert rows[5]["d"].year == 2286


def test_file_minute_millis(spark):
    df = spark.createDataFrame([("2016/03/01/00/05.json",), ("x/2016/03/01/23/59.json",), ("2016/02/30/00/00.json",), ("notes.txt",)], "p string")
    got = [r[0] for r in df.select(ftime.file_minute_millis("p")).collect()]
    assert got == [1456790700000, 1456876740000, None, None]


def test_tokenize_and_split(spark):
    # made-up texts covering hashtags, mentions, URLs, apostrophes, accents and scripts
    texts = ["Hello #Spark @ana", "https://x.example/a-b", "don't STOP. u.s.", "İSTANBUL ΟΔΟΣ", "東京タワー 夜", "  a  b ", "", None, "!!!"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(ftext.tokenize("t").alias("k"), ftext.split_words("t").alias("s")).collect()
    for t, r in zip(texts, rows):
        assert (list(r["k"]) if r["k"] is not None else None) == brute.tokens(t)
        assert (list(r["s"]) if r["s"] is not None else None) == (t.split(" ") if t is not None else None)


def _brute_search(docs, text, since, size=25):
    q = set(brute.tokens(text) or [])
    hits = [d for d in docs if d["ttimes"] >= since and d["ttext"] is not None and q & set(brute.tokens(d["ttext"]))]
    hits.sort(key=lambda d: brute.nulls_last(d["ttimes"], d["post_id"], d["usr_id"], d["ttext"]))
    return [(d["usr_id"], d["ttext"], d["ttimes"]) for d in hits[:size]], len(hits)


@pytest.mark.parametrize("text,since", [("coffee rain", dt.date(2016, 2, 10)), ("Café  TRAIN #Derby", dt.date(2016, 2, 1)), ("!!!", dt.date(2016, 2, 1))])
def test_search_docs_and_postings_match_plain_python(spark, small_dir, text, since):
    docs_df = tables.read_table(spark, small_dir, tables.DOCS)
    exp, n = _brute_search(brute.read_table(small_dir, "doc_index"), text, since)
    got = [tuple(r) for r in search.search_docs(docs_df, text, since).collect()]
    assert got == exp
    via_postings = [tuple(r) for r in search.search_postings(spark, docs_df, search.build_postings(docs_df), text, since).collect()]
    assert via_postings == got
    from postlake.operators.aggregates import count_hits

    assert count_hits(docs_df, text, since).first()["hits"] == n


def test_search_is_case_and_order_blind(spark, small_dir):
    docs_df = tables.read_table(spark, small_dir, tables.DOCS)
    a = search.search_docs(docs_df, "rain coffee", "2016-02-01").collect()
    b = search.search_docs(docs_df, "COFFEE Rain", "2016-02-01").collect()
    assert a == b


def _brute_requests(data_dir):
    import re

    docs = brute.read_table(data_dir, "doc_index")
    out, counts = {}, {}
    for req in brute.read_table(data_dir, "search_requests"):
        d = req["search_date"]
        since = None
        if d is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
            try:
                since = dt.date.fromisoformat(d)
            except ValueError:
                since = None
        toks = brute.tokens(req["search_text"]) if req["search_text"] is not None else []
        if since is None or not toks:
            counts[req["request_id"]] = 0
            continue
        hits, n = _brute_search(docs, req["search_text"], since)
        counts[req["request_id"]] = n
        out[req["request_id"]] = hits
    return out, counts


def test_batch_requests_and_hit_counts_match_plain_python(spark, small_dir):
    req = tables.read_table(spark, small_dir, tables.REQUESTS)
    docs_df = tables.read_table(spark, small_dir, tables.DOCS)
    exp_hits, exp_counts = _brute_requests(small_dir)
    got = {}
    for r in search.batch_search_requests(req, docs_df).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], (r["usr_id"], r["ttext"], r["ttimes"])))
    got = {k: [h for _, h in sorted(v)] for k, v in got.items()}
    assert got == {k: v for k, v in exp_hits.items() if v}
    counts = {r["request_id"]: r["hits"] for r in search.search_hit_counts(req, docs_df).collect()}
    assert counts == exp_counts


def test_match_any_field_searches_values_not_keys(spark):
    # made-up readings
    probes = spark.createDataFrame(
        [(1, '{"depth":4,"buoy":613}'), (2, '{"depth":"613","buoy":9}'), (3, '{"buoy":6130}')],
        "probe_id bigint, body string",
    )
    assert [r["probe_id"] for r in search.match_any_field(probes, "613").collect()] == [1, 2]
    assert search.match_any_field(probes, "buoy").count() == 0


def test_since_date_prunes_partitions(spark, small_dir, tmp_path):
    from postlake.sinks import collection

    path = str(tmp_path / "docs")
    collection.write_collection(tables.read_table(spark, small_dir, tables.DOCS), path)
    df = search.since_date(spark.read.parquet(path), "2016-02-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ttimes" in plan
    exp = sum(1 for d in brute.read_table(small_dir, "doc_index") if d["ttimes"] >= dt.date(2016, 2, 15))
    assert df.count() == exp


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tokens_json_and_preview_on_tables(spark, data_root, folder):
    import json
    import os

    from postlake.plans import batch

    d = os.path.join(data_root, folder)
    docs = brute.read_table(d, "doc_index")
    got = sorted((r["ttext"], tuple(r["tokens"]) if r["tokens"] is not None else None) for r in batch.tokenize(spark, d).collect()
                 if r["ttext"] is not None)
    exp = sorted((x["ttext"], tuple(brute.tokens(x["ttext"]))) for x in docs if x["ttext"] is not None)
    assert got == exp
    back = sorted((tuple(json.loads(r["json"])[k] for k in ("usr_id", "ttext", "ttimes", "post_id", "ts_ms")) for r in batch.docs_to_json(spark, d).collect()), key=repr)
    assert back == sorted(((x["usr_id"], x["ttext"], x["ttimes"].isoformat(), x["post_id"], x["ts_ms"]) for x in docs), key=repr)
    ids = [r["id"] for r in batch.preview_ids(spark, d).collect()]
    all_ids = [brute.as_long(brute.get(r, "id")) if r is not None else None for _, _, r, _ in brute.records(d)]
    assert ids == sorted(all_ids, key=lambda v: (v is None, v or 0))[:20]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_flagship_matches_plain_python(spark, data_root, folder):
    import os

    from postlake.plans import batch

    d = os.path.join(data_root, folder)
    groups = {}
    for x in brute.docs(d):
        k = (x["usr_id"], x["ttimes"])
        key = brute.nulls_last(x["ts_ms"], x["post_id"], x["ttext"])
        if k not in groups or key < groups[k][0]:
            groups[k] = (key, x)
    firsts = [v[1] for v in groups.values()]
    exp, _ = _brute_search(firsts, batch.FLAGSHIP_TEXT, batch.FLAGSHIP_SINCE)
    got = [tuple(r) for r in batch.search_first_texts(spark, d).collect()]
    assert got == exp


def test_tokens_and_pieces_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # generated texts from long-assigned characters of several scripts (the JVM's and Python's
    # Unicode tables differ only for characters added recently): letters, marks, digits,
    # punctuation, spaces and symbols
    ranges = [(0x20, 0x7E), (0xC0, 0x24F), (0x300, 0x36F), (0x370, 0x3FF), (0x400, 0x4FF), (0x5D0, 0x5EA),
              (0x620, 0x64A), (0x660, 0x669), (0x3040, 0x30FF), (0x4E00, 0x4E80), (0x2010, 0x2027), (0x1F600, 0x1F64F)]
    alphabet = st.sampled_from("".join(chr(c) for a, b in ranges for c in range(a, b + 1)) + "’\u00a0\t")

    @settings(max_examples=3, deadline=None)
    @given(st.lists(st.text(alphabet=alphabet, max_size=40), min_size=40, max_size=40))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select(ftext.tokenize("t").alias("k"), ftext.split_words("t").alias("s")).collect()
        for t, r in zip(texts, rows):
            assert list(r["k"]) == brute.tokens(t)
            assert " ".join(r["s"]) == t

    check()
