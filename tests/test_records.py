"""Parsing, complete posts, documents and edges: hand-built lines and the small tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import brute
from postlake.operators import records as rec

# Lines made up for the test: posts, a repost without text, a delete notice,
# null users and times, accents, and broken JSON of several kinds.
EDGE_LINES = [
    '{"id":1,"created_at":"c","user":{"id":10},"timestamp_ms":"1430440200123","text":"Hello #Spark"}',
    '{"id":2,"created_at":"c","user":{"id":10},"timestamp_ms":"1430524799999","text":"late coffee"}',
    '{"id":3,"created_at":"c","user":{"id":10},"timestamp_ms":"1430524800000","text":"sparkling water","geo":{"type":"Point","coordinates":[37.5,-122.25]},"coordinates":{"type":"Point","coordinates":[-122.25,37.5]},"place":{"bounding_box":{"coordinates":[[[-123.0,37.0],[-123.0,38.0],[-122.0,38.0],[-122.0,37.0]]]}}}',
    '{"id":4,"created_at":"c","user":{"id":20},"timestamp_ms":"1430524801000","text":"RT @ten: Hello #Spark","retweeted_status":{"user":{"id":10}}}',
    '{"id":5,"created_at":"c","user":{"id":20},"timestamp_ms":"1430524802000","text":"RT @ten: late tea","retweeted_status":{"user":{"id":10}}}',
    '{"id":6,"user":{"id":30},"timestamp_ms":"1430524803000","retweeted_status":{"user":{"id":10}}}',
    '{"id":7,"created_at":"c","user":{"id":40},"text":"no time","retweeted_status":{"user":{"id":10}}}',
    '{"id":8,"created_at":"c","user":{"id":50},"timestamp_ms":"1430440200000","text":null,"geo":null}',
    '{"id":9,"user":{"id":60},"timestamp_ms":"1430440200000","text":"Été  SPARK"}',
    '{"delete":{"status":{"id":1,"user_id":10},"timestamp_ms":"1430524900000"}}',
    '{"id":11,"created_at":"c","user":{"id":null},"timestamp_ms":"1430440200000","text":"null author"}',
    '{"id":12,"created_at":"c","user":null,"timestamp_ms":"1430440200000","text":"null user"}',
    '{"id":13,"created_at":"c","user":{"id":70},"timestamp_ms":null,"text":"null time"}',
    "{broken",
]
BAD_LINES = ["", "   ", "[1,2]", "3", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', "<html>", '{"a":1},{"b":2}']
GOOD_LINES = ['{"a":1}', ' {"a":null} ', '\t{"a":[1,{"b":2}]}\r']


def _lines(lines_df, values, path="2015/05/01/00/00.json"):
    return lines_df([(path, i + 1, v) for i, v in enumerate(values)])


def test_parse_flags_corrupt_lines(lines_df):
    df = rec.parse_posts(_lines(lines_df, BAD_LINES + GOOD_LINES))
    got = {r["line_no"]: r["corrupt"] for r in df.collect()}
    assert [got[i + 1] for i in range(len(BAD_LINES))] == [True] * len(BAD_LINES)
    assert [got[len(BAD_LINES) + i + 1] for i in range(len(GOOD_LINES))] == [False] * len(GOOD_LINES)


def test_parse_strict_raises(lines_df):
    with pytest.raises(Exception):
        rec.parse_posts(_lines(lines_df, ['{"a":1}', "{broken"]), strict=True).collect()


def test_edge_lines_complete_posts_and_docs(lines_df):
    records = rec.parse_posts(_lines(lines_df, EDGE_LINES))
    assert records.filter("corrupt").count() == 1
    complete = sorted(r["line_no"] for r in rec.complete_posts(records).collect())
    assert complete == [1, 2, 3, 4, 5, 8, 9, 11]
    docs = {r["line_no"]: r for r in rec.post_docs(records).collect()}
    assert docs[2]["ttimes"] == dt.date(2015, 5, 1)
    assert docs[3]["ttimes"] == dt.date(2015, 5, 2)
    assert docs[8]["ttext"] is None and docs[11]["usr_id"] is None
    assert docs[1]["ts_ms"] == 1430440200123


def test_edge_lines_fallback_and_keys(lines_df):
    records = rec.parse_posts(_lines(lines_df, EDGE_LINES))
    fb = {r["line_no"]: r for r in rec.fallback_docs(records).collect()}
    assert sorted(fb) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 13]
    assert fb[6]["ttext"] == "" and fb[9]["ttext"] == ""
    keyed = {r["line_no"]: r for r in rec.key_by_user(records).collect()}
    assert len(keyed) == 13
    assert {k for k, r in keyed.items() if r["user_key"] == "000"} == {6, 7, 10, 12, 13}
    assert keyed[1]["docs"][0]["ttimes"] == "05/01/2015"
    assert keyed[11]["user_key"] is None and len(keyed[11]["docs"]) == 1


def test_edge_lines_edges_and_geo(lines_df):
    records = rec.parse_posts(_lines(lines_df, EDGE_LINES))
    edges = sorted((r["author_id"], r["retweeter_id"]) for r in rec.retweet_edges(records).collect())
    assert edges == [(10, 20), (10, 20), (10, 30)]
    geo = {r["line_no"]: r["geo"] for r in rec.project_geo(records).collect()}
    assert set(geo) == {3, 8} and geo[8] is None
    assert list(geo[3]["coordinates"]) == [37.5, -122.25]
    coords = {r["line_no"]: r for r in rec.project_coordinates(records).collect()}
    assert set(coords) == {3}
    assert list(coords[3]["point"]) == [-122.25, 37.5] and len(coords[3]["bbox"][0]) == 4


def test_typed_values_reject_other_json_types(lines_df):
    vals = [
        '{"id":"7","created_at":"c","user":{"id":1.5},"timestamp_ms":1430440200000,"text":5}',
        '{"id":12345678901234567890,"created_at":"c","user":{"id":"9"},"timestamp_ms":"14304402","text":"x"}',
    ]
    records = rec.parse_posts(_lines(lines_df, vals))
    rows = sorted(rec.project_post_fields(records).collect(), key=lambda r: r["line_no"])
    assert [(r["post_id"], r["usr_id"], r["timestamp_ms"], r["text"]) for r in rows] == [
        (None, None, None, None),
        (None, None, "14304402", "x"),
    ]
    assert rec.complete_posts(records).count() == 0


def test_quarantine_reasons_partition_lines(lines_df):
    from postlake.operators.quality import quarantine_bad_lines

    records = rec.parse_posts(_lines(lines_df, EDGE_LINES), keep_value=True)
    q = {r["line_no"]: r["reason"] for r in quarantine_bad_lines(records).collect()}
    assert q == {6: "no_text", 7: "no_time", 12: "no_user", 13: "no_time", 14: "corrupt"}
    complete = rec.complete_posts(records).count()
    deletes = records.filter("is_delete").count()
    assert complete + deletes + len(q) == len(EDGE_LINES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_plain_python(spark, data_root, folder):
    from postlake.sources import tables

    d = os.path.join(data_root, folder)
    got = sorted(tuple(r) for r in rec.post_docs(rec.parse_posts(tables.archive_lines(spark, d))).collect())
    exp = sorted(
        (x["file_path"], x["line_no"], x["usr_id"], x["ttext"], x["ttimes"], x["post_id"], x["ts_ms"]) for x in brute.docs(d)
    )
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_and_edges_match_plain_python(spark, data_root, folder):
    from postlake.sources import tables

    d = os.path.join(data_root, folder)
    records = rec.parse_posts(tables.archive_lines(spark, d))
    got = {(r["file_path"], r["line_no"]): (r["corrupt"], r["is_delete"], r["post_id"]) for r in records.drop("record").collect()}
    exp = {}
    for fp, ln, r, _ in brute.records(d):
        exp[(fp, ln)] = (r is None, r is not None and "delete" in r, brute.as_long(brute.get(r, "id")) if r is not None else None)
    assert got == exp
    e = sorted((r["file_path"], r["line_no"], r["author_id"], r["retweeter_id"]) for r in rec.retweet_edges(records).collect())
    assert e == sorted((x["file_path"], x["line_no"], x["author_id"], x["retweeter_id"]) for x in brute.edges(d))


def test_preview_ids_nulls_last(lines_df):
    records = rec.parse_posts(_lines(lines_df, EDGE_LINES))
    ids = [r["id"] for r in rec.preview_ids(records, 20).collect()]
    assert ids[:12] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13]
    assert ids[12:] == [None, None]


def test_filter_present_null_values_pass(lines_df):
    records = rec.parse_posts(_lines(lines_df, EDGE_LINES))
    got = sorted(r["line_no"] for r in rec.filter_present(records, ["retweeted_status.user.id", "timestamp_ms"]).collect())
    assert got == [4, 5, 6]
    got_nn = sorted(r["line_no"] for r in rec.filter_present(records, ["text"], non_null=True).collect())
    assert 8 not in got_nn and 1 in got_nn


def test_profile_schema_counts_presence(spark, lines_df):
    from postlake.sources import archive

    # made-up records: a key always present, one sometimes null, one sometimes absent, an array
    vals = ['{"a":1,"b":null,"c":{"d":"x"},"e":[1,2]}', '{"a":2,"b":"y","e":[]}', '{"a":3,"b":"z","c":{"d":"w"}}', "{broken"]
    prof = {r["path"]: (r["type"], r["nullable"], r["records"]) for r in archive.profile_schema(spark, rec.parse_posts(_lines(lines_df, vals))).collect()}
    assert prof["a"] == ("bigint", False, 3)
    assert prof["b"] == ("string", True, 2)
    assert prof["c.d"] == ("string", True, 2)
    assert prof["e"][0] == "array" and prof["e"][2] == 2
    assert "e[]" in prof


def test_corrupt_flag_on_generated_lines(lines_df):
    import json

    from hypothesis import given, settings
    from hypothesis import strategies as st

    # generated JSON objects, then damaged on purpose: truncated, trailing text, a repeated key,
    # wrapped in an array, or left intact
    scalars = st.one_of(st.none(), st.booleans(), st.integers(-(2**63), 2**63 - 1), st.text(max_size=8))
    values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)), max_leaves=8)
    objects = st.dictionaries(st.text(max_size=5), values, max_size=4)
    damage = st.sampled_from(["none", "truncate", "trail", "repeat", "array", "pad"])

    def render(obj, how):
        text = json.dumps(obj, ensure_ascii=False)
        if how == "truncate":
            return text[: max(0, len(text) - 2)]
        if how == "trail":
            return text + " x"
        if how == "repeat" and obj:
            k = next(iter(obj))
            return text[:-1] + ", " + json.dumps(k) + ": 1}"
        if how == "array":
            return "[" + text + "]"
        if how == "pad":
            return " \t" + text + " "
        return text

    @settings(max_examples=3, deadline=None)
    @given(st.lists(st.tuples(objects, damage), min_size=30, max_size=30))
    def check(cases):
        lines = [render(o, d) for o, d in cases]
        got = {r["line_no"]: r["corrupt"] for r in rec.parse_posts(_lines(lines_df, lines)).collect()}
        assert [got[i + 1] for i in range(len(lines))] == [brute.parse(v) is None for v in lines]

    check()


def test_values_of_another_type_inside_geo_are_null(spark, lines_df):
    # made up for the test: types that the feed should not hold
    geos = ['{"type": 5, "coordinates": ["1.5", 2, 3.25, null]}', '7', 'null', '{"type": "Point"}']
    lines = lines_df([("f", i, '{"id": 1, "created_at": "x", "geo": %s}' % g) for i, g in enumerate(geos)])
    got = {r["line_no"]: r["geo"] for r in rec.project_geo(rec.parse_posts(lines)).collect()}
    assert got == {0: (None, [None, 2.0, 3.25, None]), 1: None, 2: None, 3: ("Point", None)}
