"""Stores and the archive's records in cases that a clean or emptied input brings. All lines are made up."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from postlake.functions.time import millis_or_null
from postlake.operators import graph
from postlake.operators import records as rec
from postlake.plans.store_jobs import split_good_and_bad
from postlake.sinks import collection

POST = '{"id":%d,"text":"t","timestamp_ms":"1456790427123","user":{"id":1}}'


@pytest.mark.parametrize(("lines", "docs", "bad"), [([POST % 1, POST % 2], 2, 0), (["{", "<html>"], 0, 2)])
def test_archive_with_only_good_or_only_bad_lines(spark, lines_df, tmp_path, lines, docs, bad):
    good, rest = split_good_and_bad(lines_df([("f", k, v) for k, v in enumerate(lines)]), str(tmp_path / "split"))
    assert (good.count(), rest.count()) == (docs, bad)


@pytest.mark.parametrize("deleted", [[1, 2, 3], [1, 2]])
def test_deleted_posts_stay_deleted_when_a_day_empties(spark, tmp_path, deleted):
    day = lambda d: datetime.date(2016, 2, d)
    rows = [(1, "a", day(1), 1, 5), (1, "b", day(1), 2, 5), (2, "c", day(2), 3, 5)]
    docs = spark.createDataFrame(rows, "usr_id long, ttext string, ttimes date, post_id long, ts_ms long")
    path, name = str(tmp_path / "docs"), f"purged_{len(deleted)}"
    collection.write_collection(docs, path)
    collection.ensure_doc_table(spark, name, path)
    collection.purge_posts(spark, name, spark.createDataFrame([(i,) for i in deleted], "post_id long"), str(tmp_path / "staging"))
    left = {3} - set(deleted)
    assert {r["post_id"] for r in collection.scan_docs(spark, name).collect()} == left
    assert {r["post_id"] for r in spark.read.schema(docs.schema).parquet(path).collect()} == left


def test_text_after_the_object_makes_a_line_corrupt(lines_df):
    values = ['{"id":1}', ' {"id":1} ', '{"id":1}] {"b":2}', '{"id":1},{"b":2}', '{"id":1} x', '{"id":1},5] {}']
    got = rec.parse_posts(lines_df([("f", k, v) for k, v in enumerate(values)])).orderBy("line_no").collect()
    assert [r["corrupt"] for r in got] == [False, False, True, True, True, True]


def test_milliseconds_are_digits_only(spark):
    df = spark.createDataFrame([("1456790427123",), ("1456790427123\n",), ("",)], "v string")
    assert [r[0] for r in df.select(millis_or_null(F.col("v"))).collect()] == [1456790427123, None, None]


def test_a_long_chain_is_one_component(spark):
    ids = list(range(1500))
    random.Random(1).shuffle(ids)
    pairs = [x for a, b in zip(ids, ids[1:]) for x in ((a, b), (b, a))]
    links = spark.createDataFrame(pairs, "src long, dst long").checkpoint()
    found = graph.connected_components(links.select(F.col("src").alias("user_id")), links)
    assert found.select("component").distinct().collect() == [(0,)] and found.count() == 1500
