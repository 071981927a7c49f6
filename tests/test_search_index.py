"""The stored search index gives the hits of a scan, for all requests and for single searches."""

from __future__ import annotations

import os
import re

import pytest

from postlake.operators import search, search_blocks
from postlake.plans import store_jobs
from postlake.sinks import search_index
from postlake.sources import tables


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def test_requests_get_the_hits_of_a_scan(spark, folder):
    docs = store_jobs.first_docs_per_user_day(tables.archive_lines(spark, folder))
    requests = tables.read_table(spark, folder, tables.REQUESTS)
    want = rows(search.batch_search_requests(requests, docs))
    assert want and rows(store_jobs.search_published_index(spark, folder)) == want


@pytest.fixture(scope="module")
def index(spark, data_root, tmp_path_factory):
    docs = tables.read_table(spark, os.path.join(data_root, "odd"), tables.DOCS)
    path = str(tmp_path_factory.mktemp("index") / "docs")
    search_index.publish(docs, path)  # with repeated documents and null fields
    return docs, path


@pytest.mark.parametrize("size", [1, 25, 100, 5000])
@pytest.mark.parametrize("text", ["coffee rain", "a the i und", "?!", None])
def test_single_searches_in_order(spark, index, text, size):
    docs, path = index
    got = [tuple(r) for r in search_index.find(spark, path, text, "2016-02-10", size).collect()]
    assert got == [tuple(r) for r in search.search_docs(docs, text, "2016-02-10", size).collect()]


def test_requests_beyond_the_stored_depth(spark, index, data_root):
    docs, path = index
    requests = tables.read_table(spark, os.path.join(data_root, "odd"), tables.REQUESTS)
    size = search_index.DEPTH + 50
    assert rows(search_index.answer_requests(spark, path, requests, size)) == rows(search.batch_search_requests(requests, docs, size))


def test_terms_and_days_reach_the_scan(spark, index):
    plan = search_index.find(spark, index[1], "coffee rain", "2016-02-10")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*ttimes[^]]*>= 2016-02-10", plan)
    assert re.search(r"PushedFilters: \[[^]]*In\(term, \[coffee,rain\]\)", plan)


def test_an_index_without_documents(spark, index, tmp_path):
    path = str(tmp_path / "none")
    search_index.publish(index[0].limit(0), path)
    assert search_index.find(spark, path, "coffee", "2016-02-10").collect() == []


def test_hits_are_counted_once(spark, folder):
    docs = tables.read_table(spark, folder, tables.DOCS)
    requests = tables.read_table(spark, folder, tables.REQUESTS)
    matches = search.request_matches(requests, docs).select("request_id", "_row").distinct().groupBy("request_id").count()
    want = {r["request_id"]: r["count"] for r in matches.collect()}
    got = {r["request_id"]: r["hits"] for r in search.search_hit_counts(requests, docs).collect()}
    assert want and got == {r["request_id"]: want.get(r["request_id"], 0) for r in requests.collect()}


def test_hits_of_several_blocks_add_up(spark, folder, monkeypatch):
    monkeypatch.setattr(search_blocks, "BLOCK_DOCS", 50)
    monkeypatch.setattr(search_blocks, "BLOCK_SEARCHES", 20)
    test_hits_are_counted_once(spark, folder)
