"""Jobs with a DuckDB statement of their result: both sides must give the same multiset of rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from postlake.plans import batch

CASES = [
    ("since_date", batch.since_date, batch.SINCE_DATE_SQL),
    ("limit_hits", batch.limit_hits, batch.LIMIT_HITS_SQL),
    ("select_fields", batch.select_fields, batch.SELECT_FIELDS_SQL),
    ("split_words", batch.split_words, batch.SPLIT_WORDS_SQL),
    ("word_count", batch.word_count, batch.WORD_COUNT_SQL),
    ("first_files", batch.first_files, batch.FIRST_FILES_SQL),
    ("listing_audit", batch.listing_audit, batch.LISTING_AUDIT_SQL),
]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_statement(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    got = sorted((_norm(tuple(r)) for r in job(spark, d).collect()), key=repr)
    exp = sorted((_norm(tuple(r)) for r in _duck(d, sql)), key=repr)
    assert got == exp
