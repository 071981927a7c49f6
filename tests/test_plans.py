"""Physical plans: one JSON parse per line, pruned scans, partial aggregation, bounded ranking, no Python."""

from __future__ import annotations

from postlake.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small_dir):
    plan = _plan(batch.search_first_texts(spark, small_dir))
    assert plan.count("parseJson") == 1
    assert "ReadSchema: struct<value:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_min" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_batch_search_plan(spark, small_dir):
    plan = _plan(batch.batch_search_requests(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "WindowGroupLimit [token" in plan  # a word's hits are cut before they meet the requests


def test_reports_parse_once(spark, small_dir):
    for job in (batch.daily_feed_activity, batch.top_reposted_authors, batch.late_arrival_report, batch.retweeter_id_sum):
        plan = _plan(job(spark, small_dir))
        assert plan.count("parseJson") == 1, job.__name__
        assert "Python" not in plan, job.__name__
