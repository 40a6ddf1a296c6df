"""Physical-plan properties that keep the jobs fast at scale."""

from __future__ import annotations

from logtide import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_runs_without_python_or_nested_loops(spark, sf001):
    text = plan(jobs.build_event_record(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BroadcastHashJoin" in text


def test_event_side_is_not_shuffled_by_enrichment(spark, sf001):
    # Only the small segment table is exchanged (broadcast); the lines flow through.
    before = plan(jobs.filter_valid_rows(spark, sf001)).count("Exchange hashpartitioning")
    after = plan(jobs.build_event_record(spark, sf001)).count("Exchange hashpartitioning")
    assert after == before


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(jobs.users_distinct(spark, sf001))
    assert "ReadSchema: struct<value:string>" in text


def test_metrics_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan(jobs.users_seen_once(spark, sf001))
    assert text.count("HashAggregate") >= 2


def test_daily_metrics_scan_the_events_once(spark, sf001):
    text = plan(jobs.daily_metrics(spark, sf001))
    assert text.count("FileScan parquet") == 1
