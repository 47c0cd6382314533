"""Physical plans: one parse per message, size-checked broadcast, pushed filters, no Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventroute.plans import activity_jobs, common, host_jobs
from eventroute.plans import topic_jobs as TJ


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_parse_per_message(spark, small):
    routed = common.routed_positions(spark, small)
    df = routed.filter((F.col("error_reason").isNull()) & F.col("date").isNotNull() & (F.length("record") > 2))
    plan = _optimized(df)
    assert plan.count("parseJson") == 1
    assert plan.count("regexp_extract") <= 2


@pytest.mark.parametrize("job", [host_jobs.critical_log_load_context, activity_jobs.host_sessions])
def test_ordered_reports_read_routed_rows_from_storage(spark, small, job):
    plan = _optimized(job(spark, small))
    assert "parseJson" not in plan and "parquet" not in plan


def test_mapping_is_broadcast_after_size_check(spark, small):
    plan = _physical(common.routed_positions(spark, small).select("error_reason"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_no_python_evaluation(spark, small):
    for df in (common.routed_deliveries(spark, small), TJ.offset_gaps(spark, small)):
        plan = _physical(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_topic_filter_reaches_scan(spark, small):
    plan = _physical(TJ.topic_bounded_read(spark, small, "cdrs"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,cdrs)]" in plan
