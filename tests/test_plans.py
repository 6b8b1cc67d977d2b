"""Physical plans: pushdown, pruning, broadcast only when small, one shuffle per fold, no Python."""

from __future__ import annotations

import pytest

from tagtrail.operators import scans as S
from tagtrail.plans import bags, dashboard, inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(test_data_root):
    return f"{test_data_root}/sf0.001"


def test_hub_filter_reaches_the_parquet_scan(spark, data_dir):
    plan = plan_text(dashboard.located_bags_at_hub(spark, data_dir))
    assert "PushedFilters: [IsNotNull(airport_code), EqualTo(airport_code,QHB)]" in plan


def test_arrival_cutoff_reaches_the_parquet_scan(spark, data_dir):
    plan = plan_text(bags.bag_state_as_of(spark, data_dir))
    assert "LessThan(broker_ts," in plan


def test_detail_rows_broadcast_the_small_airport_table(spark, data_dir):
    plan = plan_text(dashboard.located_bags(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_rate_report_reads_only_two_columns(spark, data_dir):
    plan = plan_text(dashboard.delayed_lost_rate(spark, data_dir))
    assert "ReadSchema: struct<airport_code:string,status:string>" in plan


def test_fold_is_one_shuffle_with_partial_aggregation(spark, data_dir):
    plan = plan_text(bags.rebuild_bag_state(spark, data_dir))
    assert plan.count("hashpartitioning(baggage_id") == 1
    assert "partial_max_by" in plan


def test_no_python_in_any_job(spark, data_dir):
    jobs = [
        bags.rebuild_bag_state, bags.refreshed_bags, bags.scan_ingest_counts, bags.bag_state_changes,
        bags.late_arriving_scans, dashboard.current_airport_map_points, dashboard.dashboard_refresh,
    ]
    for job in jobs:
        plan = plan_text(job(spark, data_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_each_message_is_parsed_once(spark, data_dir):
    plan = plan_text(S.valid_scans(S.decode_scans(inputs.scan_messages(spark, data_dir))))
    assert plan.count("parseJson") == 1
