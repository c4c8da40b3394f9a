"""Tests that shuffle parallelism scales with input size without changing results."""

import pytest

from gridlake.catalog import named_queries
from gridlake.definitions import load_sql_definition
from gridlake.operators import sizing
from gridlake.plans.etl.silver import append_readings, merge_into_silver
from gridlake.schemas import FLOW_READING, FLOWS
from gridlake.sources import files
from gridlake.sources.inputs import read_input
from tests.comparison import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    fixed_shuffle_partitions,
)
from tests.rows import flow_entry, flow_reading, frame, payload, tuples


@pytest.fixture
def checked_plan(spark, odd_dir, small_tasks):
    """Run a named query as if its inputs were large, check it against its SQL, return its plan."""

    def run_and_check(query_name: str) -> str:
        result_df = named_queries()[query_name](spark, odd_dir)
        plan = get_physical_plan(result_df)
        assert_same_table(
            result_df.toArrow(), run_sql(load_sql_definition(query_name), odd_dir)
        )
        return plan

    return run_and_check


@pytest.mark.parametrize("megabytes", [3_000, 30_000, 3_000_000])
def test_bytes_per_task_are_bounded_for_any_input_size(
    spark, odd_dir, monkeypatch, megabytes
):
    df = read_input(spark, odd_dir, "flow_readings")
    assert sizing.estimate_task_count(df) is None
    monkeypatch.setattr(files, "total_bytes", lambda *_: megabytes * 2**20)
    (n_tasks,) = fixed_shuffle_partitions(
        get_physical_plan(sizing.repartition_by_keys(df, ["zone"]))
    )
    assert megabytes * 2**20 / n_tasks <= sizing.MAX_TASK_BYTES


def test_resampling_shuffles_only_entries_with_size_based_partitions(
    checked_plan, written_plans
):
    checked_plan("hourly_resample")
    hourly_plans = [plan for plan in written_plans if "samples" in plan]
    assert [
        (plan.count("Exchange range"), len(fixed_shuffle_partitions(plan)))
        for plan in hourly_plans
    ] == [
        (1, 2),
        (1, 2),
    ]
    assert not any("REBALANCE" in plan for plan in hourly_plans)


def test_merge_shuffles_once_to_compare_and_once_to_publish(
    checked_plan, written_plans
):
    checked_plan("silver_flows_upsert")
    (merge_plan,) = (plan for plan in written_plans if "is_stored" in plan)
    (publish_plan,) = (plan for plan in written_plans if "_staging" in plan)
    for plan in (merge_plan, publish_plan):
        assert len(fixed_shuffle_partitions(plan)) == plan.count("Exchange") == 1


def test_merge_preserves_duplicates_of_keys_not_in_source(spark, lake):
    existing = [
        flow_reading("FR", 0, 1, "import", neighbour, 1.0) for neighbour in ("DE", "ES")
    ] * 2
    append_readings(frame(spark, FLOW_READING, existing), lake, FLOWS)
    incoming = [payload(1, "FR", 1, [flow_entry(0, {"DE": 2.0})])]
    merge_into_silver(frame(spark, FLOWS.payload, incoming), lake, FLOWS)
    merged = tuples(
        lake.silver_with_lineage(FLOWS).read(), "flow_zone", "power_mw", "action"
    )
    assert merged == [("DE", 2.0, "updated"), ("ES", 1.0, None), ("ES", 1.0, None)]


def test_quantiles_skip_map_side_aggregation(spark, odd_dir, request):
    query = named_queries()["flow_quantiles_approx"]
    exact_columns = ("zone", "readings", "max_mw")
    expected = tuples(query(spark, odd_dir), *exact_columns)
    request.getfixturevalue("small_tasks")
    result_df = query(spark, odd_dir)
    assert "Aggregate" not in get_physical_plan(result_df).rpartition("Exchange")[2]
    assert tuples(result_df, *exact_columns) == expected


def test_large_export_sorts_with_more_tasks_than_cores(
    spark, checked_plan, written_plans
):
    checked_plan("flows_ordered_export")
    (plan,) = written_plans
    sort_partitions, group_partitions = fixed_shuffle_partitions(plan)
    assert sort_partitions == group_partitions > spark.sparkContext.defaultParallelism
