"""Physical plans: no Python evaluation, no shuffle of flights, pushdown and partial aggregation."""

import os
from aeroflux.plans import event_jobs, flight_jobs, flight_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(event_jobs.filter_event_time_range(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan or (
        "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan)


def test_window_stats_aggregate_partially_and_prune_columns(spark, data_root):
    plan = plan_of(event_jobs.sliding_window_stats(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_avg" in plan and "partial_count" in plan
    assert "event_data" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "EvalPython" not in plan


def test_sliding_windows_are_made_after_the_only_shuffle_of_events(spark, data_root):
    for job in (event_jobs.sliding_window_stats, event_jobs.route_delay_windows):
        plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
        assert plan.count("hashpartitioning") == 1 and "Expand" not in plan
        assert plan.index("partial_avg") < plan.index("hashpartitioning")


def test_repeated_flight_rows_are_found_by_hash_before_they_are_compared(spark, data_root):
    plan = plan_of(flight_reports.duplicate_flight_rows_report(spark, os.path.join(data_root, "sf0.001")))
    assert plan.index("partial_count") < plan.index("LeftSemi")


def test_flights_look_up_clock_shifts(spark, data_root):
    plan = plan_of(flight_jobs.dst_day_time_shift(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("BroadcastHashJoin") == 3  # two airports and the shifts
