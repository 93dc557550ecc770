"""The physical plans keep the shapes the jobs rely on at scale: filters and
column pruning reach the Parquet scan, per-key winners are reduced before
the shuffle, and each lookup uses the join strategy it names."""

from __future__ import annotations

import contextlib
import io

from cabcorpus.plans import complaints, trip_estimates, trip_tables, trips


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_centroid_pushes_validity_into_the_scan(spark, small_dir):
    plan = plan_of(trips.run_hourly_pickup_centroid(spark, small_dir))
    for pushed in ("GreaterThan(start_longitude,-80.0)", "LessThan(end_latitude,46.0)", "GreaterThan(cost,0.0)"):
        assert pushed in plan
    read_schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema:"))
    assert "trip_id" not in read_schema


def test_centroid_combines_partial_averages_before_the_exchange(spark, small_dir):
    plan = plan_of(trips.run_hourly_pickup_centroid(spark, small_dir))
    assert "partial_avg" in plan


def test_longest_trip_keeps_only_winners_per_task(spark, small_dir):
    plan = plan_of(trips.run_longest_trip_per_vendor(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lookup_strategies(spark, small_dir):
    broadcast = plan_of(trip_tables.run_vendor_trip_lookup_broadcast(spark, small_dir))
    sort_merge = plan_of(trip_tables.run_vendor_trip_lookup_sort_merge(spark, small_dir))
    assert "BroadcastHashJoin" in broadcast
    assert "SortMergeJoin" in sort_merge and "BroadcastHashJoin" not in sort_merge


def test_distinct_per_day_merges_sketches_after_partial_aggregation(spark, small_dir):
    plan = plan_of(trip_estimates.run_approx_distinct_trips_per_day(spark, small_dir))
    assert "partial_hll_sketch_agg" in plan


def test_word_counts_combine_in_each_task(spark, small_dir):
    plan = plan_of(complaints.run_complaint_word_counts(spark, small_dir))
    assert "partial_count" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
