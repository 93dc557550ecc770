"""Shared rides and forecasts: hand-made cases, and what is learned against simple guesses."""

from __future__ import annotations

import datetime
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabcorpus.plans import forecasts, rides
from cabcorpus.plans.trips import clean_trips

SCHEMA = ("trip_id string, start_datetime string, end_datetime string, start_longitude float, start_latitude float, "
          "end_longitude float, end_latitude float, cost float")


def trip(trip_id, start, north_km=0.0, end_north_km=0.0, cost=9.5, lat=40.7999):
    degrees = math.degrees(1 / 6371.0)
    return (trip_id, f"2015-{start}", "2015-12-31 00:00:00", -73.9999, lat + north_km * degrees, -73.9, lat - 0.05 + end_north_km * degrees, cost)


def test_partners_over_cell_and_slot_borders(spark):
    rows = [trip("a", "03-01 10:25:00"), trip("a", "03-01 10:25:00"), trip("a", "03-01 10:26:00", cost=8.0),  # re-sent, corrected
            trip("b", "03-01 10:35:00", 0.9, 0.2),  # beyond the borders of the cell and of the half hour
            trip("c", "03-01 10:35:00", -0.2, 0.8), trip("d", "03-01 10:36:01"),  # too late for all but b and c
            trip("far", "03-01 10:25:00", 1.1), trip("elsewhere", "03-01 10:25:00", 0.0, 7.0)]
    found = {r.trip_id: (r.partners, r.best_partner) for r in rides.shareable_trips(spark.createDataFrame(rows, SCHEMA)).collect()}
    # b and c are 1.1 km apart at their starts; "far" starts 0.2 km from b.
    assert found == {"a": (2, "c"), "b": (3, "far"), "c": (2, "a"), "d": (2, "c"), "far": (1, "b")}


def test_equal_partners_give_the_smallest_id(spark):
    rows = [trip(t, "03-01 10:00:00") for t in ("z", "é", "Z", "y")]
    found = {r.trip_id: (r.partners, r.best_partner, r.gap_km) for r in rides.shareable_trips(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"z": (3, "Z", 0.0), "é": (3, "Z", 0.0), "Z": (3, "y", 0.0), "y": (3, "Z", 0.0)}


def test_a_crowd_gives_one_row_a_trip(monkeypatch):
    """All pairs of a crowd are counted in its task, in blocks, and not passed on one by one."""
    monkeypatch.setattr(rides, "PAIRS_AT_ONCE", 1000)
    crowd = [{"tile": tile, "own": i != 7, "trip_id": f"{tile}-{i:03}", "several": False, "at": i, "start_longitude": -73.9, "start_latitude": 40.7,
              "end_longitude": -73.8, "end_latitude": 40.6} for tile in (1, 2) for i in range(300)]
    batches = [pa.RecordBatch.from_pylist(crowd[i:i + 70]) for i in range(0, len(crowd), 70)]
    found = [r for b in rides.find_partners(1.0, 600)(iter(batches)) for r in b.to_pylist()]
    assert {(r["trip_id"], r["partner"], r["partners"]) for r in found} == {
        (c["trip_id"], f"{c['tile']}-{'001' if c['trip_id'].endswith('000') else '000'}", 299) for c in crowd if c["own"]}
    assert len(found) == 598


def test_trips_are_copied_only_near_a_border_of_time(spark, monkeypatch):
    """Each trip is sent to one task, wherever it starts, unless partners may start in the next tile."""
    def rows_received(near_km, seconds):
        def count(batches):
            for b in batches:
                yield pa.RecordBatch.from_pydict({"trip_id": b["trip_id"], "partner": b["tile"].cast("string"),
                                                  "gap_km": [0.0] * len(b), "partners": [1] * len(b)})
        return count

    monkeypatch.setattr(rides, "find_partners", rows_received)
    rows = [trip("corner", "03-01 10:25:00"), trip("inside", "03-01 10:25:00", lat=40.75), trip("late", "03-01 11:55:00", lat=40.75)]
    found = {r.trip_id: r.partners for r in rides.shareable_trips(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"corner": 1, "inside": 1, "late": 2}


def test_rows_of_a_trip_count_once_and_are_gathered_once(spark):
    rows = [trip("a", "03-01 10:00:00")] * 3 + [trip("a", "03-01 10:05:00", 0.1), trip("a", "03-02 10:00:00")]  # re-sent, corrected twice
    rows += [trip("b", "03-01 10:02:00", 0.2)] * 2 + [trip("c", "03-02 10:01:00", 0.5)] * 2 + [trip("b", "03-02 10:01:00", 0.3)]
    found = rides.shareable_trips(spark.createDataFrame(rows, SCHEMA))
    assert {r.trip_id: (r.partners, r.best_partner, round(r.gap_km, 2)) for r in found.collect()} == {
        "a": (2, "b", 0.1), "b": (2, "a", 0.1), "c": (2, "b", 0.2)}
    exchanges = rides.shareable_trips(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert exchanges.count("Exchange hashpartitioning") == 4  # by trip, by tile, by pair, and by trip again


def test_each_trip_has_its_turn_once_beside_all_its_neighbours():
    trips = sorted((tile, tile * 1000 + i * i % 997) for tile in (1, 2, 5) for i in range(400))
    trips += [(6, 6000)] * 150 + [(6, 6010)] * 3 + [(6, 6011)]  # many at the same moment
    for size in (1, 7, 100, 2000):
        batches = [pa.RecordBatch.from_pydict({"tile": [t for t, _ in part], "at": [a for _, a in part]}, pa.schema({"tile": pa.int64(), "at": pa.int64()}))
                   for part in [[], *(trips[i:i + size] for i in range(0, len(trips), size)), []]]
        had = []
        for table, turn in rides.in_turn(iter(batches), 10):
            there = list(zip(table["tile"].to_pylist(), table["at"].to_pylist()))
            for (tile, at), now in zip(there, turn):
                if now:
                    had.append((tile, at))
                    near = [a for t, a in there if t == tile and abs(a - at) <= 10]
                    assert len(near) == sum(t == tile and abs(a - at) <= 10 for t, a in trips)
        assert had == trips


@pytest.mark.parametrize("job", [rides.trip_flows, rides.shareable_trips, forecasts.pickup_forecast])
def test_no_trips_give_no_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fares_beat_the_median_and_ignore_what_is_not_known_yet(spark, medium_dir, scratch_dir):
    trips = spark.read.parquet(f"{medium_dir}/trips.parquet")
    found = forecasts.fare_estimates(trips, f"{scratch_dir}/fares").toPandas()
    earlier = clean_trips(trips).where("start_datetime < '2015-06-01'").select("cost").toPandas()["cost"]
    assert len(found) == clean_trips(trips).where("start_datetime >= '2015-06-01'").count() > 500
    assert (found["estimate"] - found["cost"]).abs().median() <= 0.8 * (earlier.median() - found["cost"]).abs().median()

    model = forecasts.PipelineModel.load(f"{scratch_dir}/fares")
    same = [trip("a", "06-02 10:00:00", cost=1.0), trip("b", "06-02 10:00:00", cost=5000.0)]
    estimates = {r.estimate for r in forecasts.estimate_fares(forecasts.with_fare_features(spark.createDataFrame(same, SCHEMA)), model).collect()}
    assert len(estimates) == 1 and all(map(math.isfinite, estimates))


def test_no_earlier_trip_gives_no_fare(spark, scratch_dir):
    later = spark.createDataFrame([trip("a", "06-02 10:00:00")], SCHEMA)
    assert forecasts.fare_estimates(later, f"{scratch_dir}/fares").count() == 0


def test_forecast_of_a_steady_cell(spark):
    """One trip each Monday at nine, one cell that is new in the week, one last seen in the odd first days."""
    monday = datetime.datetime(2015, 1, 5, 9)
    rows = [trip(f"m{i}", f"{monday + datetime.timedelta(weeks=i):%m-%d %H:%M:%S}") for i in range(26)]
    rows += [trip("new", "06-25 09:00:00", lat=41.5), trip("old", "01-02 09:00:00", lat=42.5)]
    found = forecasts.pickup_forecast(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == 2 * 168 and set(found["cell_lat"]) == {4079, 4250}
    busy = found[found["forecast"] > 0]
    assert [str(t) for t in busy["hour_start"]] == ["2015-06-29 09:00:00"] and found["trips"].sum() == 1
    assert busy["forecast"].iloc[0] == pytest.approx(1.0) and busy["trips"].iloc[0] == 1


def test_forecast_ignores_the_week_and_beats_the_week_before(spark, medium_dir):
    trips = spark.read.parquet(f"{medium_dir}/trips.parquet")
    key = ["cell_lon", "cell_lat", "hour_start"]
    found = forecasts.pickup_forecast(trips).toPandas().set_index(key).sort_index()
    without = forecasts.pickup_forecast(trips.where("start_datetime < '2015-06-24'")).toPandas().set_index(key).sort_index()
    assert found["forecast"].equals(without["forecast"]) and without["trips"].sum() == 0 < found["trips"].sum()
    before = clean_trips(trips).where(F.col("start_datetime").between("2015-06-17", "2015-06-24")).select(
        F.floor(F.col("start_longitude").cast("double") * 100).alias(key[0]), F.floor(F.col("start_latitude").cast("double") * 100).alias(key[1]),
        F.date_trunc("hour", F.col("start_datetime").cast("timestamp_ntz") + F.expr("interval 7 days")).cast("timestamp_ntz").alias(key[2]))
    naive = before.groupBy(*key).count().toPandas().set_index(key)["count"].reindex(found.index, fill_value=0)
    assert ((found["forecast"] - found["trips"]) ** 2).sum() <= 0.75 * ((naive - found["trips"]) ** 2).sum()
