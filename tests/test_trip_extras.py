"""Trip jobs whose answer is not one fixed table: de-duplication (any
version of a re-sent trip may win), estimates with an error bound, the
lossless CSV ingest and the schema-guessing read."""

from __future__ import annotations

import csv
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabcorpus.plans import trip_estimates, trip_lines, trip_quality, trips
from cabcorpus.sources.files import scan_csv_inferred
from cabcorpus.streaming import trips as streaming_trips
from helpers import duckdb_over

FOLDERS = ["small_dir", "odd_dir"]
TRIP_COLUMNS = ["trip_id", "start_datetime", "end_datetime", "start_longitude", "start_latitude",
                "end_longitude", "end_latitude", "cost"]


def assert_one_input_row_per_id(result, source):
    assert result.columns == TRIP_COLUMNS
    assert result.count() == source.select("trip_id").distinct().count()
    assert result.select("trip_id").distinct().count() == result.count()
    assert result.exceptAll(source.select(*TRIP_COLUMNS)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_trips(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    source = spark.read.parquet(f"{data_dir}/trips.parquet")
    assert_one_input_row_per_id(trip_quality.run_dedup_trips(spark, data_dir), source)


@pytest.mark.parametrize("folder", FOLDERS)
def test_streaming_trip_dedup(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    source = spark.read.parquet(f"{data_dir}/trips.parquet")
    assert_one_input_row_per_id(streaming_trips.run_streaming_trip_dedup(spark, data_dir), source)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_distance_quantiles_within_rank_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = trips.run_trip_vendor_join(spark, data_dir).toPandas()
    got = trip_estimates.run_approx_distance_quantiles_by_vendor(spark, data_dir).toPandas()
    groups = {k: g["distance_km"].sort_values().to_numpy()
              for k, g in pairs.groupby(pairs["vendor"].fillna("\0null"))}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        values = groups[row.vendor if row.vendor is not None else "\0null"]
        n = len(values)
        assert row.trips == n
        for q, estimate in ((0.5, row.p50_km), (0.9, row.p90_km), (0.99, row.p99_km)):
            low = (values < estimate).sum() + 1
            high = (values <= estimate).sum()
            assert high >= low, "estimate is not one of the vendor's distances"
            assert high >= (q - 0.01) * n and low <= (q + 0.01) * n + 1


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_sampled_centroid_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    full = {r.hour: r for r in trips.run_hourly_trip_stats(spark, data_dir).collect()}
    centroid = {r.hour: r for r in trips.run_hourly_pickup_centroid(spark, data_dir).collect()}
    got = trip_estimates.run_sampled_hourly_pickup_centroid(spark, data_dir).collect()
    for row in got:
        n = full[row.hour].trips
        assert abs(row.sampled - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
        if row.sampled >= 100:
            assert abs(row.longitude - centroid[row.hour].longitude) <= 0.02
            assert abs(row.latitude - centroid[row.hour].latitude) <= 0.02


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "medium_dir"])
def test_distinct_trips_per_day_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = duckdb_over(data_dir).execute("""
        SELECT CAST(try_strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_date,
               count(DISTINCT trip_id) AS n
        FROM trips
        WHERE regexp_full_match(start_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(start_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        GROUP BY 1""").df()
    expected = {d.date(): n for d, n in zip(pd.to_datetime(exact["pickup_date"]), exact["n"])}
    got = {r.pickup_date: r.distinct_trips for r in trip_estimates.run_approx_distinct_trips_per_day(
        spark, data_dir).collect()}
    assert set(got) == set(expected)
    for day, n in expected.items():
        assert abs(got[day] - n) <= 0.05 * n


DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")


def _number(field):
    return float(field) if field is not None and DECIMAL.match(field) else None


def _ingested_by_hand(lines: pd.DataFrame) -> list[tuple]:
    rows = []
    for line_no, line in sorted(zip(lines["line_no"], lines["line"])):
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = next(csv.reader([text]))
        fields = (fields + [None] * 8)[:8]
        rows.append((int(line_no), *fields[:3], *[_number(f) for f in fields[3:]]))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_trip_lines(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = trip_lines.run_ingest_trip_lines(spark, data_dir)
    assert got.columns == ["line_no", *TRIP_COLUMNS]
    assert dict(got.dtypes)["cost"] == "float"
    expected = _ingested_by_hand(pd.read_parquet(f"{data_dir}/trip_lines.parquet"))
    actual = sorted(tuple(r) for r in got.collect())
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a[:4] == e[:4], (a, e)
        for x, y in zip(a[4:], e[4:]):
            if y is None or x is None:
                assert x is None and y is None, (a, e)
            elif math.isnan(y):
                assert math.isnan(x)
            else:
                assert x == pytest.approx(y, rel=1e-6, abs=1e-6), (a, e)


def test_ingest_refuses_an_existing_destination(spark, small_dir, scratch_dir):
    lines = spark.read.parquet(f"{small_dir}/trip_lines.parquet")
    dest = f"{scratch_dir}/trips"
    trip_lines.ingest_trip_lines(lines, dest)
    with pytest.raises(Exception):
        trip_lines.ingest_trip_lines(lines, dest)


def test_inferred_schema_keeps_every_non_empty_line(spark, small_dir):
    got = trip_lines.run_infer_trip_line_schema(spark, small_dir)
    assert got.columns[:8] == TRIP_COLUMNS
    lines = spark.read.parquet(f"{small_dir}/trip_lines.parquet")
    non_empty = lines.where(F.regexp_replace("line", "\r$", "") != "").count()
    assert got.count() == non_empty


def test_ingest_of_text_files_keeps_empty_fields_apart_from_missing_ones(spark, scratch_dir):
    # Lines made up for the test.
    lines = ['1,,2015-01-01 00:10:00,-73.9,40.7,-73.8,40.8,5.5', ',"a,,b",', '"",x', '3,"",y,,,,,1.0,extra,,', '', '4']
    with open(f"{scratch_dir}/delivery.csv", "w") as f:
        f.write("\n".join(lines))
    got = trip_lines.ingest_trip_files(spark, f"{scratch_dir}/delivery.csv", f"{scratch_dir}/trips").collect()
    assert [tuple(r)[:3] for r in got] == [("1", "", "2015-01-01 00:10:00"), ("", "a,,b", ""), ("", "x", None),
                                           ("3", "", "y"), ("4", None, None)]
    assert [r.cost for r in got] == [5.5, None, None, 1.0, None]


def test_no_single_short_line_decides_about_inferred_columns(spark, scratch_dir):
    with open(f"{scratch_dir}/delivery.csv", "w") as f:
        f.write("1,2\n3,2015-01-01 00:00:00,1.5\n99999999999,x,2\n")
    got = scan_csv_inferred(spark, f"{scratch_dir}/delivery.csv", ["a", "b", "c"])
    assert dict(got.dtypes) == {"a": "bigint", "b": "string", "c": "double"}
    assert [r.c for r in got.collect()] == [None, 1.5, 2.0]


def test_quotes_in_a_line(spark):
    # Lines made up for the test.
    many = '""' * 50_000
    lines = {'"a,""b""",x,y': ('a,"b"', "x", "y"), '1,,2015-01-01 00:10:00,-73.9,"40.7': ("1", "", "2015-01-01 00:10:00"),
             '5" disc,,z': ('5" disc', "", "z"), '"open,to the end': ("open,to the end", None, None), '"a"b"c",d': ('ab"c"', "d", None),
             f'"{many}",e,"{many}': ('"' * 50_000, "e", '"' * 50_000), f"1,2,3,{'a' * 9}{many}": ("1", "2", "3"), '"","",': ("", "", "")}
    table = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    found = {r.line_no: (r.trip_id, r.start_datetime, r.end_datetime) for r in trip_lines.parse_trip_lines_csv(table).collect()}
    assert found == dict(enumerate(lines.values()))
