"""Trip lookups by vendor row and the date-partitioned trip table.

The lookup joins a bounded slice of the vendor table (the first ``n`` rows
by key) with the whole, uncleaned trip table, once per join strategy:

* ``broadcast``: the slice (at most ``n`` rows, a bound known from the
  ``limit``) is copied to every task; the trip table is scanned in place and
  never shuffled.
* ``sort_merge``: both sides are exchanged and sorted on ``trip_id`` by a
  per-query hint; no session setting is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.functions.datetime import parse_strict_datetime
from cabcorpus.operators.relational import join_broadcast, join_sort_merge
from cabcorpus.plans.trips import TRIP_COLUMNS, VALID_TRIPS_SQL, clean_trips
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import read_table, write_parquet

LOOKUP_ROWS = 100
JOIN_STRATEGIES = ("broadcast", "sort_merge")


def first_vendor_rows(vendors: DataFrame, n: int = LOOKUP_ROWS) -> DataFrame:
    """The first ``n`` vendor rows by trip_id, then vendor with NULL first.

    ``orderBy().limit()`` plans as a per-task top-``n`` and a merge of at most
    ``n`` rows per task: no global sort of the vendor table.
    """
    return (vendors.select("trip_id", "vendor")
            .orderBy(F.col("trip_id").asc(), F.col("vendor").asc_nulls_first())
            .limit(n))


def vendor_trip_lookup(trips: DataFrame, vendors: DataFrame, strategy: str = "broadcast",
                       n: int = LOOKUP_ROWS) -> DataFrame:
    """All trip rows of the first ``n`` vendor rows, every matching pair.

    Columns: trip_id, vendor, then the other trip columns as stored.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {', '.join(JOIN_STRATEGIES)}")
    keys = first_vendor_rows(vendors, n)
    if strategy == "broadcast":
        joined = join_broadcast(keys, trips, "trip_id", row_bound=n)
    else:
        joined = join_sort_merge(keys, trips, "trip_id")
    return joined.select("trip_id", "vendor", *[c for c in TRIP_COLUMNS if c != "trip_id"])


def trips_with_pickup_date(trips: DataFrame) -> DataFrame:
    """Valid trip rows, unchanged, plus the calendar date of their start."""
    return clean_trips(trips).select(*TRIP_COLUMNS,
                                     F.to_date(parse_strict_datetime("start_datetime")).alias("pickup_date"))


def write_trips_by_pickup_date(trips: DataFrame, dest: str) -> str:
    """Write valid trips with one folder per ``pickup_date``.

    Rows are first range-partitioned on (pickup_date, start time): each task
    then holds one contiguous slice of time, so it writes into one or two
    date folders instead of one small file for every date its input split
    happens to touch (late rows would otherwise scatter tiny files across
    many dates).  A date holding a large share of the trips spans several
    ranges and so several tasks; the boundaries come from a sample, and
    adaptive execution merges small ranges.  Files come out ordered by start
    time, so their statistics also let time filters skip row groups.  A
    reader filtering on ``pickup_date`` lists only the matching folders.
    """
    ranged = trips_with_pickup_date(trips).repartitionByRange("pickup_date", "start_datetime")
    return write_parquet(ranged.sortWithinPartitions("pickup_date", "start_datetime"), dest,
                         partition_by=["pickup_date"])


def read_trips_by_pickup_date(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned table back with ``pickup_date`` as a date column."""
    return (spark.read.option("basePath", path).parquet(path)
            .select(*TRIP_COLUMNS, F.col("pickup_date").cast("date").alias("pickup_date")))


# ---------------------------------------------------------------- jobs over a folder of tables

def run_vendor_trip_lookup_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_trip_lookup(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "trip_vendors"),
                              strategy="broadcast")


def run_vendor_trip_lookup_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_trip_lookup(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "trip_vendors"),
                              strategy="sort_merge")


def run_trips_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    dest = f"{new_work_dir(spark, 'trips-by-pickup-date')}/trips"
    write_trips_by_pickup_date(read_table(spark, data_dir, "trips"), dest)
    return read_trips_by_pickup_date(spark, dest)


# ---------------------------------------------------------------- SQL statements of the results (DuckDB dialect)

VENDOR_TRIP_LOOKUP_SQL = """
SELECT k.trip_id, k.vendor, t.start_datetime, t.end_datetime, t.start_longitude, t.start_latitude,
       t.end_longitude, t.end_latitude, t.cost
FROM (SELECT trip_id, vendor FROM trip_vendors ORDER BY trip_id ASC, vendor ASC NULLS FIRST LIMIT 100) k
JOIN trips t ON k.trip_id = t.trip_id
"""

TRIPS_BY_PICKUP_DATE_SQL = f"""
SELECT trip_id, start_datetime, end_datetime, start_longitude, start_latitude, end_longitude, end_latitude, cost,
       pickup_date
FROM ({VALID_TRIPS_SQL}) v
"""
