"""A stored table of daily trips and fares that deliveries keep up to date.

Each refresh adds a version that holds only the dates it touched; the newest
version of a date counts.  A date that lost its last valid trip is stored with
no trips, which readers leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.plans.trip_lines import (FIRST_LINE_PER_TRIP_SQL, TRIP_UPSERT_FROM_LINES_SQL, latest_line_per_trip,
                                        typed_trip_rows, validate_trip_lines)
from cabcorpus.plans.trips import TRIP_COLUMNS, VALID_TRIPS_SQL, daily_counts, daily_trip_counts, valid_trip_facts, valid_trips_sql
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import read_table, write_parquet
from cabcorpus.sources.versions import newest_version, open_versions, publish_version, published_versions

VALUES = ["trips", "total_cost", "mean_duration_min"]


def store_daily_counts(trips: DataFrame, table: str) -> None:
    """Write the daily counts of ``trips`` as the first version of ``table``."""
    open_versions(trips.sparkSession, table)
    publish_version(daily_trip_counts(trips).withColumn("version", F.lit(0).cast("bigint")), table, 0)


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """The dates with valid trips; ``refreshed`` marks those that the last refresh touched."""
    versions = published_versions(spark, table).collect()
    rows = spark.read.parquet(*[f"{table}/{v.folder}" for v in versions])
    newest = rows.groupBy("pickup_date").agg(F.max(F.struct("version", *VALUES)).alias("row")).select("pickup_date", "row.*")
    last = max(v.version for v in versions)
    return newest.where("trips > 0").select("pickup_date", *VALUES, ((F.col("version") == last) & (F.col("version") > 0)).alias("refreshed"))


def refresh_daily_counts(trips: DataFrame, typed_lines: DataFrame, table: str) -> DataFrame:
    """Bring ``table`` up to date with a delivery to ``trips`` and return it.

    ``trips`` are the trips before the delivery, ``typed_lines`` its well-formed
    lines; for each trip id the latest line replaces what was stored.  Touched
    are the dates on which a replaced trip was valid, and those on which a
    delivered one is.  Only trips of these dates are counted again.  Run again
    after a stop, or with the same delivery, it stores the same values.
    """
    spark = trips.sparkSession
    work = new_work_dir(spark, "refresh-daily-counts")
    delivered = spark.read.parquet(write_parquet(latest_line_per_trip(typed_lines).select(*TRIP_COLUMNS), f"{work}/delivered"))
    ids = delivered.select("trip_id")
    before, now = valid_trip_facts(trips), valid_trip_facts(delivered)
    dates = before.join(ids, "trip_id", "left_semi").select("pickup_date").unionByName(now.select("pickup_date")).distinct()
    touched = spark.read.parquet(write_parquet(dates, f"{work}/touched"))
    kept = before.join(touched, "pickup_date", "left_semi").join(ids, "trip_id", "left_anti")
    counts = daily_counts(kept.unionByName(now))
    version = newest_version(spark, table) + 1
    publish_version(touched.join(counts, "pickup_date", "left").fillna(0, "trips").withColumn("version", F.lit(version).cast("bigint")),
                    table, version)
    return read_daily_counts(spark, table)


def run_refresh_daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily counts of the trip table, then refresh them with the delivered lines."""
    table = new_work_dir(spark, "daily-counts")
    trips = read_table(spark, data_dir, "trips")
    store_daily_counts(trips, table)
    return refresh_daily_counts(trips, typed_trip_rows(validate_trip_lines(read_table(spark, data_dir, "trip_lines"))), table)


# SQL statement of the result (DuckDB dialect): all dates counted anew over the merged trips.
REFRESH_DAILY_TRIP_COUNTS_SQL = f"""
WITH merged AS ({TRIP_UPSERT_FROM_LINES_SQL}),
ids AS (SELECT trip_id FROM ({FIRST_LINE_PER_TRIP_SQL}) d),
after AS (SELECT * FROM ({valid_trips_sql("merged")}) a),
touched AS (SELECT pickup_date FROM ({VALID_TRIPS_SQL}) b WHERE trip_id IN (SELECT trip_id FROM ids)
            UNION SELECT pickup_date FROM after WHERE trip_id IN (SELECT trip_id FROM ids))
SELECT pickup_date, count(*) AS trips, sum(cost_d) AS total_cost, avg(duration_min) AS mean_duration_min,
       pickup_date IN (SELECT pickup_date FROM touched) AS refreshed
FROM after GROUP BY pickup_date
"""
