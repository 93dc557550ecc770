"""Where cabs are at a time: how many are under way at once, and how long they
wait for the next passenger.

Both reports order events in time.  No task ever holds all events: they are
sorted within slices of time, and what one slice needs to know about the others
(trips still under way, the next pickup) is computed from one row a slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcorpus.functions.datetime import parse_strict_datetime
from cabcorpus.functions.geo import grid_cell
from cabcorpus.plans.trips import VALID_TRIPS_SQL, clean_trips
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import read_table, write_parquet


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """For each date with a pickup, the greatest number of trips under way in
    one second, and the first second with that number.

    A trip id counts once, however many of its rows cover a second.  A row adds
    to the trips under way only for the time that no earlier row of its id
    covers; re-sent copies therefore add nothing.
    """
    start, end = parse_strict_datetime("start_datetime"), parse_strict_datetime("end_datetime")
    rows = clean_trips(trips).select("trip_id", start.alias("start"), end.alias("end"))
    longest = rows.groupBy("trip_id", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("trip_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = longest.select("start", "end", F.greatest("start", F.max("end").over(earlier)).alias("from"))

    def event(at: Column, change: int, pickup: bool) -> Column:
        return F.struct(at.alias("at"), F.when(F.col("from") < F.col("end"), change).otherwise(0).cast("bigint").alias("change"),
                        F.lit(pickup).alias("pickup"))

    midnight = F.date_trunc("day", F.col("start")).cast("timestamp_ntz")
    events = added.select(F.inline(F.array(event(midnight, 0, True), event(F.col("from"), 1, False), event(F.col("end"), -1, False))))
    per_second = events.groupBy("at").agg(F.sum("change").alias("change"), F.max("pickup").alias("pickup"))
    spark = trips.sparkSession
    seconds = spark.read.parquet(write_parquet(per_second.withColumn("trip_date", F.to_date("at")), new_work_dir(spark, "trips-under-way")))

    before = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)  # over one row a date
    carried = seconds.groupBy("trip_date").agg(F.sum("change").alias("change")).select(
        "trip_date", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = seconds.withColumn("since_midnight", F.sum("change").over(so_far)).join(carried, "trip_date")
    peaks = counted.groupBy("trip_date").agg(
        F.min(F.struct((-F.col("carried") - F.col("since_midnight")).alias("fewer"), "at")).alias("peak"), F.max("pickup").alias("pickup"))
    return peaks.where("pickup").select("trip_date", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def wait_for_next_pickup(trips: DataFrame, time_slice: str = "hour") -> DataFrame:
    """For each valid trip, how long after its end the next trip starts in the
    same grid cell.

    Drop-offs and pickups of a cell are sorted together within a ``time_slice``,
    so that an airport's rank is spread over many tasks.  Each slice also gets
    the first pickup of the slices after it.
    """
    start, end = parse_strict_datetime("start_datetime"), parse_strict_datetime("end_datetime")
    cell = ["cell_lon", "cell_lat"]

    def slice_of(at: Column) -> Column:
        return F.date_trunc(time_slice, at).cast("timestamp_ntz").alias("slice")

    valid = clean_trips(trips)
    pickups = valid.select(grid_cell("start_longitude").alias(cell[0]), grid_cell("start_latitude").alias(cell[1]),
                           start.alias("at")).distinct().select(*cell, slice_of(F.col("at")), "at", F.col("at").alias("pickup_at"))
    dropoffs = valid.select(grid_cell("end_longitude").alias(cell[0]), grid_cell("end_latitude").alias(cell[1]), slice_of(end),
                            end.alias("at"), F.lit(None).cast("timestamp_ntz").alias("pickup_at"), "trip_id")
    firsts = (pickups.select(*cell, "slice", "pickup_at").unionByName(dropoffs.select(*cell, "slice", "pickup_at"))
              .groupBy(*cell, "slice").agg(F.min("pickup_at").alias("first")))
    later = Window.partitionBy(*cell).orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    after_slice = (firsts.select(*cell, "slice", F.min("first").over(later).alias("at")).where("at is not null")
                   .withColumn("pickup_at", F.col("at")))

    events = dropoffs.unionByName(pickups, allowMissingColumns=True).unionByName(after_slice, allowMissingColumns=True)
    from_here = (Window.partitionBy(*cell, "slice").orderBy(F.desc("at"), F.col("pickup_at").desc_nulls_last())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumn("next_pickup_at", F.last("pickup_at", ignorenulls=True).over(from_here)).where("trip_id is not null")
    return found.select("trip_id", *cell, F.col("at").alias("dropoff_at"), "next_pickup_at",
                        (F.timestamp_diff("SECOND", F.col("at"), F.col("next_pickup_at")) / 60.0).alias("wait_min"))


def run_peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_trips_under_way(read_table(spark, data_dir, "trips"))


def run_wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_for_next_pickup(read_table(spark, data_dir, "trips"))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB dialect)
# Both compare every event with every trip, so they suit small tables only.

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH v AS ({VALID_TRIPS_SQL}),
moments AS (SELECT DISTINCT pickup_date, s_ts AS t FROM v UNION SELECT DISTINCT pickup_date, CAST(pickup_date AS TIMESTAMP) FROM v),
counted AS (SELECT pickup_date, t, (SELECT count(DISTINCT trip_id) FROM v WHERE v.s_ts <= t AND t < v.e_ts) AS n FROM moments)
SELECT pickup_date AS trip_date, max(n) AS peak_trips, arg_max(t, (n, -epoch(t))) AS peak_at FROM counted GROUP BY 1
"""

WAIT_FOR_NEXT_PICKUP_SQL = f"""
WITH v AS ({VALID_TRIPS_SQL}),
d AS (SELECT trip_id, CAST(floor(CAST(end_longitude AS DOUBLE) * 100) AS BIGINT) AS cell_lon,
             CAST(floor(CAST(end_latitude AS DOUBLE) * 100) AS BIGINT) AS cell_lat, e_ts AS dropoff_at FROM v),
w AS (SELECT *, (SELECT min(s_ts) FROM v WHERE floor(v.start_lon * 100) = cell_lon AND floor(v.start_lat * 100) = cell_lat
                 AND v.s_ts >= dropoff_at) AS next_pickup_at FROM d)
SELECT *, (epoch(next_pickup_at) - epoch(dropoff_at)) / 60.0 AS wait_min FROM w
"""
