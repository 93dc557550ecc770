"""Streaming trip jobs: the batch trip reports kept current as rows arrive.

Each job takes a streaming DataFrame, a checkpoint folder and an output
folder, runs until it has caught up with its source, and returns the output
table read back from storage.  Run it again with the same folders after new
files land (or after a crash) and it continues from its checkpoint.

State stays bounded by the answer, never by the input:

* hourly centroid: 24 running (sum, count) pairs;
* hourly windows: one running count per hour of a fixed six-month span (rows
  outside the span are discarded before windowing, so clock errors cannot
  open new windows); no watermark, because late rows must still count;
* longest trip: the rows at each vendor's current maximum distance;
* dedup: the set of trip ids seen, in the state store;
* line ingest: none; each batch appends its first line per trip, and reading
  the trip table takes the first of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcorpus.operators.relational import grouped_mean, rows_at_group_max
from cabcorpus.plans.trip_lines import first_line_per_trip, line_rejects, typed_trip_rows, validate_trip_lines
from cabcorpus.plans.trips import TRIP_COLUMNS, trip_vendor_pairs, valid_trip_facts
from cabcorpus.sources.files import read_table
from cabcorpus.sources.versions import newest_version, open_versions, publish_version, read_newest
from cabcorpus.streaming.runner import (job_folders, keep_current, open_batch_folders, read_batch_folders,
                                        run_until_caught_up, stream_table, write_batch_folder)

# Pickup times outside this span are clock errors: [start, end).
TRIP_SPAN = ("2015-01-01 00:00:00", "2015-07-01 00:00:00")
WINDOW = "1 hour"

LONGEST_STATE_SCHEMA = T.StructType([
    T.StructField("vendor", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("duration_min", T.DoubleType()),
])

INGESTED_TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("start_datetime", T.StringType()),
    T.StructField("end_datetime", T.StringType()),
    *[T.StructField(c, T.FloatType()) for c in
      ["start_longitude", "start_latitude", "end_longitude", "end_latitude", "cost"]],
])

QUARANTINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
                                  T.StructField("reason", T.StringType())])


def hourly_pickup_centroid_stream(trips: DataFrame, checkpoint: str, dest: str) -> DataFrame:
    """Keep the hourly pickup centroid of all valid trip rows so far at ``dest``."""
    facts = valid_trip_facts(trips)
    centroid = grouped_mean(facts, ["hour"], {"longitude": "start_lon", "latitude": "start_lat"})
    return keep_current(centroid, checkpoint, dest)


def hourly_trip_windows_stream(trips: DataFrame, checkpoint: str, dest: str,
                               span: tuple[str, str] = TRIP_SPAN) -> DataFrame:
    """Valid trips and fare revenue per one-hour event-time window.

    Every late row still counts (complete mode, no watermark); the span
    filter runs before windowing and bounds the number of windows.
    """
    low, high = (F.lit(t).cast("timestamp_ntz") for t in span)
    facts = valid_trip_facts(trips).where((F.col("start_ts") >= low) & (F.col("start_ts") < high))
    windows = facts.groupBy(F.window("start_ts", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("cost").alias("total_cost"))
    result = windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "trips", "total_cost")
    return keep_current(result, checkpoint, dest)


def longest_trip_per_vendor_stream(trips: DataFrame, vendors: DataFrame, checkpoint: str,
                                   dest: str) -> DataFrame:
    """Keep, per vendor, the distinct trips at its greatest distance so far.

    Each micro-batch joins its trips with the static vendor table, reduces
    them to per-vendor maxima (per task first, then per vendor), merges
    those few rows with the previous state version and writes the next one.
    """
    spark = trips.sparkSession
    open_versions(spark, dest)
    pairs = trip_vendor_pairs(trips, vendors).select("vendor", "trip_id", "distance_km", "duration_min")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if newest_version(spark, dest) >= batch_id:  # the batch is replayed
            return
        candidates = rows_at_group_max(batch, ["vendor"], "distance_km").distinct()
        previous = read_newest(spark, dest, LONGEST_STATE_SCHEMA)
        merged = rows_at_group_max(candidates.unionByName(previous), ["vendor"], "distance_km").distinct()
        publish_version(merged.coalesce(1), dest, batch_id)

    run_until_caught_up(pairs.writeStream.foreachBatch(merge), checkpoint)
    return read_newest(spark, dest, LONGEST_STATE_SCHEMA)


def trip_dedup_stream(trips: DataFrame, checkpoint: str, dest: str) -> DataFrame:
    """Emit each trip id once, as the first row that arrives with it.

    Seen ids live in the checkpointed state store with no expiry, so copies
    arriving days later are still suppressed.  The file sink's commit log
    keeps a replayed batch from writing its rows twice.
    """
    unique = trips.select(*TRIP_COLUMNS).dropDuplicates(["trip_id"])
    writer = unique.writeStream.format("parquet").option("path", dest).outputMode("append")
    run_until_caught_up(writer, checkpoint)
    return trips.sparkSession.read.parquet(dest).select(*TRIP_COLUMNS)


def trip_line_ingest_stream(lines: DataFrame, checkpoint: str, dest: str) -> tuple[DataFrame, DataFrame]:
    """Validate raw trip lines as they land and append new trips to a table.

    Per micro-batch: malformed lines go to ``<dest>/quarantine`` with their
    reason; of the well-formed lines, the smallest per trip id is appended to
    ``<dest>/trips``.  Both writes go to the batch's own folder, so a replayed
    batch replaces rather than repeats them, and no batch reads earlier ones.
    Returns (trip table with the smallest line of all batches per id,
    quarantine table).
    """
    spark = lines.sparkSession
    trips_dir, quarantine_dir = f"{dest}/trips", f"{dest}/quarantine"
    open_batch_folders(spark, trips_dir, INGESTED_TRIP_SCHEMA)
    open_batch_folders(spark, quarantine_dir, QUARANTINE_SCHEMA)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        validated = validate_trip_lines(batch)
        write_batch_folder(line_rejects(validated), quarantine_dir, batch_id)
        first = first_line_per_trip(typed_trip_rows(validated).select("line_no", *TRIP_COLUMNS))
        write_batch_folder(first, trips_dir, batch_id)

    run_until_caught_up(lines.writeStream.foreachBatch(ingest), checkpoint)
    return (first_line_per_trip(read_batch_folders(spark, trips_dir, INGESTED_TRIP_SCHEMA)),
            read_batch_folders(spark, quarantine_dir, QUARANTINE_SCHEMA))


# ---------------------------------------------------------------- jobs over a folder of tables

def run_streaming_hourly_pickup_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = job_folders(spark, "stream-hourly-centroid")
    return hourly_pickup_centroid_stream(stream_table(spark, data_dir, "trips"), checkpoint, dest)


def run_hourly_trip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = job_folders(spark, "stream-hourly-windows")
    return hourly_trip_windows_stream(stream_table(spark, data_dir, "trips"), checkpoint, dest)


def run_streaming_longest_trip_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = job_folders(spark, "stream-longest-trip")
    return longest_trip_per_vendor_stream(stream_table(spark, data_dir, "trips"),
                                          read_table(spark, data_dir, "trip_vendors"), checkpoint, dest)


def run_streaming_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = job_folders(spark, "stream-trip-dedup")
    return trip_dedup_stream(stream_table(spark, data_dir, "trips"), checkpoint, dest)


def run_streaming_trip_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = job_folders(spark, "stream-trip-lines")
    trips, _ = trip_line_ingest_stream(stream_table(spark, data_dir, "trip_lines"), checkpoint, dest)
    return trips


# ---------------------------------------------------------------- SQL statements of the results (DuckDB dialect)

def _hourly_trip_windows_sql() -> str:
    from cabcorpus.plans.trips import VALID_TRIPS_SQL
    low, high = TRIP_SPAN
    return f"""
SELECT date_trunc('hour', s_ts) AS window_start, date_trunc('hour', s_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS trips, sum(cost_d) AS total_cost
FROM ({VALID_TRIPS_SQL}) v
WHERE s_ts >= TIMESTAMP '{low}' AND s_ts < TIMESTAMP '{high}'
GROUP BY 1, 2
"""


HOURLY_TRIP_WINDOWS_SQL = _hourly_trip_windows_sql()
