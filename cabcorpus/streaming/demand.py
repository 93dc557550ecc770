"""Streams of trips that are joined over time: spells of demand, and stored
trips with their corrections.

Both jobs reduce each micro-batch on its own and write the outcome to the
batch's folder.  What belongs together but arrived apart is joined when the
result is read, so no row can come too late, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcorpus.functions.datetime import parse_strict_datetime
from cabcorpus.functions.geo import grid_cell
from cabcorpus.operators.relational import argmax_per_group, join_runs
from cabcorpus.plans.trip_lines import typed_trip_rows, validate_trip_lines
from cabcorpus.plans.trips import VALID_TRIPS_SQL, clean_trips
from cabcorpus.streaming.runner import (job_folders, open_batch_folders, read_batch_folders, run_until_caught_up,
                                        stream_table, write_batch_folder)
from cabcorpus.streaming.trips import TRIP_SPAN

SPELL_GAP_SECONDS = 15 * 60

SPELL_SCHEMA = T.StructType([
    T.StructField("cell_lon", T.LongType()), T.StructField("cell_lat", T.LongType()),
    T.StructField("spell_start", T.TimestampNTZType()), T.StructField("spell_end", T.TimestampNTZType()),
    T.StructField("trips", T.LongType()), T.StructField("total_cost", T.DoubleType()),
])
STORED_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()), T.StructField("old_end_datetime", T.StringType()), T.StructField("old_cost", T.FloatType())])
LINE_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("new_end_datetime", T.StringType()), T.StructField("new_cost", T.FloatType())])
MATCH_SCHEMA = T.StructType([*STORED_SCHEMA.fields, *LINE_SCHEMA.fields[1:]])


def _joined_spells(spells: DataFrame) -> DataFrame:
    return join_runs(spells, ["cell_lon", "cell_lat"], "spell_start", "spell_end", SPELL_GAP_SECONDS,
                     ["trips", "total_cost"]).select(*SPELL_SCHEMA.names)


def pickup_spells_stream(trips: DataFrame, checkpoint: str, dest: str, span: tuple[str, str] = TRIP_SPAN) -> DataFrame:
    """Spells of demand in each grid cell: valid trips that start at most 15
    minutes after one another.

    Trips that start in the same second are counted together first, so a cab
    stand's rows are bounded by the seconds of the ``span``.
    """
    spark = trips.sparkSession
    low, high = (F.lit(t).cast("timestamp_ntz") for t in span)
    start = parse_strict_datetime("start_datetime")
    pickups = clean_trips(trips).where((start >= low) & (start < high)).select(
        grid_cell("start_longitude").alias("cell_lon"), grid_cell("start_latitude").alias("cell_lat"),
        start.alias("spell_start"), F.col("cost").cast("double").alias("cost"))
    open_batch_folders(spark, dest, SPELL_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        seconds = batch.groupBy("cell_lon", "cell_lat", "spell_start").agg(
            F.count("*").alias("trips"), F.sum("cost").alias("total_cost")).withColumn("spell_end", F.col("spell_start"))
        write_batch_folder(_joined_spells(seconds), dest, batch_id)

    run_until_caught_up(pickups.writeStream.foreachBatch(add), checkpoint)
    return _joined_spells(read_batch_folders(spark, dest, SPELL_SCHEMA))


def trip_corrections_stream(trips: DataFrame, lines: DataFrame, checkpoint: str, dest: str) -> DataFrame:
    """Each stored version of a trip with its correction, as both arrive.

    A micro-batch matches its new lines with all versions stored so far, and its
    new versions with the latest line of their trip so far, and writes what it
    found to ``<dest>/matches``.  Of several matches of a version the one with the
    latest line counts.
    """
    spark = trips.sparkSession
    folders = {f"{dest}/stored": STORED_SCHEMA, f"{dest}/lines": LINE_SCHEMA, f"{dest}/matches": MATCH_SCHEMA}
    for folder, schema in folders.items():
        open_batch_folders(spark, folder, schema)
    stored_dir, lines_dir, matches_dir = folders
    arrived = trips.select("trip_id", F.lit(None).cast("bigint").alias("line_no"), "end_datetime", "cost").unionByName(
        typed_trip_rows(validate_trip_lines(lines)).select("trip_id", "line_no", "end_datetime", "cost"))

    def latest(some: DataFrame) -> DataFrame:
        return argmax_per_group(some, ["trip_id"], ["line_no"], LINE_SCHEMA.names[1:])

    def match(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch.where("line_no is null").select(
            "trip_id", F.col("end_datetime").alias("old_end_datetime"), F.col("cost").alias("old_cost")).distinct(), stored_dir, batch_id)
        write_batch_folder(latest(batch.where("line_no is not null").select(
            "trip_id", "line_no", F.col("end_datetime").alias("new_end_datetime"), F.col("cost").alias("new_cost"))), lines_dir, batch_id)
        stored, delivered = (read_batch_folders(spark, d, folders[d]) for d in (stored_dir, lines_dir))
        new_stored, new_lines = (spark.read.schema(folders[d]).parquet(f"{d}/batch_id={batch_id}") for d in (stored_dir, lines_dir))
        found = stored.join(new_lines, "trip_id").unionByName(new_stored.join(latest(delivered), "trip_id"))
        write_batch_folder(found.select(*MATCH_SCHEMA.names).distinct(), matches_dir, batch_id)

    run_until_caught_up(arrived.writeStream.foreachBatch(match), checkpoint)
    newest = argmax_per_group(read_batch_folders(spark, matches_dir, MATCH_SCHEMA), STORED_SCHEMA.names, ["line_no"], LINE_SCHEMA.names[1:])
    return newest.select(*MATCH_SCHEMA.names, (F.col("new_cost").cast("double") - F.col("old_cost").cast("double")).alias("cost_change"))


def run_pickup_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = job_folders(spark, "stream-pickup-spells")
    return pickup_spells_stream(stream_table(spark, data_dir, "trips"), checkpoint, dest)


def run_streaming_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = job_folders(spark, "stream-trip-corrections")
    return trip_corrections_stream(stream_table(spark, data_dir, "trips"), stream_table(spark, data_dir, "trip_lines"), checkpoint, dest)


# SQL statement of the spells (DuckDB dialect).
PICKUP_SPELLS_SQL = f"""
WITH v AS (SELECT CAST(floor(start_lon * 100) AS BIGINT) AS cell_lon, CAST(floor(start_lat * 100) AS BIGINT) AS cell_lat, s_ts, cost_d
           FROM ({VALID_TRIPS_SQL}) t WHERE s_ts >= TIMESTAMP '{TRIP_SPAN[0]}' AND s_ts < TIMESTAMP '{TRIP_SPAN[1]}'),
g AS (SELECT *, CASE WHEN epoch(s_ts) - epoch(lag(s_ts) OVER (PARTITION BY cell_lon, cell_lat ORDER BY s_ts)) <= {SPELL_GAP_SECONDS}
                     THEN 0 ELSE 1 END AS begins FROM v),
r AS (SELECT *, sum(begins) OVER (PARTITION BY cell_lon, cell_lat ORDER BY s_ts ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT cell_lon, cell_lat, min(s_ts) AS spell_start, max(s_ts) AS spell_end, count(*) AS trips, sum(cost_d) AS total_cost
FROM r GROUP BY cell_lon, cell_lat, run
"""
