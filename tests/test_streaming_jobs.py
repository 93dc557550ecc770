"""Streaming jobs: the final state equals the batch answer, and a job
stopped between deliveries resumes from its checkpoint without repeating
or losing rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcorpus.plans import complaints, trip_lines, trips
from cabcorpus.sources.versions import open_versions, publish_version, read_newest
from cabcorpus.streaming import demand
from cabcorpus.streaming import complaints as streaming_complaints
from cabcorpus.streaming import trips as streaming_trips
from cabcorpus.streaming.runner import stream_parquet
from helpers import assert_same_rows

TRIP_COLUMNS = ["trip_id", "start_datetime", "end_datetime", "start_longitude", "start_latitude",
                "end_longitude", "end_latitude", "cost"]


def deliver(df, folder, part):
    """Land one delivery as its own Parquet folder under ``folder``."""
    df.coalesce(1).write.parquet(f"{folder}/part={part}")


def two_deliveries(table, folder, order_col):
    """Land the first half of ``table`` by ``order_col`` now; return the rest."""
    middle = table.approxQuantile(order_col, [0.5], 0.0)[0]
    deliver(table.where(F.col(order_col) <= middle), folder, 0)
    return table.where(F.col(order_col) > middle)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_streaming_word_counts_equal_batch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    batch = complaints.run_complaint_word_counts(spark, data_dir).toPandas()
    assert_same_rows(streaming_complaints.run_streaming_complaint_word_counts(spark, data_dir), batch)


def test_word_counts_resume_after_a_stop(spark, small_dir, scratch_dir):
    lines = spark.read.parquet(f"{small_dir}/complaint_lines.parquet")
    stop = complaints.read_stop_words(spark, small_dir)
    inbox, checkpoint, dest = f"{scratch_dir}/inbox", f"{scratch_dir}/ck", f"{scratch_dir}/out"
    rest = two_deliveries(lines, inbox, "line_no")
    schema = lines.schema
    streaming_complaints.complaint_word_counts_stream(stream_parquet(spark, inbox, schema), stop, checkpoint, dest)
    deliver(rest, inbox, 1)
    got = streaming_complaints.complaint_word_counts_stream(stream_parquet(spark, inbox, schema), stop,
                                                            checkpoint, dest)
    assert_same_rows(got, complaints.run_complaint_word_counts(spark, small_dir).toPandas())


def test_trip_dedup_resumes_without_repeating_an_id(spark, odd_dir, scratch_dir):
    table = spark.read.parquet(f"{odd_dir}/trips.parquet")
    numbered = table.withColumn("_pos", F.monotonically_increasing_id())
    inbox, checkpoint, dest = f"{scratch_dir}/inbox", f"{scratch_dir}/ck", f"{scratch_dir}/out"
    rest = two_deliveries(numbered, inbox, "_pos")
    schema = numbered.schema
    streaming_trips.trip_dedup_stream(stream_parquet(spark, inbox, schema), checkpoint, dest)
    deliver(rest, inbox, 1)
    got = streaming_trips.trip_dedup_stream(stream_parquet(spark, inbox, schema), checkpoint, dest)
    assert got.count() == table.select("trip_id").distinct().count()
    assert got.select("trip_id").distinct().count() == got.count()
    assert got.exceptAll(table.select(*TRIP_COLUMNS)).count() == 0


@pytest.mark.parametrize("job, batch_job", [
    (streaming_trips.hourly_pickup_centroid_stream, trips.run_hourly_pickup_centroid),
    (streaming_trips.hourly_trip_windows_stream, streaming_trips.run_hourly_trip_windows),
    (streaming_trips.longest_trip_per_vendor_stream, trips.run_longest_trip_per_vendor),
    (demand.pickup_spells_stream, demand.run_pickup_spells),
])
def test_trip_reports_resume_after_a_stop(spark, small_dir, scratch_dir, job, batch_job):
    table = spark.read.parquet(f"{small_dir}/trips.parquet")
    inbox, checkpoint, dest = f"{scratch_dir}/inbox", f"{scratch_dir}/ck", f"{scratch_dir}/out"
    static = ([spark.read.parquet(f"{small_dir}/trip_vendors.parquet")]
              if job is streaming_trips.longest_trip_per_vendor_stream else [])
    rest = two_deliveries(table, inbox, "start_longitude")
    job(stream_parquet(spark, inbox, table.schema), *static, checkpoint, dest)
    deliver(rest, inbox, 1)
    got = job(stream_parquet(spark, inbox, table.schema), *static, checkpoint, dest)
    assert_same_rows(got, batch_job(spark, small_dir).toPandas())


def test_line_ingest_takes_the_smallest_line_whatever_arrives_first(spark, scratch_dir):
    # Lines made up for the test.
    line = "77,2015-03-01 10:00:00,2015-03-01 10:10:00,-73.9,40.7,-73.8,40.8,{}"
    inbox, checkpoint, dest = f"{scratch_dir}/inbox", f"{scratch_dir}/ck", f"{scratch_dir}/out"
    for part, rows in enumerate([[(9, line.format(9.0))], [(2, line.format(2.0)), (3, "broken")]]):
        deliver(spark.createDataFrame(rows, "line_no bigint, line string"), inbox, part)
        lines = stream_parquet(spark, inbox, T.StructType.fromDDL("line_no bigint, line string"))
        ingested, quarantined = streaming_trips.trip_line_ingest_stream(lines, checkpoint, dest)
    assert [(r.trip_id, r.line_no, r.cost) for r in ingested.collect()] == [("77", 2, 2.0)]
    assert [(r.line_no, r.reason) for r in quarantined.collect()] == [(3, "field_count")]


@pytest.mark.parametrize("job, columns", [
    (streaming_trips.run_streaming_hourly_pickup_centroid, ["hour"]),
    (streaming_trips.run_streaming_trip_dedup, ["trip_id"]),
    (streaming_trips.run_streaming_longest_trip_per_vendor, ["vendor"]),
    (streaming_trips.run_streaming_trip_line_ingest, ["trip_id"]),
    (streaming_trips.run_hourly_trip_windows, None),
    (streaming_complaints.run_streaming_complaint_word_counts, ["term", "n"]),
])
def test_a_table_of_part_files_streams_like_a_single_file(spark, small_dir, scratch_dir, job, columns):
    for name in ("trips", "trip_vendors", "trip_lines", "complaint_lines", "stop_words"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    single, parts = job(spark, small_dir), job(spark, scratch_dir)
    columns = columns or single.columns[:1]
    rows = sorted(map(str, single.select(*columns).collect()))
    assert rows and rows == sorted(map(str, parts.select(*columns).collect()))


def corrections_in_batch(trip_table, lines):
    found = trip_lines.trip_line_corrections(trip_table, trip_lines.typed_trip_rows(trip_lines.validate_trip_lines(lines)))
    return found.select("trip_id", "old_end_datetime", "old_cost", "line_no", "new_end_datetime", "new_cost", "cost_change").toPandas()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_corrections_equal_those_of_the_whole_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    trip_table, lines = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("trips", "trip_lines"))
    want = corrections_in_batch(trip_table, lines)
    assert len(want)
    assert_same_rows(demand.run_streaming_trip_corrections(spark, data_dir), want)


def test_corrections_may_arrive_before_their_trips(spark, small_dir, scratch_dir):
    trip_table, lines = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("trips", "trip_lines"))
    inbox, checkpoint, dest = f"{scratch_dir}/inbox", f"{scratch_dir}/ck", f"{scratch_dir}/out"
    rest = two_deliveries(lines, f"{inbox}/lines", "line_no")
    later = two_deliveries(trip_table, f"{inbox}/trips", "start_longitude")

    def run():
        return demand.trip_corrections_stream(stream_parquet(spark, f"{inbox}/trips", trip_table.schema),
                                              stream_parquet(spark, f"{inbox}/lines", lines.schema), checkpoint, dest)

    run()
    deliver(later.unionByName(trip_table.where("start_longitude is null")), f"{inbox}/trips", 1)
    run()
    deliver(rest, f"{inbox}/lines", 1)
    assert_same_rows(run(), corrections_in_batch(trip_table, lines))


def test_readers_keep_the_old_answer_while_a_new_one_is_written(spark, scratch_dir):
    schema = T.StructType.fromDDL("n bigint")
    table = f"{scratch_dir}/table"
    open_versions(spark, table)
    assert read_newest(spark, table, schema).count() == 0
    publish_version(spark.range(3).toDF("n"), table, 0)
    old = read_newest(spark, table, schema)
    spark.range(9).toDF("n").write.parquet(f"{table}/version-1-stopped")  # a writer that never finished
    assert read_newest(spark, table, schema).count() == 3
    publish_version(spark.range(5).toDF("n"), table, 1)
    assert (old.count(), read_newest(spark, table, schema).count()) == (3, 5)
