"""A stored daily table after deliveries that move, spoil and repeat trips."""

from __future__ import annotations

import datetime

from cabcorpus.plans import daily_table
from cabcorpus.plans.trip_lines import typed_trip_rows, validate_trip_lines
from test_fleet_and_stands import SCHEMA, trip


def test_only_touched_dates_are_stored_anew(spark, scratch_dir):
    trips = spark.createDataFrame([trip("1", "01-01 10:00:00", "01-01 10:20:00"), trip("2", "01-02 10:00:00", "01-02 10:20:00"),
                                   trip("3", "01-03 10:00:00", "01-03 10:20:00"), trip("4", "01-03 10:00:00", "01-03 10:20:00")], SCHEMA)
    line = "{},2015-{},2015-{},-73.9,40.7,-73.8,40.8,{}"
    lines = [line.format("2", "01-04 10:00:00", "01-04 10:30:00", "7.5"),  # moves: its old date is left empty
             line.format("3", "01-03 10:00:00", "01-03 10:20:00", "-1"),  # no longer valid
             line.format("5", "01-05 10:00:00", "01-05 10:10:00", "2.5"), "broken"]
    delivery = typed_trip_rows(validate_trip_lines(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")))
    table = f"{scratch_dir}/daily"
    daily_table.store_daily_counts(trips, table)
    want = {(datetime.date(2015, 1, 1), 1, 9.5, 20.0, False), (datetime.date(2015, 1, 3), 1, 9.5, 20.0, True),
            (datetime.date(2015, 1, 4), 1, 7.5, 30.0, True), (datetime.date(2015, 1, 5), 1, 2.5, 10.0, True)}
    for _ in range(2):  # the same delivery twice
        assert {tuple(r) for r in daily_table.refresh_daily_counts(trips, delivery, table).collect()} == want
