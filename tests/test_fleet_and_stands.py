"""Trips under way, waits and centres of demand on rows that need care."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from cabcorpus.plans import fleet, stands

SCHEMA = ("trip_id string, start_datetime string, end_datetime string, start_longitude float, start_latitude float, "
          "end_longitude float, end_latitude float, cost float")


def trip(trip_id, start, end, at=(-73.985, 40.755), to=(-73.955, 40.725)):
    return trip_id, f"2015-{start}", f"2015-{end}", *at, *to, 9.5


def moment(text):
    return datetime.datetime.fromisoformat(f"2015-{text}")


def test_peaks_count_a_trip_once_and_carry_it_over_midnight(spark):
    rows = [trip("a", "01-01 10:00:00", "01-01 10:20:00"), trip("a", "01-01 10:00:00", "01-01 10:20:00"),  # re-sent
            trip("a", "01-01 10:05:00", "01-01 10:30:00"),  # corrected
            trip("b", "01-01 10:30:00", "01-01 10:40:00"),  # starts as the first one ends
            trip("c", "01-01 23:50:00", "01-04 00:00:00"), trip("d", "01-01 23:55:00", "01-02 00:10:00"),
            trip("e", "01-02 09:00:00", "01-02 09:01:00"), trip("f", "01-04 12:00:00", "01-04 12:01:00")]
    found = {tuple(r) for r in fleet.peak_trips_under_way(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(datetime.date(2015, 1, 1), 2, moment("01-01 23:55:00")), (datetime.date(2015, 1, 2), 2, moment("01-02 00:00:00")),
                     (datetime.date(2015, 1, 4), 1, moment("01-04 12:00:00"))}


def test_waits_reach_over_slices(spark):
    here, there = (-73.985, 40.755), (-73.955, 40.725)
    rows = [trip("a", "01-01 10:00:00", "01-01 10:59:00", there, here), trip("b", "01-03 08:00:00", "01-03 08:30:00", here, there),
            trip("c", "01-03 07:00:00", "01-03 08:00:00", there, here), trip("d", "01-03 08:00:00", "01-03 08:31:00", here, there)]
    found = {r.trip_id: r.wait_min for r in fleet.wait_for_next_pickup(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"a": 45 * 60 + 1, "b": None, "c": 0, "d": None}


def clustered(points, weights, centres):
    """Nearest centre of each point and the weighted sum of squared distances."""
    squared = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    return squared.argmin(axis=1), float((squared.min(axis=1) * weights).sum())


def seeded_clustering(points, weights, k, seed):
    """Lloyd's algorithm after k-means++ seeding, in one process."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    while len(centres) < k:
        chance = ((points[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1) * weights
        centres = np.vstack([centres, points[rng.choice(len(points), p=chance / chance.sum())]])
    for _ in range(100):
        nearest, _ = clustered(points, weights, centres)
        centres = np.array([np.average(points[nearest == i], axis=0, weights=weights[nearest == i]) if (nearest == i).any() else c
                            for i, c in enumerate(centres)])
    return clustered(points, weights, centres)[1]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "medium_dir"])
def test_centres_are_close_to_the_best_of_several_clusterings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = stands.pickup_points(spark.read.parquet(f"{data_dir}/trips.parquet")).toPandas()
    points, weights = rows[["longitude", "latitude"]].to_numpy(), rows["trips"].to_numpy(dtype=float)
    found = stands.run_pickup_centres(spark, data_dir).toPandas()
    centres = found[["longitude", "latitude"]].to_numpy()
    nearest, cost = clustered(points, weights, centres)
    assert found["centre"].tolist() == list(range(1, 21)) and found["trips"].is_monotonic_decreasing
    assert found["trips"].tolist() == [weights[nearest == i].sum() for i in range(20)]
    for i, centre in enumerate(centres):
        assert np.abs(np.average(points[nearest == i], axis=0, weights=weights[nearest == i]) - centre).max() < 0.001
    assert cost <= 1.25 * min(seeded_clustering(points, weights, 20, seed) for seed in range(8))


def test_fewer_points_than_centres(spark):
    rows = [trip("a", "01-01 10:00:00", "01-01 10:59:00"), trip("b", "01-01 10:00:00", "01-01 10:59:00"),
            trip("c", "01-01 10:00:00", "01-01 10:59:00", (-73.9, 40.7))]
    trips = spark.createDataFrame(rows, SCHEMA)
    assert [(r.centre, r.trips, round(r.longitude, 3)) for r in stands.pickup_centres(trips).collect()] == [(1, 2, -73.985), (2, 1, -73.9)]
    assert stands.pickup_centres(trips.limit(0)).count() == 0
