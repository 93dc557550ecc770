"""Where trips go, and which of them could have shared a cab."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcorpus.functions.datetime import duration_minutes, parse_strict_datetime
from cabcorpus.functions.geo import EARTH_RADIUS_KM, grid_cell
from cabcorpus.plans.trips import VALID_TRIPS_SQL, clean_trips
from cabcorpus.sources.files import read_table

SHARED_KM = 1.0
SHARED_MINUTES = 10
# Trips meet in tiles of time.  Shorter tiles would spread over more tasks, but more
# trips would start near a border and be copied.
TILE_SECONDS = 4 * 3600
# Pairs of trips that a task measures at once.
PAIRS_AT_ONCE = 500_000


def trip_flows(trips: DataFrame) -> DataFrame:
    """Valid trips from each grid cell to each other, with their share of all
    trips from that start cell, mean fare and mean duration."""
    start, end = ["start_cell_lon", "start_cell_lat"], ["end_cell_lon", "end_cell_lat"]
    duration = duration_minutes(parse_strict_datetime("start_datetime"), parse_strict_datetime("end_datetime"))
    flows = clean_trips(trips).groupBy(
        grid_cell("start_longitude").alias(start[0]), grid_cell("start_latitude").alias(start[1]),
        grid_cell("end_longitude").alias(end[0]), grid_cell("end_latitude").alias(end[1])).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.col("cost").cast("double")).alias("mean_cost"),
        F.avg(duration).alias("mean_duration_min"))
    from_start = F.sum("trips").over(Window.partitionBy(*start))  # over one row a pair of cells
    return flows.select(*start, *end, "trips", (F.col("trips") / from_start).alias("start_share"), "mean_cost", "mean_duration_min")


def in_turn(batches: Iterator[pa.RecordBatch], seconds: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut trips sorted by ``tile`` and ``at`` into tables, and mark in each the trips whose turn it is.

    Each trip has its turn once, in a table that holds all trips of its tile
    that start at most ``seconds`` before or after it.
    """
    def since(tile: np.ndarray, at: np.ndarray, row: int) -> int:
        """The first trip that starts at most ``seconds`` before that of ``row``, in the same tile."""
        begin = int(np.searchsorted(tile, tile[row]))
        return begin + int(np.searchsorted(at[begin:row], at[row] - seconds))

    held: list[pa.RecordBatch] = []
    rows = enough = done = 0  # ``done``: trips at the beginning of ``held`` that had their turn
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows <= enough:
            continue
        trips = pa.Table.from_batches(held)
        tile, at = trips["tile"].to_numpy(), trips["at"].to_numpy()
        ready = since(tile, at, rows - 1)  # from here on, trips may have neighbours in the next batch
        if ready > done:
            yield trips, (np.arange(rows) >= done) & (np.arange(rows) < ready)
            keep = since(tile, at, ready)
            trips, done = trips.slice(keep), ready - keep
        # As many new trips as are held, else most of the work would be for neighbours.
        held, rows, enough = trips.to_batches(), len(trips), 2 * len(trips)
    if rows:
        yield pa.Table.from_batches(held), np.arange(rows) >= done


def pairs_nearby(tile: np.ndarray, own: np.ndarray, at: np.ndarray, cells: list[np.ndarray], seconds: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of an ``own`` trip and another of its tile that start at most
    ``seconds`` apart and lie in the same or in touching ``cells`` by each
    coordinate, in blocks of about ``PAIRS_AT_ONCE``."""
    key, steps = np.cumsum(np.diff(tile, prepend=tile[:1]) != 0), np.zeros(1, np.int64)
    for cell in cells:
        width = int(cell.max() - cell.min()) + 3  # with an empty cell on both sides
        key = key * width + (cell - cell.min() + 1)
        steps = np.add.outer(steps * width, [-1, 0, 1]).ravel()
    order = np.lexsort((at, key))
    key, at, own = key[order], at[order] - at.min() + seconds, own[order]
    known, cell_of = np.unique(key, return_inverse=True)
    span = int(at.max()) + seconds + 1
    moments = cell_of * span + at  # ascending: by cell, then by time
    for step in steps:
        beside = np.minimum(np.searchsorted(known, known + step), len(known) - 1)
        rows = np.flatnonzero(own & (known[beside] == known + step)[cell_of])
        moment = beside[cell_of[rows]] * span + at[rows]
        first = np.searchsorted(moments, moment - seconds)
        n = np.searchsorted(moments, moment + seconds, side="right") - first
        rows, first, n = rows[n > 0], first[n > 0], n[n > 0]
        done = np.cumsum(n)
        while len(n):
            # A trip with more pairs than fit is a block of its own.
            some = max(1, int(np.searchsorted(done, PAIRS_AT_ONCE, side="right")))
            within = np.arange(done[some - 1]) - np.repeat(done[:some] - n[:some], n[:some])
            yield order[np.repeat(rows[:some], n[:some])], order[np.repeat(first[:some], n[:some]) + within]
            rows, first, n, done = rows[some:], first[some:], n[some:], done[some:] - done[some - 1]


def find_partners(near_km: float, seconds: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that gives each ``own`` trip of a tile its number of partners and the best one.

    Pairs with a trip of several rows are given one by one, since the same
    partner may turn up again, also in another tile.
    """
    angle = near_km / EARTH_RADIUS_KM

    def rows_of(names: pa.Array, trip: np.ndarray, partner: np.ndarray, gap: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([names.take(pa.array(trip)), names.take(pa.array(partner)), pa.array(gap), pa.array(n)],
                                          ["trip_id", "partner", "gap_km", "partners"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trips, turn in in_turn(batches, seconds):
            ids = trips["trip_id"].combine_chunks().dictionary_encode()
            in_order = pc.array_sort_indices(ids.dictionary)
            names, rank = ids.dictionary.take(in_order), np.argsort(in_order.to_numpy())[ids.indices.to_numpy()]
            tile, own, several, at = (trips[c].to_numpy() for c in ("tile", "own", "several", "at"))
            own = own & turn
            places = {end: [np.radians(trips[f"{end}_{c}"].to_numpy()) for c in ("longitude", "latitude")] for end in ("start", "end")}
            narrowing = {end: np.cos(lat) for end, (_, lat) in places.items()}
            cells = []
            for end, (lon, lat) in places.items():  # a little wider than the circle, against rounding
                cells += [np.floor(lon / (1.001 * math.asin(math.sin(angle) / narrowing[end].min()))).astype(np.int64),
                          np.floor(lat / (1.001 * angle)).astype(np.int64)]

            partners = np.zeros(len(at), np.int64)
            best_gap, best = np.full(len(at), np.inf), np.zeros(len(at), np.int64)
            for a, b in pairs_nearby(tile, own, at, cells, seconds):
                keep = rank[a] != rank[b]
                a, b = a[keep], b[keep]
                gap = np.zeros(len(a))
                for end, (lon, lat) in places.items():
                    h = np.sin((lat[b] - lat[a]) / 2) ** 2 + narrowing[end][a] * narrowing[end][b] * np.sin((lon[b] - lon[a]) / 2) ** 2
                    km = 2 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(h), np.sqrt(1 - h))
                    near = km <= near_km
                    a, b, gap = a[near], b[near], gap[near] + km[near]
                again = several[a] | several[b]
                if again.any():
                    yield rows_of(names, rank[a[again]], rank[b[again]], gap[again], np.ones(again.sum(), np.int64))
                a, b, gap = a[~again], rank[b[~again]], gap[~again]
                partners += np.bincount(a, minlength=len(at))
                order = np.lexsort((b, gap, a))
                order = order[np.diff(a[order], prepend=-1) != 0]  # the best of each trip
                a, b, gap = a[order], b[order], gap[order]
                better = (gap < best_gap[a]) | ((gap == best_gap[a]) & (b < best[a]))
                best_gap[a[better]], best[a[better]] = gap[better], b[better]
            found = np.flatnonzero(partners)
            yield rows_of(names, rank[found], best[found], best_gap[found], partners[found])

    return find


def shareable_trips(trips: DataFrame, near_km: float = SHARED_KM, minutes: int = SHARED_MINUTES) -> DataFrame:
    """For each trip that could have shared a cab, the number of its partners and
    the best one: the partner whose two ends are nearest in sum.

    Partners start at most ``minutes`` apart, and at most ``near_km`` apart at
    both ends.  Re-sent and corrected rows of a trip count as the same partner.

    Each trip belongs to one tile of time and is copied to the next one only if it
    starts near the border, so all partners of a trip meet in its own tile.  A task
    goes through a tile in order of time and compares only trips whose ends lie in
    touching cells of ``near_km``.  It passes on one row a trip instead of one a pair.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    places = ["start_longitude", "start_latitude", "end_longitude", "end_latitude"]
    rides = clean_trips(trips).select(
        "trip_id", F.timestamp_diff("SECOND", epoch, parse_strict_datetime("start_datetime")).alias("at"),
        *[F.col(c).cast("double").alias(c) for c in places])
    # One pass over the rows of each trip; distinct() would need an exchange of its own.
    versions, rows = Window.partitionBy("trip_id").orderBy("at", *places), F.count(F.lit(1))
    equal_rows = rows.over(versions.rangeBetween(Window.currentRow, Window.currentRow))
    all_rows = rows.over(versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rides = rides.select("*", (F.row_number().over(versions) > F.rank().over(versions)).alias("again"),
                         (equal_rows < all_rows).alias("several")).where("not again")

    seconds = 60 * minutes

    def tile(at: Column) -> Column:
        return F.floor(at / TILE_SECONDS)

    copies = rides.withColumn("tile", F.explode(F.sequence(tile(F.col("at") - seconds), tile(F.col("at") + seconds))))
    tiled = copies.select("tile", (F.col("tile") == tile(F.col("at"))).alias("own"), "trip_id", "several", "at", *places)
    found = tiled.repartition("tile").sortWithinPartitions("tile", "at").mapInArrow(
        find_partners(near_km, seconds), "trip_id string, partner string, gap_km double, partners bigint")
    once = found.groupBy("trip_id", "partner").agg(F.min("gap_km").alias("gap_km"), F.max("partners").alias("partners"))
    best = once.groupBy("trip_id").agg(F.sum("partners").alias("partners"), F.min(F.struct("gap_km", "partner")).alias("best"))
    return best.select("trip_id", "partners", F.col("best.partner").alias("best_partner"), F.col("best.gap_km").alias("gap_km"))


def run_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_flows(read_table(spark, data_dir, "trips"))


def run_shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return shareable_trips(read_table(spark, data_dir, "trips"))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB dialect)

TRIP_FLOWS_SQL = f"""
WITH c AS (SELECT CAST(floor(start_lon * 100) AS BIGINT) AS start_cell_lon, CAST(floor(start_lat * 100) AS BIGINT) AS start_cell_lat,
                  CAST(floor(CAST(end_longitude AS DOUBLE) * 100) AS BIGINT) AS end_cell_lon,
                  CAST(floor(CAST(end_latitude AS DOUBLE) * 100) AS BIGINT) AS end_cell_lat, cost_d, duration_min
           FROM ({VALID_TRIPS_SQL}) v),
s AS (SELECT start_cell_lon, start_cell_lat, count(*) AS n FROM c GROUP BY ALL)
SELECT start_cell_lon, start_cell_lat, end_cell_lon, end_cell_lat, count(*) AS trips, count(*) / any_value(n) AS start_share,
       avg(cost_d) AS mean_cost, avg(duration_min) AS mean_duration_min
FROM c JOIN s USING (start_cell_lon, start_cell_lat) GROUP BY 1, 2, 3, 4
"""


def _apart_sql(end: str) -> str:
    lat, lon = (f"CAST({{t}}.{end}_{c} AS DOUBLE)" for c in ("latitude", "longitude"))
    (lat_a, lat_b), (lon_a, lon_b) = ([c.format(t=t) for t in "ab"] for c in (lat, lon))
    return (f"2 * 6371.0 * asin(sqrt(pow(sin(radians({lat_a} - {lat_b}) / 2), 2) "
            f"+ cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_a} - {lon_b}) / 2), 2)))")


# Compares all trips with each other, so it suits small tables only.
SHAREABLE_TRIPS_SQL = f"""
WITH v AS ({VALID_TRIPS_SQL}),
m AS (SELECT a.trip_id, b.trip_id AS partner, {_apart_sql("start")} AS at_start, {_apart_sql("end")} AS at_end
      FROM v a JOIN v b ON a.trip_id <> b.trip_id AND abs(epoch(a.s_ts) - epoch(b.s_ts)) <= {60 * SHARED_MINUTES}),
p AS (SELECT trip_id, partner, min(at_start + at_end) AS gap_km FROM m
      WHERE at_start <= {SHARED_KM} AND at_end <= {SHARED_KM} GROUP BY ALL)
SELECT trip_id, count(*) AS partners, first(partner ORDER BY gap_km, partner) AS best_partner, min(gap_km) AS gap_km
FROM p GROUP BY trip_id
"""
