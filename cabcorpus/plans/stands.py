"""Where pickups gather: trips around the busiest points, and centres of demand."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km
from cabcorpus.plans.trips import BUSIEST_PICKUP_POINTS_SQL, VALID_TRIPS_SQL, busiest_pickup_points, clean_trips
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import read_table, write_parquet

NEAR_KM = 0.2
CENTRES = 20
# Runs of the clustering from different seeds; the best one counts.
CLUSTERING_RUNS = 3
CLUSTERING_STEPS = 100
# A centre stands still when it is within this many degrees of the mean of its trips.
STILL_DEGREES = 0.0005


def pickup_points(trips: DataFrame) -> DataFrame:
    """Each exact pickup point once, as doubles, with its valid trips and their fares."""
    return clean_trips(trips).groupBy("start_longitude", "start_latitude").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("cost").cast("double")).alias("cost")).select(
        F.col("start_longitude").cast("double").alias("longitude"), F.col("start_latitude").cast("double").alias("latitude"),
        "trips", "cost")


def trips_near_busiest_points(trips: DataFrame, k: int = 20, near_km: float = NEAR_KM) -> DataFrame:
    """The ``k`` busiest pickup points with all trips that start within
    ``near_km`` of each.

    A point is listed under every grid cell that its circle can touch, and meets
    only the pickups in those cells.  The listed points are few whatever the
    number of trips, so they are copied to all tasks.
    """
    points = busiest_pickup_points(trips, k)
    angle = near_km / EARTH_RADIUS_KM * 1.001  # a little wider than the circle, against rounding
    lat = F.col("start_latitude").cast("double")
    lon = F.col("start_longitude").cast("double")
    d_lat = math.degrees(angle)
    d_lon = F.degrees(F.asin(F.lit(math.sin(angle)) / F.cos(F.radians(lat))))
    listed = (points.withColumn("cell_lon", F.explode(F.sequence(grid_cell(lon - d_lon), grid_cell(lon + d_lon))))
              .withColumn("cell_lat", F.explode(F.sequence(grid_cell(lat - d_lat), grid_cell(lat + d_lat)))))
    pickups = pickup_points(trips).select("longitude", "latitude", F.col("trips").alias("own"), "cost",
                                          grid_cell("longitude").alias("cell_lon"), grid_cell("latitude").alias("cell_lat"))
    near = pickups.join(F.broadcast(listed), ["cell_lon", "cell_lat"]).where(
        haversine_km("start_longitude", "start_latitude", "longitude", "latitude") <= near_km)
    return near.groupBy("rank", "start_longitude", "start_latitude", "trips").agg(
        F.sum("own").alias("nearby_trips"), F.sum("cost").alias("nearby_cost"))


def _members(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """``points`` with the number of the nearest centre and the squared distance to it."""
    distances = F.array(*[(F.col("longitude") - lon) ** 2 + (F.col("latitude") - lat) ** 2 for lon, lat in centres])
    return (points.withColumn("distances", distances).withColumn("squared", F.array_min("distances"))
            .withColumn("centre", F.array_position("distances", F.col("squared")).cast("int") - 1).drop("distances"))


def _settle(points: DataFrame, centres: list[tuple[float, float]], k: int) -> list[tuple[float, float, int]]:
    """Move centres to the mean of their trips until all stand still; a missing
    centre starts anew at the point that is farthest from any.  Returns each
    centre with its trips."""
    for _ in range(CLUSTERING_STEPS):
        members = _members(points, centres)
        groups = members.groupBy("centre").agg(
            F.sum("trips").alias("n"),
            *[(F.sum(F.col("trips") * F.col(c)) / F.sum("trips")).alias(c) for c in ("longitude", "latitude")]).collect()
        moved = max(math.hypot(g.longitude - centres[g.centre][0], g.latitude - centres[g.centre][1]) for g in groups)
        if len(groups) == k and moved <= STILL_DEGREES:
            break
        centres = [(g.longitude, g.latitude) for g in groups]
        if len(groups) < k:
            farthest = members.orderBy(F.desc("squared"), "longitude", "latitude").limit(k - len(groups)).collect()
            centres += [(p.longitude, p.latitude) for p in farthest]
    return [(*centres[g.centre], g.n) for g in groups]


def pickup_centres(trips: DataFrame, k: int = CENTRES, runs: int = CLUSTERING_RUNS) -> DataFrame:
    """``k`` centres around which pickups gather, busiest first, and the trips
    nearest to each; fewer if there are fewer pickup points.

    Trips from one exact point are one weighted row, so a taxi rank costs no more
    than a street corner.  Seeds are drawn over all points in parallel
    (k-means||); of several runs the one with the least squared distance stays.
    """
    spark = trips.sparkSession
    schema = "centre int, longitude double, latitude double, trips bigint"
    points = spark.read.parquet(write_parquet(pickup_points(trips).drop("cost"), new_work_dir(spark, "pickup-points")))
    first = points.select("longitude", "latitude").limit(k + 1).collect()
    if not first:
        return spark.createDataFrame([], schema)
    if len(first) <= k:
        centres = [tuple(p) for p in first]
    else:
        vectors = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="point").transform(points)
        models = [KMeans(k=k, featuresCol="point", weightCol="trips", seed=seed, maxIter=CLUSTERING_STEPS // 4, tol=STILL_DEGREES).fit(vectors)
                  for seed in range(runs)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        centres = [tuple(map(float, c)) for c in best.clusterCenters()]
    centres = _settle(points, centres, min(k, len(first)))
    ordered = sorted(centres, key=lambda c: (-c[2], c))
    return spark.createDataFrame([(i, *c) for i, c in enumerate(ordered, 1)], schema)


def run_trips_near_busiest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_near_busiest_points(read_table(spark, data_dir, "trips"))


def run_pickup_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_centres(read_table(spark, data_dir, "trips"))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB dialect)

TRIPS_NEAR_BUSIEST_POINTS_SQL = f"""
SELECT rank, start_longitude, start_latitude, trips, count(*) AS nearby_trips, sum(cost_d) AS nearby_cost
FROM (
  SELECT p.*, v.cost_d, sin(radians(v.start_lat - CAST(p.start_latitude AS DOUBLE)) / 2) AS dy,
         sin(radians(v.start_lon - CAST(p.start_longitude AS DOUBLE)) / 2) AS dx,
         cos(radians(v.start_lat)) * cos(radians(CAST(p.start_latitude AS DOUBLE))) AS narrowing
  FROM ({BUSIEST_PICKUP_POINTS_SQL}) p CROSS JOIN ({VALID_TRIPS_SQL}) v) d
WHERE 2 * 6371.0 * asin(sqrt(dy * dy + narrowing * dx * dx)) <= {NEAR_KM}
GROUP BY rank, start_longitude, start_latitude, trips
"""
