"""Trip cleaning, per-trip metrics, the trip-vendor join and the trip reports.

Validity (``clean_trips``) is the shared definition every trip report uses:

* both datetimes are exactly ``yyyy-MM-dd HH:mm:ss`` with a real date/time,
  and the start is before the end;
* all four coordinates are finite, longitudes strictly inside (-80, -70) and
  latitudes strictly inside (40, 46);
* the trip moved: longitude *and* latitude both differ between the ends;
* the fare is finite and positive.

Coordinates compare as stored (float); arithmetic widens them to double.
The bare range comparisons reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabcorpus.functions.datetime import duration_minutes, hour_of_day, parse_strict_datetime
from cabcorpus.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km
from cabcorpus.operators.relational import argmax_per_group, grouped_mean, rows_at_group_max, top_k_global, \
    top_ranked_per_group
from cabcorpus.sources.files import read_table

TRIP_COLUMNS = ["trip_id", "start_datetime", "end_datetime", "start_longitude", "start_latitude",
                "end_longitude", "end_latitude", "cost"]
COORDINATE_COLUMNS = ["start_longitude", "start_latitude", "end_longitude", "end_latitude"]
# Open bounding box of the city, in degrees.
CITY_LONGITUDES = (-80.0, -70.0)
CITY_LATITUDES = (40.0, 46.0)


def _rule_predicates(lons: tuple[float, float], lats: tuple[float, float]) -> dict[str, list[Column]]:
    """Each validity rule as a list of simple predicates that must all hold.

    A predicate may be NULL on missing input; in a filter NULL drops the row,
    which is what a failed rule means.
    """
    start = parse_strict_datetime("start_datetime")
    end = parse_strict_datetime("end_datetime")
    box: list[Column] = []
    for col in COORDINATE_COLUMNS:
        low, high = lons if col.endswith("longitude") else lats
        box += [F.col(col).isNotNull(), F.col(col) > F.lit(low), F.col(col) < F.lit(high), ~F.isnan(col)]
    return {
        "time_order": [start < end],
        "bounding_box": box,
        "moved": [F.col("start_longitude") != F.col("end_longitude"),
                  F.col("start_latitude") != F.col("end_latitude")],
        "positive_cost": [F.col("cost").isNotNull(), F.col("cost") > F.lit(0.0), ~F.isnan("cost")],
    }


def _all(predicates: list[Column]) -> Column:
    out = predicates[0]
    for p in predicates[1:]:
        out = out & p
    return out


def trip_rules(lons: tuple[float, float] = CITY_LONGITUDES,
               lats: tuple[float, float] = CITY_LATITUDES) -> dict[str, Column]:
    """One boolean column per validity rule, true when the row passes it.

    Never NULL: a missing value fails the rule it feeds.
    """
    return {name: F.coalesce(_all(preds), F.lit(False))
            for name, preds in _rule_predicates(lons, lats).items()}


def valid_trip_condition(lons: tuple[float, float] = CITY_LONGITUDES,
                         lats: tuple[float, float] = CITY_LATITUDES) -> Column:
    """All rules at once, as a flat conjunction of simple predicates.

    Kept flat (no ``coalesce`` around it) so that Catalyst can split it and
    hand the null checks and range comparisons on stored columns to the
    Parquet reader, which skips row groups whose statistics rule them out.
    """
    rules = _rule_predicates(lons, lats)
    return _all([p for name in ("bounding_box", "positive_cost", "moved", "time_order") for p in rules[name]])


def clean_trips(trips: DataFrame, lons: tuple[float, float] = CITY_LONGITUDES,
                lats: tuple[float, float] = CITY_LATITUDES) -> DataFrame:
    """Valid trip rows, unchanged, each occurrence kept."""
    return trips.where(valid_trip_condition(lons, lats))


def valid_trip_facts(trips: DataFrame, angle_unit: str = "degrees",
                     radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """Valid trips with parsed times and derived measures.

    Columns: trip_id, start_ts, hour, pickup_date, start_lon, start_lat (double),
    cost (double), distance_km, duration_min.  Later projections keep only
    what they use; Catalyst prunes the rest, down to the Parquet read schema.
    """
    start = parse_strict_datetime("start_datetime")
    end = parse_strict_datetime("end_datetime")
    return clean_trips(trips).select(
        "trip_id",
        start.alias("start_ts"),
        hour_of_day(start).alias("hour"),
        F.to_date(start).alias("pickup_date"),
        F.col("start_longitude").cast("double").alias("start_lon"),
        F.col("start_latitude").cast("double").alias("start_lat"),
        F.col("cost").cast("double").alias("cost"),
        haversine_km("start_longitude", "start_latitude", "end_longitude", "end_latitude",
                     radius=radius, angle_unit=angle_unit).alias("distance_km"),
        duration_minutes(start, end).alias("duration_min"),
    )


def trip_metrics(trips: DataFrame, angle_unit: str = "degrees") -> DataFrame:
    """Per valid trip row: trip_id, hour, distance_km, duration_min."""
    return valid_trip_facts(trips, angle_unit).select("trip_id", "hour", "distance_km", "duration_min")


def join_trip_vendors(facts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Inner equi-join of valid trips with vendor rows on trip_id.

    Both inputs are fact tables of similar size, so this is a shuffle
    (sort-merge) join; adaptive execution splits a skewed trip_id.
    Repeated rows on either side multiply, as an inner join does.
    """
    return facts.join(vendors.select("trip_id", "vendor"), "trip_id", "inner")


def trip_vendor_pairs(trips: DataFrame, vendors: DataFrame, angle_unit: str = "degrees") -> DataFrame:
    return join_trip_vendors(valid_trip_facts(trips, angle_unit), vendors)


def trip_vendor_join(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    return trip_vendor_pairs(trips, vendors).select("trip_id", "vendor", "distance_km", "duration_min")


def hourly_pickup_centroid(trips: DataFrame) -> DataFrame:
    """Mean pickup position per hour of day over valid trips, by hour.

    Plan: pruned scan -> filter -> partial avg -> exchange of <= 24 rows per
    task -> final avg -> sort of <= 24 rows.
    """
    facts = valid_trip_facts(trips)
    return (grouped_mean(facts, ["hour"], {"longitude": "start_lon", "latitude": "start_lat"})
            .orderBy("hour"))


def longest_trip_per_vendor(trips: DataFrame, vendors: DataFrame, angle_unit: str = "degrees") -> DataFrame:
    """Per vendor (as stored, NULL one group) every trip at its greatest
    distance, with that trip's own duration; distinct rows, by vendor.

    ``rank() == 1`` lets each task keep only its own per-vendor maxima before
    the shuffle by vendor, so a vendor with a third of all rows never lands
    whole in one task.
    """
    pairs = trip_vendor_pairs(trips, vendors, angle_unit).select(
        "vendor", "trip_id", "distance_km", "duration_min")
    winners = rows_at_group_max(pairs, ["vendor"], "distance_km")
    return winners.distinct().orderBy(F.col("vendor").asc_nulls_first(), "trip_id", "duration_min")


def longest_trip_per_vendor_single(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Exactly one trip per vendor: greatest distance, then greatest trip_id,
    then greatest duration."""
    pairs = trip_vendor_pairs(trips, vendors)
    best = argmax_per_group(pairs, ["vendor"], ["distance_km", "trip_id", "duration_min"],
                            ["trip_id", "distance_km", "duration_min"])
    return best.select("vendor", "trip_id", "distance_km", "duration_min").orderBy(F.col("vendor").asc_nulls_first())


def top_longest_trips_per_vendor(trips: DataFrame, vendors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest distinct trips of each vendor, ranked 1..k.

    ``dense_rank`` over the full row order gives identical rows one rank, so
    the per-task group limit runs before the shuffle and ``distinct`` only
    touches the survivors.
    """
    pairs = trip_vendor_pairs(trips, vendors).select("vendor", "trip_id", "distance_km", "duration_min")
    order = [F.col("distance_km").desc(), F.col("trip_id").asc(), F.col("duration_min").desc()]
    top = top_ranked_per_group(pairs, ["vendor"], order, k, ranking="dense_rank").distinct()
    return top.select("vendor", F.col("rank").cast("int").alias("rank"), "trip_id", "distance_km", "duration_min")


def trip_speed_outliers(trips: DataFrame, max_kmh: float = 120.0) -> DataFrame:
    """Distinct valid trips whose average speed exceeds ``max_kmh``."""
    metrics = trip_metrics(trips)
    speed = metrics.distance_km / (metrics.duration_min / 60.0)
    return (metrics.select("trip_id", "distance_km", "duration_min", speed.alias("speed_kmh"))
            .where(F.col("speed_kmh") > max_kmh).distinct())


def hourly_trip_stats(trips: DataFrame) -> DataFrame:
    facts = valid_trip_facts(trips)
    return grouped_mean(facts, ["hour"], {"mean_cost": "cost", "mean_distance_km": "distance_km",
                                          "mean_duration_min": "duration_min"}, count_as="trips")


def fare_per_km_by_hour(trips: DataFrame) -> DataFrame:
    """Fare revenue per kilometre for each hour of day over valid trips.

    The ratio of the hour's total fare to its total distance, so a few very
    short hops cannot dominate it the way a mean of per-trip ratios would.
    Partial sums combine in every task; at most 24 rows are shuffled per task.
    """
    facts = valid_trip_facts(trips)
    sums = facts.groupBy("hour").agg(F.count(F.lit(1)).alias("trips"),
                                     F.sum("cost").alias("total_cost"),
                                     F.sum("distance_km").alias("total_distance_km"))
    return sums.withColumn("fare_per_km", F.col("total_cost") / F.col("total_distance_km"))


def vendor_trip_summary(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    pairs = trip_vendor_pairs(trips, vendors)
    return pairs.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("cost").alias("total_cost"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.avg("duration_min").alias("mean_duration_min"),
        F.max("distance_km").alias("max_distance_km"),
    )


def vendor_daily_share(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each vendor's share of the trips and fares of a pickup date.

    The window runs over one row per date and vendor, never over trips.
    """
    daily = trip_vendor_pairs(trips, vendors).groupBy("pickup_date", "vendor").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("cost").alias("total_cost"))
    date = Window.partitionBy("pickup_date")
    return daily.select("pickup_date", "vendor", "trips", "total_cost",
                        (F.col("trips") / F.sum("trips").over(date)).alias("trip_share"),
                        (F.col("total_cost") / F.sum("total_cost").over(date)).alias("cost_share"))


def hourly_pickup_centroid_by_vendor(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    pairs = trip_vendor_pairs(trips, vendors)
    return grouped_mean(pairs, ["vendor", "hour"], {"longitude": "start_lon", "latitude": "start_lat"},
                        count_as="trips")


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    return daily_counts(valid_trip_facts(trips))


def daily_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("cost").alias("total_cost"),
        F.avg("duration_min").alias("mean_duration_min"),
    )


def pickup_grid_density(trips: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Valid pickups per grid cell.  A single taxi rank can hold a tenth of
    all trips; the map-side partial count collapses it before the shuffle."""
    cells = clean_trips(trips).select(
        grid_cell("start_longitude", cell_degrees).alias("cell_lon"),
        grid_cell("start_latitude", cell_degrees).alias("cell_lat"),
        F.col("cost").cast("double").alias("cost"),
    )
    return cells.groupBy("cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("cost").alias("mean_cost"))


def busiest_pickup_points(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` exact pickup points with the most valid trips."""
    points = clean_trips(trips).groupBy("start_longitude", "start_latitude").agg(
        F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("start_longitude").asc(), F.col("start_latitude").asc()]
    top = top_k_global(points, order, k)
    return top.select(F.col("rank").cast("int").alias("rank"), "start_longitude", "start_latitude", "trips")


# ---------------------------------------------------------------- jobs over a folder of tables

def run_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_table(spark, data_dir, "trips")).select(*TRIP_COLUMNS)


def run_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_metrics(read_table(spark, data_dir, "trips"))


def run_trip_vendor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_vendor_join(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "trip_vendors"))


def run_hourly_pickup_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_pickup_centroid(read_table(spark, data_dir, "trips"))


def run_longest_trip_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_trip_per_vendor(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "trip_vendors"))


def run_longest_trip_per_vendor_unconverted(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_trip_per_vendor(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "trip_vendors"),
                                   angle_unit="radians")


def run_longest_trip_per_vendor_single(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_trip_per_vendor_single(read_table(spark, data_dir, "trips"),
                                          read_table(spark, data_dir, "trip_vendors"))


def run_top_longest_trips_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_longest_trips_per_vendor(read_table(spark, data_dir, "trips"),
                                        read_table(spark, data_dir, "trip_vendors"))


def run_trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_speed_outliers(read_table(spark, data_dir, "trips"))


def run_hourly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_trip_stats(read_table(spark, data_dir, "trips"))


def run_fare_per_km_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_per_km_by_hour(read_table(spark, data_dir, "trips"))


def run_vendor_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_trip_summary(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "trip_vendors"))


def run_vendor_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_daily_share(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "trip_vendors"))


def run_hourly_pickup_centroid_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_pickup_centroid_by_vendor(read_table(spark, data_dir, "trips"),
                                            read_table(spark, data_dir, "trip_vendors"))


def run_daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trip_counts(read_table(spark, data_dir, "trips"))


def run_pickup_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_grid_density(read_table(spark, data_dir, "trips"))


def run_busiest_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_pickup_points(read_table(spark, data_dir, "trips"))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB dialect)
# Independent statements of what the trip queries return, over views named
# after the tables; the tests run them in DuckDB and compare.

_DUCK_DATETIME = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                  "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")

def valid_trips_sql(source: str = "trips") -> str:
    """Valid trips of ``source`` (a table name or a parenthesised query) with
    their derived columns."""
    return f"""
SELECT *, hour(s_ts) AS hour, CAST(s_ts AS DATE) AS pickup_date,
       CAST(start_longitude AS DOUBLE) AS start_lon, CAST(start_latitude AS DOUBLE) AS start_lat,
       CAST(cost AS DOUBLE) AS cost_d,
       2 * 6371.0 * atan2(sqrt(least(greatest(a, 0), 1)), sqrt(1 - least(greatest(a, 0), 1))) AS distance_km,
       (epoch(e_ts) - epoch(s_ts)) / 60.0 AS duration_min
FROM (
  SELECT *,
         sin((radians(CAST(end_latitude AS DOUBLE)) - radians(CAST(start_latitude AS DOUBLE))) / 2)
           * sin((radians(CAST(end_latitude AS DOUBLE)) - radians(CAST(start_latitude AS DOUBLE))) / 2)
         + cos(radians(CAST(start_latitude AS DOUBLE))) * cos(radians(CAST(end_latitude AS DOUBLE)))
           * sin((radians(CAST(end_longitude AS DOUBLE)) - radians(CAST(start_longitude AS DOUBLE))) / 2)
           * sin((radians(CAST(end_longitude AS DOUBLE)) - radians(CAST(start_longitude AS DOUBLE))) / 2) AS a
  FROM (SELECT *, {_DUCK_DATETIME.format(c='start_datetime')} AS s_ts,
                  {_DUCK_DATETIME.format(c='end_datetime')} AS e_ts FROM {source} src) p
  WHERE s_ts IS NOT NULL AND e_ts IS NOT NULL AND year(s_ts) >= 1 AND year(e_ts) >= 1 AND s_ts < e_ts
    AND NOT isnan(start_longitude) AND start_longitude > -80 AND start_longitude < -70
    AND NOT isnan(end_longitude) AND end_longitude > -80 AND end_longitude < -70
    AND NOT isnan(start_latitude) AND start_latitude > 40 AND start_latitude < 46
    AND NOT isnan(end_latitude) AND end_latitude > 40 AND end_latitude < 46
    AND start_longitude <> end_longitude AND start_latitude <> end_latitude
    AND cost IS NOT NULL AND NOT isnan(cost) AND cost > 0
) q
"""


VALID_TRIPS_SQL = valid_trips_sql()

CLEAN_TRIPS_SQL = f"""
SELECT trip_id, start_datetime, end_datetime, start_longitude, start_latitude, end_longitude, end_latitude, cost
FROM ({VALID_TRIPS_SQL}) v
"""

TRIP_METRICS_SQL = f"SELECT trip_id, CAST(hour AS INTEGER) AS hour, distance_km, duration_min FROM ({VALID_TRIPS_SQL}) v"

_PAIRS_SQL = f"SELECT v.*, tv.vendor FROM ({VALID_TRIPS_SQL}) v JOIN trip_vendors tv ON v.trip_id = tv.trip_id"

TRIP_VENDOR_JOIN_SQL = f"SELECT trip_id, vendor, distance_km, duration_min FROM ({_PAIRS_SQL}) p"

HOURLY_PICKUP_CENTROID_SQL = f"""
SELECT CAST(hour AS INTEGER) AS hour, avg(start_lon) AS longitude, avg(start_lat) AS latitude
FROM ({VALID_TRIPS_SQL}) v GROUP BY hour ORDER BY hour
"""


def _longest_sql(distance_expr: str) -> str:
    return f"""
SELECT DISTINCT vendor, trip_id, distance_km, duration_min FROM (
  SELECT vendor, trip_id, {distance_expr} AS distance_km, duration_min,
         max({distance_expr}) OVER (PARTITION BY vendor) AS best
  FROM ({_PAIRS_SQL}) p) w
WHERE distance_km = best ORDER BY vendor NULLS FIRST
"""


LONGEST_TRIP_PER_VENDOR_SQL = _longest_sql("distance_km")

LONGEST_TRIP_PER_VENDOR_UNCONVERTED_SQL = _longest_sql(
    "2 * 6371.0 * atan2(sqrt(least(greatest(ua, 0), 1)), sqrt(1 - least(greatest(ua, 0), 1)))").replace(
    f"FROM ({_PAIRS_SQL}) p",
    f"""FROM (SELECT *,
         sin((CAST(end_latitude AS DOUBLE) - CAST(start_latitude AS DOUBLE)) / 2)
           * sin((CAST(end_latitude AS DOUBLE) - CAST(start_latitude AS DOUBLE)) / 2)
         + cos(CAST(start_latitude AS DOUBLE)) * cos(CAST(end_latitude AS DOUBLE))
           * sin((CAST(end_longitude AS DOUBLE) - CAST(start_longitude AS DOUBLE)) / 2)
           * sin((CAST(end_longitude AS DOUBLE) - CAST(start_longitude AS DOUBLE)) / 2) AS ua
         FROM ({_PAIRS_SQL}) p0) p""")

LONGEST_TRIP_PER_VENDOR_SINGLE_SQL = f"""
SELECT vendor, trip_id, distance_km, duration_min FROM (
  SELECT vendor, trip_id, distance_km, duration_min,
         row_number() OVER (PARTITION BY vendor ORDER BY distance_km DESC, trip_id DESC, duration_min DESC) AS rn
  FROM ({_PAIRS_SQL}) p) w
WHERE rn = 1 ORDER BY vendor NULLS FIRST
"""

TOP_LONGEST_TRIPS_PER_VENDOR_SQL = f"""
SELECT vendor, CAST(rn AS INTEGER) AS rank, trip_id, distance_km, duration_min FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY distance_km DESC, trip_id ASC, duration_min DESC) AS rn
  FROM (SELECT DISTINCT vendor, trip_id, distance_km, duration_min FROM ({_PAIRS_SQL}) p) d) w
WHERE rn <= 10
"""

TRIP_SPEED_OUTLIERS_SQL = f"""
SELECT DISTINCT trip_id, distance_km, duration_min, distance_km / (duration_min / 60.0) AS speed_kmh
FROM ({VALID_TRIPS_SQL}) v WHERE distance_km / (duration_min / 60.0) > 120
"""

HOURLY_TRIP_STATS_SQL = f"""
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS trips, avg(cost_d) AS mean_cost,
       avg(distance_km) AS mean_distance_km, avg(duration_min) AS mean_duration_min
FROM ({VALID_TRIPS_SQL}) v GROUP BY hour
"""

FARE_PER_KM_BY_HOUR_SQL = f"""
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS trips, sum(cost_d) AS total_cost,
       sum(distance_km) AS total_distance_km, sum(cost_d) / sum(distance_km) AS fare_per_km
FROM ({VALID_TRIPS_SQL}) v GROUP BY hour
"""

VENDOR_TRIP_SUMMARY_SQL = f"""
SELECT vendor, count(*) AS trips, sum(cost_d) AS total_cost, avg(distance_km) AS mean_distance_km,
       avg(duration_min) AS mean_duration_min, max(distance_km) AS max_distance_km
FROM ({_PAIRS_SQL}) p GROUP BY vendor
"""

VENDOR_DAILY_SHARE_SQL = f"""
SELECT pickup_date, vendor, count(*) AS trips, sum(cost_d) AS total_cost,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_date) AS trip_share,
       sum(cost_d) / sum(sum(cost_d)) OVER (PARTITION BY pickup_date) AS cost_share
FROM ({_PAIRS_SQL}) p GROUP BY pickup_date, vendor
"""

HOURLY_PICKUP_CENTROID_BY_VENDOR_SQL = f"""
SELECT vendor, CAST(hour AS INTEGER) AS hour, count(*) AS trips, avg(start_lon) AS longitude, avg(start_lat) AS latitude
FROM ({_PAIRS_SQL}) p GROUP BY vendor, hour
"""

DAILY_TRIP_COUNTS_SQL = f"""
SELECT pickup_date, count(*) AS trips, sum(cost_d) AS total_cost, avg(duration_min) AS mean_duration_min
FROM ({VALID_TRIPS_SQL}) v GROUP BY pickup_date
"""

PICKUP_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(start_lon * 100) AS BIGINT) AS cell_lon, CAST(floor(start_lat * 100) AS BIGINT) AS cell_lat,
       count(*) AS trips, avg(cost_d) AS mean_cost
FROM ({VALID_TRIPS_SQL}) v GROUP BY 1, 2
"""

BUSIEST_PICKUP_POINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_longitude, start_latitude) AS INTEGER) AS rank,
       start_longitude, start_latitude, trips
FROM (SELECT start_longitude, start_latitude, count(*) AS trips FROM ({VALID_TRIPS_SQL}) v GROUP BY 1, 2) g
ORDER BY trips DESC, start_longitude, start_latitude LIMIT 20
"""
