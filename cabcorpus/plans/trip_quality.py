"""Data-quality reports over the trip and vendor tables.

These answer "what does the cleaning drop, and why": which rules fail, which
ids repeat, which trips lack a vendor and which vendor rows point nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.plans.trips import TRIP_COLUMNS, VALID_TRIPS_SQL, clean_trips, trip_rules
from cabcorpus.sources.files import read_table

RULE_ORDER = ["time_order", "bounding_box", "moved", "positive_cost"]


def trip_filter_breakdown(trips: DataFrame) -> DataFrame:
    """Rows failing each validity rule, plus ``all`` (failing any) and
    ``kept``; one global aggregate with a partial sum per task."""
    rules = trip_rules()
    any_fail = F.lit(False)
    aggs = []
    for name in RULE_ORDER:
        fails = ~rules[name]
        any_fail = any_fail | fails
        aggs.append(F.count_if(fails).alias(name))
    aggs += [F.count_if(any_fail).alias("all"), F.count_if(~any_fail).alias("kept"),
             F.count(F.lit(1)).alias("total")]
    wide = trips.agg(*aggs)
    names = RULE_ORDER + ["all", "kept"]
    return wide.unpivot("total", names, "rule", "failed").select(
        "rule", F.col("failed").cast("bigint").alias("failed"), F.col("total").cast("bigint").alias("total"))


def repeated_trip_ids(trips: DataFrame) -> DataFrame:
    """Ids on two or more rows, with how many distinct versions they have.

    Identical copies collapse in the first (map-side combined) aggregate on
    the whole row, so a hot id never ships all its rows.  Grouping keys treat
    NULL = NULL and NaN = NaN.
    """
    versions = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("trip_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("rows") >= 2).select(
        "trip_id", "rows", "versions", (F.col("versions") == 1).alias("identical"))


def trips_without_vendor(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Valid trip ids that no vendor row claims, with their valid row count."""
    counts = clean_trips(trips).groupBy("trip_id").agg(F.count(F.lit(1)).alias("valid_rows"))
    return counts.join(vendors.select("trip_id"), "trip_id", "left_anti")


def vendor_rows_without_trip(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Vendor trip ids absent from the whole trip table."""
    counts = vendors.groupBy("trip_id").agg(F.count(F.lit(1)).alias("vendor_rows"))
    return counts.join(trips.select("trip_id"), "trip_id", "left_anti")


def conflicting_vendors(vendors: DataFrame) -> DataFrame:
    """Trips that carry two or more distinct (trimmed, non-null) vendors."""
    trimmed = vendors.where(F.col("vendor").isNotNull()).select(
        "trip_id", F.trim(F.col("vendor")).alias("vendor"))
    sets = trimmed.groupBy("trip_id").agg(F.array_sort(F.collect_set("vendor")).alias("vendors"))
    return sets.where(F.size("vendors") >= 2)


def dedup_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id; all columns come from the same input row.

    The kept row is the smallest whole row of its id (``min`` over a struct
    of all columns), so the choice is deterministic: a re-run task after a
    lost executor picks the same version.  Each task reduces its rows to one
    candidate per id before the shuffle, so a heavily repeated id costs no
    more than any other.
    """
    rest = [c for c in trips.columns if c != "trip_id"]
    best = trips.groupBy("trip_id").agg(F.min(F.struct(*rest)).alias("_row"))
    return best.select("trip_id", *[F.col(f"_row.{c}").alias(c) for c in rest])


# ---------------------------------------------------------------- jobs over a folder of tables

def run_trip_filter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_filter_breakdown(read_table(spark, data_dir, "trips"))


def run_repeated_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_trip_ids(read_table(spark, data_dir, "trips"))


def run_trips_without_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_without_vendor(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "trip_vendors"))


def run_vendor_rows_without_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_rows_without_trip(read_table(spark, data_dir, "trips"),
                                    read_table(spark, data_dir, "trip_vendors"))


def run_conflicting_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_vendors(read_table(spark, data_dir, "trip_vendors"))


def run_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_trips(read_table(spark, data_dir, "trips"))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB dialect)

_DUCK_RULES = """
  NOT (s_ok AND e_ok AND s_ts < e_ts) AS f_time,
  NOT coalesce(NOT isnan(start_longitude) AND start_longitude > -80 AND start_longitude < -70
      AND NOT isnan(end_longitude) AND end_longitude > -80 AND end_longitude < -70
      AND NOT isnan(start_latitude) AND start_latitude > 40 AND start_latitude < 46
      AND NOT isnan(end_latitude) AND end_latitude > 40 AND end_latitude < 46, false) AS f_box,
  NOT coalesce(start_longitude <> end_longitude AND start_latitude <> end_latitude, false) AS f_moved,
  NOT coalesce(NOT isnan(cost) AND cost > 0, false) AS f_cost
"""

TRIP_FILTER_BREAKDOWN_SQL = f"""
WITH p AS (
  SELECT *, coalesce(s_ts IS NOT NULL AND year(s_ts) >= 1, false) AS s_ok,
            coalesce(e_ts IS NOT NULL AND year(e_ts) >= 1, false) AS e_ok
  FROM (SELECT *,
     CASE WHEN regexp_full_match(start_datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
          THEN try_strptime(start_datetime, '%Y-%m-%d %H:%M:%S') END AS s_ts,
     CASE WHEN regexp_full_match(end_datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
          THEN try_strptime(end_datetime, '%Y-%m-%d %H:%M:%S') END AS e_ts FROM trips) t),
f AS (SELECT coalesce({_DUCK_RULES.split(' AS f_time')[0].strip()}, true) AS f_time,
             {_DUCK_RULES.split('AS f_time,')[1]} FROM p),
c AS (SELECT count(*) FILTER (WHERE f_time) AS time_order, count(*) FILTER (WHERE f_box) AS bounding_box,
             count(*) FILTER (WHERE f_moved) AS moved, count(*) FILTER (WHERE f_cost) AS positive_cost,
             count(*) FILTER (WHERE f_time OR f_box OR f_moved OR f_cost) AS "all",
             count(*) FILTER (WHERE NOT (f_time OR f_box OR f_moved OR f_cost)) AS kept,
             count(*) AS total FROM f)
SELECT rule, failed, total FROM (
  SELECT 'time_order' AS rule, time_order AS failed, total FROM c UNION ALL
  SELECT 'bounding_box', bounding_box, total FROM c UNION ALL
  SELECT 'moved', moved, total FROM c UNION ALL
  SELECT 'positive_cost', positive_cost, total FROM c UNION ALL
  SELECT 'all', "all", total FROM c UNION ALL
  SELECT 'kept', kept, total FROM c)
"""

REPEATED_TRIP_IDS_SQL = """
SELECT trip_id, sum(copies) AS rows, count(*) AS versions, count(*) = 1 AS identical
FROM (SELECT trip_id, start_datetime, end_datetime, start_longitude, start_latitude, end_longitude,
             end_latitude, cost, count(*) AS copies FROM trips GROUP BY ALL) g
GROUP BY trip_id HAVING sum(copies) >= 2
"""

TRIPS_WITHOUT_VENDOR_SQL = f"""
SELECT trip_id, count(*) AS valid_rows FROM ({VALID_TRIPS_SQL}) v
WHERE NOT EXISTS (SELECT 1 FROM trip_vendors tv WHERE tv.trip_id = v.trip_id)
GROUP BY trip_id
"""

VENDOR_ROWS_WITHOUT_TRIP_SQL = """
SELECT trip_id, count(*) AS vendor_rows FROM trip_vendors tv
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = tv.trip_id)
GROUP BY trip_id
"""

CONFLICTING_VENDORS_SQL = """
SELECT trip_id, list_sort(list(DISTINCT trim(vendor, ' '))) AS vendors
FROM trip_vendors WHERE vendor IS NOT NULL
GROUP BY trip_id HAVING count(DISTINCT trim(vendor, ' ')) >= 2
"""
