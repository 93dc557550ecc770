"""Approximate and sampled trip reports.

Each estimate is a mergeable sketch that Spark builds per task and combines
after the shuffle, so a vendor or a day holding a third of all rows costs no
more than any other group and nothing is sorted globally:

* quantiles use ``percentile_approx`` (Greenwald-Khanna summaries);
* distinct counts use DataSketches HLL sketches (``hll_sketch_agg``), which
  stay exact-in-practice for small groups (list and set modes) and switch
  to a fixed-size register array for large ones;
* the sampled centroid keeps each row independently (Bernoulli sampling),
  which needs no shuffle at all before the 24-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.functions.datetime import parse_strict_datetime
from cabcorpus.operators.relational import grouped_mean
from cabcorpus.plans.trips import trip_vendor_pairs, valid_trip_facts
from cabcorpus.sources.files import read_table

QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# log2 of the HLL register count: 2**16 registers give a relative standard
# error of about 0.4 %, and each per-group sketch stays under 64 KiB.
DISTINCT_LG_K = 16
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distance_quantiles_by_vendor(trips: DataFrame, vendors: DataFrame,
                                        quantiles: tuple[float, ...] = QUANTILES,
                                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per vendor (as stored, NULL one group): exact pair count and
    approximate distance quantiles of its valid trips."""
    pairs = trip_vendor_pairs(trips, vendors).select("vendor", "distance_km")
    estimate = F.percentile_approx("distance_km", list(quantiles), accuracy)
    summary = pairs.groupBy("vendor").agg(F.count(F.lit(1)).alias("trips"), estimate.alias("_q"))
    names = [f"p{round(q * 100)}_km" for q in quantiles]
    return summary.select("vendor", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sampled_hourly_pickup_centroid(trips: DataFrame, fraction: float = SAMPLE_FRACTION,
                                   seed: int = SAMPLE_SEED) -> DataFrame:
    """Hourly pickup centroid over a Bernoulli sample of the trip rows.

    Sampling runs before validity, as a row filter inside the scan stage;
    ``sampled`` says how many valid rows each hour's mean rests on.
    """
    sample = trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    facts = valid_trip_facts(sample)
    return (grouped_mean(facts, ["hour"], {"longitude": "start_lon", "latitude": "start_lat"},
                         count_as="sampled")
            .select("hour", "sampled", "longitude", "latitude")
            .orderBy("hour"))


def approx_distinct_trips_per_day(trips: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct trip ids per pickup date, over every row whose
    start time parses (valid trip or not).  Re-sent copies share an id and
    hash to the same sketch entry, so they never inflate the count; sketches
    are built per task and merged after the shuffle."""
    start = parse_strict_datetime("start_datetime")
    dated = trips.select("trip_id", F.to_date(start).alias("pickup_date")).where(F.col("pickup_date").isNotNull())
    sketch = F.hll_sketch_agg("trip_id", lg_k)
    return dated.groupBy("pickup_date").agg(
        F.round(F.hll_sketch_estimate(sketch)).cast("bigint").alias("distinct_trips"))


# ---------------------------------------------------------------- jobs over a folder of tables

def run_approx_distance_quantiles_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distance_quantiles_by_vendor(read_table(spark, data_dir, "trips"),
                                               read_table(spark, data_dir, "trip_vendors"))


def run_sampled_hourly_pickup_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_hourly_pickup_centroid(read_table(spark, data_dir, "trips"))


def run_approx_distinct_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_trips_per_day(read_table(spark, data_dir, "trips"))
