"""What is learned from earlier trips about later ones: fares and demand."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcorpus.functions.datetime import parse_strict_datetime
from cabcorpus.functions.geo import grid_cell, haversine_km
from cabcorpus.plans.trips import COORDINATE_COLUMNS, clean_trips
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import read_table, write_parquet

# Fares are estimated for trips that start from here on, learned from those before.
FARES_KNOWN_UNTIL = datetime.datetime(2015, 6, 1)
FARE_FEATURES = ["distance_km", "hour", "weekday", *COORDINATE_COLUMNS]
TREES = 20
TREE_DEPTH = 8

HISTORY_START = datetime.datetime(2015, 1, 1)
FORECAST_START = datetime.datetime(2015, 6, 24)
HOURS_A_WEEK = 168
# A cell's own count for an hour of the week weighs as much as that many weeks of
# the city's usual week, scaled to the cell.
USUAL_WEEKS = 16.0


# ---------------------------------------------------------------- fares

def with_fare_features(trips: DataFrame) -> DataFrame:
    """Valid trips with what is known before they start, as ``FARE_FEATURES``."""
    start = parse_strict_datetime("start_datetime")
    return clean_trips(trips).select(
        "trip_id", "cost", start.alias("start"), haversine_km(*COORDINATE_COLUMNS).alias("distance_km"),
        (F.hour(start) + F.minute(start) / 60.0).alias("hour"), F.weekday(start).alias("weekday"),
        *[F.col(c).cast("double").alias(c) for c in COORDINATE_COLUMNS])


def fit_fares(rides: DataFrame) -> PipelineModel:
    """A forest of regression trees for the logarithm of the fare, in which a few
    absurd fares weigh little.  Only statistics of the splits leave the tasks."""
    features = VectorAssembler(inputCols=FARE_FEATURES, outputCol="features")
    forest = RandomForestRegressor(labelCol="log_cost", numTrees=TREES, maxDepth=TREE_DEPTH, maxBins=64, seed=0,
                                   featureSubsetStrategy="0.6")
    rows = features.transform(rides.withColumn("log_cost", F.log(F.col("cost").cast("double")))).select("features", "log_cost")
    return PipelineModel([features, forest.fit(rows)])


def estimate_fares(rides: DataFrame, model: PipelineModel) -> DataFrame:
    """The estimated next to the stored fare of each trip."""
    return model.transform(rides).select("trip_id", "cost", F.exp("prediction").alias("estimate"))


def fare_estimates(trips: DataFrame, model_path: str, known_until: datetime.datetime = FARES_KNOWN_UNTIL) -> DataFrame:
    """Learn fares from the trips that start before ``known_until``, keep the
    model at ``model_path`` and estimate the fares of all later trips with it.
    Without earlier trips there is nothing to learn from, and no estimate."""
    spark = trips.sparkSession
    rides = with_fare_features(trips)
    known = F.col("start") < F.lit(known_until).cast("timestamp_ntz")
    earlier = spark.read.parquet(write_parquet(rides.where(known).select("cost", *FARE_FEATURES), new_work_dir(spark, "earlier-fares")))
    if earlier.isEmpty():
        return spark.createDataFrame([], "trip_id string, cost float, estimate double")
    fit_fares(earlier).write().save(model_path)
    return estimate_fares(rides.where(~known), PipelineModel.load(model_path))


# ---------------------------------------------------------------- demand

def pickup_forecast(trips: DataFrame, history_start: datetime.datetime = HISTORY_START,
                    week_start: datetime.datetime = FORECAST_START, usual_weeks: float = USUAL_WEEKS) -> DataFrame:
    """Expected and actual pickups of each grid cell in each hour of the week
    from ``week_start``, for all cells with a pickup in the history before it.

    The forecast is the cell's mean count at that hour of earlier whole weeks,
    drawn towards the city's usual week scaled to the cell.  Most cells see few
    trips an hour, and their own mean alone would be mostly chance.

    Trips are counted by cell and hour of the week at once; all else works on
    these counts, whose number does not grow with the trips.
    """
    weeks = (week_start - history_start) // datetime.timedelta(hours=HOURS_A_WEEK)
    if weeks < 1:
        raise ValueError("the history must span a week or more")
    spark = trips.sparkSession
    cell = ["cell_lon", "cell_lat"]
    first = F.lit(week_start).cast("timestamp_ntz")
    start = parse_strict_datetime("start_datetime")
    hour = F.timestamp_diff("HOUR", first, F.date_trunc("hour", start).cast("timestamp_ntz"))
    rides = clean_trips(trips).where((start >= F.lit(history_start).cast("timestamp_ntz"))).select(
        grid_cell("start_longitude").alias(cell[0]), grid_cell("start_latitude").alias(cell[1]), hour.alias("hour"))
    counts = rides.where(F.col("hour") < HOURS_A_WEEK).groupBy(*cell, F.pmod("hour", F.lit(HOURS_A_WEEK)).alias("slot")).agg(
        F.count_if(F.col("hour") >= 0).alias("trips"), F.count_if(F.col("hour") < 0).alias("before"),
        F.count_if(F.col("hour").between(-weeks * HOURS_A_WEEK, -1)).alias("counted"))
    counts = spark.read.parquet(write_parquet(counts, new_work_dir(spark, "pickups-by-hour")))

    usual = counts.groupBy("slot").agg(F.sum("counted").alias("n")).select(  # at most one row an hour of the week
        "slot", F.coalesce(F.try_divide("n", F.sum("n").over(Window.partitionBy())), F.lit(0.0)).alias("share"))
    slots = (counts.groupBy(*cell).agg(F.sum("before").alias("before"), F.sum("counted").alias("in_cell")).where("before > 0")
             .select(*cell, "in_cell", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(HOURS_A_WEEK - 1).cast("bigint"))).alias("slot")))
    known = (slots.join(counts.select(*cell, "slot", "trips", "counted"), [*cell, "slot"], "left")
             .join(F.broadcast(usual), "slot", "left").fillna(0, ["trips", "counted", "share"]))
    expected = (F.col("counted") + usual_weeks * F.col("in_cell") / weeks * F.col("share")) / (weeks + usual_weeks)
    return known.select(*cell, F.timestamp_add("HOUR", F.col("slot"), first).alias("hour_start"), "trips", expected.alias("forecast"))


def run_fare_estimates(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fare estimates; the model stays at ``model_path``, by default in a new
    folder beneath the checkpoint folder."""
    return fare_estimates(read_table(spark, data_dir, "trips"), model_path or f"{new_work_dir(spark, 'fares')}/model")


def run_pickup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_forecast(read_table(spark, data_dir, "trips"))
