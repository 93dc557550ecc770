"""Generic relational building blocks used by the trip and text plans.

All of them are plain DataFrame operations so Catalyst plans them; the notes
say which physical shape each one is meant to produce at scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcorpus.functions.columns import as_column
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import write_parquet

# Largest side, in rows, that we ever copy to every executor.
DEFAULT_BROADCAST_ROW_LIMIT = 1_000_000


def grouped_mean(df: DataFrame, keys: Sequence[str], cols: dict[str, str | Column],
                 count_as: str | None = None) -> DataFrame:
    """Means of several columns per key (partial sums combine map-side)."""
    aggs = [F.avg(as_column(c).cast("double")).alias(name) for name, c in cols.items()]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def argmax_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                     columns: Sequence[str]) -> DataFrame:
    """Exactly one whole row per group: the greatest by ``order_by`` (compared
    left to right), carrying ``columns``.

    Implemented as ``max(struct(...))`` so each task reduces its rows to one
    candidate per group before the shuffle: a hot group costs nothing extra.
    """
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in columns if c not in order_by])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def top_ranked_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                         ranking: str = "rank", rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within their group is <= ``k``.

    ``ranking`` is ``rank`` (ties share a rank, all kept), ``dense_rank`` or
    ``row_number``.  Filtering a ranking function by a constant lets Spark add
    a partial ``WindowGroupLimit`` before the shuffle, so each task forwards at
    most ``k`` (plus ties) rows per group instead of the whole group.
    """
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[ranking]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= k)


def rows_at_group_max(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """All rows equal to their group's maximum of ``by`` (ties kept)."""
    return top_ranked_per_group(df, keys, [F.col(by).desc()], 1, ranking="rank", rank_col="_rank").drop("_rank")


def top_k_global(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a per-task top-k plus a merge; only the
    ``k`` survivors are numbered, so the unpartitioned window is bounded by ``k``.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def number_in_order(df: DataFrame, order: Sequence[Column], position_col: str) -> DataFrame:
    """Add each row's 0-based place in a total ``order``.

    The rows are written in range partitions; a row's place is the size of the
    ranges before its own plus its place in it.  No task sees all rows.
    """
    spark = df.sparkSession
    ranges = spark.read.parquet(write_parquet(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), new_work_dir(spark, "ranges")))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_range", (F.sum("_size").over(before) - F.col("_size")).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranges.withColumn("_place", place).join(F.broadcast(offsets), "_range")
            .select(*df.columns, (F.col("_offset") + F.col("_place")).alias(position_col)))


def join_runs(df: DataFrame, keys: Sequence[str], first: str, last: str, gap_seconds: int,
              sums: Sequence[str]) -> DataFrame:
    """Spans of time that follow each other within ``gap_seconds`` as one span.

    Rows hold a span from ``first`` to ``last``; a joined one also holds the
    total of each column in ``sums``.  Joining already joined spans with others
    gives the same as joining all at once.
    """
    in_order = Window.partitionBy(*keys).orderBy(first)
    reached = F.max(last).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.timestamp_diff("SECOND", reached, F.col(first)) > gap_seconds)
    run = F.sum(F.col("_begins").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.withColumn("_begins", begins).withColumn("_run", run).groupBy(*keys, "_run")
            .agg(F.min(first).alias(first), F.max(last).alias(last), *[F.sum(c).alias(c) for c in sums]).drop("_run"))


def count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_sort_merge(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join forced to sort-merge by a per-query hint: both sides are
    shuffled and sorted on the key, nothing is broadcast, and no session
    setting changes."""
    return left.hint("merge").join(right.hint("merge"), on, how)


def join_broadcast(small: DataFrame, large: DataFrame, on, how: str = "inner",
                   row_bound: int | None = None) -> DataFrame:
    """Equi-join that copies ``small`` to every task and leaves ``large``
    in place (no exchange on the large side).

    ``row_bound`` must prove the small side small; without it the side is
    counted first.
    """
    if row_bound is None and not count_at_most(small, DEFAULT_BROADCAST_ROW_LIMIT):
        raise ValueError("the side to broadcast has more rows than the broadcast limit")
    if row_bound is not None and row_bound > DEFAULT_BROADCAST_ROW_LIMIT:
        raise ValueError(f"a side of up to {row_bound} rows is too large to broadcast")
    return F.broadcast(small).join(large, on, how)
