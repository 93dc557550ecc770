"""Readers and writers for the raw and typed inputs.

Everything goes through Spark's own file sources, so any Hadoop-compatible
path (HDFS, S3, local) works and scans split into parallel tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcorpus.session import table_path

# Types that a column of text may turn out to hold, narrowest first.
INFERRED_TYPES = ["int", "bigint", "double", "timestamp_ntz", "boolean"]


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Columnar scan; Catalyst pushes filters and column pruning into it."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables."""
    return scan_parquet(spark, table_path(data_dir, name))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Headerless CSV with a declared schema: a single pass, no inference job.

    Malformed fields become NULL (PERMISSIVE mode) instead of failing the job.
    """
    reader = spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Headerless CSV with columns ``names``, each of the narrowest type that
    all its values can be read as.

    One aggregate over all lines tests every column against every type, so no
    single short or odd line decides about the columns.
    """
    text = scan_csv(spark, path, T.StructType([T.StructField(n, T.StringType()) for n in names]))
    fits = text.agg(*[F.every(F.col(n).isNull() | F.col(n).try_cast(kind).isNotNull()).alias(f"{n} {kind}")
                      for n in names for kind in INFERRED_TYPES]).first()
    kinds = {n: next((kind for kind in INFERRED_TYPES if fits[f"{n} {kind}"]), "string") for n in names}
    return text.select(*[F.col(n).cast(kinds[n]).alias(n) for n in names])


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as Parquet.  The default mode refuses an existing target."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
