"""Tables kept as versions, so that readers never see a half-written one.

Each version is a folder of its own beneath the table's path; the list
``published`` names the finished ones.  A version is listed only once it is
whole, and nothing is overwritten: a writer that was stopped leaves an unlisted
folder, and readers of an older version keep their files.  Folders of old
versions stay until someone clears them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcorpus.sources.files import write_parquet

_LIST_SCHEMA = "version bigint, folder string"
NO_VERSION = -1


def _list(spark: SparkSession, path: str, version: int, folder: str) -> None:
    spark.createDataFrame([(version, folder)], _LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/published")


def open_versions(spark: SparkSession, path: str) -> None:
    """Make sure that the table at ``path`` has a list of versions."""
    _list(spark, path, NO_VERSION, "")


def publish_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as ``version`` of the table at ``path``."""
    folder = f"version-{version}-{uuid.uuid4().hex}"
    write_parquet(df, f"{path}/{folder}")
    _list(df.sparkSession, path, version, folder)


def published_versions(spark: SparkSession, path: str) -> DataFrame:
    """``(version, folder)`` of all finished versions, each once."""
    listed = spark.read.schema(_LIST_SCHEMA).parquet(f"{path}/published")
    return listed.where(F.col("version") > NO_VERSION).groupBy("version").agg(F.max("folder").alias("folder"))


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest finished version, or ``NO_VERSION``."""
    newest = published_versions(spark, path).agg(F.max("version")).first()[0]
    return NO_VERSION if newest is None else newest


def read_newest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest finished version; empty, with ``schema``, while there is none."""
    newest = published_versions(spark, path).orderBy(F.desc("version")).first()
    return spark.createDataFrame([], schema) if newest is None else spark.read.schema(schema).parquet(f"{path}/{newest.folder}")
