"""Stream sources, query runs and idempotent micro-batch sinks.

Every streaming job here keeps its progress in a checkpoint folder, so a job
stopped at any point (a lost driver, a killed executor) resumes where the
last committed micro-batch ended.  Sinks are written so that replaying a
micro-batch after a failure rewrites the same files instead of adding rows:

* append-only outputs use Spark's file sink (its commit log makes it
  exactly-once), or write each micro-batch to a folder named after the
  batch id and overwrite that folder on replay;
* aggregates in complete mode, and small running states (a handful of rows
  per key), are published as a new version of their table by every
  micro-batch, so a reader always finds the last whole answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabcorpus.session import new_work_dir, table_path
from cabcorpus.sources.versions import newest_version, open_versions, publish_version, read_newest

BATCH_COLUMN = "batch_id"


def stream_parquet(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream with a declared schema.

    ``glob`` restricts the files taken (for example one table's file among
    several); ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


# Files in one micro-batch, so that a large backlog is taken in parts.
MAX_FILES_PER_TRIGGER = 1_000


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables, read as a stream.

    The table may be one file or a folder of part files.  A file stream only
    takes a folder or a pattern, so the path is written as a pattern that
    matches the table alone.  The schema is taken from the table once.
    """
    path = table_path(data_dir, name)
    return stream_parquet(spark, f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema,
                          max_files_per_trigger=max_files_per_trigger)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now in bounded micro-batches, then stop.

    Rerunning with the same ``checkpoint`` starts after the last committed
    batch, which is how a stopped job resumes.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def keep_current(results: DataFrame, checkpoint: str, dest: str) -> DataFrame:
    """Run an aggregate whose every micro-batch is the full answer, and publish
    each as the next version of the table at ``dest``; returns the newest."""
    spark = results.sparkSession
    open_versions(spark, dest)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if newest_version(spark, dest) < batch_id:  # else the batch is replayed
            publish_version(batch, dest, batch_id)

    run_until_caught_up(results.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return read_newest(spark, dest, results.schema)


def batch_folder(dest: str, batch_id: int) -> str:
    return f"{dest}/{BATCH_COLUMN}={batch_id}"


def write_batch_folder(df: DataFrame, dest: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing it on replay."""
    df.write.mode("overwrite").parquet(batch_folder(dest, batch_id))


def open_batch_folders(spark: SparkSession, dest: str, schema: T.StructType) -> None:
    """Make sure that ``dest`` can be read before the first micro-batch is written."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(batch_folder(dest, -1))


def read_batch_folders(spark: SparkSession, dest: str, schema: T.StructType) -> DataFrame:
    """Rows of all batch folders under ``dest``, without the batch id column."""
    return spark.read.schema(schema).option("basePath", dest).parquet(dest).select(*schema.names)


def job_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A fresh (checkpoint, output) pair of folders for one streaming job."""
    root = new_work_dir(spark, purpose)
    return f"{root}/checkpoint", f"{root}/output"
