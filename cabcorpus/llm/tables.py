"""Tables that a job writes on its way, and arrays passed to Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cabcorpus.session import new_work_dir

# While a table is written, Spark removes the shuffle files of its query at the end,
# and hands Python few rows at a time, since a row can hold a whole text.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
             "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}

# Where each table of staged() lies, for as long as it is in use.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def _with_settings(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _hadoop_file(spark: SparkSession, path: str) -> tuple:
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()), file


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet beneath the session's checkpoint folder and
    return the written table.

    The result no longer depends on the executors that made it, and a join
    on it sees its real size, so that Spark can split a hot key.  The table goes
    when the application ends, or before with :func:`discard`.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    with _with_settings(spark):
        df.write.parquet(path)
    files, file = _hadoop_file(spark, path)
    files.deleteOnExit(file)
    table = spark.read.parquet(path)
    _paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables of :func:`staged` that nothing reads any more."""
    for table in tables:
        files, file = _hadoop_file(table.sparkSession, _paths.pop(table))
        files.delete(file, True)


def binary_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The values of a text or binary Arrow column as UTF-8 bytes; null counts
    as empty."""
    if not pa.types.is_binary(column.type) and not pa.types.is_large_binary(column.type):
        column = column.cast(pa.binary())
    return [v if v is not None else b"" for v in column.to_pylist()]


def list_column(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column: row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, type=kind))
