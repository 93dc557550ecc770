"""Labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into fold ``fold`` of ``folds``, by the CRC-32
    of its id as text.  A null id is in no fold."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents.

    The choice depends only on the ids (their hash order), so it is the same in
    every run.  ``max_rows`` bounds what is broadcast here and what a model is
    later fitted on.  Rows without a label or an id are not used.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("labelled id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled id"), "labelled id", "label").limit(max_rows))
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), F.col("id") == F.col("labelled id"))
            .select("text", "label"))
