"""Exact duplicates: a Bloom filter finds the texts that may repeat, and only
those are shuffled.

The first pass puts the digest of every text into a filter of repeated keys;
the second asks the filter about every row.  Rows that it clears are unique and
pass straight through; the others are grouped by their digest, which is exact.
A false alarm costs the shuffle of one unique row, never a wrong answer.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.bloom import filter_of
from cabcorpus.llm.tables import staged
from cabcorpus.sources.files import read_table

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _digests(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sha256((t or b"").translate(ASCII_LOWER)).digest())


def digest_of(text: Column) -> Column:
    """Column with the SHA-256 of each text after lower-casing A-Z; null counts as empty.

    Spark's own ``translate`` takes several times as long as Python's here.
    """
    return F.pandas_udf(_digests, "binary")(text.cast("binary"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: the id kept for its text, how many rows share the text,
    and whether this row is the one kept.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the largest id stays (null counts as smallest).
    Rows that repeat both id and text are each reported, all with the same
    answer.  Other columns of ``docs`` are ignored; an empty table gives none.
    """
    digests = staged(docs.select(F.col(id_col).alias("id"), digest_of(F.col(text_col)).alias("digest")),
                     "text-digests")
    repeats = filter_of(digests.select("digest"), digests.count(), repeated=True)
    marked = staged(digests.withColumn("repeats", repeats(F.col("digest"))), "marked-digests")
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    unique = marked.where(~F.col("repeats")).select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), sha)
    suspects = marked.where("repeats").select("id", "digest")
    groups = staged(suspects.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")),
                    "duplicate-groups")
    grouped = suspects.join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), sha)
    return unique.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one whole row for each text: the one with the largest id.

    Texts compare as in :func:`exact_duplicates`.  All columns stay as they
    are.  Copies meet in partial aggregates first, so thousands of copies of
    one text reach the shuffle as one row a task.
    """
    rows = docs.select(F.struct("*").alias("row"), digest_of(F.col(f"`{text_col}`")).alias("digest"))
    repeats = filter_of(rows.select("digest"), docs.count(), repeated=True)
    marked = rows.withColumn("repeats", repeats(F.col("digest")))
    kept = (marked.where("repeats").groupBy("digest")
            .agg(F.max_by("row", F.struct(F.col(f"row.`{id_col}`"))).alias("row")))
    return marked.where("not repeats").select("row").unionByName(kept.select("row")).select("row.*")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
