"""From raw documents to token ids for training a language model.

Each stage takes the documents that the one before kept, as a Parquet table,
and returns those it keeps; the last returns their token ids instead of their
text.  ``run`` applies all stages to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.byte_bpe import encode_texts
from cabcorpus.llm.decontamination import drop_leaking_documents
from cabcorpus.llm.exact_dedup import drop_exact_duplicates
from cabcorpus.llm.ngram_join import drop_near_duplicates
from cabcorpus.llm.quality import KEEP_SCORE, fit_quality_model, score_quality
from cabcorpus.llm.tables import staged
from cabcorpus.sources.files import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a model fitted on the labels rejects."""
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_quality(rows, model).where(F.col("score") >= KEEP_SCORE).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents with equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_leaking_documents(docs, read_table(spark, data_dir, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return encode_texts(docs)


STAGES = [
    ("good texts", keep_good_texts),
    ("no copies", drop_copies),
    ("no near copies", drop_near_copies),
    ("no benchmark leaks", drop_benchmark_leaks),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
