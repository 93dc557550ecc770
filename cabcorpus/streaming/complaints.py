"""Streaming complaint jobs: running word counts and online scoring.

Word counts are a complete-mode aggregation whose state is one running
count per distinct term (bounded by the language, not by the corpus).
Scoring is stateless per line: the fitted classifier is loaded once before
the stream starts, and each micro-batch writes its predictions and its
quarantined lines to folders named after the batch, so a replayed batch
overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabcorpus.plans.classifier import ComplaintClassifier, saved_classifier
from cabcorpus.plans.complaints import complaint_line_rejects, parse_complaints, read_stop_words, word_counts
from cabcorpus.streaming.runner import (job_folders, keep_current, open_batch_folders, read_batch_folders,
                                        run_until_caught_up, stream_table, write_batch_folder)

SCORE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("predicted_category", T.StringType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def complaint_word_counts_stream(lines: DataFrame, stop_words: DataFrame, checkpoint: str, dest: str) -> DataFrame:
    """Keep corpus-wide counts of cleaned words of valid lines at ``dest``."""
    return keep_current(word_counts(parse_complaints(lines), stop_words), checkpoint, dest).select("term", "n")


def complaint_scoring_stream(lines: DataFrame, classifier: ComplaintClassifier, checkpoint: str,
                             dest: str) -> tuple[DataFrame, DataFrame]:
    """Score valid complaint lines as they arrive; quarantine the rest.

    Returns (predictions, quarantined lines) read back from ``dest``.
    """
    spark = lines.sparkSession
    scores_dir, quarantine_dir = f"{dest}/scores", f"{dest}/quarantine"
    open_batch_folders(spark, scores_dir, SCORE_SCHEMA)
    open_batch_folders(spark, quarantine_dir, REJECT_SCHEMA)

    def score(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(complaint_line_rejects(batch), quarantine_dir, batch_id)
        scored = classifier.score(parse_complaints(batch)).select("doc_id", "prediction", "predicted_category")
        write_batch_folder(scored, scores_dir, batch_id)

    run_until_caught_up(lines.writeStream.foreachBatch(score), checkpoint)
    return (read_batch_folders(spark, scores_dir, SCORE_SCHEMA),
            read_batch_folders(spark, quarantine_dir, REJECT_SCHEMA))


# ---------------------------------------------------------------- jobs over a folder of tables

def run_streaming_complaint_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = job_folders(spark, "stream-word-counts")
    return complaint_word_counts_stream(stream_table(spark, data_dir, "complaint_lines"),
                                        read_stop_words(spark, data_dir), checkpoint, dest)


def run_streaming_complaint_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the complaint lines as a stream with the classifier kept at
    ``model_path``; without a path, one is fitted on the complaint table first."""
    classifier = saved_classifier(spark, data_dir, model_path)
    checkpoint, dest = job_folders(spark, "stream-scoring")
    scores, _ = complaint_scoring_stream(stream_table(spark, data_dir, "complaint_lines"), classifier,
                                         checkpoint, dest)
    return scores
