"""What complaints are about, found from their words alone."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.functions.text import clean_tokens
from cabcorpus.plans.complaints import (corpus_terms, read_parsed_complaints, read_stop_words, top_vocabulary,
                                        without_stop_words)
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import write_parquet

TOPICS = 20
# Terms that may shape a topic: those in the most complaints.
TOPIC_TERMS = 2000
HEAVIEST_TERMS = 10
CLUSTERING_STEPS = 30


def complaint_topics(docs: DataFrame, stop_words: DataFrame, topics_path: str, k: int = TOPICS,
                     vocabulary_size: int = TOPIC_TERMS) -> DataFrame:
    """``(doc_id, topic)`` for each complaint with a term that is no stop word.

    A topic is a weighting of terms, learned from all complaints at once
    (k-means by angle over TF-IDF vectors).  A complaint gets the topic whose
    terms weigh most in it; one without any term that shapes topics gets topic 1.
    The heaviest terms of each topic are written as a table at ``topics_path``.
    """
    spark = docs.sparkSession
    n = docs.count()
    in_documents = (docs.select(F.explode(F.array_distinct(clean_tokens("narrative"))).alias("term"))
                    .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    vocabulary = top_vocabulary(without_stop_words(in_documents, stop_words), vocabulary_size).orderBy("term_index").collect()
    terms = [r.term for r in vocabulary]
    if not terms:
        return spark.createDataFrame([], "doc_id bigint, topic int")

    weigh = PipelineModel([
        CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="counts"),
        ElementwiseProduct(scalingVec=Vectors.dense([math.log((n + 1) / r.n) for r in vocabulary]), inputCol="counts", outputCol="features")])
    shaped = F.arrays_overlap(clean_tokens("narrative"), F.lit(terms))
    tokens = docs.where(shaped).select("doc_id", clean_tokens("narrative").alias("tokens"))
    vectors = spark.read.parquet(write_parquet(weigh.transform(tokens).select("doc_id", "features"), new_work_dir(spark, "topic-vectors")))
    model = KMeans(k=k, distanceMeasure="cosine", maxIter=CLUSTERING_STEPS, seed=0).fit(vectors)

    heaviest = [(topic, rank, terms[i], float(centre[i])) for topic, centre in enumerate(model.clusterCenters(), 1)
                for rank, i in enumerate(sorted(range(len(terms)), key=lambda i: (-centre[i], i))[:HEAVIEST_TERMS], 1)]
    write_parquet(spark.createDataFrame(heaviest, "topic int, rank int, term string, weight double").coalesce(1), topics_path)

    rare = without_stop_words(corpus_terms(docs.where(~shaped), ("doc_id",)), stop_words).select("doc_id").distinct()
    return (model.transform(vectors).select("doc_id", (F.col("prediction") + 1).alias("topic"))
            .unionByName(rare.select("doc_id", F.lit(1).alias("topic"))))


def run_complaint_topics(spark: SparkSession, data_dir: str, topics_path: str | None = None) -> DataFrame:
    """Topics of all complaints; their heaviest terms stay at ``topics_path``, by
    default in a new folder beneath the checkpoint folder."""
    return complaint_topics(read_parsed_complaints(spark, data_dir), read_stop_words(spark, data_dir),
                            topics_path or f"{new_work_dir(spark, 'complaint-topics')}/terms")
