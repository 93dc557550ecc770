"""The complaint classifier: TF-IDF vectors into a multilayer perceptron.

The network is a model of MLlib's ``MultilayerPerceptronClassifier``; its
weights are fitted in ``cabcorpus.plans.perceptron``, one distributed pass over
the training vectors for each L-BFGS step.  These vectors are first written as a
table under the session's checkpoint folder, so a lost executor re-reads its
table blocks instead of recomputing the text pipeline from the raw lines.

Features are sparse ML vectors, built by JVM transformers in time linear in the
document's length.
"""

from __future__ import annotations

import json
import logging
import math
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.functions.text import split_on_spaces, unit_hash
from cabcorpus.plans.complaints import (DEFAULT_VOCABULARY_SIZE, ComplaintFeatures, LabelIndex, TfidfModel,
                                        Vocabulary, fit_features, fit_vocabulary, read_parsed_complaints,
                                        read_stop_words, restrict_to_vocabulary, train_test_split)
from cabcorpus.plans.perceptron import fit_weights
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import write_parquet

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
SEED = 0
BLOCK_SIZE = 128
TRAIN_FRACTION = 0.7
# Documents that one task reads in each pass of a fit.  A pass over fewer takes less time than starting its task.
DOCS_PER_TASK = 2_000
VOCABULARY_SWEEP = (150, 200)
# Complaints received from here on are later ones, which no fit has seen.
LATER_FROM = "2018"


def with_tfidf_features(restricted: DataFrame, tfidf: TfidfModel) -> DataFrame:
    """Add the TF-IDF ``features`` vector of each row's ``tokens``.

    Three JVM transformers: term counts over the fixed vocabulary, division by
    the token count (L1 norm, since every token is a vocabulary term), then the
    IDF weights.
    """
    terms = tfidf.vocabulary.columns
    stages = PipelineModel([
        CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="_counts"),
        Normalizer(p=1.0, inputCol="_counts", outputCol="_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense([tfidf.idf.get(t, 0.0) for t in terms]), inputCol="_tf",
                           outputCol="features"),
    ])
    return stages.transform(restricted).drop("_counts", "_tf")


def labelled_features(docs: DataFrame, features: ComplaintFeatures) -> DataFrame:
    """``(doc_id, label, features)`` for each document with a vocabulary token
    and a known category."""
    restricted = restrict_to_vocabulary(docs, features.vocabulary)
    return (with_tfidf_features(restricted, features.tfidf)
            .join(features.labels.table.select("category", "label"), "category")
            .select("doc_id", "label", "features"))


def layer_sizes(width: int, num_classes: int) -> list[int]:
    """Input, one hidden layer halfway between input and output, output."""
    return [width, (width + num_classes) // 2, num_classes]


def validate_layers(layers: list[int], width: int, num_classes: int) -> None:
    """Refuse a network whose ends do not fit the features and the labels."""
    if len(layers) < 2 or any(int(n) < 1 for n in layers):
        raise ValueError(f"layers must be two or more positive sizes, got {layers}")
    if layers[0] != width:
        raise ValueError(f"input layer has {layers[0]} units but the feature vectors have {width}")
    if layers[-1] != num_classes:
        raise ValueError(f"output layer has {layers[-1]} units but there are {num_classes} labels")


@dataclass
class ComplaintClassifier:
    """Fitted feature stages (vocabulary, IDF, labels) and the network."""

    features: ComplaintFeatures
    model: MultilayerPerceptronClassificationModel

    def predict_vectors(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` by ``prediction``."""
        return self.model.transform(vectors).drop("features", "rawPrediction", "probability")

    def score(self, docs: DataFrame) -> DataFrame:
        """One row per parsed complaint: its in-vocabulary tokens, the
        predicted label (NULL without any token) and that label's category."""
        terms = self.features.vocabulary.terms
        tokens = F.filter(split_on_spaces("narrative"), lambda t: t.isin(terms))
        restricted = docs.select("doc_id", "category", tokens.alias("tokens"))
        scored = self.model.transform(with_tfidf_features(restricted, self.features.tfidf))
        prediction = F.when(F.size("tokens") > 0, F.col("prediction"))
        # One row for each output unit of the network.
        categories = F.broadcast(self.features.labels.table.select(
            F.col("label").alias("prediction"), F.col("category").alias("predicted_category")))
        return (scored.select("doc_id", "tokens", prediction.alias("prediction"))
                .join(categories, "prediction", "left")
                .select("doc_id", "tokens", "prediction", "predicted_category"))

    def save(self, path: str) -> str:
        """Write the network and the feature stages beneath ``path``."""
        spark = SparkSession.getActiveSession()
        self.model.write().save(f"{path}/network")
        stages = {
            "terms": self.features.vocabulary.terms,
            "idf": self.features.tfidf.idf,
            "doc_freq": self.features.tfidf.doc_freq,
            "n_docs": self.features.tfidf.n_docs,
        }
        write_parquet(self.features.labels.table, f"{path}/labels")
        spark.createDataFrame([(json.dumps(stages),)], "stages string").coalesce(1).write.parquet(
            f"{path}/feature_stages")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ComplaintClassifier":
        stages = json.loads(spark.read.parquet(f"{path}/feature_stages").first().stages)
        vocabulary = Vocabulary(stages["terms"])
        tfidf = TfidfModel(vocabulary, stages["idf"], stages["doc_freq"], stages["n_docs"])
        labels = LabelIndex(spark.read.parquet(f"{path}/labels"))
        model = MultilayerPerceptronClassificationModel.load(f"{path}/network")
        return ComplaintClassifier(ComplaintFeatures(tfidf, labels), model)


def write_training_table(spark: SparkSession, split: DataFrame, purpose: str, n_docs: int,
                         partitions: int | None = None) -> DataFrame:
    """Persist labelled, split vectors as a table and read it back: the
    lineage the optimiser iterates over starts at these files.

    The table has ``partitions`` files, each read by one task in every pass.  By
    default that is one for ``DOCS_PER_TASK`` of the ``n_docs`` documents, and at
    most as many as the cluster runs at once.
    """
    if partitions is None:
        partitions = max(1, min(spark.sparkContext.defaultParallelism, math.ceil(n_docs / DOCS_PER_TASK)))
    dest = f"{new_work_dir(spark, purpose)}/vectors"
    write_parquet(split.select("doc_id", "label", "features", "split").repartition(partitions, "doc_id"), dest)
    return spark.read.parquet(dest)


def fit_network(train: DataFrame, width: int, num_classes: int, layers: list[int] | None = None,
                max_iter: int = MAX_ITERATIONS, seed: int = SEED, block_size: int = BLOCK_SIZE,
                cache: bool = False) -> tuple[MultilayerPerceptronClassificationModel, list[float]]:
    """Fit the perceptron on rows with ``label`` and ``features``.

    Returns the model, and the mean loss at the start and after each iteration.
    The fit keeps its own blocks of rows in memory across its passes;
    ``cache`` also keeps the rows themselves (spilling to disk) while it runs.
    """
    layers = layers or layer_sizes(width, num_classes)
    validate_layers(layers, width, num_classes)
    rows = train.select("label", "features")
    if cache:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    # Without iterations, MLlib's trainer only makes a model of its starting weights, or of those it is given.
    trainer = MultilayerPerceptronClassifier(layers=layers, maxIter=0, seed=seed, blockSize=block_size)
    any_row = train.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0.0).alias("label"), array_to_vector(F.array_repeat(F.lit(0.0), width)).alias("features"))
    try:
        weights, losses = fit_weights(rows, layers, trainer.fit(any_row).weights.toArray(), max_iter, trainer.getTol(),
                                      block_size)
        return trainer.setInitialWeights(Vectors.dense(weights)).fit(any_row), losses
    finally:
        if cache:
            rows.unpersist()


def accuracy(predictions: DataFrame) -> float:
    """Share of rows whose prediction equals the label (0.0 when empty)."""
    if predictions.isEmpty():
        return 0.0
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy", labelCol="label",
                                                  predictionCol="prediction")
    return float(evaluator.evaluate(predictions.select("label", "prediction")))


@dataclass
class ClassifierRun:
    """A fitted classifier with its split table, test predictions and score."""

    classifier: ComplaintClassifier
    vectors: DataFrame
    predictions: DataFrame
    accuracy: float

    def save(self, path: str) -> str:
        """Write the fitted stages beneath ``path``, and how well they did on
        the test part as the one-row table ``metrics``."""
        train_docs, test_docs = self.split_counts()
        metrics = [(self.classifier.features.vocabulary.size, train_docs, test_docs, self.accuracy)]
        self.vectors.sparkSession.createDataFrame(
            metrics, "vocabulary_size int, train_docs bigint, test_docs bigint, accuracy double").coalesce(
            1).write.parquet(f"{path}/metrics")
        return self.classifier.save(path)

    def split_counts(self) -> tuple[int, int]:
        row = self.vectors.agg(F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("train"),
                               F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("test")).first()
        return int(row.train or 0), int(row.test or 0)


def run_classifier(spark: SparkSession, docs: DataFrame, stop_words: DataFrame,
                   k: int = DEFAULT_VOCABULARY_SIZE, max_iter: int = MAX_ITERATIONS,
                   vocabulary: Vocabulary | None = None) -> ClassifierRun:
    """Features fitted over all surviving documents, the stratified id-hash
    split, the network fitted on the train part, predictions on the rest."""
    features = fit_features(docs, stop_words, k, vocabulary)
    table = write_training_table(spark, train_test_split(labelled_features(docs, features)), "classifier",
                                 features.tfidf.n_docs)
    model, _ = fit_network(table.where(F.col("split") == "train"), features.vocabulary.size,
                           features.labels.num_classes, max_iter=max_iter)
    classifier = ComplaintClassifier(features, model)
    predictions = classifier.predict_vectors(table.where(F.col("split") == "test")).select(
        "doc_id", "label", "prediction")
    score = accuracy(predictions)
    log.info("complaint classifier: vocabulary %d, test accuracy %.4f", k, score)
    return ClassifierRun(classifier, table, predictions, score)


def run_classifier_fit_on_train(spark: SparkSession, docs: DataFrame, stop_words: DataFrame,
                                k: int = DEFAULT_VOCABULARY_SIZE, seed: int = SEED,
                                fraction: float = TRAIN_FRACTION) -> ClassifierRun:
    """Split the parsed documents first, then fit vocabulary, IDF and labels
    on the train part only and apply them to the test part."""
    part = F.when(unit_hash(seed, "doc_id") < fraction, F.lit("train")).otherwise(F.lit("test"))
    split_docs = docs.withColumn("split", part)
    train_docs = split_docs.where(F.col("split") == "train").drop("split")
    test_docs = split_docs.where(F.col("split") == "test").drop("split")
    features = fit_features(train_docs, stop_words, k)
    vectors = (labelled_features(train_docs, features).withColumn("split", F.lit("train"))
               .unionByName(labelled_features(test_docs, features).withColumn("split", F.lit("test"))))
    table = write_training_table(spark, vectors, "classifier-train-only", features.tfidf.n_docs)
    model, _ = fit_network(table.where(F.col("split") == "train"), features.vocabulary.size,
                           features.labels.num_classes)
    classifier = ComplaintClassifier(features, model)
    predictions = classifier.predict_vectors(table.where(F.col("split") == "test")).select(
        "doc_id", "label", "prediction")
    return ClassifierRun(classifier, table, predictions, accuracy(predictions))


def accuracy_by_month(spark: SparkSession, docs: DataFrame, stop_words: DataFrame, model_path: str,
                      later_from: str = LATER_FROM, k: int = DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """How well a classifier fitted on the complaints received before
    ``later_from``, and kept at ``model_path``, does in each later month.

    Vocabulary, IDF and labels come from the earlier complaints too, so a later
    complaint of a category that they lack counts as wrong.  Later complaints
    without a word of the vocabulary are left out.
    """
    earlier = F.col("received") < later_from
    features = fit_features(docs.where(earlier), stop_words, k)
    if features.labels.num_classes == 0:
        return spark.createDataFrame([], "month string, documents bigint, correct bigint, accuracy double")
    vectors = labelled_features(docs.where(earlier), features).withColumn("split", F.lit("train"))
    table = write_training_table(spark, vectors, "earlier-complaints", features.tfidf.n_docs)
    model, _ = fit_network(table, features.vocabulary.size, features.labels.num_classes)
    ComplaintClassifier(features, model).save(model_path)

    # The id carries what the report needs, so scores are not joined back to their documents.
    later = docs.where(~earlier).withColumn("doc_id", F.struct(F.substring("received", 1, 7).alias("month"), "category"))
    scored = ComplaintClassifier.load(spark, model_path).score(later).where(F.size("tokens") > 0)
    right = F.coalesce(F.col("predicted_category") == F.col("doc_id.category"), F.lit(False))
    months = scored.groupBy(F.col("doc_id.month").alias("month")).agg(F.count(F.lit(1)).alias("documents"), F.count_if(right).alias("correct"))
    return months.withColumn("accuracy", F.col("correct") / F.col("documents"))


def per_class_report(predictions: DataFrame) -> DataFrame:
    """Recall and precision per label present in the test rows.  Both sides
    are per-label aggregates (at most one row per class) before they meet."""
    truth = predictions.groupBy("label").agg(
        F.count(F.lit(1)).alias("test_docs"),
        F.sum(F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)).cast("bigint").alias("correct"))
    predicted = predictions.groupBy(F.col("prediction").alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    report = truth.join(F.broadcast(predicted), "label", "left").withColumn(
        "predicted", F.coalesce("predicted", F.lit(0)).cast("bigint"))
    return report.select(
        "label", "test_docs", "correct",
        (F.col("correct") / F.col("test_docs")).alias("recall"),
        "predicted",
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"))


def time_training(spark: SparkSession, table: DataFrame, features: ComplaintFeatures,
                  max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """Fit the same network twice, reading the training table each pass and
    then from executor memory, and report both fits."""
    train = table.where(F.col("split") == "train")
    train_docs = train.count()
    rows = []
    for cached in (False, True):
        started = time.perf_counter()
        model, losses = fit_network(train, features.vocabulary.size, features.labels.num_classes,
                                    max_iter=max_iter, cache=cached)
        seconds = time.perf_counter() - started
        rows.append(("cached" if cached else "uncached", cached, train_docs, seconds,
                     len(losses) - 1, losses[-1],
                     [int(n) for n in model.getLayers()]))
    return spark.createDataFrame(rows, "run string, cached boolean, train_docs bigint, fit_seconds double, "
                                       "iterations int, final_loss double, layers array<int>")


# ---------------------------------------------------------------- jobs over a folder of tables

def fitted_classifier(spark: SparkSession, data_dir: str, k: int = DEFAULT_VOCABULARY_SIZE) -> ClassifierRun:
    return run_classifier(spark, read_parsed_complaints(spark, data_dir), read_stop_words(spark, data_dir), k)


def new_model_path(spark: SparkSession) -> str:
    return f"{new_work_dir(spark, 'complaint-classifier')}/model"


def run_complaint_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the classifier, keep it with its test accuracy at ``model_path`` (by
    default a new folder beneath the checkpoint folder) and return its
    predictions for the test part."""
    run = fitted_classifier(spark, data_dir)
    run.save(model_path or new_model_path(spark))
    return run.predictions


def saved_classifier(spark: SparkSession, data_dir: str, model_path: str | None) -> ComplaintClassifier:
    """The classifier kept at ``model_path``; without a path, one fitted now."""
    if model_path is None:
        model_path = fitted_classifier(spark, data_dir).save(new_model_path(spark))
    return ComplaintClassifier.load(spark, model_path)


def run_complaint_mlp_training(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, stop_words = read_parsed_complaints(spark, data_dir), read_stop_words(spark, data_dir)
    features = fit_features(docs, stop_words)
    table = write_training_table(spark, train_test_split(labelled_features(docs, features)), "mlp-training",
                                 features.tfidf.n_docs)
    return time_training(spark, table, features)


def run_classifier_vocabulary_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, stop_words = read_parsed_complaints(spark, data_dir), read_stop_words(spark, data_dir)
    # Terms are ranked, so each vocabulary begins the larger ones and the words are counted once.
    terms = fit_vocabulary(docs, stop_words, max(VOCABULARY_SWEEP)).terms
    rows = []
    for k in VOCABULARY_SWEEP:
        run = run_classifier(spark, docs, stop_words, k, vocabulary=Vocabulary(terms[:k]))
        train_docs, test_docs = run.split_counts()
        rows.append((k, train_docs, test_docs, run.accuracy))
    return spark.createDataFrame(rows, "k int, train_docs bigint, test_docs bigint, accuracy double")


def run_classifier_fit_on_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_classifier_fit_on_train(spark, read_parsed_complaints(spark, data_dir),
                                       read_stop_words(spark, data_dir)).predictions


def run_score_complaint_lines(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every parsed line with the classifier kept at ``model_path``."""
    return saved_classifier(spark, data_dir, model_path).score(read_parsed_complaints(spark, data_dir)).select(
        "doc_id", "prediction", "predicted_category")


def run_classifier_per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_class_report(fitted_classifier(spark, data_dir).predictions)


def run_classifier_later_months(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    return accuracy_by_month(spark, read_parsed_complaints(spark, data_dir), read_stop_words(spark, data_dir),
                             model_path or new_model_path(spark))
