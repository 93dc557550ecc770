"""The perceptron's fit: its gradient, and how it compares with MLlib's own trainer."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cabcorpus.plans import classifier, perceptron


def test_gradient_matches_small_changes_of_the_weights():
    layers, rng = [4, 5, 3, 2], np.random.default_rng(0)
    weights = rng.normal(size=sum((a + 1) * b for a, b in zip(layers, layers[1:])))
    x, labels = rng.normal(size=(7, 4)), rng.integers(0, 2, 7)

    def loss(at: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = np.zeros_like(at)
        return perceptron.add_gradient(x, labels, perceptron.layer_views(at, layers),
                                       perceptron.layer_views(gradient, layers)), gradient

    moves = np.eye(len(weights)) * 1e-6
    measured = [(loss(weights + move)[0] - loss(weights - move)[0]) / 2e-6 for move in moves]
    assert loss(weights)[1] == pytest.approx(measured, abs=1e-6)


def test_fit_starts_like_mllib_and_ends_no_worse(spark):
    rows = spark.range(0, 900, 1, 3).select(
        (F.col("id") % 3).cast("double").alias("label"),
        array_to_vector(F.array((F.col("id") % 3 == 1).cast("double"), F.sin("id"), (F.col("id") % 3 == 2).cast("double"),
                                F.lit(0.0))).alias("features")).cache()
    layers = classifier.layer_sizes(4, 3)
    model, losses = classifier.fit_network(rows, 4, 3, max_iter=15, block_size=100)
    expected = MultilayerPerceptronClassifier(layers=layers, maxIter=15, seed=classifier.SEED, blockSize=100).fit(
        rows).summary().objectiveHistory
    assert losses[0] == pytest.approx(expected[0], rel=1e-9) and losses == sorted(losses, reverse=True)
    assert len(losses) <= 16 and losses[-1] <= 1.05 * expected[-1] + 1e-3
    assert list(model.getLayers()) == layers
    assert classifier.accuracy(model.transform(rows)) == 1.0


def test_fit_without_documents_keeps_the_start(spark):
    rows = spark.range(0, 1, 1, 1).where("id > 0").select(
        F.lit(0.0).alias("label"), array_to_vector(F.array(F.lit(0.0), F.lit(0.0))).alias("features"))
    start = np.arange(6.0)
    weights, losses = perceptron.fit_weights(rows, [2, 2], start, 5, 1e-6, 10)
    assert (weights == start).all() and losses == [0.0]
