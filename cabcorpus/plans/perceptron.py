"""Fitting the weights of a multilayer perceptron over many documents.

The loss, the start and the layout of the weights are those of MLlib's
``MultilayerPerceptronClassifier``, so the fitted weights become one of its
models.  Its trainer multiplies dense matrices in the JVM, which takes most of a
fit over millions of documents; here each task multiplies them in numpy.  Every
L-BFGS step is one pass over the documents that sums the gradient in a tree, and
only the weights (some tens of thousands of numbers) reach the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

# Up to this many tasks send their gradients straight to the driver, which takes less time than one more stage.
TASKS_TO_DRIVER = 32
# Earlier steps from which L-BFGS estimates the curvature, and loss values that must agree for it to end early.
STEPS_KEPT = 10
LOSSES_COMPARED = 20
LINE_SEARCH_TRIALS = 20


def _pack(block_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of documents: their labels and the entries of their vectors that are not zero."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                label, features = batch.slice(start, block_size).columns
                entries = features.flatten().to_numpy()
                cells = np.flatnonzero(entries)
                yield pa.RecordBatch.from_pydict({
                    "labels": [label.to_numpy().astype(np.int32).tobytes()],
                    "cells": [cells.astype(np.uint32).tobytes()],
                    "entries": [entries[cells].tobytes()]})
    return pack


def layer_views(weights: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The matrix and the offsets of each layer, as views into ``weights``."""
    views, start = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        end = start + n_in * n_out
        views.append((weights[start:end].reshape(n_in, n_out), weights[end:end + n_out]))
        start = end + n_out
    return views


def add_gradient(x: np.ndarray, labels: np.ndarray, network: list[tuple[np.ndarray, np.ndarray]],
                 gradient: list[tuple[np.ndarray, np.ndarray]]) -> float:
    """Add the gradient over the documents ``x`` to ``gradient``; return their summed cross-entropy."""
    outputs = [x]
    for matrix, offsets in network[:-1]:
        hidden = outputs[-1] @ -matrix
        hidden -= offsets
        np.exp(hidden, out=hidden)
        hidden += 1
        outputs.append(np.reciprocal(hidden, out=hidden))
    matrix, offsets = network[-1]
    error = outputs[-1] @ matrix
    error += offsets
    error -= error.max(axis=1, keepdims=True)
    own = np.arange(len(labels)), labels
    loss = -float(error[own].sum())
    np.exp(error, out=error)
    total = error.sum(axis=1, keepdims=True)
    loss += float(np.log(total).sum())
    error /= total
    error[own] -= 1
    for i in reversed(range(len(network))):
        matrix, offsets = gradient[i]
        matrix += outputs[i].T @ error
        offsets += error.sum(axis=0)
        if i:
            error = error @ network[i][0].T
            error *= outputs[i]
            error *= 1 - outputs[i]
    return loss


def _sums_over(weights: np.ndarray, layers: list[int]) -> Callable[[Iterator[tuple]], Iterator[np.ndarray]]:
    """For the blocks of one task: the summed gradient, then the summed loss and the number of documents."""
    def sums(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
        own = np.zeros(weights.size + 2)
        network, gradient = layer_views(weights, layers), layer_views(own, layers)
        for labels, cells, entries in blocks:
            labels = np.frombuffer(labels, np.int32)
            x = np.zeros(len(labels) * layers[0])
            x[np.frombuffer(cells, np.uint32)] = np.frombuffer(entries)
            own[-2] += add_gradient(x.reshape(-1, layers[0]), labels, network, gradient)
            own[-1] += len(labels)
        yield own
    return sums


def _direction(gradient: np.ndarray, steps: deque[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The L-BFGS direction: downhill, bent by the curvature that ``steps`` (moves and changes of gradient) met."""
    direction, shares = -gradient, []
    for move, change in reversed(steps):
        shares.append(move @ direction / (move @ change))
        direction = direction - shares[-1] * change
    if steps:
        move, change = steps[-1]
        direction = direction * (move @ change / (change @ change))
    for (move, change), share in zip(steps, reversed(shares)):
        direction = direction + (share - change @ direction / (move @ change)) * move
    return direction


def minimise(loss_at: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray, max_iter: int,
             tolerance: float) -> tuple[np.ndarray, list[float]]:
    """L-BFGS from ``weights``: the best weights found, and the loss at the start and after each step.

    ``loss_at`` gives the loss and its gradient.  The search ends after
    ``max_iter`` steps, or once the loss or its gradient hardly change.
    """
    loss, gradient = loss_at(weights)
    losses, steps = [loss], deque(maxlen=STEPS_KEPT)
    while len(losses) <= max_iter and np.linalg.norm(gradient) > max(tolerance * abs(loss), 1e-8):
        direction = _direction(gradient, steps)
        slope = gradient @ direction
        length = 1.0 if steps else 1 / np.linalg.norm(gradient)
        short, long = 0.0, np.inf
        for _ in range(LINE_SEARCH_TRIALS):
            new_loss, new_gradient = loss_at(weights + length * direction)
            if not new_loss <= loss + 1e-4 * length * slope:
                long = length
            elif new_gradient @ direction < 0.9 * slope:
                short = length
            else:
                break
            length = (short + long) / 2 if long < np.inf else 2 * short
        else:
            break
        steps.append((length * direction, new_gradient - gradient))
        weights, loss, gradient = weights + length * direction, new_loss, new_gradient
        losses.append(loss)
        if max(losses[-LOSSES_COMPARED:]) - loss <= tolerance * losses[0]:
            break
    return weights, losses


def fit_weights(rows: DataFrame, layers: list[int], start: np.ndarray, max_iter: int, tolerance: float,
                block_size: int) -> tuple[np.ndarray, list[float]]:
    """Fit the network to ``rows`` (``label`` and ``features``) from the weights ``start``.

    Tasks multiply ``block_size`` documents at once.  Returns the weights and the mean loss at the start and after each step.
    The documents stay in Spark's memory, or on its disks, until the fit ends.
    """
    packed = rows.select("label", vector_to_array("features")).mapInArrow(
        _pack(block_size), "labels binary, cells binary, entries binary")
    blocks = packed.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
    depth = 1 if blocks.getNumPartitions() <= TASKS_TO_DRIVER else 2

    def loss_at(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = blocks.mapPartitions(_sums_over(weights, layers)).treeReduce(np.add, depth)
        documents = max(sums[-1], 1)
        return float(sums[-2] / documents), sums[:-2] / documents

    try:
        return minimise(loss_at, start, max_iter, tolerance)
    finally:
        blocks.unpersist()
