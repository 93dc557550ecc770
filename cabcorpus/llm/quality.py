"""Text quality: a generalised additive model with pairwise interactions.

Every document is described by a few numbers about its characters, words and
lines.  Each number is cut into bins; the model holds one value for each bin
of each feature, and one for each cell of a few feature pairs.  A score is the
sum of the values looked up, passed through the logistic function.

The tables are learnt by cyclic boosting: in turn, every feature gets a
shallow tree fitted to what the model still gets wrong, and its small step is
added to that feature's table.  The pairs whose cells explain most of the rest
are then boosted in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.labels import in_fold, labelled_sample
from cabcorpus.sources.files import read_table

MAX_TRAINING_ROWS = 20_000
KEEP_SCORE = 0.3

FEATURES = ["words", "word_length", "distinct_words", "distinct_triples", "capital_words", "long_words", "lines",
            "words_per_line", "distinct_lines", "open_lines", "upper", "digits", "sentence_signs", "exclamations",
            "symbols", "bars", "top_word"]

_SIGNS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "sentence_signs": b".,;:?",
          "exclamations": b"!", "symbols": b"#$%&*@^~<>{}[]=+\\_/", "bars": b"|"}
_SIGN_TABLE = np.zeros((256, len(_SIGNS)))
for _column, _signs in enumerate(_SIGNS.values()):
    _SIGN_TABLE[list(_signs), _column] = 1.0


def text_features(text: str) -> list[float]:
    """The numbers named in ``FEATURES``; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    signs = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256) @ _SIGN_TABLE
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in text.split("\n") if line.strip()]
    open_lines = sum(line.rstrip()[-1] not in ".!?:;\"'" for line in lines)
    letters = sum(map(len, words))
    return [float(np.log1p(n)), letters / n, len(counts) / n,
            len(set(zip(words, words[1:], words[2:]))) / max(1, n - 2),
            sum(map(str.istitle, counts)) / len(counts), sum(len(w) > 12 for w in counts) / len(counts),
            float(np.log1p(len(lines))), n / len(lines), len(set(lines)) / len(lines), open_lines / len(lines),
            *(signs / letters).tolist(), max(counts.values()) / n]


def _best_split(gradient: np.ndarray, weight: np.ndarray, smoothing: float = 5.0) -> tuple[float, int]:
    """Gain and place of the best cut along the last axis of a histogram."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (h[:-1] + smoothing) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + smoothing)
    gain = gain - g[-1] ** 2 / (h[-1] + smoothing)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (0.0, len(gradient))


def _leaf(gradient: np.ndarray, weight: np.ndarray, smoothing: float = 5.0) -> float:
    return float(gradient.sum() / (weight.sum() + smoothing))


def fit_line_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of up to four leaves over the bins of one feature."""
    values = np.empty(len(gradient))
    _, middle = _best_split(gradient, weight)
    for half in (slice(0, middle), slice(middle, None)):
        g, h = gradient[half], weight[half]
        _, cut = _best_split(g, h)
        values[half] = np.where(np.arange(len(g)) < cut, _leaf(g[:cut], h[:cut]), _leaf(g[cut:], h[cut:]) if cut < len(g) else 0.0)
    return values


def fit_grid_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of a tree that cuts one axis of a grid of bins and
    then, on each side, the other."""
    found = []
    for turned in (False, True):
        g, h = (gradient.T, weight.T) if turned else (gradient, weight)
        gain, middle = _best_split(g.sum(axis=1), h.sum(axis=1))
        values = np.empty(g.shape)
        for half in (slice(0, middle), slice(middle, None)):
            more, cut = _best_split(g[half].sum(axis=0), h[half].sum(axis=0))
            gain += more
            values[half, :cut] = _leaf(g[half, :cut], h[half, :cut])
            values[half, cut:] = _leaf(g[half, cut:], h[half, cut:])
        found.append((gain, values.T if turned else values))
    return max(found, key=lambda f: f[0])


@dataclass
class AdditiveModel:
    """Bin edges and value tables; small enough to travel with a task."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    grids: list[np.ndarray]
    coarse: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (a, b), grid in zip(self.pairs, self.grids):
            total += grid[self.coarse[bins[:, a]], self.coarse[bins[:, b]]]
        return 1.0 / (1.0 + np.exp(-total))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, max_bins: int = 32, rounds: int = 150,
                       n_pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Learn the tables from labelled rows.  Without any row, or with one class
    only, every score is that class's smoothed share."""
    n, width = features.shape
    share = (labels.sum() + 1.0) / (n + 2.0)
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(features[:, j], quantiles)) if n else np.empty(0) for j in range(width)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], [], [],
                          np.arange(max_bins + 1) // 4)
    if n == 0 or labels.min() == labels.max():
        return model
    bins = model.bins(features)
    margin = np.full(n, model.intercept)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1.0 / (1.0 + np.exp(-margin))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            gradient, weight = errors()
            step = rate * fit_line_tree(np.bincount(bins[:, j], gradient, len(table)),
                                        np.bincount(bins[:, j], weight, len(table)))
            table += step
            margin += step[bins[:, j]]

    side = int(model.coarse[-1]) + 1
    cells = {(a, b): model.coarse[bins[:, a]] * side + model.coarse[bins[:, b]] for a, b in combinations(range(width), 2)}

    def grid_tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        gradient, weight = errors()
        return fit_grid_tree(np.bincount(cells[pair], gradient, side * side).reshape(side, side),
                             np.bincount(cells[pair], weight, side * side).reshape(side, side))

    gains = {pair: grid_tree(pair)[0] for pair in cells}
    model.pairs = sorted(cells, key=lambda pair: -gains[pair])[:n_pairs]
    model.grids = [np.zeros((side, side)) for _ in model.pairs]
    for _ in range(rounds // 3):
        for pair, grid in zip(model.pairs, model.grids):
            step = rate * grid_tree(pair)[1]
            grid += step
            margin += step.ravel()[cells[pair]]
    return model


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(t or "") for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["features", "label"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``max_rows`` of the documents that ``labels`` marks with
    ``quality`` 0 or 1."""
    rows = (labelled_sample(docs, labels, "quality", max_rows)
            .mapInArrow(_features_of, "features array<double>, label int").collect())
    features = np.array([r.features for r in rows]).reshape(len(rows), len(FEATURES))
    return fit_additive_model(features, np.array([r.label for r in rows], dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality.  Null counts as
    empty; empty texts get the score of a text without words."""
    def scores(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(t or "") for t in texts]).reshape(len(texts), len(FEATURES))
        return pd.Series(model.scores(features))

    return docs.withColumn(score_col, F.pandas_udf(scores, "double")(F.col(text_col)))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one fold of the labels is held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
