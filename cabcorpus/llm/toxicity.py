"""Toxic documents and the sentences that make them so.

Only whole documents are labelled, so this is multiple-instance learning: a
document is a bag of sentences and is toxic if at least one sentence is.  Each
sentence gets its own probability from a linear model over its words, and a
document's is their noisy-or, ``1 - product(1 - p)``.  Fitting that to the
document labels teaches the sentence model, which then also locates the
offending sentences.

A word counts as itself and by how it begins (its first four and five letters),
hashed into a table of fixed size, so that new endings of a known stem still
score.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.labels import in_fold, labelled_sample
from cabcorpus.sources.files import read_table

MAX_TRAINING_ROWS = 12_000
TOXIC_SCORE = 0.3
TABLE_SIZE = 2 ** 20

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
WORD_EDGE = ".,;:!?\"'()[]*#$%&|-"


def sentences(text: str) -> list[str]:
    return [s for s in SENTENCE_END.split(text) if s and not s.isspace()]


def word_slots(word: str) -> list[int]:
    """Where a word's features lie in the weight table."""
    word = word.strip(WORD_EDGE).lower()
    if not word:
        return []
    return [crc32(part.encode("utf-8", "replace")) % TABLE_SIZE for part in (f"{word}$", f"4{word[:4]}", f"5{word[:5]}")]


class _WordWeights(dict):
    """Each word's weight, computed when first asked for; emptied when full."""

    def __init__(self, table: np.ndarray, max_words: int = 500_000):
        super().__init__()
        self.table, self.max_words = table, max_words

    def __missing__(self, word: str) -> float:
        if len(self) >= self.max_words:
            self.clear()
        self[word] = weight = float(self.table[word_slots(word)].sum())
        return weight


@dataclass
class SentenceModel:
    bias: float
    table: np.ndarray
    _words: _WordWeights | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"bias": self.bias, "table": self.table, "_words": None}

    def sentence_scores(self, parts: list[str]) -> np.ndarray:
        """Log-odds of each sentence."""
        if self._words is None:
            self._words = _WordWeights(self.table)
        weight = self._words.__getitem__
        return np.array([self.bias + sum(map(weight, set(part.split()))) for part in parts])

    def judged(self, text: str) -> tuple[float, list[int]]:
        """Probability that a text is toxic, and the numbers of its sentences that
        are more likely toxic than not."""
        parts = sentences(text)
        if not parts:
            return 0.0, []
        scores = self.sentence_scores(parts)
        return float(-np.expm1(-np.logaddexp(0, scores).sum())), np.flatnonzero(scores >= 0).tolist()

    def document_score(self, text: str) -> float:
        return self.judged(text)[0]


def fit_sentence_model(texts: list[str], labels: np.ndarray, steps: int = 50, rate: float = 0.15,
                       penalty: float = 1e-4, min_documents: int = 4) -> SentenceModel:
    """Fit sentence weights to document labels by Adam.

    Features in fewer than ``min_documents`` training documents stay at zero.
    """
    index: dict[str, int] = {}
    words, sentence_of, document_of = array("i"), array("i"), array("i")
    for doc, text in enumerate(texts):
        for part in sentences(text):
            own = {index.setdefault(w, len(index)) for w in part.split()}
            words.extend(own)
            sentence_of.extend(repeat(len(document_of), len(own)))
            document_of.append(doc)
    words, sentence_of, document_of = (np.frombuffer(x, dtype=np.int32) for x in (words, sentence_of, document_of))
    n_words, slots, word_of_slot = len(index), array("i"), array("i")
    for word, i in index.items():
        own = word_slots(word)
        slots.extend(own)
        word_of_slot.extend(repeat(i, len(own)))
    del index
    slot_ids, slot = np.unique(np.frombuffer(slots, dtype=np.int32), return_inverse=True)
    word_of_slot = np.frombuffer(word_of_slot, dtype=np.int32)

    # Documents that hold each feature, counted through the distinct (word, document) pairs.
    pairs = np.unique(words.astype(np.int64) * max(1, len(texts)) + document_of[sentence_of])
    word_documents = np.bincount(pairs // max(1, len(texts)), minlength=n_words)
    common = np.bincount(slot, word_documents[word_of_slot], len(slot_ids)) >= min_documents
    kept = common[slot]
    word_of_slot, slot = word_of_slot[kept], slot[kept]

    weights, bias = np.zeros(len(slot_ids)), -5.0
    mean, square = np.zeros(len(slot_ids) + 1), np.zeros(len(slot_ids) + 1)
    for step in range(1, steps + 1):
        word_weight = np.bincount(word_of_slot, weights[slot], n_words)
        z = bias + np.bincount(sentence_of, word_weight[words], len(document_of))
        total = np.bincount(document_of, np.logaddexp(0, z), len(texts))
        pull = np.where(labels == 1, -1.0 / np.expm1(np.clip(total, 1e-6, 50)), 1.0) / max(1, len(texts))
        by_sentence = pull[document_of] * np.exp(-np.logaddexp(0, -z))
        by_word = np.bincount(words, by_sentence[sentence_of], n_words)
        gradient = np.append(np.bincount(slot, by_word[word_of_slot], len(slot_ids)) + penalty * weights, by_sentence.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        change = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        weights, bias = weights - change[:-1], bias - change[-1]
    table = np.zeros(TABLE_SIZE, dtype=np.float32)
    table[slot_ids] = weights
    return SentenceModel(float(bias), table)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> SentenceModel:
    """Fit on at most ``max_rows`` of the documents that ``labels`` marks with
    ``toxic`` 0 or 1."""
    rows = labelled_sample(docs, labels, "toxic", max_rows).collect()
    return fit_sentence_model([r.text for r in rows], np.array([r.label for r in rows]))


def score_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text", score_col: str = "score",
                   sentences_col: str = "toxic_sentences") -> DataFrame:
    """Add the probability that a text is toxic, and the numbers (from 0) of its
    toxic sentences; 0 and none for null, empty and blank texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judged(t or "") for t in texts], columns=["score", "sentences"])

    judged = F.pandas_udf(judge, "score double, sentences array<int>")(F.col(text_col))
    return docs.select(F.struct("*").alias("row"), judged.alias("judged")).select("row.*", "judged.*").toDF(
        *docs.columns, score_col, sentences_col)


def toxic_sentences(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text",
                    at_least: float = 0.5) -> DataFrame:
    """The sentences whose own probability is ``at_least`` so high: id, position
    of the sentence in its text, sentence and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                parts = sentences(text or "")
                scores = np.exp(-np.logaddexp(0, -shared.value.sentence_scores(parts)))
                found += [(key, i, parts[i], float(scores[i])) for i in np.flatnonzero(scores >= at_least)]
            yield pd.DataFrame(found, columns=[id_col, "sentence_no", "sentence", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(
        locate, f"`{id_col}` {kind}, sentence_no int, sentence string, score double")


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one fold of the labels is held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_toxicity_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxic_sentences")
