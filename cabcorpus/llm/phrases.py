"""Word sequences that occur together more often than their parts would suggest.

Counting every sequence of every text would shuffle each word several times.
Texts are cut by prefix-free parsing instead: a new chunk begins wherever three
words in a row hash to a *trigger*, and reaches over the next trigger.  Where a
chunk begins depends on the words alone, so copied passages give the same
chunks, whatever stands around them.

1. The *dictionary* holds each distinct chunk once, with its frequency.
2. Pairs of words are counted inside the dictionary's chunks, weighted by
   frequency.  A sequence that starts in the overlap of two chunks belongs to
   the later one, so nothing counts twice.
3. A sequence can only be frequent if all pairs in it are.  A filter of the
   frequent pairs picks the sequences that are counted by their full text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.bloom import KeyFilter, filter_of
from cabcorpus.llm.shingles import mixed, powers
from cabcorpus.llm.tables import binary_texts, staged
from cabcorpus.operators.relational import top_ranked_per_group
from cabcorpus.sources.files import read_table

MAX_WORDS = 4
MIN_COUNT = 30
# A shorter phrase goes if a longer one that holds it is at least this frequent, in percent.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP_PHRASES = 2_000
UNKNOWN_LANGUAGE = "und"

OVERLAP_WORDS = MAX_WORDS - 1
TRIGGER_EVERY = 64  # words in a chunk, on average
_GROUP_BYTES = 2 ** 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

_SPACE, _BREAK = 0x20, 0x0A
_BREAKS = b".,;:!?\n\x0b\x0c\r"


def _plain_bytes() -> bytes:
    """A-Z in lower case, a line feed for all signs that end a piece, a space for a tab."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for sign in _BREAKS:
        table[sign] = _BREAK
    table[9] = _SPACE
    return bytes(table)


_PLAIN = _plain_bytes()


class Words:
    """The words of several texts: where each begins and ends in the joined
    bytes, its hash, its piece and the text that it belongs to."""

    def __init__(self, texts: list[bytes]):
        self.joined = b"\n".join([b"", *texts, b""])
        data = np.frombuffer(self.joined, dtype=np.uint8)
        edges = np.flatnonzero(np.diff((data != _SPACE) & (data != _BREAK)))
        self.start, self.end = edges[::2] + 1, edges[1::2] + 1
        power, inverse = powers(max(2 * _GROUP_BYTES, 2 ** len(data).bit_length()))
        sums = np.cumsum((data + np.uint64(1)) * power[:len(data)])
        self.hash = mixed((sums[self.end - 1] - sums[self.start - 1]) * inverse[self.start])
        self.piece = np.cumsum(data == _BREAK)[self.start]
        begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.start, begins)  # of each text, and the number of all words
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def sequence_hash(self, n: int, seed: np.ndarray | int = 0) -> np.ndarray:
        """Hash of the ``n`` words from each word on, while there are as many."""
        size = max(0, len(self.hash) - n + 1)
        total = np.zeros(size, dtype=np.uint64) + (seed[:size] if isinstance(seed, np.ndarray) else np.uint64(seed))
        for k in range(n):
            total = mixed(total * _STEP + self.hash[k:k + size])
        return total

    def within_piece(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on lie in one piece."""
        size = max(0, len(self.hash) - n + 1)
        return self.piece[:size] == self.piece[n - 1:]


def _grouped(batches: Iterator[pa.RecordBatch], text_column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in groups of about a megabyte of text."""
    for batch in batches:
        texts = binary_texts(batch.column(text_column))
        ends = np.cumsum([len(t) for t in texts])
        first = 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + _GROUP_BYTES, side="right")))
            yield batch.slice(first, last - first), texts[first:last]
            first = last


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, chunk, own)`` of each text: ``own`` words of a chunk, the first
    ones, belong to no other chunk."""
    for rows, texts in _grouped(batches, 1):
        words = Words([t.translate(_PLAIN) for t in texts])
        if not len(words.hash):
            continue
        triggers = np.flatnonzero(words.sequence_hash(OVERLAP_WORDS) % np.uint64(TRIGGER_EVERY) == 0)
        begin = np.union1d(triggers, words.first[:-1][np.diff(words.first) > 0])
        own = np.diff(np.append(begin, len(words.hash)))
        last = np.minimum(begin + own + OVERLAP_WORDS, words.first[words.text[begin] + 1]) - 1
        chunks = [words.joined[a:b] for a, b in zip(words.start[begin].tolist(), words.end[last].tolist())]
        yield pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(words.text[begin])), pa.array(chunks, pa.binary()), pa.array(own)],
            ["lang", "chunk", "own"])


def _counted(key: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first of each distinct key, and the sum of its weights."""
    order = np.argsort(key, kind="stable")
    begin = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])) if len(key) else order
    return order[begin], np.add.reduceat(weight[order], begin) if len(key) else weight


def _chunk_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of the dictionary's chunks ``(lang, chunk, own, copies)``, whether
    each belongs to its chunk, its frequency, and the hash of its language."""
    for rows, chunks in _grouped(batches, 1):
        words = Words(chunks)
        own, copies = (rows.column(c).to_numpy() for c in (2, 3))
        owned = np.arange(len(words.hash)) - words.first[words.text] < own[words.text]
        langs = rows.column(0).dictionary_encode()
        names = Words([b"x" + name.encode() for name in langs.dictionary.to_pylist()])
        lang = names.hash[names.first[:-1]][langs.indices.to_numpy()]
        yield rows, words, owned, copies[words.text], lang[words.text]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words, owned, copies, lang in _chunk_words(batches):
        wanted = np.flatnonzero(words.within_piece(2) & owned[:-1]) if len(owned) else np.empty(0, dtype=np.int64)
        pairs = words.sequence_hash(2, lang)[wanted]
        first, total = _counted(pairs, copies[wanted])
        yield pa.RecordBatch.from_arrays([pa.array(pairs[first].view(np.int64)), pa.array(total)], ["pair", "n"])


def _count_phrases(frequent: KeyFilter, max_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(lang, words, phrase, n)``: all words, and all sequences of frequent pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, owned, copies, lang in _chunk_words(batches):
            if not len(owned):
                continue
            pair = frequent.contains(words.sequence_hash(2, lang)) & words.within_piece(2) if len(owned) > 1 else owned[:0]
            wanted = owned
            for n in range(1, max_words + 1):
                if n > 1:  # longer by one pair
                    wanted = wanted[:-1] & pair[n - 2:]
                at = np.flatnonzero(wanted)
                if not len(at):
                    break
                first, total = _counted(words.sequence_hash(n, lang)[at], copies[at])
                at = at[first]
                texts = [words.joined[a:b] for a, b in zip(words.start[at].tolist(), words.end[at + n - 1].tolist())]
                if n > 1:
                    texts = [b" ".join(t.split()) if b"  " in t else t for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(words.text[at])), pa.array(np.full(len(at), n, dtype=np.int32)),
                     pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total)], ["lang", "words", "phrase", "n"])
    return count


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                  min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """How often each word, and each sequence of up to ``max_words`` (4 at most)
    words with ``min_count`` occurrences, occurs in a language; and the number of
    words of each language.

    Words are what spaces and tabs separate, with A-Z in lower case.  No
    sequence reaches over one of ``. , ; : ! ?`` or a line break.
    """
    if not 2 <= max_words <= MAX_WORDS:
        raise ValueError(f"phrases have 2 to {MAX_WORDS} words, not {max_words}")
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.col(f"`{text_col}`").cast("binary").alias("text"))
    dictionary = staged(texts.mapInArrow(_parse, "lang string, chunk binary, own bigint")
                        .groupBy("lang", "chunk", "own").agg(F.count("*").alias("copies")), "phrase-dictionary")
    pairs = staged(dictionary.mapInArrow(_count_pairs, "pair bigint, n bigint")
                   .groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("pair"), "frequent-pairs")
    frequent = filter_of(pairs, pairs.count())
    counts = staged(dictionary.mapInArrow(_count_phrases(frequent, max_words), "lang string, words int, phrase string, n bigint")
                    .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
                    .where((F.col("words") == 1) | (F.col("n") >= min_count)), "phrase-counts")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("copies")).alias("total"))
    return counts, totals


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language, by how firmly their words belong together.

    A phrase of ``a`` occurrences is cut in two parts of ``l`` and ``r``
    occurrences; it scores ``floor(2000000 a / (l + r))``, a million where neither
    part occurs alone, at the cut where this is lowest.  Phrases inside a longer
    one that is nearly as frequent are left out.

    Null texts count as empty, rows without a language as ``und``; repeated rows
    count each time.  An empty table has no phrases.  Other columns are ignored.
    """
    counts, totals = phrase_counts(docs, text_col, lang_col, max_words, min_count)
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))

    def part(first: str, length: str):
        return F.array_join(F.expr(f"slice(parts, {first}, {length})"), " ")

    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(parts) - 1)"))).select(
        "lang", "phrase", "a", "k", part("1", "k").alias("left"), part("k + 1", "size(parts) - k").alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Whole decimals: the product passes 64 bits in a large corpus, and a quotient must not be rounded up.
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.expr("flatten(transform(sequence(2, size(parts) - 1), n -> "
                   "transform(sequence(1, size(parts) - n + 1), i -> array_join(slice(parts, i, n), ' '))))")
    absorbed = (phrases.where("size(parts) > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
                .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(absorbed, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100
                                               < F.col("a").cast("decimal(20, 0)") * ABSORBED_PERCENT)))
    best = top_ranked_per_group(kept, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top, "row_number")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of every language in ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
