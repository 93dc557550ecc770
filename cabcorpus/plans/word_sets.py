"""Words that customers use together: frequent word sets of complaints."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.functions.text import clean_tokens
from cabcorpus.plans.complaints import parse_complaints, read_stop_words, without_stop_words
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import read_table, write_parquet

MIN_SHARE = 0.1
MIN_DOCUMENTS = 10
# Word sets that a task counts at once over a batch of documents.
SETS_AT_ONCE = 1024


def count_together(terms: list[str], sets: list[tuple[int, ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that counts, over batches of documents' words, the documents
    that hold each of ``sets`` (positions in ``terms``, all sets of one size).

    A batch becomes one row of bits a term, so a task holds one batch and one
    count a set, however many documents it reads.
    """
    members = np.array(sets, np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(len(members), np.int64)
        for batch in batches:
            words = batch.column(0)
            held = np.zeros((len(terms), -(-len(words) // 64) * 64), bool)
            flat = words.flatten()
            term = pc.index_in(flat, value_set=pa.array(terms, flat.type)).fill_null(-1).to_numpy()
            document = pc.list_parent_indices(words).to_numpy()
            held[term[term >= 0], document[term >= 0]] = True
            bits = np.packbits(held, axis=1).view(np.uint64)
            for start in range(0, len(members), SETS_AT_ONCE):
                first, *others = members[start:start + SETS_AT_ONCE].T
                together = bits[first]
                for other in others:
                    together &= bits[other]
                documents[start:start + SETS_AT_ONCE] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
        seen = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([pa.array(list(members[seen]), pa.list_(pa.int32())), pa.array(documents[seen])], ["items", "documents"])

    return count


def larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one member more of which every part is in ``sets``."""
    known, ends = set(sets), defaultdict(list)
    for *start, end in sorted(sets):
        ends[tuple(start)].append(end)
    grown = ((*start, *pair) for start, last in ends.items() for pair in combinations(last, 2))
    return [s for s in grown if all(part in known for part in combinations(s, len(s) - 1))]


def complaint_word_sets(docs: DataFrame, stop_words: DataFrame, min_share: float = MIN_SHARE,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Sets of two or more words that occur together in at least ``min_documents``
    complaints and in a share of at least ``min_share`` of all.

    Only words that are frequent alone can be in such a set.  They are few,
    however large the corpus, because each must be in a tenth of all complaints;
    the others are taken out of the texts first.  Then sets grow by a word at a
    time: one pass over the texts counts all sets of one size whose parts are
    frequent (Apriori), and only frequent sets return to the driver.
    """
    spark = docs.sparkSession
    words = docs.select(F.array_distinct(clean_tokens("narrative")).alias("words"))
    n = words.count()
    least = max(min_documents, math.ceil(round(n * min_share, 6)))
    counts = words.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    frequent = sorted(r.term for r in without_stop_words(counts, stop_words).select("term").collect())
    if len(frequent) < 2:
        return spark.createDataFrame([], "words array<string>, documents bigint, support double")
    known = F.array(*map(F.lit, frequent))
    folder = new_work_dir(spark, "word-sets")
    items = spark.read.parquet(write_parquet(words.select(F.array_intersect("words", known).alias("items")), f"{folder}/items"))
    found, sets = [], list(combinations(range(len(frequent)), 2))
    while sets:
        together = items.mapInArrow(count_together(frequent, sets), "items array<int>, documents bigint").groupBy("items").agg(
            F.sum("documents").alias("documents")).where(F.col("documents") >= least)
        found.append(write_parquet(together, f"{folder}/sets-of-{len(sets[0])}"))
        sets = larger_sets([tuple(r.items) for r in spark.read.parquet(found[-1]).select("items").collect()])
    return spark.read.parquet(*found).select(F.transform("items", lambda i: F.get(known, i)).alias("words"), "documents",
                                             (F.col("documents") / n).alias("support"))


def run_complaint_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_word_sets(parse_complaints(read_table(spark, data_dir, "complaint_lines")), read_stop_words(spark, data_dir))
