"""Similarity join of documents on their word shingles by chosen paths.

Two documents link if the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  In one run, every set is put on a path by sampled
shingles: a random order of all shingles picks the same one from two sets with
a probability equal to their similarity.  Sets on the same path form a bucket.
Small buckets are compared pair by pair; large ones are split again by the next
sampled shingle.  A similar pair may be parted in one run, so runs are repeated
until the chance of never meeting falls below the target.

Documents with equal shingle sets count as copies: one of them stands for all,
so copies cost nothing here.  No pairs are written out; each document gets its
class and its number of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.bloom import KeyFilter, filter_of, without_ids
from cabcorpus.llm.components import connected_components
from cabcorpus.llm.links import shared_buckets, verified_links
from cabcorpus.llm.shingles import SIMILARITY, set_key, shingle_sets, sketches
from cabcorpus.llm.tables import list_column, staged
from cabcorpus.sources.files import read_table

RECALL = 0.995
MAX_DEPTH = 3
SMALL_BUCKET = 300


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Runs after which a pair of that similarity has met with probability
    ``recall``, even if every one of its buckets was split ``depth`` times."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def _sketches(n_hashes: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = [], [np.empty(0, np.uint64)]
            for key, own in sketches(batch.column(1).to_pylist(), n_hashes):
                keys.append(key)
                hashes.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()),
                 list_column(np.concatenate(hashes).view(np.int64), np.arange(len(keys) + 1) * n_hashes, pa.int64())],
                ["id", "node", "hashes"])
    return sketch


def representative_key(node: bytes, row_id: object) -> bytes:
    return md5(node + str(row_id).encode()).digest()


def _sets_of(wanted: KeyFilter):
    """Shingle sets of the documents that stand for a set under comparison."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            own = list(shingle_sets(batch.column(1).to_pylist()))
            nodes = [set_key(s) for s in own]
            asked = wanted.contains([representative_key(n, i) for n, i in zip(nodes, ids)]) if ids else []
            kept = np.flatnonzero(asked)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept)), pa.array([nodes[i] for i in kept], pa.binary()),
                 list_column(np.concatenate([np.empty(0, np.uint64), *(own[i] for i in kept)]).view(np.int64),
                             np.cumsum([0, *(len(own[i]) for i in kept)]), pa.int64())],
                ["id", "node", "elements"])
    return sets


def chosen_paths(sets: DataFrame, runs: int, depth: int, small: int) -> DataFrame:
    """``(node, bucket)`` for each run: the path of sampled shingles, as long as
    it takes to bring its bucket down to ``small`` sets, ``depth`` at most."""
    steps = F.expr(f"transform(sequence(0, {runs - 1}), r -> struct(r, slice(hashes, r * {depth} + 1, {depth}) AS steps))")
    paths = (sets.select("node", F.explode(steps).alias("run"))
             .select("node", F.xxhash64("run.r", F.col("run.steps")[0]).alias("bucket"), "run.steps"))
    for level in range(1, depth):
        large = staged(paths.groupBy("bucket").count().where(F.col("count") > small)
                       .select("bucket", F.lit(True).alias("large")), "large-buckets")
        paths = (paths.join(large, "bucket", "left")
                 .select("node", F.when(F.col("large"), F.xxhash64("bucket", F.col("steps")[level]))
                         .otherwise(F.col("bucket")).alias("bucket"), "steps"))
    return paths.select("node", "bucket")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row for each document: ``class_id``, the smallest id among the
    documents it is linked to directly or through others, and ``n_links``, how
    many other documents reach ``similarity`` with it (copies included).

    Null, empty and blank texts are copies of each other and of nothing else.
    Rows that repeat an id are each returned and counted.  Rows without an id
    are returned; they link only to copies.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = runs_for(recall, similarity, MAX_DEPTH)
    documents = staged(texts.mapInArrow(_sketches(runs * MAX_DEPTH), f"id {kind}, node binary, hashes array<bigint>"),
                      "shingle-sketches")
    classes = staged(documents.groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("size"),
                                                  F.first("hashes").alias("hashes")), "shingle-sets")
    members = shared_buckets(chosen_paths(classes.where("first_id is not null"), runs, MAX_DEPTH, SMALL_BUCKET))

    compared = staged(classes.select("node", "first_id", "size").join(members.select("node").distinct(), "node", "left_semi"),
                      "compared-sets")
    key = F.unhex(F.md5(F.concat("node", F.col("first_id").cast("string").cast("binary"))))
    wanted = filter_of(compared.select(key.alias("key")), compared.count())
    elements = texts.mapInArrow(_sets_of(wanted), f"id {kind}, node binary, elements array<bigint>")
    sets = (elements.join(compared.withColumnRenamed("first_id", "id"), ["node", "id"])
            .dropDuplicates(["node"]).select("node", "size", "elements"))
    links = staged(verified_links(members, sets, similarity), "links")

    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = staged(classes.select("node", "first_id").join(components, "node"), "linked-sets")
    names = staged(named.groupBy("component").agg(F.min("first_id").alias("class_id")), "class-names")
    labels = staged(
        classes.select("node", "first_id", "size")
        .join(named.join(names, "component").select("node", "class_id"), "node", "left")
        .join(links.groupBy("node").agg(F.sum("n_links").alias("linked")), "node", "left")
        .select("node", F.coalesce("class_id", "first_id").alias("class_id"),
                (F.col("size") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")), "document-classes")
    return documents.select("id", "node").join(labels, "node").select(F.col("id").alias(id_col), "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the
    smallest id.  Columns and all other rows stay as they are."""
    classes = near_duplicates(docs, id_col, text_col)
    dropped = staged(classes.where(F.col(id_col) != F.col("class_id")).select(id_col), "near-duplicates")
    return without_ids(docs, dropped, id_col)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class and number of near duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
