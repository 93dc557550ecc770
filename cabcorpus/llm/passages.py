"""Passages that repeat across documents, exactly or with small changes.

A passage is a paragraph (a line) of at least ``MIN_WORDS`` words.  Passages
are described by min-hashes of their five-word shingles, cut into bands: two
that agree in a whole band are compared by their exact Jaccard similarity,
unless both are linked to a third one already.
Linked passages form clusters (connected components); of each cluster the first
passage stays and the others can be removed.

A passage may also be copied into a longer paragraph or broken over other lines.
Texts are therefore also read as words without regard to lines.  Of every
``UNIT_STARTS`` neighbouring runs of ``UNIT_WORDS`` words, the one with the lowest
hash is a *unit*: wherever two texts share enough words in a row, they choose the
same units there.  Units that several documents hold are joined with their
neighbours into the repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.bloom import KeyFilter, filter_of
from cabcorpus.llm.components import connected_components
from cabcorpus.llm.links import linked_through_hubs, shared_buckets
from cabcorpus.llm.shingles import SIMILARITY, hashed, mixed, set_key, shingle_sets, sketches
from cabcorpus.llm.tables import list_column, staged
from cabcorpus.sources.files import read_table

MIN_WORDS = 25
RECALL = 0.999
MAX_HASHES = 32

UNIT_WORDS = 16
UNIT_STARTS = 10
_GROUP_CHARS = 2 ** 19


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """``(bands, rows)`` with the longest bands, hence the fewest chance
    candidates, that still catch a pair of that similarity with probability
    ``recall``."""
    fitting = [(max_hashes // rows, rows) for rows in range(1, max_hashes + 1)
               if 1 - (1 - similarity ** rows) ** (max_hashes // rows) >= recall]
    return max(fitting or [(max_hashes, 1)], key=lambda f: f[1])


def passages(text: str | None, min_words: int) -> list[tuple[int, int, str]]:
    """Number, first character and text of each paragraph of enough words."""
    lines = (text or "").split("\n")
    starts = accumulate((len(line) + 1 for line in lines), initial=0)
    return [(i, start, line) for i, (start, line) in enumerate(zip(starts, lines)) if len(line) >= 2 * min_words - 1
            and len(line.split()) >= min_words]


def _batch_passages(batch: pa.RecordBatch, min_words: int) -> tuple[list[int], list[int], list[int], list[str]]:
    found = [(row, *passage) for row, text in enumerate(batch.column(1).to_pylist()) for passage in passages(text, min_words)]
    rows, numbers, starts, lines = map(list, zip(*found)) if found else ([], [], [], [])
    return rows, numbers, starts, lines


def _sketches(bands: int, rows: int, min_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.arange(1, 2 * rows, 2, dtype=np.uint64)
        for batch in batches:
            owners, numbers, starts, lines = _batch_passages(batch, min_words)
            keys, band_keys = [], [np.empty(0, np.uint64)]
            for key, hashes in sketches(lines, bands * rows):
                keys.append(key)
                band_keys.append((hashes.reshape(bands, rows) * factors).sum(axis=1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int32()),
                 pa.array([len(line) for line in lines], pa.int32()), pa.array(keys, pa.binary()),
                 list_column(np.concatenate(band_keys).view(np.int64), np.arange(len(keys) + 1) * bands, pa.int64())],
                ["id", "passage_no", "start", "n_chars", "node", "bands"])
    return sketch


def _band_buckets(batch: pa.RecordBatch, bands: int) -> np.ndarray:
    """A number for each band (second column) of each row: equal bands in the same position get the same."""
    values = batch.column(1).flatten().to_numpy().view(np.uint64).reshape(-1, bands)
    return mixed(values ^ mixed(np.arange(1, bands + 1, dtype=np.uint64)))


def bucket_members(sets: DataFrame, bands: int) -> DataFrame:
    """``(node, bucket)`` from ``(node, bands)``: a bucket for each band.

    Most bands belong to one set only.  A filter leaves nearly all of those out,
    so they are not exchanged.
    """
    repeated = filter_of(sets, sets.count() * bands // 2, repeated=True, keys_of=lambda batch: [_band_buckets(batch, bands).ravel()])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = _band_buckets(batch, bands)
            at = np.flatnonzero(repeated.contains(buckets.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at // bands)), pa.array(buckets.ravel()[at].view(np.int64))],
                                             ["node", "bucket"])

    return sets.mapInArrow(members, "node binary, bucket bigint")


def _representative_key(node: bytes, row_id: object, number: int) -> bytes:
    return md5(node + f"{row_id} {number}".encode()).digest()


def _sets_of(wanted: KeyFilter, min_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, numbers, _, lines = _batch_passages(batch, min_words)
            own = list(shingle_sets(lines))
            nodes, ids = [set_key(s) for s in own], batch.column(0).to_pylist()
            keys = [_representative_key(n, ids[o], i) for n, o, i in zip(nodes, owners, numbers)]
            kept = np.flatnonzero(wanted.contains(keys)) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[i] for i in kept], pa.binary()),
                 list_column(np.concatenate([np.empty(0, np.uint64), *(own[i] for i in kept)]).view(np.int64),
                             np.cumsum([0, *(len(own[i]) for i in kept)]), pa.int64())],
                ["node", "elements"])
    return sets


def units(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash, first word and end of every unit, and whether it is the
    text's first with that hash.  Overlapping equal units count as one."""
    hashes, offsets = hashed([(t or "").lower().encode("utf-8", "replace") for t in texts], UNIT_WORDS)
    if len(hashes) < UNIT_STARTS:
        none = np.empty(0, np.int64)
        return none, none, none, none, none.astype(bool)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    windows = np.flatnonzero(owner[UNIT_STARTS - 1:] == owner[:len(owner) - UNIT_STARTS + 1])
    lowest = np.lib.stride_tricks.sliding_window_view(hashes, UNIT_STARTS).argmin(axis=1)
    at = np.unique(windows + lowest[windows])
    at = at[np.lexsort((at, hashes[at], owner[at]))]
    text, unit, word = owner[at], hashes[at].view(np.int64), at - offsets[owner[at]]
    leading = np.concatenate([[True], (text[1:] != text[:-1]) | (unit[1:] != unit[:-1])])[:len(at)]
    begins = np.flatnonzero(leading | np.concatenate([[True], word[1:] > word[:-1] + UNIT_WORDS])[:len(at)])
    ends = np.concatenate([begins[1:], [len(at)]])[:len(begins)] - 1
    return text[begins], unit[begins], word[begins], word[ends] + UNIT_WORDS, leading[begins]


def _text_groups(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of a batch, and the number of the first."""
    group, size, first = [], 0, 0
    for row, text in enumerate(batch.column(1).to_pylist()):
        group.append(text)
        size += len(text or "")
        if size >= _GROUP_CHARS:
            yield first, group
            group, size, first = [], 0, row + 1
    if group:
        yield first, group


def _unit_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, group in _text_groups(batch):
        _, unit, _, _, leading = units(group)
        yield unit[leading].view(np.uint64)


def _units_of(repeated: KeyFilter):
    """The units that may repeat, with their place in the text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in _text_groups(batch):
                text, unit, word, end, leading = units(group)
                kept = np.flatnonzero(repeated.contains(unit.view(np.uint64))) if len(unit) else np.empty(0, np.int64)
                text, unit, word, end, leading = (c[kept] for c in (text, unit, word, end, leading))
                start, stop, line, copy = (np.zeros(len(text), np.int64) for _ in range(4))
                for t in np.unique(text):
                    own = slice(*np.searchsorted(text, [t, t + 1]))
                    letters = np.frombuffer(f" {group[t]} ".encode("utf-32-le", "replace"), dtype="<u4")
                    edges = np.flatnonzero(np.diff(letters > 32))
                    start[own], stop[own] = edges[::2][word[own]], edges[1::2][end[own] - 1]
                    line[own] = np.searchsorted(np.flatnonzero(letters == 10) - 1, start[own])
                    copy[own] = int.from_bytes(md5(group[t].encode("utf-8", "replace")).digest()[:8], "little", signed=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unit), batch.column(0).take(pa.array(text + first)), pa.array(copy), pa.array(leading),
                     *(pa.array(c.astype(np.int32)) for c in (word, end, start, stop, line))],
                    ["unit", "id", "copy", "leading", "word", "end_word", "start", "stop", "line"])
    return find


def _joined(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Passages from the repeated units of each document."""
    for batch in batches:
        lists = batch.column(1)
        found = lists.flatten()
        doc = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        word, end, start, stop, size, removed = (
            found.field(c).to_numpy(zero_copy_only=False) for c in ("word", "end_word", "start", "stop", "size", "removed"))

        def runs(order: np.ndarray, group: np.ndarray, gap: int) -> np.ndarray:
            """Where units, in that order, begin a run with no gap of more words."""
            base = group[order].astype(np.int64) << 32
            reach = np.maximum.accumulate(base + end[order])
            return np.flatnonzero(np.concatenate([[True], base[1:] + word[order][1:] > reach[:-1] + gap])[:len(order)])

        # A changed word hides the units around it, but does not end the passage.
        order = np.lexsort((word, doc))
        begins = runs(order, doc, 2 * UNIT_STARTS)
        if len(begins):
            long = np.maximum.reduceat(end[order], begins) - word[order][begins] >= min_words
            order = order[np.repeat(long, np.diff([*begins, len(order)]))]
        part = 2 * doc + removed
        order = order[np.argsort(part[order], kind="stable")]
        begins = runs(order, part, 0)
        last = np.maximum.reduceat(stop[order], begins) if len(begins) else begins
        sizes = np.maximum.reduceat(size[order], begins) if len(begins) else begins
        at = order[begins]
        rows = pa.array(at)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(doc[at])), found.field("line").take(rows), pa.array(start[at], pa.int32()),
             pa.array(last - start[at], pa.int32()), found.field("first_id").take(rows), found.field("first_line").take(rows),
             pa.array(sizes, pa.int64()), pa.array(removed[at], pa.bool_())],
            ["id", "passage_no", "start", "n_chars", "first_doc_id", "first_passage_no", "cluster_size", "removed"])


def repeated_runs(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``texts`` (``id``, ``text``) that other documents hold word for
    word, wherever lines begin and end.

    Any ``min_words + 2 * (UNIT_STARTS - 1)`` words in a row that two documents
    share are found, but for up to ``UNIT_STARTS - 1`` words at either end.
    """
    kind = texts.schema["id"].dataType.simpleString()
    n_units = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // 30
    repeated = filter_of(texts, n_units, repeated=True, keys_of=_unit_keys)
    places = staged(texts.mapInArrow(
        _units_of(repeated), f"unit bigint, id {kind}, copy bigint, leading boolean, word int, end_word int, start int, stop int, line int"),
        "repeated-units")
    document = F.struct("id", "copy")
    firsts = staged(places.groupBy("unit").agg(F.min(F.struct("id", "copy", "line")).alias("first"), F.max(document).alias("last"),
                                               F.count_if("leading").alias("size"))
                    .where("not (struct(first.id, first.copy) <=> struct(last.id, last.copy))").drop("last"), "first-units")
    removed = ~document.eqNullSafe(F.struct(F.col("first.id").alias("id"), F.col("first.copy").alias("copy")))
    unit = F.struct("word", "end_word", "start", "stop", "line", F.col("first.id").alias("first_id"),
                    F.col("first.line").alias("first_line"), "size", removed.alias("removed"))
    return (places.join(firsts, "unit").groupBy("id", "copy").agg(F.collect_list(unit).alias("units")).select("id", "units")
            .mapInArrow(lambda batches: _joined(batches, min_words),
                        f"id {kind}, passage_no int, start int, n_chars int, first_doc_id {kind}, first_passage_no int, "
                        "cluster_size bigint, removed boolean"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each passage that has a near duplicate elsewhere:

    ``doc_id``, ``passage_no`` (the line it begins in, from 0), ``start`` (its first
    character in the text), ``n_chars``, the ``first_doc_id`` and
    ``first_passage_no`` of its cluster, ``cluster_size``, and ``removed``: true for
    all but the first passage of a cluster.

    Besides whole paragraphs, these are the runs of words that other documents
    hold, inside a paragraph or across several.  A copied paragraph can be listed
    as both; what can go is the union of the removed rows.

    Null and short texts have no passages.  Rows without an id take part; a null
    id comes first.  Other columns are ignored.
    """
    bands, rows = tune_bands(similarity, RECALL, MAX_HASHES)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = staged(texts.mapInArrow(
        _sketches(bands, rows, min_words),
        f"id {kind}, passage_no int, start int, n_chars int, node binary, bands array<bigint>"), "passage-sketches")
    classes = staged(found.groupBy("node").agg(F.min(F.struct("id", "passage_no")).alias("first"),
                                                  F.count("*").alias("size"), F.first("bands").alias("bands")), "passage-sets")
    members = shared_buckets(bucket_members(classes.select("node", "bands"), bands))

    compared = staged(classes.select("node", "first", "size").join(members.select("node").distinct(), "node", "left_semi"),
                      "compared-passages")
    name = F.concat(F.coalesce(F.col("first.id").cast("string"), F.lit("None")), F.lit(" "), F.col("first.passage_no"))
    wanted = filter_of(compared.select(F.unhex(F.md5(F.concat("node", name.cast("binary")))).alias("key")), compared.count())
    sets = (texts.mapInArrow(_sets_of(wanted, min_words), "node binary, elements array<bigint>")
            .join(compared.select("node", "size"), "node").dropDuplicates(["node"]))
    links = staged(linked_through_hubs(members, sets, similarity), "passage-links")

    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    repeated = staged(classes.select("node", "first", "size").join(components, "node", "left")
                      .where("component is not null or size > 1")
                      .select("node", "first", "size", F.coalesce("component", "node").alias("component")), "repeated-passages")
    clusters = staged(repeated.groupBy("component").agg(F.min("first").alias("first"), F.sum("size").alias("cluster_size")),
                      "passage-clusters")
    named = staged(repeated.select("node", "component").join(clusters, "component").drop("component"), "named-passages")
    paragraphs = found.drop("bands").join(named, "node").select(
        "id", "passage_no", "start", "n_chars", F.col("first.id").alias("first_doc_id"),
        F.col("first.passage_no").alias("first_passage_no"), "cluster_size",
        (~F.struct("id", "passage_no").eqNullSafe(F.col("first"))).alias("removed"))
    return paragraphs.unionByName(repeated_runs(texts, min_words)).withColumnRenamed("id", id_col)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that repeat across documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
