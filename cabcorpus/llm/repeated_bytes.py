"""Remove every byte that lies in a long string of an earlier document.

A byte is removed if some string of ``LENGTH`` bytes around it also occurs in a
document with a smaller id.  The result is exact.

Comparing all strings with all others would mean shuffling each byte 50 times.
Instead every string is represented by its *anchor*, the 20 bytes in it with the
lowest hash: equal strings have equal anchors, and neighbouring strings mostly
share theirs.  Neighbouring strings with a common anchor form a *context* of at
most 80 bytes.

1. A filter finds the anchors that may occur more than once.  Their contexts are
   written as hashes, with their places.
2. Where all contexts of an anchor are equal, their strings are covered in every
   document but the first.  Only hashes travel for that.
3. Other anchors stand among different words.  Their distinct contexts are
   compared byte by byte: the strings are sorted as suffixes cut at ``LENGTH``
   bytes, and equal neighbours show the oldest.  A phrase that many documents hold
   among different words is an anchor with very many contexts; their strings are
   dealt out one by one, by their own hash.

In a corpus of more than about 10 GB the filter lets most anchors pass.  The
hashes of all contexts are then written and exchanged, about three bytes for each
byte of text; the answer stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.bloom import KeyFilter, filter_of
from cabcorpus.llm.shingles import mixed, powers
from cabcorpus.llm.tables import binary_texts, discard, staged
from cabcorpus.sources.files import read_table

LENGTH = 50
ANCHOR_BYTES = 20
PLACES = LENGTH - ANCHOR_BYTES + 1  # where an anchor can lie in a string

_GROUP_BYTES = 2 ** 18
_SORTED_CONTEXTS = 8_000
BUSY_CONTEXTS = 5_000
_PLACE_BITS = np.uint64(63)
_SPANS = pa.list_(pa.struct([("place", pa.int64()), ("covered", pa.int64())]))


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first string (a place in the joined texts), number of strings,
    anchor hash and own hash of every context."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    n = len(data) - LENGTH + 1
    if n <= 0:
        empty = np.empty(0, dtype=np.int64)
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    power, inverse = powers(max(len(data), 2 * _GROUP_BYTES + LENGTH))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * power[:len(data)], out=sums[1:])
    value = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * inverse[:len(data) - ANCHOR_BYTES + 1])
    # The lowest hash of each string, with the place of its anchor in the last bits.
    lowest, width = value & ~_PLACE_BITS | np.arange(len(value), dtype=np.uint64) & _PLACE_BITS, 1
    while width < PLACES:
        step = min(width, PLACES - width)
        lowest = np.minimum(lowest[step:], lowest[:-step])
        width += step
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    whole = np.repeat(ends, lengths)[:n] >= np.arange(LENGTH, n + LENGTH)
    same = np.zeros(n + 1, dtype=bool)  # whether a string goes on with the context of the one before
    same[1:-1] = (lowest[1:] == lowest[:-1]) & whole[:-1] & whole[1:]
    start, last = np.flatnonzero(whole & ~same[:-1]), np.flatnonzero(whole & ~same[1:])
    place = start + ((lowest[start] - start.astype(np.uint64)) & _PLACE_BITS).astype(np.int64)
    own = mixed((sums[last + LENGTH] - sums[start]) * inverse[start])
    return np.searchsorted(ends, start, side="right"), start, last - start + 1, value[place], own


def _groups(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """The texts in groups of bounded size: rows, places in the text, and bytes.

    Long texts come in pieces that overlap by ``LENGTH - 1`` bytes, so that each
    string lies in one piece.
    """
    rows, places, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for place in range(0, max(1, len(text) - LENGTH + 1), _GROUP_BYTES):
            parts.append(text[place:place + _GROUP_BYTES + LENGTH - 1])
            rows.append(row)
            places.append(place)
            size += len(parts[-1])
            if size >= _GROUP_BYTES:
                yield np.array(rows), np.array(places), parts
                rows, places, parts, size = [], [], [], 0
    if parts:
        yield np.array(rows), np.array(places), parts


def _anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (contexts(parts)[3] for _, _, parts in _groups(binary_texts(batch.column(1))))


def _check_bits(text: bytes) -> int:
    """Tell apart the texts of rows that have one id."""
    return crc32(text) >> 1


def _contexts_of(repeated: KeyFilter):
    """The contexts whose anchor may repeat.  The upper half of ``place`` holds
    the check bits of the text, the lower half where the context starts in it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary_texts(batch.column(1))
            checks = np.array([_check_bits(t) for t in texts], dtype=np.int64)
            for rows, places, parts in _groups(texts):
                owner, start, strings, anchor, own = contexts(parts)
                kept = np.flatnonzero(repeated.contains(anchor)) if len(anchor) else owner
                owner, start = owner[kept], start[kept]
                place = start + places[owner] - np.cumsum([0, *map(len, parts)])[owner] + (checks[rows[owner]] << 32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[kept].view(np.int64)), pa.array(own[kept].view(np.int64)), batch.column(0).take(pa.array(rows[owner])),
                     pa.array(place, pa.int64()), pa.array(strings[kept], pa.int32())], ["anchor", "context", "id", "place", "strings"])
    return find


def _bytes_of(wanted: KeyFilter, busy: KeyFilter):
    """The contexts of some anchors, with their bytes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, parts in _groups(binary_texts(batch.column(1))):
                owner, start, strings, anchor, own = contexts(parts)
                kept = np.flatnonzero(wanted.contains(anchor)) if len(anchor) else owner
                anchor, joined = anchor[kept], b"".join(parts)
                texts = [joined[a:b] for a, b in zip(start[kept].tolist(), (start + strings + LENGTH - 1)[kept].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(own[kept].view(np.int64)), pa.array(texts, pa.binary()),
                     pa.array(busy.contains(anchor) if len(anchor) else [], pa.bool_()), batch.column(0).take(pa.array(rows[owner[kept]]))],
                    ["anchor", "context", "bytes", "busy", "id"])
    return find


def older_strings(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For each context, as bits, its strings that a context of a smaller id holds."""
    counts = np.array([len(t) - LENGTH + 1 for t in texts])
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(texts), dtype=np.uint8), LENGTH)
    strings = windows[begins[owner] + number]
    # Numbers sort faster than strings; should two strings share a hash, the strings are sorted.
    words = np.ascontiguousarray(np.pad(strings, ((0, 0), (0, -LENGTH % 8)))).view(np.uint64)
    hashes = np.zeros(len(strings), dtype=np.uint64)
    for word in words.T:
        hashes = mixed(hashes ^ word)
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    if (words != words[first[same]]).any():
        _, same = np.unique(np.ascontiguousarray(strings).view(f"V{LENGTH}").ravel(), return_inverse=True)
    oldest = np.full(same.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(oldest, same, ids[owner])
    covered = np.where(oldest[same] < ids[owner], np.left_shift(np.int64(1), number), 0)
    return np.bitwise_or.reduceat(covered, np.cumsum(counts) - counts)


def _compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(anchor, context, oldest id, covered)`` from contexts sorted by anchor."""
    waiting: list[pa.RecordBatch] = []

    def compared(rows: pa.Table) -> pa.RecordBatch:
        ids = rows["id"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [rows["anchor"].combine_chunks(), rows["context"].combine_chunks(), rows["id"].combine_chunks(),
             pa.array(older_strings(rows["bytes"].to_pylist(), ids))], ["anchor", "context", "oldest_id", "covered"])

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= _SORTED_CONTEXTS:
            rows = pa.Table.from_batches(waiting)
            anchors = rows["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if cut:
                yield compared(rows.slice(0, cut))
                waiting = rows.slice(cut).to_batches()
    if sum(b.num_rows for b in waiting):
        yield compared(pa.Table.from_batches(waiting))


def _compare_strings(contexts_: DataFrame) -> DataFrame:
    """The same as :func:`_compare_contexts`, with no limit to the contexts of one
    anchor: each string finds its smallest id in a partial aggregate."""
    key = ["anchor", "context"]
    starts = F.sequence(F.lit(1), F.length("bytes") - (LENGTH - 1))
    string = F.expr(f"substring(bytes, start, {LENGTH})")
    strings = (contexts_.select(*key, "id", "bytes", F.explode(starts).alias("start"))
               .select(*key, "id", "start", F.xxhash64(string).alias("hash"), F.xxhash64(F.lit(1), string).alias("hash2")))
    oldest = staged(strings.groupBy("hash", "hash2").agg(F.min("id").alias("oldest"), F.max("id").alias("newest"))
                    .where("oldest < newest").drop("newest"), "oldest-strings")
    covered = (strings.join(oldest, ["hash", "hash2"]).where("id > oldest")
               .groupBy(*key).agg(F.bit_or(F.expr("shiftleft(1L, start - 1)")).alias("covered")))
    return contexts_.select(*key, F.col("id").alias("oldest_id")).join(covered, key, "left").fillna(0, "covered")


def _removed_spans(named: DataFrame, busy_contexts: int) -> DataFrame:
    """``(id, spans)``: for each document with bytes to remove, its contexts that
    hold older strings, as ``place`` and the bits of those strings."""
    n_anchors = (named.agg(F.sum(F.length("text"))).first()[0] or 0) // (PLACES // 2)
    repeated = filter_of(named, n_anchors // 3, repeated=True, keys_of=_anchors)
    places = staged(named.mapInArrow(_contexts_of(repeated), "anchor bigint, context bigint, id bigint, place bigint, strings int"),
                    "context-places")
    anchors = staged(places.groupBy("anchor").agg(
        F.min("context").alias("context"), F.max("context").alias("last"), F.min("id").alias("oldest_id"), F.max("id").alias("newest"),
        F.count("*").alias("n")).where("oldest_id < newest"), "repeated-anchors")

    different = anchors.where("context <> last")
    busy = different.where(F.col("n") >= busy_contexts)
    wanted, crowded = (filter_of(a.select("anchor"), a.count()) for a in (different, busy))
    distinct = staged(named.mapInArrow(_bytes_of(wanted, crowded), "anchor bigint, context bigint, bytes binary, busy boolean, id bigint")
                      .groupBy("anchor", "context", "bytes", "busy").agg(F.min("id").alias("id")), "different-contexts")
    compared = (distinct.where("not busy").repartition("anchor").sortWithinPartitions("anchor").select("anchor", "context", "id", "bytes")
                .mapInArrow(_compare_contexts, "anchor bigint, context bigint, oldest_id bigint, covered bigint"))
    crowds = _compare_strings(distinct.where("busy"))
    oldest = staged(anchors.where("context = last").select("anchor", "context", "oldest_id", F.lit(0).cast("bigint").alias("covered"))
                    .unionByName(compared).unionByName(crowds), "oldest-contexts")
    discard(anchors, distinct)

    every = F.expr("shiftleft(1L, strings) - 1")
    spans = staged(places.join(oldest, ["anchor", "context"])
                   .select("id", "place", F.when(F.col("id") > F.col("oldest_id"), every).otherwise(F.col("covered")).alias("covered"))
                   .where("covered <> 0").groupBy("id").agg(F.collect_list(F.struct("place", "covered")).alias("spans")), "removed-spans")
    discard(places, oldest)
    return spans


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, out = batch.column(2), []
        offsets = spans.offsets.to_numpy()
        places, covered = (spans.values.field(c).to_numpy(zero_copy_only=False) for c in ("place", "covered"))
        for row, text in enumerate(binary_texts(batch.column(1))):
            change = np.zeros(len(text) + 1, dtype=np.int32)
            check = _check_bits(text) if offsets[row] < offsets[row + 1] else 0
            for first in range(offsets[row], offsets[row + 1], _SORTED_CONTEXTS):
                own = slice(first, min(first + _SORTED_CONTEXTS, offsets[row + 1]))
                context, string = np.nonzero(covered[own, None] >> np.arange(PLACES) & (places[own, None] >> 32 == check))
                at = (places[own][context] & 0xFFFFFFFF) + string
                np.add.at(change, at, 1)
                np.add.at(change, at + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if gone.any() else text
            n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            out.append((len(text), len(text) - len(kept), n_spans, sha256(kept).hexdigest(), kept))
        columns = list(zip(*out)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                         [batch.schema.names[0], "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _spread_ids(batch: pa.RecordBatch) -> np.ndarray:
    """The ids of a batch as evenly spread numbers; rows without an id share one."""
    return mixed(batch.column(0).fill_null(0).to_numpy().view(np.uint64))


def _touched_rows(touched: KeyFilter):
    """The documents that may have bytes to remove."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.filter(pa.array(touched.contains(_spread_ids(batch)))) for batch in batches)
    return select


def _whole_rows(touched: KeyFilter):
    """The result rows of all other documents."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(~touched.contains(_spread_ids(batch))))
            yield from _remove(iter([pa.RecordBatch.from_arrays([*rows.columns, pa.nulls(rows.num_rows, _SPANS)], ["id", "text", "spans"])]))
    return keep


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          busy_contexts: int = BUSY_CONTEXTS) -> DataFrame:
    """One row for each document: its length in bytes, how many were removed in
    how many runs, the remaining bytes (``kept``) and their SHA-256.

    Null counts as empty.  Ids are whole numbers; rows of one id do not
    cover each other, and each is judged by its own text.  Rows without an id keep all
    their bytes.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    spans = _removed_spans(texts.where("id is not null"), busy_contexts)
    # Each task asks the filter in the Python process that also cuts the texts: a second one would take as much memory again.
    touched = filter_of(spans.select("id"), spans.count(), keys_of=lambda batch: [_spread_ids(batch)])
    schema = f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    cut = texts.mapInArrow(_touched_rows(touched), "id bigint, text binary").join(spans, "id", "left").select("id", "text", "spans")
    return texts.mapInArrow(_whole_rows(touched), schema).unionByName(cut.mapInArrow(_remove, schema))


def run_remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats strings of earlier ones."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).drop("kept")
