"""Bloom filters built by tasks and shared with tasks.

A filter knows the keys of a table, or those that occur in several of its rows.
Keys are byte strings that are already evenly spread (digests) or evenly spread
64-bit numbers; each names two slots.  A filter never misses a key, and now and
then takes a foreign key for one of its own, so it may only decide what needs no
closer look.

Tasks exchange the slots of their keys by *segments* of the filter; one task
marks those of a segment that were named at all, or named again.

A filter takes ``BITS_PER_ROW`` bits a row, up to ``MAX_FILTER_BITS`` (64 MB),
so what the driver gathers and broadcasts has a fixed bound.  Beyond about 70
million rows a filter fills up and lets more foreign keys pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcorpus.llm.shingles import mixed
from cabcorpus.llm.tables import discard, staged

BITS_PER_ROW = 16
MAX_FILTER_BITS = 2 ** 29
SEGMENT_SLOTS = 2 ** 16  # a slot's place in its segment takes two bytes
_HELD_SLOTS = 2 ** 22


def _slots(keys: Sequence[bytes] | np.ndarray, bits: int) -> np.ndarray:
    if isinstance(keys, np.ndarray):  # evenly spread 64-bit numbers
        words = mixed(keys).view("<u4").reshape(-1, 2)
    else:
        words = np.frombuffer(b"".join(k[:8] for k in keys), dtype="<u4").reshape(-1, 2)
    return words & np.uint32(bits - 1)


class KeyFilter:
    """A finished filter, held once in each Python process that asks it."""

    def __init__(self, bits: Broadcast):
        self.bits = bits

    def contains(self, keys: Sequence[bytes] | np.ndarray) -> np.ndarray:
        table = self.bits.value
        slots = _slots(keys, 8 * len(table))
        return (table[slots >> np.uint32(3)] >> (slots & np.uint32(7)).astype(np.uint8) & 1).all(axis=1)

    def __call__(self, key: Column) -> Column:
        """Whether the filter takes the key for one of its own."""
        def ask(keys: pd.Series) -> pd.Series:
            return pd.Series(self.contains(list(keys)))
        return F.pandas_udf(ask, "boolean")(key)


def _first_column(batch: pa.RecordBatch) -> Iterator[Sequence[bytes] | np.ndarray]:
    keys = batch.column(0)
    yield keys.to_numpy().view(np.uint64) if pa.types.is_int64(keys.type) else keys.to_pylist()


def _name_slots(bits: int, keys_of: Callable[[pa.RecordBatch], Iterable[Sequence[bytes] | np.ndarray]]):
    """``(segment, named, again)``: slots that the keys of a task name, and those named by several."""
    def ordered(waiting: list[np.ndarray]) -> pa.RecordBatch:
        slots = np.sort(np.concatenate(waiting))
        new = np.concatenate([[True], slots[1:] != slots[:-1]])
        parts = []
        for own in (slots[new], np.unique(slots[~new])):
            cuts = np.searchsorted(own, np.arange(0, bits + 1, SEGMENT_SLOTS))
            data = pa.py_buffer(own.astype("<u2").tobytes())
            parts.append(pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((2 * cuts).astype(np.int32).tobytes()), data]))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts[0]), dtype=np.int32)), *parts], ["segment", "named", "again"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for keys in keys_of(batch) if batch.num_rows else ():
                # A key that names one slot twice does not make it named again.
                slots = _slots(keys, bits)
                slots = np.concatenate([slots[:, 0], slots[slots[:, 0] != slots[:, 1], 1]])
                waiting.append(slots)
                held += len(slots)
                if held >= _HELD_SLOTS:
                    yield ordered(waiting)
                    waiting, held = [], 0
        if held:
            yield ordered(waiting)
    return name


def _mark(repeated: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bits of each segment, from rows sorted by segment."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, named, again = None, np.zeros(SEGMENT_SLOTS, dtype=bool), np.zeros(SEGMENT_SLOTS, dtype=bool)

        def done() -> pa.RecordBatch:
            bits = np.packbits(again if repeated else named, bitorder="little")
            return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [bits.tobytes()]})

        for batch in batches:
            for key, *slots in zip(*(c.to_pylist() for c in batch.columns)):
                if key != segment:
                    if segment is not None:
                        yield done()
                    segment = key
                    named[:], again[:] = False, False
                own, own_again = (np.frombuffer(s, dtype="<u2") for s in slots)
                again[own[named[own]]] = True
                again[own_again] = True
                named[own] = True
        if segment is not None:
            yield done()
    return mark


def filter_of(keys: DataFrame, n_rows: int, repeated: bool = False,
              keys_of: Callable[[pa.RecordBatch], Iterable[Sequence[bytes] | np.ndarray]] = _first_column) -> KeyFilter:
    """A filter of about ``n_rows`` keys: of all, or of those that occur several times.

    The keys are the first column of ``keys``, binary or bigint, or what
    ``keys_of`` finds in its batches.
    """
    bits = min(MAX_FILTER_BITS, max(SEGMENT_SLOTS, 2 ** (BITS_PER_ROW * max(n_rows, 1) - 1).bit_length()))
    segments = staged(keys.mapInArrow(_name_slots(bits, keys_of), "segment int, named binary, again binary")
                      .repartition("segment").sortWithinPartitions("segment").mapInArrow(_mark(repeated), "segment int, bits binary"),
                      "filter-segments")
    table = np.zeros(bits // 8, dtype=np.uint8)
    for row in segments.toLocalIterator():
        table[row.segment * SEGMENT_SLOTS // 8:(row.segment + 1) * SEGMENT_SLOTS // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    discard(segments)
    return KeyFilter(keys.sparkSession.sparkContext.broadcast(table))


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in column ``id_col`` of the written
    table ``dropped``.

    Only rows that a filter takes for dropped ones are shuffled; rows without
    an id stay.
    """
    key = F.unhex(F.md5(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("no id"))))
    listed = filter_of(dropped.select(key.alias("key")), dropped.count())
    marked = docs.select(F.struct("*").alias("row"), listed(key).alias("listed"))
    ids = dropped.select(F.col(f"`{id_col}`").alias("dropped")).distinct()
    suspects = marked.where("listed").join(ids, F.col(f"row.`{id_col}`") == F.col("dropped"), "left_anti")
    return marked.where("not listed").unionByName(suspects).select("row.*")
