"""Pack token ids into rows of equal length for training.

Documents are packed by best-fit decreasing: the longest first, each into the
row that it leaves the least space in.  A segment tree over the free space of
the open rows finds that row in a few steps.  Documents longer than a row are
split into full rows and a rest, so no token is lost.

Every task packs its own documents in pools of bounded size; nothing is
shuffled, and a lost task only repacks its own part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cabcorpus.llm.byte_bpe import read_ranks, vocabulary
from cabcorpus.sources.files import read_table

ROW_TOKENS = 2048
POOL_TOKENS = 4_000_000


class FreeSpace:
    """Open rows by their free space, in a segment tree of counts."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, space: int, by: int) -> None:
        node = self.leaves + space
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(row, space)`` with the least space that fits."""
        node = self.leaves + need
        while not self.counts[node]:
            while node & 1:  # a right child: everything larger lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit_rows(lengths: list[int], row_tokens: int) -> list[list[int]]:
    """Which of the pieces, none longer than a row, go into each row."""
    rows: list[list[int]] = []
    free = FreeSpace(row_tokens)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take_tightest(lengths[piece])
        if found is None:
            found = len(rows), row_tokens
            rows.append([])
        row, space = found
        rows[row].append(piece)
        if space > lengths[piece]:
            free.add(row, space - lengths[piece])
    return rows


def position_ids(segment_ends: np.ndarray) -> np.ndarray:
    """Positions within each segment, from the cumulative segment lengths."""
    lengths = np.diff(segment_ends)
    return np.arange(segment_ends[-1]) - np.repeat(segment_ends[:-1], lengths)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: bytes | None = None,
                   row_tokens: int = ROW_TOKENS, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Encode whole texts and pack their ids.  One row for each packed row:

    * ``row_id``: unique number
    * ``ids``: a row of the id matrix, ``row_tokens`` little-endian numbers of 16
      bits (32 if the vocabulary needs them), filled up with the first free id
    * ``cu_seqlens``: 0 and the end of each segment
    * ``resets``: where position ids start again at 0
    * ``doc_ids``, ``doc_offsets``: the document of each segment, and the number
      of its tokens that lie in earlier segments

    Null and empty texts have no tokens and so no segment.
    """
    content = ranks if ranks is not None else read_ranks()
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(content)
        filler = len(words.token_bytes)
        dtype = "<u2" if filler < 2 ** 16 else "<u4"
        numbers = iter(range(TaskContext.get().partitionId() << 33, 1 << 63))

        def packed(pieces: list[tuple[object, int, np.ndarray]]) -> pa.RecordBatch:
            rows = best_fit_rows([len(ids) for _, _, ids in pieces], row_tokens)
            matrix, ends = np.full((len(rows), row_tokens), filler, dtype=dtype), []
            for k, row in enumerate(rows):
                own = np.concatenate([pieces[i][2] for i in row])
                matrix[k, :len(own)] = own
                ends.append(np.cumsum([0, *(len(pieces[i][2]) for i in row)]).tolist())
            return pa.RecordBatch.from_pydict({
                "row_id": pa.array([next(numbers) for _ in rows], pa.int64()),
                "ids": pa.array([r.tobytes() for r in matrix], pa.binary()),
                "cu_seqlens": pa.array(ends, pa.list_(pa.int32())),
                "resets": pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
                "doc_ids": pa.array([[pieces[i][0] for i in row] for row in rows], pa.list_(id_type)),
                "doc_offsets": pa.array([[pieces[i][1] for i in row] for row in rows], pa.list_(pa.int64()))})

        pool, size, id_type = [], 0, pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = words.encode(text or "")
                pool += [(key, at, ids[at:at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                size += len(ids)
                if size >= pool_tokens:
                    yield packed(pool)
                    pool, size = [], 0
        if pool:
            yield packed(pool)

    return docs.select(id_col, text_col).mapInArrow(pack, (
        f"row_id bigint, ids binary, cu_seqlens array<int>, resets array<int>, doc_ids array<{kind}>, doc_offsets array<bigint>"))


def run_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"))
