"""Find passages of a benchmark in documents, even when slightly edited.

Texts are compared as lower-case words with a space before and after each,
without ASCII punctuation.  A benchmark item, be it a single word, is found where
some window of a document is within an edit distance of a fifth of the item's
length.

1. *Seeds.*  Scattered edits change nearly every word but leave some short runs of
   letters.  Every run of a document's letters that an item has too says where
   the item would lie.  Short items, which keep fewer runs, have shorter seeds.
2. *Pieces.*  The ``PIECE`` letters of the item around the seed are compared with
   the text there, for many seeds at once, with a margin above the edit limit.
3. *Verification.*  The exact edit distance between the item and the best
   matching part of the text around the seed decides.

The benchmark is taken in blocks of bounded size, each searched in all
documents, so any number of items works.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cabcorpus.llm.bloom import without_ids
from cabcorpus.llm.shingles import mixed_once
from cabcorpus.llm.tables import staged
from cabcorpus.sources.files import read_table

MAX_EDITS = 0.2
BLOCK_CHARS = 1_000_000

# Items from so many bytes on, and the letters of their seeds; for shorter ones see seed_letters().
SEED_LETTERS = {256: 10, 128: 9, 64: 7, 40: 6}
PIECE = 64
PIECE_STEP = 16
PIECE_EDITS = 0.3
PIECE_SHIFT = 12
MARGIN = 2 * PIECE

# ASCII signs and white space part words; letters, digits and all other bytes of UTF-8 belong to them.
_SIGNS_TO_SPACE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_GROUP_BYTES = 2 ** 19
_COMPARED = 2 ** 15
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def normalised(text: str | None) -> bytes:
    """Lower-case words with a space before and after each, as UTF-8."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_SIGNS_TO_SPACE).split()
    return b" ".join([b"", *words, b""]) if words else b""


def allowed_edits(length: int) -> int:
    """Edits that an item may have; the spaces around it do not count in its length."""
    return int((length - 2) * MAX_EDITS + 1e-9)


def edits_to_best_match(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text``.

    One column of the distance table is kept as the bits of two integers, for
    steps up and steps down.
    """
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    full, last = (1 << len(item)) - 1, len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for letter in text:
        same = places.get(letter, 0)
        vertical, diagonal = same | down, (((same & up) + up) ^ up) | same
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += (rise >> last & 1) - (fall >> last & 1)
        best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
    return best


def seed_letters(length: int) -> int:
    """Letters of the seeds of an item; short ones keep a run of that length
    wherever their edits are."""
    edits = allowed_edits(length)
    return next((n for least, n in SEED_LETTERS.items() if length >= least), -(-(length - edits) // (edits + 1)))


def _runs(letters: np.ndarray, widths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each width, hashes of the runs of so many letters that begin at each place."""
    total = np.zeros(len(letters), dtype=np.uint64)
    wide = letters.astype(np.uint64) + np.uint64(1)
    for k in range(max(widths, default=0)):
        total = total[:len(letters) - k] * _FACTOR + wide[k:]
        if k + 1 in widths:
            yield k + 1, mixed_once(total)


class ItemIndex:
    """What a task needs to find a block of items."""

    def __init__(self, ids: list, data: list[bytes]):
        self.ids, self.texts = ids, [d.decode() for d in data]
        self.lengths = np.array([len(d) for d in data])
        seeds: dict[int, list[tuple[np.ndarray, int]]] = {}
        pieces, self.first_piece = [], np.zeros(len(data), dtype=np.int64)
        for item, text in enumerate(data):
            self.first_piece[item] = len(pieces)
            for width, runs in _runs(np.frombuffer(text, dtype=np.uint8), [seed_letters(len(text))]):
                seeds.setdefault(width, []).append((runs, item))
            last = max(0, len(text) - PIECE)
            pieces += [text[min(at, last):][:PIECE] for at in range(0, last + PIECE_STEP, PIECE_STEP)]
        # Bit i of a piece's entry for a letter: whether its i-th letter is that one.  Letters
        # that differ by 64 share an entry, which can only add candidates.
        self.places = np.zeros((len(pieces), 64), dtype=np.uint64)
        for number, piece in enumerate(pieces):
            before = PIECE - len(piece)  # a shorter piece follows letters that equal all others
            self.places[number] = (1 << before) - 1
            for i, letter in enumerate(piece, before):
                self.places[number, letter & 63] |= np.uint64(1 << i)
        self.seeds = {}
        for width, own in seeds.items():
            runs = np.concatenate([r for r, _ in own])
            item = np.repeat([i for _, i in own], [len(r) for r, _ in own])
            offset = np.concatenate([np.arange(len(r)) for r, _ in own])
            order = np.argsort(runs, kind="stable")
            maybe = np.zeros(2 ** 20, dtype=bool)
            maybe[runs >> np.uint64(44)] = True
            known, first = np.unique(runs[order], return_index=True)
            self.seeds[width] = maybe, known, np.append(first, len(order)), item[order], offset[order]

    def seeded(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(place, item, offset)`` of the runs that a text shares with items."""
        for width, runs in _runs(letters, list(self.seeds)):
            maybe, known, first, items, offsets = self.seeds[width]
            hit = np.flatnonzero(maybe[runs >> np.uint64(44)])
            number = np.minimum(np.searchsorted(known, runs[hit]), len(known) - 1)
            found = known[number] == runs[hit]
            hit, number = hit[found], number[found]
            low, counts = first[number], first[number + 1] - first[number]
            ends = np.cumsum(counts)
            for a in range(0, int(counts.sum()), _COMPARED):
                number = np.arange(a, min(a + _COMPARED, int(ends[-1])))
                row = np.searchsorted(ends, number, "right")
                rank = low[row] + number - (ends[row] - counts[row])
                yield hit[row], items[rank], offsets[rank]

    def piece_around(self, item: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Number, within its item, of the piece around each seed."""
        last = np.maximum(0, self.lengths[item] - PIECE)
        return np.minimum(np.maximum(0, offset - PIECE // 2 + PIECE_STEP // 2) // PIECE_STEP, -(-last // PIECE_STEP))

    def similar(self, letters: np.ndarray, place: np.ndarray, item: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Numbers of the seeds around which a piece of the item resembles the text there.

        ``letters`` has ``MARGIN`` more at both ends than the places count.
        """
        last = np.maximum(0, self.lengths[item] - PIECE)
        number = self.piece_around(item, offset)
        size = np.minimum(self.lengths[item], PIECE)
        at = place - offset + np.minimum(number * PIECE_STEP, last) - (PIECE - size) - PIECE_SHIFT + MARGIN
        piece = (self.first_piece[item] + number) * 64
        one, places = np.uint64(1), self.places.ravel()
        up, down = np.full(len(item), ~np.uint64(0)), np.zeros(len(item), dtype=np.uint64)
        distance = np.full(len(item), PIECE, dtype=np.int8)
        best, limit = distance.copy(), PIECE_EDITS * size
        going, steps = np.arange(len(item)), PIECE + 2 * PIECE_SHIFT
        for step in range(steps):
            if step >= PIECE and step % 4 == 0:
                # A distance falls by one a letter at most, so most comparisons end early.
                open_ = np.flatnonzero(np.minimum(best, distance - (steps - step)) <= limit)
                going, piece, at, up, down, distance, best, limit = (
                    a[open_] for a in (going, piece, at, up, down, distance, best, limit))
            same = places.take(piece + letters.take(at + step))
            vertical = same | down
            diagonal = same & up
            diagonal += up
            diagonal ^= up
            diagonal |= same
            fall = up & diagonal
            diagonal |= up
            rise = np.invert(diagonal, out=diagonal)
            rise |= down
            distance += rise.view(np.int64) < 0  # the last letter's bit
            distance -= (fall.view(np.int64) < 0).view(np.int8)
            np.minimum(best, distance, out=best)
            rise <<= one
            fall <<= one
            down = rise & vertical
            vertical |= rise
            up = np.invert(vertical, out=vertical)
            up |= fall
        return going[best <= limit]

    def search(self, data: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(text number, item number, edits)`` for each item found in a text."""
        best: dict[tuple[int, int], int] = {}
        text_starts = np.cumsum([0, *(len(d) + 1 for d in data)])
        joined = b" ".join(data)
        letters = np.frombuffer(joined, dtype=np.uint8)
        around = np.pad(letters & 63, MARGIN)
        found = [np.empty((0, 2), dtype=np.int64)]
        for place, item, offset in self.seeded(letters):
            # The seeds of one shared run lead to the same comparison.
            piece = self.first_piece[item] + self.piece_around(item, offset)
            _, one = np.unique((place - offset) * len(self.places) + piece, return_index=True)
            place, item, offset = place[one], item[one], offset[one]
            kept = self.similar(around, place, item, offset)
            text = np.searchsorted(text_starts, place[kept], "right") - 1
            start = np.maximum(text_starts[text], place[kept] - offset[kept])
            found.append(np.column_stack([start, item[kept]]))
        searched: dict[tuple[int, int], int] = {}
        for start, item in np.unique(np.concatenate(found), axis=0).tolist():
            text = int(np.searchsorted(text_starts, start, "right")) - 1
            if start < searched.get((text, item), -1):
                continue
            slack = int(self.lengths[item] * MAX_EDITS) + 8
            end = min(start + int(self.lengths[item]) + 2 * slack, int(text_starts[text + 1]) - 1)
            searched[text, item] = start + slack
            part = joined[max(int(text_starts[text]), start - slack):end].decode("utf-8", "ignore")
            edits = edits_to_best_match(self.texts[item], part)
            if edits <= allowed_edits(len(self.texts[item])):
                best[text, item] = min(edits, best.get((text, item), edits))
        return ((text, item, edits) for (text, item), edits in sorted(best.items()))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[bytes]]]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(item_col, text_col).toLocalIterator():
        text = normalised(row[1])
        if not text:
            continue
        ids.append(row[0])
        texts.append(text)
        size += len(text)
        if size > BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, edits, similarity)`` for every benchmark item found in
    a document; ``similarity`` is 1 less the edits' share of the item's length.

    Null and blank texts and items match nothing.  Items of fewer than five letters
    are found as they are, longer ones also with edits.  Repeated rows are each
    searched; an empty table of documents or items gives no rows.
    """
    spark = docs.sparkSession
    kinds = [docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()]
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, edits int, similarity double"

    def search_in(content):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = content.value
            for batch in batches:
                found, group, size = [], [], 0
                texts = batch.column(1).to_pylist()
                for row, text in enumerate(map(normalised, texts)):
                    group.append(text)
                    size += len(text)
                    if size > _GROUP_BYTES or row == len(texts) - 1:
                        first = row + 1 - len(group)
                        found += [(first + t, i, e) for t, i, e in index.search(group)]
                        group, size = [], 0
                rows, items, edits = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([index.ids[i] for i in items]).cast(item_type),
                     pa.array(edits, pa.int32()),
                     pa.array([1 - e / (len(index.texts[i]) - 2) for i, e in zip(items, edits)], pa.float64())],
                    [id_col, item_col, "edits", "similarity"])
        return search

    from pyspark.sql.pandas.types import to_arrow_type
    item_type = to_arrow_type(benchmark.schema[item_col].dataType)
    found = [docs.select(id_col, text_col).mapInArrow(search_in(spark.sparkContext.broadcast(ItemIndex(*block))), schema)
             for block in _blocks(benchmark, item_col, item_text_col)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaking = staged(benchmark_leaks(docs, benchmark, id_col).select(id_col).distinct(), "leaking-documents")
    return without_ids(docs, leaking, id_col)


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
