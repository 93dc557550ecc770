"""Byte-level BPE: encode whole texts to token ids and decode them again.

A text is cut into *pre-tokens* by a split pattern, and each pre-token is
merged to ids on its own.  A long text is therefore encoded in parallel:

1. it is cut into overlapping chunks, which tasks pre-tokenise independently;
2. two neighbours are stitched at the first place in their overlap where both
   see a pre-token begin: from there on both see the same pre-tokens;
3. the pieces between the stitches are encoded in parallel and their ids
   concatenated.

If two neighbours never agree (one run of letters longer than the overlap), the
piece goes on to the next end of a word, where a pre-token ends whatever came
before.  The ids are always those of the whole text.  Decoding concatenates the
bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.tables import list_column, staged
from cabcorpus.sources.files import read_table

# Contractions, words, numbers and other signs, each with one leading space; white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000


class Vocabulary:
    """Ranks of byte strings, as read from a file of ``base64 rank`` lines."""

    def __init__(self, content: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a ranks file, built once in each Python process."""
    return Vocabulary(content)


def read_ranks(path: str | None = None) -> bytes:
    """The content of a ranks file; by default the multilingual one in the
    folder that TOKENIZER_DIR names.  It is read on the driver and sent to the
    tasks with their function (under 1 MB)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def stitch_points(text: str) -> np.ndarray:
    """Where pre-tokens begin right after a sign that is not white space.

    How a run of white space splits depends on what follows it, so a text is
    never cut behind one.
    """
    pre_tokens = regex.findall(SPLIT_PATTERN, text)
    ends = np.cumsum(np.fromiter(map(len, pre_tokens), dtype=np.int64, count=len(pre_tokens)))
    firm = np.fromiter((not t[-1].isspace() for t in pre_tokens), dtype=bool, count=len(pre_tokens))
    # The last two may go on beyond the end of a chunk.
    return ends[:-2][firm[:-2]]


def _stitch_points_of(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: stitch_points(t).tolist())


def _stitch(chunks: pd.DataFrame, chunk_chars: int) -> pd.DataFrame:
    """Cut the chunks of one text where neighbours agree; one row a piece."""
    rows = list(chunks.sort_values("chunk").itertuples(index=False))
    pieces, open_, begin = [], [], 0
    for row, following in zip(rows, [*rows[1:], None]):
        if open_:  # after a missed stitch: up to the end of the first word that ends in this chunk
            word_end = next((s for s in row.starts if s <= chunk_chars and row.text[s - 1].isalpha() and not row.text[s].isalpha()), None)
            if word_end is None:
                open_.append(row.text[:chunk_chars])
                continue
            pieces.append("".join([*open_, row.text[:word_end]]))
            open_, begin = [], word_end
        if following is None:
            pieces.append(row.text[begin:])
            break
        left = np.asarray(row.starts) - chunk_chars
        common = np.intersect1d(left[left > 0], np.asarray(following.starts))
        if len(common):
            pieces.append(row.text[begin:chunk_chars + common[0]])
            begin = common[0]
        else:
            open_, begin = [row.text[begin:chunk_chars]], 0
    if open_:
        pieces.append("".join(open_))
    return pd.DataFrame({"text_key": rows[0].text_key, "piece": range(len(pieces)), "text": pieces})


def _concatenate(parts: pd.DataFrame) -> pd.DataFrame:
    ids = np.concatenate([np.asarray(p, dtype=np.int32) for p in parts.sort_values("piece")["ids"]])
    return pd.DataFrame({"text_key": [parts["text_key"].iloc[0]], "ids": [ids]})


def _encode_batches(content: bytes, text_col: str, finish: Callable) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(content)
        for batch in batches:
            at = batch.schema.names.index(text_col)
            # In small parts: a batch's texts and ids are never held twice.
            for part in (batch.slice(start, 500) for start in range(0, batch.num_rows, 500)):
                ids = [words.encode(t or "") for t in part.column(at).to_pylist()]
                yield finish(part, at, ids, words)
    return encode


def _with_ids(batch: pa.RecordBatch, at: int, ids: list[np.ndarray], _: Vocabulary) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, ids)])
    column = list_column(np.concatenate([np.empty(0, "<u4"), *ids]).astype(np.int32), offsets, pa.int32())
    kept = [i for i in range(batch.num_columns) if i != at]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), column],
                                      [*(batch.schema.names[i] for i in kept), "ids"])


def encode_texts(docs: DataFrame, text_col: str = "text", ranks: bytes | None = None,
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Replace the text column by ``ids``, the token ids of the whole text.

    Null and empty texts get no ids.  All other columns stay, but for one called
    ``ids``, which the new one replaces.  Only texts of more than ``chunk_chars`` characters are
    shuffled, as chunks and pieces.
    """
    content = ranks if ranks is not None else read_ranks()
    others = [c for c in docs.columns if c not in (text_col, "ids")]
    docs = docs.select(*[F.col(f"`{c}`") for c in [*others, text_col]])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col),
                        "ids array<int>"])
    is_long = F.length(text_col) > chunk_chars
    encode = _encode_batches(content, text_col, _with_ids)
    whole = docs.where(~F.coalesce(is_long, F.lit(False))).mapInArrow(encode, schema)

    long = docs.where(is_long).select(F.monotonically_increasing_id().alias("text_key"),
                                      F.struct(*[docs[c] for c in others], F.lit(0)).alias("row"),
                                      F.col(text_col).alias("text"))
    last = F.floor((F.length("text") - 1) / chunk_chars)
    chunks = staged(long.select("text_key", "row", "text", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("chunk"))
                    .select("text_key", "chunk", F.when(F.col("chunk") == 0, F.col("row")).alias("row"),
                      F.substring("text", F.col("chunk").cast("int") * chunk_chars + 1,
                                  F.lit(chunk_chars + overlap_chars)).alias("text"))
                    .repartition("text_key", "chunk"), "text-chunks")
    starts = F.pandas_udf(_stitch_points_of, "array<int>")
    pieces = (chunks.select("text_key", "chunk", "text", starts("text").alias("starts"))
              .groupBy("text_key").applyInPandas(lambda c: _stitch(c, chunk_chars), "text_key bigint, piece int, text string")
              .repartition("text_key", "piece"))
    ids = (pieces.mapInArrow(_encode_batches(content, "text", _with_ids), "text_key bigint, piece int, ids array<int>")
           .groupBy("text_key").applyInPandas(_concatenate, "text_key bigint, ids array<int>"))
    rows = chunks.where("chunk = 0").select("text_key", "row")
    stitched = rows.join(ids, "text_key").select(*[F.col(f"row.`{c}`") for c in others], "ids")
    return whole.unionByName(stitched)


def _round_trip(content: bytes) -> Callable:
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(content)
        for batch in batches:
            lists = batch.column(1)
            values, offsets = lists.flatten().to_numpy().astype("<u4"), lists.offsets.to_numpy()
            offsets = offsets - offsets[0]
            ids = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids]),
                 pa.array([hashlib.sha256(words.decode(i)).hexdigest() for i in ids])],
                [batch.schema.names[0], "n_tokens", "ids_sha256", "decoded_sha256"])
    return digests


def token_digests(tokens: DataFrame, id_col: str = "doc_id", ranks: bytes | None = None) -> DataFrame:
    """Decode ``ids`` and return, for each row, the number of tokens and the
    SHA-256 of the ids (little-endian, 32 bits) and of the decoded bytes."""
    content = ranks if ranks is not None else read_ranks()
    kind = tokens.schema[id_col].dataType.simpleString()
    return tokens.select(id_col, "ids").mapInArrow(
        _round_trip(content), f"`{id_col}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def run_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_digests(encode_texts(docs))
