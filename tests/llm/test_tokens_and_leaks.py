"""Tokens by exact round trips, benchmark leaks by planted passages."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from cabcorpus.llm.byte_bpe import encode_texts, read_ranks, run_token_round_trip, vocabulary
from cabcorpus.llm.decontamination import benchmark_leaks, drop_leaking_documents, edits_to_best_match
from cabcorpus.llm.packing import best_fit_rows, pack_documents, position_ids


@pytest.mark.parametrize("chunk_chars", [200, 50_000])
def test_ids_are_those_of_the_whole_text(documents, chunk_chars):
    words = vocabulary(read_ranks())
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    rows = encode_texts(documents, chunk_chars=chunk_chars, overlap_chars=50).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: words.encode(t).tolist() for i, t in texts.items()}
    assert all(words.decode(np.array(r.ids, dtype="<u4")).decode() == texts[r.doc_id] for r in rows)


def test_ids_after_a_run_of_letters_that_no_overlap_covers(spark):
    words = vocabulary(read_ranks())
    texts = ["x" * 333 + " and it's going on, again and again" * 30 + "y" * 150 + "'s 12 end. " * 40, "z" * 900, "a b " * 100 + "q" * 260]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    rows = encode_texts(docs, chunk_chars=100, overlap_chars=20)
    assert rows.columns == ["doc_id", "ids"]
    assert {r.doc_id: r.ids for r in rows.collect()} == {i: words.encode(t).tolist() for i, t in enumerate(texts)}


def test_token_digests_of_a_folder(spark, odd_dir):
    words = vocabulary(read_ranks())

    def digests(text):
        ids = words.encode(text)
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, run_token_round_trip(spark, odd_dir).collect())) == sorted((r.doc_id, *digests(r.text or "")) for r in docs)


def test_packed_rows_hold_every_token_once(documents):
    words, found = vocabulary(read_ranks()), {}
    for row in pack_documents(documents, row_tokens=64).collect():
        ids = np.frombuffer(row.ids, dtype="<u2")
        assert len(ids) == 64 and row.resets == row.cu_seqlens[:-1]
        for doc, offset, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            found[doc, offset] = ids[a:b].tolist()
    for row in documents.collect():
        parts = sorted((offset, ids) for (doc, offset), ids in found.items() if doc == row.doc_id)
        assert sum((ids for _, ids in parts), []) == words.encode(row.text or "").tolist()


def test_best_fit_decreasing():
    assert best_fit_rows([5, 7, 3, 2, 3], 10) == [[1, 2], [0, 4, 3]]
    assert position_ids(np.array([0, 3, 5])).tolist() == [0, 1, 2, 0, 1]


def test_leaks_are_found_when_edited(spark):
    item = "The quick brown fox jumps over the lazy dog while nine large birds watch from an old stone wall"
    edited = item.replace("brown", "red").replace("large ", "")
    docs = spark.createDataFrame([(1, "Before. " + item.upper() + " after"), (2, "So " + edited + ", it ends"), (3, None), (4, ""),
                                  (5, "The quick brown fox is not in this text about something else entirely")],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([("a", item), ("b", None), ("c", "")], "item_id string, text string")
    found = {r.doc_id: (r.item_id, r.edits) for r in benchmark_leaks(docs, items).collect()}
    assert found.keys() == {1, 2} and found[1] == ("a", 0) and 0 < found[2][1] <= 12
    assert benchmark_leaks(docs, items.limit(0)).count() == 0
    assert edits_to_best_match("abcd", "xxabdxx") == 1


def test_leaks_are_found_when_letters_are_mistyped(spark):
    # Made up for the test: a sentence whose typing errors leave no three words in a row unchanged.
    item = ("The harbour master keeps a careful record of every vessel that enters the narrow channel before sunrise "
            "and compares it with the lights seen from the old tower")
    typed = ("Thx harbour maxter keeps x careful rexord of exery vessel txat enters xhe narrow chxnnel befoxe sunrise "
             "xnd compares xt with thx lights sxen from thx old towxr")
    docs = spark.createDataFrame([(1, f"Some words first. {typed} and more"), (2, "The harbour master keeps quiet about all this")],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    assert [tuple(r)[:3] for r in benchmark_leaks(docs, items).collect()] == [(1, "a", 15)]


def edits_anywhere(item: str, text: str) -> int:
    """Edit distance between ``item`` and the most similar part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_short_items_are_found_inside_texts(spark):
    rng = random.Random(4)
    items = {"a": "Hello world", "b": "art", "c": "forty-two degrees", "d": "an old stone wall"}
    texts = ["So hello, WORLD it is", "a party of four", "Art is long", "hallo world", "helo wrld", "", "at forty two degreez today",
             "behind am old stome wall", None]
    texts += [" ".join(rng.choice(["hello", "world", "stone", "art", "old", "helloworld", "wall", "an", "degrees"]) for _ in range(12)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    plain = {i: " " + t.lower().replace("-", " ") + " " for i, t in items.items()}
    want = {}
    for doc, text in enumerate(texts):
        words = " " + " ".join((text or "").lower().replace(",", " ").split()) + " "
        for item, own in plain.items():
            if (edits := edits_anywhere(own, words)) <= int((len(own) - 2) * 0.2 + 1e-9):
                want[doc, item] = edits
    assert {(r.doc_id, r.item_id): r.edits for r in benchmark_leaks(docs, table).collect()} == want
    assert (0, "a") in want and (1, "b") not in want and (2, "b") in want
    kept = drop_leaking_documents(docs.withColumn("listed", docs.text), table)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(range(len(texts))) - {doc for doc, _ in want})
    assert kept.columns == ["doc_id", "text", "listed"] and benchmark_leaks(docs.limit(0), table).count() == 0
