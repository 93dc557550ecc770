"""Duplicate operators against brute-force versions."""

from __future__ import annotations

import hashlib

import pytest

from cabcorpus.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from cabcorpus.llm.ngram_join import drop_near_duplicates, near_duplicates
from cabcorpus.llm.passages import bucket_members, repeated_passages, tune_bands
from cabcorpus.llm import repeated_bytes
from cabcorpus.llm.repeated_bytes import remove_repeated_bytes

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def shingle_set(text):
    words = text.lower().encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_duplicates(spark, documents):
    groups = {}
    for i, text in texts_of(documents).items():
        groups.setdefault(text.translate(LOWER), []).append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(documents).collect()} == want
    kept = drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())
    assert drop_exact_duplicates(documents.unionByName(documents)).count() == len(groups)
    assert exact_duplicates(documents.limit(0)).count() == 0
    clash = documents.withColumnRenamed("node", "digest").withColumnRenamed("id", "row")
    assert drop_exact_duplicates(clash).columns == clash.columns
    assert {r.digest for r in drop_exact_duplicates(clash).collect()} == {"clash"}


def test_near_duplicates(documents):
    sets = {i: shingle_set(t) for i, t in texts_of(documents).items()}
    links = {i: {j for j in sets if j != i and (sets[i] == sets[j] or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))}
             for i in sets}

    def reach(i):
        seen, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - seen
            seen |= new
        return min(seen)

    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents).collect()}
    assert found == {i: (reach(i), len(links[i])) for i in sets}
    assert sorted(r.doc_id for r in drop_near_duplicates(documents).collect()) == sorted({reach(i) for i in sets})


def test_repeated_passages(documents):
    rows = {(r.doc_id, r.passage_no): (r.first_doc_id, r.removed) for r in repeated_passages(documents).collect()}
    assert rows[6, 0] == (6, False) and rows[7, 0] == (6, True) and rows[10, 0] == (9, True)
    assert (3, 0) not in rows and (14, 1) not in rows
    bands, width = tune_bands(0.8, 0.999, 32)
    assert bands * width <= 32 and 1 - (1 - 0.8 ** width) ** bands >= 0.999


def test_passages_are_found_inside_and_across_lines(spark):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    shared = words("shared", 60)
    texts = {1: f"{words('a', 300)} {shared} {words('b', 300)}", 2: f"{words('c', 40)}\n{shared.replace(' ', chr(10))} {words('d', 9)}",
             3: words("e", 200), 4: f"É {words('f', 90)} {shared.upper()}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert {i: (r.first_doc_id, r.cluster_size, r.removed) for i, r in rows.items()} == {1: (1, 3, False), 2: (1, 3, True), 4: (1, 3, True)}
    for i, r in rows.items():
        part = " ".join(texts[i][r.start:r.start + r.n_chars].lower().split())
        assert part in shared and len(part.split()) >= 60 - 2 * 9
        assert r.passage_no == texts[i][:r.start].count("\n")


def test_bands_of_one_set_only_are_left_out(spark):
    rows = [(bytearray(i.to_bytes(2)), [i * 3 + b for b in range(3)]) for i in range(3000)]
    rows += [(bytearray(b"near"), [0, -1, -2]), (bytearray(b"moved"), [1, 0, -3])]
    sets = spark.createDataFrame(rows, "node binary, bands array<bigint>").repartition(3)
    found = [(bytes(r.node), r.bucket) for r in bucket_members(sets, 3).collect()]
    buckets = {}
    for node, bucket in found:
        buckets.setdefault(bucket, set()).add(node)
    assert [nodes for nodes in buckets.values() if len(nodes) > 1] == [{bytes(2), b"near"}]
    assert len(found) < 0.2 * 3 * len(rows)


@pytest.mark.parametrize("given", ["invented", "odd"])
def test_repeated_bytes(spark, documents, odd_dir, given):
    if given == "odd":
        documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    else:  # with texts that are cut into several pieces
        numbers = " ".join(str(i * i) for i in range(60_000))
        documents = documents.select("doc_id", "text").unionByName(spark.createDataFrame(
            [(20, numbers), (21, "x" * 99 + numbers[200_000:] + " and " + numbers[:70_000])], "doc_id bigint, text string"))
    data = sorted((i, t.encode()) for i, t in texts_of(documents).items())
    oldest = {}
    for i, text in data:
        for at in range(len(text) - 49):
            oldest.setdefault(text[at:at + 50], i)
    found = {r.doc_id: r for r in remove_repeated_bytes(documents).collect()}
    for i, text in data:
        gone = {b for at in range(len(text) - 49) if oldest[text[at:at + 50]] < i for b in range(at, at + 50)}
        assert bytes(found[i].kept) == bytes(c for b, c in enumerate(text) if b not in gone)
        assert found[i].n_removed == len(gone) and found[i].n_spans == sum(b - 1 not in gone for b in gone)
    assert remove_repeated_bytes(documents.limit(0)).count() == 0


def test_repeated_bytes_where_ids_repeat(spark):
    old, new = " ".join(f"old{i}" for i in range(40)), " ".join(f"new{i}" for i in range(90))
    rows = [(1, old), (1, old), (2, new), (2, f"so {old}"), (2, f"so {old}"), (2, None), (2, "short"), (None, old), (None, None), (3, f"{new} end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    kept = sorted((str(r.doc_id), bytes(r.kept).decode(), r.n_spans) for r in remove_repeated_bytes(docs).collect())
    assert kept == sorted([("1", old, 0), ("1", old, 0), ("2", new, 0), ("2", "so ", 1), ("2", "so ", 1), ("2", "", 0), ("2", "short", 0),
                           ("None", old, 0), ("None", "", 0), ("3", " end", 1)])


def test_removing_bytes_takes_one_python_process_a_task(documents, capsys):
    remove_repeated_bytes(documents).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_a_phrase_among_many_words_is_not_compared_in_one_task(spark, monkeypatch):
    phrase = "the same forty or so bytes in all of them"
    rows = [(i, f"{i * 7919 % 1000:04d} before {i % 9} {phrase} {i % 7} after {i * 104729 % 1000:04d}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    together = {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(docs).collect()}
    compared = []
    strings = repeated_bytes._compare_strings
    monkeypatch.setattr(repeated_bytes, "_compare_strings", lambda c: compared.append(c.count()) or strings(c))
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(docs, busy_contexts=100).collect()} == together
    assert compared and compared[0] >= 100 and any(len(together[i]) < len(text) for i, text in rows)
