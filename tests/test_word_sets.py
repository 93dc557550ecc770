"""Word sets against a count of all combinations, level by level."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
import pyarrow as pa
import pytest

import brute_force_text as brute
from cabcorpus.plans import word_sets
from cabcorpus.plans.complaints import parse_complaints


def counted_sets(lines, stop, min_share, least):
    docs = [set(brute.cleaned_terms(d["narrative"], stop)) for d in brute.parsed(lines)]
    found, level = {}, {(t,) for d in docs for t in d}
    while level:
        counts = {s: sum(d.issuperset(s) for d in docs) for s in level}
        frequent = {s: n for s, n in counts.items() if n >= least and n >= min_share * len(docs)}
        found |= frequent
        words = sorted({t for s in frequent for t in s})
        level = {(*s, t) for s in frequent for t in words if t > s[-1] and all(c in frequent for c in combinations((*s, t), len(s)))}
    return {s: (n, n / len(docs)) for s, n in found.items() if len(s) > 1}


@pytest.mark.parametrize("folder,share", [("small_dir", 0.1), ("odd_dir", 0.1), ("small_dir", 0.9)])
def test_word_sets(spark, request, folder, share):
    data_dir = request.getfixturevalue(folder)
    lines, stop = (pd.read_parquet(f"{data_dir}/{t}.parquet") for t in ("complaint_lines", "stop_words"))
    want = counted_sets(lines, set(stop["word"]), share, 10)
    docs = parse_complaints(spark.read.parquet(f"{data_dir}/complaint_lines.parquet"))
    found = word_sets.complaint_word_sets(docs, spark.read.parquet(f"{data_dir}/stop_words.parquet"), share).collect()
    assert {tuple(r.words): (r.documents, r.support) for r in found} == want and (want or share == 0.9)
    assert len(found) == len(want)


def test_counts_add_up_over_batches(monkeypatch):
    """A task keeps one count a set, whatever the number of documents and batches."""
    monkeypatch.setattr(word_sets, "SETS_AT_ONCE", 2)
    batches = [pa.RecordBatch.from_pydict({"items": docs}) for docs in (
        [["a", "b", "c"], [], ["c", "a"]] * 50, [["b", "c"]], [["c", "b", "a", "d"]] * 70)]
    counted = list(word_sets.count_together(["a", "b", "c", "e"], [(0, 1), (0, 2), (1, 2), (2, 3)])(iter(batches)))
    assert [b.to_pydict() for b in counted] == [{"items": [[0, 1], [0, 2], [1, 2]], "documents": [120, 170, 121]}]


def test_larger_sets_have_only_known_parts():
    assert word_sets.larger_sets([(0, 1), (0, 2), (1, 2), (1, 3), (2, 4)]) == [(0, 1, 2)]
