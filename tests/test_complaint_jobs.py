"""Each complaint text job against a brute-force Python computation of the
same result, over the smallest scale and over the table copy with odd rows."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force_text as ref
from cabcorpus.operators.relational import number_in_order
from cabcorpus.plans import complaints
from helpers import assert_same_rows

FOLDERS = ["small_dir", "odd_dir"]


@pytest.fixture(scope="module", params=FOLDERS)
def corpus(request):
    data_dir = request.getfixturevalue(request.param)
    lines = pd.read_parquet(f"{data_dir}/complaint_lines.parquet")
    stop = set(pd.read_parquet(f"{data_dir}/stop_words.parquet")["word"].dropna())
    docs = ref.parsed(lines)
    counts = ref.word_counts(docs, stop)
    vocab = ref.vocabulary(counts)
    kept = ref.restricted(docs, vocab)
    return {"dir": data_dir, "lines": lines, "stop": stop, "docs": docs, "counts": counts,
            "vocab": vocab, "kept": kept, "vectors": ref.vectors(kept, vocab)}


def test_parsed_complaints(spark, corpus):
    expected = ref.frame(corpus["docs"], ["doc_id", "received", "category", "narrative"])
    assert_same_rows(complaints.run_parsed_complaints(spark, corpus["dir"]), expected)


def test_line_rejects(spark, corpus):
    expected = ref.frame(ref.rejects(corpus["lines"]), ["line_no", "line", "reason"])
    assert_same_rows(complaints.run_complaint_line_rejects(spark, corpus["dir"]), expected)


def test_every_line_is_parsed_or_rejected(spark, corpus):
    parsed = complaints.run_parsed_complaints(spark, corpus["dir"]).count()
    rejected = complaints.run_complaint_line_rejects(spark, corpus["dir"]).count()
    assert parsed + rejected == len(corpus["lines"])


def test_word_counts(spark, corpus):
    expected = ref.frame(sorted(corpus["counts"].items()), ["term", "n"])
    assert_same_rows(complaints.run_complaint_word_counts(spark, corpus["dir"]), expected)


def test_vocabulary(spark, corpus):
    n = corpus["counts"]
    expected = ref.frame([(i, t, n[t]) for i, t in enumerate(corpus["vocab"])], ["term_index", "term", "n"])
    assert_same_rows(complaints.run_complaint_vocabulary(spark, corpus["dir"]), expected)


def test_restricted_docs(spark, corpus):
    expected = ref.frame(corpus["kept"], ["doc_id", "category", "tokens"])
    assert_same_rows(complaints.run_vocabulary_restricted_docs(spark, corpus["dir"]), expected)


def test_document_count(spark, corpus):
    got = complaints.run_complaint_document_count(spark, corpus["dir"]).collect()
    assert [r.n_docs for r in got] == [len(corpus["kept"])]


def test_document_frequency_and_idf(spark, corpus):
    df = ref.document_frequency(corpus["kept"])
    weights = ref.idf(corpus["kept"])
    position = {t: i for i, t in enumerate(corpus["vocab"])}
    assert_same_rows(complaints.run_complaint_document_frequency(spark, corpus["dir"]),
                     ref.frame(sorted(df.items()), ["term", "doc_freq"]))
    expected = ref.frame([(t, position[t], df[t], weights[t]) for t in sorted(df)],
                         ["term", "term_index", "doc_freq", "idf"])
    assert_same_rows(complaints.run_complaint_idf(spark, corpus["dir"]), expected)


def test_term_frequency(spark, corpus):
    rows = []
    for d in corpus["kept"]:
        for term, n in Counter(d["tokens"]).items():
            rows.append((d["doc_id"], term, n, n / len(d["tokens"])))
    assert_same_rows(complaints.run_complaint_term_frequency(spark, corpus["dir"]),
                     ref.frame(rows, ["doc_id", "term", "n", "tf"]))


def test_tfidf_weights(spark, corpus):
    vocab = corpus["vocab"]
    rows = [(v["doc_id"], i, vocab[i], w) for v in corpus["vectors"] for i, w in zip(v["indices"], v["values"])]
    assert_same_rows(complaints.run_complaint_tfidf_weights(spark, corpus["dir"]),
                     ref.frame(rows, ["doc_id", "term_index", "term", "tfidf"]))


def test_label_index(spark, corpus):
    expected = ref.frame(ref.labels(corpus["kept"]), ["category", "label", "n_docs"])
    assert_same_rows(complaints.run_complaint_label_index(spark, corpus["dir"]), expected)


def test_tfidf_vectors(spark, corpus):
    cols = ["doc_id", "category", "label", "size", "indices", "values"]
    assert_same_rows(complaints.run_complaint_tfidf_vectors(spark, corpus["dir"]),
                     ref.frame(corpus["vectors"], cols))


def test_train_test_split(spark, corpus):
    cols = ["doc_id", "label", "split"]
    assert_same_rows(complaints.run_complaint_train_test_split(spark, corpus["dir"]),
                     ref.frame(corpus["vectors"], cols))


def test_split_does_not_depend_on_partitioning(spark, corpus):
    first = complaints.run_complaint_train_test_split(spark, corpus["dir"])
    again = complaints.run_complaint_train_test_split(spark, corpus["dir"]).repartition(3, "doc_id")
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_class_distribution(spark, corpus):
    counts = Counter()
    for v in corpus["vectors"]:
        counts[("all", v["label"])] += 1
        counts[(v["split"], v["label"])] += 1
    expected = ref.frame([(s, lab, n) for (s, lab), n in counts.items()], ["subset", "label", "n"])
    assert_same_rows(complaints.run_complaint_class_distribution(spark, corpus["dir"]), expected)


def test_distinct_test_set(spark, corpus):
    def triple(v):
        return (v["label"], tuple(v["indices"]), tuple(v["values"]))
    train = {triple(v) for v in corpus["vectors"] if v["split"] == "train"}
    test = {triple(v) for v in corpus["vectors"] if v["split"] == "test"} - train
    expected = ref.frame([(lab, list(i), list(x)) for lab, i, x in test], ["label", "indices", "values"])
    assert_same_rows(complaints.run_complaint_distinct_test_set(spark, corpus["dir"]), expected)


def test_duplicate_lines(spark, corpus):
    lines = corpus["lines"]
    grouped = lines.groupby("line")["line_no"].agg(["count", "min"]).reset_index()
    grouped = grouped[grouped["count"] >= 2]
    expected = ref.frame(list(grouped.itertuples(index=False, name=None)), ["line", "occurrences", "first_line_no"])
    assert_same_rows(complaints.run_complaint_duplicate_lines(spark, corpus["dir"]), expected)


def test_category_top_terms(spark, corpus):
    per_category: dict[str, Counter] = {}
    for d in corpus["docs"]:
        per_category.setdefault(d["category"], Counter()).update(ref.cleaned_terms(d["narrative"], corpus["stop"]))
    rows = []
    for category, counts in per_category.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        rows += [(category, rank, t, n) for rank, (t, n) in enumerate(ranked, start=1)]
    assert_same_rows(complaints.run_category_top_terms(spark, corpus["dir"]),
                     ref.frame(rows, ["category", "rank", "term", "n"]))


def test_length_by_category(spark, corpus):
    words: dict[str, list[int]] = {}
    for d in corpus["docs"]:
        words.setdefault(d["category"], []).append(len(d["narrative"].split()))
    rows = [(c, len(w), sum(w) / len(w), max(w)) for c, w in words.items()]
    assert_same_rows(complaints.run_complaint_length_by_category(spark, corpus["dir"]),
                     ref.frame(rows, ["category", "documents", "mean_words", "max_words"]))


def test_monthly_by_category(spark, corpus):
    counts = Counter((d["received"][:7], d["category"]) for d in corpus["docs"])
    expected = ref.frame([(m, c, n) for (m, c), n in counts.items()], ["month", "category", "n"])
    assert_same_rows(complaints.run_monthly_complaints_by_category(spark, corpus["dir"]), expected)


def test_approximate_vocabulary_within_error_bound(spark, corpus):
    counts = corpus["counts"]
    total = sum(counts.values())
    got = {r.term: r.n_est for r in complaints.run_approx_vocabulary(spark, corpus["dir"]).collect()}
    assert len(got) == min(200, len(counts))
    slack = 0.0005 * total
    for term, estimate in got.items():
        assert abs(estimate - counts[term]) <= slack
    kth = sorted(counts.values(), reverse=True)[len(got) - 1]
    for term, n in counts.items():
        if n > kth + slack:
            assert term in got


def test_a_corpus_without_valid_complaints_gives_no_rows(spark, small_dir, scratch_dir):
    spark.createDataFrame([(1, "no complaint")], "line_no bigint, line string").write.parquet(
        f"{scratch_dir}/complaint_lines.parquet")
    spark.read.parquet(f"{small_dir}/stop_words.parquet").write.parquet(f"{scratch_dir}/stop_words.parquet")
    for job in (complaints.run_complaint_tfidf_vectors, complaints.run_complaint_tfidf_weights,
                complaints.run_complaint_idf, complaints.run_complaint_label_index,
                complaints.run_complaint_distinct_test_set, complaints.run_approx_vocabulary):
        assert job(spark, scratch_dir).collect() == []


def test_places_in_order_over_many_ranges(spark):
    numbers = spark.range(0, 10_000, 1, 7).withColumn("key", F.hash("id") % 50)
    placed = number_in_order(numbers, [F.col("key").desc(), F.col("id")], "place").orderBy("place").collect()
    assert [r.place for r in placed] == list(range(10_000))
    assert [(-r.key, r.id) for r in placed] == sorted((-r.key, r.id) for r in placed)
