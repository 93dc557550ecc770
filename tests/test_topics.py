"""Topics of complaints against their categories, which the topics never see; accuracy in later months."""

from __future__ import annotations

import pandas as pd

import brute_force_text as brute
from cabcorpus.plans import classifier, complaints, topics


def lines(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_no bigint, line string")


def test_topics_follow_the_subject(spark, medium_dir, scratch_dir):
    found = topics.run_complaint_topics(spark, medium_dir, f"{scratch_dir}/terms").toPandas()
    stop = set(pd.read_parquet(f"{medium_dir}/stop_words.parquet")["word"])
    docs = [d for d in brute.parsed(pd.read_parquet(f"{medium_dir}/complaint_lines.parquet")) if brute.cleaned_terms(d["narrative"], stop)]
    assert sorted(found["doc_id"]) == sorted(d["doc_id"] for d in docs) and found["topic"].between(1, topics.TOPICS).all()
    merged = found.merge(pd.DataFrame(docs), on="doc_id")
    right = merged.groupby("topic")["category"].agg(lambda c: c.value_counts().iloc[0]).sum()
    assert (right - merged["category"].value_counts().iloc[0]) / len(merged) > 0.2
    heaviest = spark.read.parquet(f"{scratch_dir}/terms").toPandas()
    assert (heaviest.groupby("topic").size() == topics.HEAVIEST_TERMS).all() and not set(heaviest["term"]) & stop


def test_same_terms_give_the_same_topic(spark, scratch_dir):
    docs = complaints.parse_complaints(lines(
        spark, "2015-01-01,A,loan denied loan", "2015-01-01,B,Loan loan the denied", "2015-01-01,A,card stolen", "2015-01-01,A,the the",
        "2015-01-01,A,unheard", "2015-01-01,A,card lost"))
    stop = spark.createDataFrame([("the",), ("",)], "word string")
    found = {r.doc_id: r.topic for r in topics.complaint_topics(docs, stop, f"{scratch_dir}/few", 2, vocabulary_size=4).collect()}
    assert set(found) == {0, 1, 2, 4, 5} and found[0] == found[1]
    assert topics.complaint_topics(docs.where("doc_id = 3"), stop, f"{scratch_dir}/none").count() == 0


def test_later_months_are_scored_with_what_was_known(spark, medium_dir, scratch_dir):
    found = classifier.run_classifier_later_months(spark, medium_dir, f"{scratch_dir}/model").toPandas()
    terms = set(classifier.ComplaintClassifier.load(spark, f"{scratch_dir}/model").features.vocabulary.terms)
    docs = pd.DataFrame(brute.parsed(pd.read_parquet(f"{medium_dir}/complaint_lines.parquet")))
    later = docs[(docs["received"] >= "2018") & docs["narrative"].map(lambda t: bool(terms & set(t.split(" "))))]
    assert found.set_index("month")["documents"].to_dict() == later["received"].str[:7].value_counts().to_dict()
    assert found["correct"].sum() / len(later) > later["category"].value_counts().iloc[0] / len(later) + 0.1


def test_later_months_without_earlier_complaints(spark, scratch_dir):
    stop = spark.createDataFrame([("the",)], "word string")
    later = complaints.parse_complaints(lines(spark, "2018-01-01,A,loan denied"))
    assert classifier.accuracy_by_month(spark, later, stop, f"{scratch_dir}/none").count() == 0
    both = complaints.parse_complaints(lines(spark, "2017-01-01,A,loan denied", "2017-01-02,B,card lost", "2018-01-01,C,loan denied", "2018-01-02,A,new"))
    assert [tuple(r) for r in classifier.accuracy_by_month(spark, both, stop, f"{scratch_dir}/few").collect()] == [("2018-01", 1, 0, 0.0)]
