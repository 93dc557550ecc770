"""The complaint classifier: held-out accuracy, its split, its report and a
save/load round trip."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force_text as ref
from cabcorpus.plans import classifier, complaints
from cabcorpus.streaming.complaints import run_streaming_complaint_scoring


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    return classifier.fitted_classifier(spark, medium_dir)


def test_heldout_accuracy_beats_majority_class(fitted):
    predictions = fitted.predictions.toPandas()
    majority = predictions["label"].value_counts().iloc[0] / len(predictions)
    assert fitted.accuracy == pytest.approx((predictions["label"] == predictions["prediction"]).mean())
    assert fitted.accuracy > majority + 0.2


def test_predictions_cover_exactly_the_test_split(spark, fitted, medium_dir):
    split = complaints.run_complaint_train_test_split(spark, medium_dir)
    test_ids = {r.doc_id for r in split.where(F.col("split") == "test").select("doc_id").collect()}
    predicted = [r.doc_id for r in fitted.predictions.select("doc_id").collect()]
    assert len(predicted) == len(set(predicted)) and set(predicted) == test_ids
    classes = fitted.classifier.features.labels.num_classes
    assert all(0 <= r.prediction < classes for r in fitted.predictions.collect())


def test_per_class_report_matches_predictions(fitted):
    got = classifier.per_class_report(fitted.predictions).toPandas().set_index("label").sort_index()
    p = fitted.predictions.toPandas()
    for label, group in p.groupby("label"):
        correct = int((group["prediction"] == label).sum())
        predicted = int((p["prediction"] == label).sum())
        row = got.loc[label]
        assert (row["test_docs"], row["correct"], row["predicted"]) == (len(group), correct, predicted)
        assert row["recall"] == pytest.approx(correct / len(group))
        if predicted:
            assert row["precision"] == pytest.approx(correct / predicted)
        else:
            assert pd.isna(row["precision"])
    assert set(got.index) == set(p["label"])


def test_saved_classifier_predicts_the_same(spark, fitted):
    path = fitted.classifier.save(f"{spark.conf.get('spark.checkpoint.dir')}/saved-{id(fitted)}")
    loaded = classifier.ComplaintClassifier.load(spark, path)
    test = fitted.vectors.where(F.col("split") == "test")
    before = fitted.classifier.predict_vectors(test).select("doc_id", "prediction")
    after = loaded.predict_vectors(test).select("doc_id", "prediction")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_scoring_raw_lines_agrees_with_vector_predictions(spark, fitted, medium_dir):
    docs = complaints.read_parsed_complaints(spark, medium_dir)
    scored = fitted.classifier.score(docs)
    assert scored.count() == docs.count()
    assert scored.where(F.col("prediction").isNull() != (F.size("tokens") == 0)).count() == 0
    by_vector = fitted.classifier.predict_vectors(fitted.vectors).select("doc_id", F.col("prediction").alias("p"))
    joined = scored.join(by_vector, "doc_id")
    assert joined.count() == fitted.vectors.count()
    assert joined.where(F.abs(F.col("prediction") - F.col("p")) > 0).count() == 0


def test_kept_model_scores_new_runs_and_reports_its_accuracy(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/model"
    predictions = classifier.run_complaint_classifier(spark, small_dir, path)
    held_out = {r.doc_id: (r.label, r.prediction) for r in predictions.collect()}
    metrics = spark.read.parquet(f"{path}/metrics").collect()
    assert len(metrics) == 1 and metrics[0].test_docs == len(held_out)
    assert metrics[0].accuracy == pytest.approx(sum(a == b for a, b in held_out.values()) / len(held_out))
    batch = {r.doc_id: r for r in classifier.run_score_complaint_lines(spark, small_dir, path).collect()}
    assert all(batch[doc].prediction == prediction for doc, (_, prediction) in held_out.items())
    stream = run_streaming_complaint_scoring(spark, small_dir, path).collect()
    assert {r.doc_id: r for r in stream} == batch and len(stream) == len(batch)


def test_vocabulary_sweep_reports_each_size(spark, small_dir):
    sweep = {r.k: r for r in classifier.run_classifier_vocabulary_sweep(spark, small_dir).collect()}
    assert set(sweep) == set(classifier.VOCABULARY_SWEEP)
    assert all(r.train_docs > r.test_docs > 0 and 0 < r.accuracy <= 1 for r in sweep.values())


def test_vocabulary_sweep_counts_the_words_once(spark, small_dir, monkeypatch):
    counted, used = [], []
    word_counts, run_classifier = complaints.word_counts, classifier.run_classifier
    monkeypatch.setattr(complaints, "word_counts", lambda *args: counted.append(args) or word_counts(*args))

    def run(*args, **kwargs):
        used.append(run_classifier(*args, **kwargs, max_iter=1))
        return used[-1]

    monkeypatch.setattr(classifier, "run_classifier", run)
    classifier.run_classifier_vocabulary_sweep(spark, small_dir)
    assert len(counted) == 1
    docs, stop = complaints.read_parsed_complaints(spark, small_dir), complaints.read_stop_words(spark, small_dir)
    assert [r.classifier.features.vocabulary for r in used] == [
        complaints.fit_vocabulary(docs, stop, k) for k in classifier.VOCABULARY_SWEEP]


def test_fit_on_train_only_learns_nothing_from_test_text(spark, small_dir):
    docs = complaints.read_parsed_complaints(spark, small_dir)
    stop = complaints.read_stop_words(spark, small_dir)
    run = classifier.run_classifier_fit_on_train(spark, docs, stop)
    pdocs = docs.toPandas().to_dict("records")
    train_docs = [d for d in pdocs if ref.unit_hash(0, d["doc_id"]) < 0.7]
    expected_vocab = ref.vocabulary(ref.word_counts(train_docs, {r.word for r in stop.collect()}))
    assert run.classifier.features.vocabulary.terms == expected_vocab
    kept = ref.restricted(train_docs, expected_vocab)
    labels = run.classifier.features.labels.table.orderBy("label").collect()
    assert [r.category for r in labels] == [c for c, _, _ in ref.labels(kept)]
    train_ids = {d["doc_id"] for d in train_docs}
    assert not train_ids & {r.doc_id for r in run.predictions.select("doc_id").collect()}


def test_training_timings_report_both_fits(spark, small_dir):
    report = classifier.run_complaint_mlp_training(spark, small_dir).toPandas()
    assert list(report["run"]) == ["uncached", "cached"]
    assert (report["fit_seconds"] > 0).all() and (report["iterations"] >= 1).all()
    assert report["train_docs"].nunique() == 1
    layers = list(report["layers"].iloc[0])
    assert len(layers) == 3 and 1 <= layers[0] <= 200 and layers == classifier.layer_sizes(layers[0], layers[-1])


def test_layers_must_fit_features_and_labels():
    with pytest.raises(ValueError):
        classifier.validate_layers([150, 80, 18], 200, 18)
    with pytest.raises(ValueError):
        classifier.validate_layers([200, 80, 17], 200, 18)
    classifier.validate_layers(classifier.layer_sizes(200, 18), 200, 18)


def test_training_table_is_spread_over_tasks(spark):
    rows = spark.createDataFrame([(i, float(i % 3), i * 0.5, "train") for i in range(200)],
                                 "doc_id bigint, label double, features double, split string").coalesce(1)
    files = {}
    for n_docs, partitions in ((10, None), (3 * classifier.DOCS_PER_TASK, None), (10, 4), (0, None)):
        table = classifier.write_training_table(spark, rows, "spread", n_docs, partitions)
        assert sorted(table.collect()) == sorted(rows.collect())
        files[n_docs, partitions] = len(table.inputFiles())
    assert files == {(10, None): 1, (3 * classifier.DOCS_PER_TASK, None): min(3, spark.sparkContext.defaultParallelism),
                     (10, 4): 4, (0, None): 1}
