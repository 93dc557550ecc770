"""Models by their accuracy on labelled rows that they were not fitted on."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from cabcorpus.llm.html_text import extract_main_text, fit_block_model, labelled_pages, leaf_blocks, main_text, run_page_texts
from cabcorpus.llm.quality import fit_quality_model, run_quality_scores, score_quality
from cabcorpus.llm.toxicity import fit_sentence_model, run_toxicity_scores, score_toxicity, toxic_sentences


def held_out_accuracy(scores, labels, label):
    rows = scores.where("held_out").join(labels, "doc_id").where(f"{label} is not null").collect()
    return sum(r.predicted == r[label] for r in rows) / len(rows)


def test_quality_and_toxicity_on_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    assert held_out_accuracy(run_quality_scores(spark, medium_dir), labels, "quality") > 0.9
    assert held_out_accuracy(run_toxicity_scores(spark, medium_dir), labels, "toxic") > 0.85


def test_scores_without_any_label(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    scores = [r.score for r in score_quality(documents, fit_quality_model(documents, none)).collect()]
    assert len(scores) == documents.count() and set(scores) == {0.5}


def test_offending_sentence_is_located(spark):
    # Made-up insults stand for toxic words.
    texts = [f"All is well here {i}. {'You blorf. ' if i % 2 else ''}Good day to you." for i in range(60)]
    model = fit_sentence_model(texts, np.arange(60) % 2)
    assert model.sentence_scores(["You blorf.", "Good day to you."]).argmax() == 0
    assert model.document_score("You blorf.") > 0.5 > model.document_score("Good day to you.")
    assert model.document_score("") == 0
    docs = spark.createDataFrame([(1, "Good day to you. You blorf. All is well.", "x"), (2, None, "y"), (3, "Good day to you.", "z")],
                                 "doc_id bigint, text string, judged string")
    scored = score_toxicity(docs, model)
    assert scored.columns == [*docs.columns, "score", "toxic_sentences"]
    assert {r.doc_id: r.toxic_sentences for r in scored.collect()} == {1: [1], 2: [], 3: []}
    assert [(r.doc_id, r.sentence_no, r.sentence) for r in toxic_sentences(docs, model).collect()] == [(1, 1, "You blorf.")]
    # A document is clean if all its sentences are.
    clean = np.prod(1 - 1 / (1 + np.exp(-model.sentence_scores(["Good day to you.", "You blorf."]))))
    assert model.document_score("Good day to you. You blorf.") == pytest.approx(1 - clean)


@pytest.fixture(scope="module")
def page_model():
    return fit_block_model(labelled_pages())


PROSE = "This is a paragraph of plain text that says something, and then a little more. It ends here."
MORE = "A second paragraph follows it with other words in it."


@pytest.mark.parametrize("page, text", [
    (f"<article><p>{PROSE}</p></article>", PROSE),
    (f"<html><body><p>{PROSE}</p></body></html>", PROSE),
    ("<p>Short text.</p>", "Short text."),
    (PROSE, PROSE),
    (f"<body><div>{PROSE}</div><div>{MORE}</div></body>", f"{PROSE}\n{MORE}"),
    (f"<h1>Title of it</h1><p>{PROSE}</p>", f"Title of it\n{PROSE}"),
    (f"<article><p>{PROSE}</p><form class='newsletter'><label>Your mail</label><input><p>Sign up for news.</p></form><p>{MORE}</p></article>",
     f"{PROSE}\n{MORE}"),
    (f"<article><p>{PROSE}</p></article><section class='comments'><div><p>Nice one, I liked this text.</p></div>"
     "<div><p>So did I. Thanks for it.</p></div></section>", PROSE),
    (f"<nav><ul><li><a href='/'>Home</a></li></ul></nav><p>{PROSE}</p><footer>&copy; me</footer>", PROSE),
])
def test_main_text_of_simple_pages(page_model, page, text):
    assert main_text(page, page_model) == text


def test_labels_of_a_page_are_the_likeliest_of_all(page_model):
    for page in labelled_pages(40, seed=5):
        blocks = leaf_blocks(page)[:8]
        if not blocks:
            continue
        emissions, transition = page_model.emissions(blocks), page_model.transition

        def likelihood(labels):
            return sum(emissions[i, k] for i, k in enumerate(labels)) + sum(transition[a, b] for a, b in zip(labels, labels[1:]))

        found = tuple(int(main) for main in page_model.main_blocks(blocks))
        assert likelihood(found) == pytest.approx(max(map(likelihood, product((0, 1), repeat=len(blocks)))))


def test_page_tables(spark, odd_dir, page_model):
    pages = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (2, f"<p>{PROSE}</p>", "old")], "page_id bigint, html string, text string")
    rows = extract_main_text(pages, page_model)
    assert rows.columns == ["page_id", "text", "n_chars"] and extract_main_text(pages.limit(0), page_model).count() == 0
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "", 0), (2, "", 0), (2, PROSE, len(PROSE))]
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    want = sorted((r.page_id, main_text(r.html or "", page_model)) for r in pages.collect())
    assert sorted((r.page_id, r.text) for r in run_page_texts(spark, odd_dir).collect()) == want


def test_main_text_of_pages(page_model):
    model = page_model
    blocks = [(b.labelled, main) for page in labelled_pages(60, seed=99)
              for b, main in zip(leaf_blocks(page), model.main_blocks(leaf_blocks(page)))]
    assert sum(a == b for a, b in blocks) / len(blocks) > 0.97
    page = ("<html><head><title>No</title></head><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1>"
            "<p>First  line<br>goes on.<p>Second paragraph, which is a little longer.</article><footer>&copy; site")
    assert main_text(page, model) == "A & B\nFirst line goes on.\nSecond paragraph, which is a little longer."
    assert main_text("", model) == "" and main_text("<p", model) == ""
