"""Phrases against a count of all word sequences, one text after the other."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cabcorpus.llm.phrases import collocations, phrase_counts


def counted(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", plain):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def expected(rows, min_count, top):
    out = []
    for lang, f in counted(rows).items():
        total = sum(n for p, n in f.items() if " " not in p)
        candidates = {p: a for p, a in f.items() if " " in p and a >= min_count}
        kept = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            if any(len(q) > len(phrase) and f" {phrase} " in f" {q} " and 100 * b >= 80 * a for q, b in candidates.items()):
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            kept.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def invented_rows():
    """Made up for the test: copied passages, odd white space, few words in many orders."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(25)] + ["É", "New", "YORK", "ß"]
    passage = " ".join(rng.choices(words, k=150)) + ". New York City hall, New  York\tCity"
    rows = [(None, None), ("en", ""), ("en", " \n\t ."), ("de", "one"), (None, "a b " * 40)]
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randrange(1, 90)))
        rows.append((rng.choice(["en", "en", "de"]), text + passage * (i % 5 == 0) + " New York City" * (i % 3)))
    return rows


def test_phrases_are_those_of_a_plain_count(spark):
    rows = invented_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'clash' as phrase").repartition(5)
    want = expected(rows, 12, 50)
    assert len({r[0] for r in want}) == 3 and any(r[2] == "new york city" for r in want)
    assert sorted(tuple(r) for r in collocations(docs, min_count=12, top=50).collect()) == want


def test_every_frequent_sequence_is_counted_once(spark):
    rows = invented_rows()
    counts, totals = phrase_counts(spark.createDataFrame(rows, "lang string, text string").repartition(3), min_count=5)
    plain = counted(rows)
    want = {(lang, p): n for lang, f in plain.items() for p, n in f.items() if " " not in p or n >= 5}
    assert {(r.lang, r.phrase): r.n for r in counts.collect()} == want
    assert {r.lang: r.total for r in totals.collect()} == {
        lang: sum(n for p, n in f.items() if " " not in p) for lang, f in plain.items() if f}


def test_no_texts_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
