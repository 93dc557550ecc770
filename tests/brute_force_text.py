"""A brute-force, single-process statement of the complaint text pipeline.

Plain Python loops over the rows of small tables: slow, obvious, and written
independently of the Spark jobs so the tests can compare the two.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd

VOCABULARY_SIZE = 200


def reject_reason(line: str) -> str | None:
    fields = line.split(",")
    if len(fields) != 3:
        return "field_count"
    if not fields[0].startswith("201"):
        return "date_prefix"
    if not any(not ch.isspace() for ch in fields[2]):
        return "blank_narrative"
    return None


def parsed(lines: pd.DataFrame) -> list[dict]:
    docs = []
    for line_no, line in zip(lines["line_no"], lines["line"]):
        if reject_reason(line) is None:
            date, category, narrative = line.split(",")
            docs.append({"doc_id": int(line_no), "received": date, "category": category,
                         "narrative": narrative.lower()})
    return docs


def rejects(lines: pd.DataFrame) -> list[tuple]:
    out = []
    for line_no, line in zip(lines["line_no"], lines["line"]):
        reason = reject_reason(line)
        if reason is not None:
            out.append((int(line_no), line, reason))
    return out


def cleaned_terms(narrative: str, stop: set[str]) -> list[str]:
    terms = [re.sub("[^a-zA-Z]+", "", t) for t in narrative.split(" ")]
    return [t for t in terms if t not in stop]


def word_counts(docs: list[dict], stop: set[str]) -> Counter:
    counts: Counter = Counter()
    for d in docs:
        counts.update(cleaned_terms(d["narrative"], stop))
    return counts


def vocabulary(counts: Counter, k: int = VOCABULARY_SIZE) -> list[str]:
    return [t for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]]


def restricted(docs: list[dict], vocab: list[str]) -> list[dict]:
    keep = set(vocab)
    out = []
    for d in docs:
        tokens = [t for t in d["narrative"].split(" ") if t in keep]
        if tokens:
            out.append({"doc_id": d["doc_id"], "category": d["category"], "tokens": tokens})
    return out


def document_frequency(docs: list[dict]) -> Counter:
    df: Counter = Counter()
    for d in docs:
        df.update(set(d["tokens"]))
    return df


def idf(docs: list[dict]) -> dict[str, float]:
    n = len(docs)
    return {t: math.log(n / c) for t, c in document_frequency(docs).items()}


def labels(docs: list[dict]) -> list[tuple[str, float, int]]:
    counts = Counter(d["category"] for d in docs)
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return [(c, float(i), n) for i, (c, n) in enumerate(ordered)]


def unit_hash(seed: int, doc_id: int) -> float:
    digest = hashlib.md5(f"{seed}:{doc_id}".encode("utf-8")).hexdigest()
    return int(digest[:8], 16) / 2 ** 32


def vectors(docs: list[dict], vocab: list[str]) -> list[dict]:
    """Labelled sparse TF-IDF vectors with their train/test part."""
    position = {t: i for i, t in enumerate(vocab)}
    weights = idf(docs)
    label_of = {c: lab for c, lab, _ in labels(docs)}
    out = []
    for d in docs:
        counts = Counter(d["tokens"])
        length = len(d["tokens"])
        entries = sorted((position[t], (n / length) * weights[t]) for t, n in counts.items())
        label = label_of[d["category"]]
        fraction = 0.7 if label <= 17 else 0.0
        out.append({"doc_id": d["doc_id"], "category": d["category"], "label": label,
                    "size": len(vocab), "indices": [i for i, _ in entries], "values": [v for _, v in entries],
                    "split": "train" if unit_hash(0, d["doc_id"]) < fraction else "test"})
    return out


def frame(rows: list, columns: list[str]) -> pd.DataFrame:
    if rows and isinstance(rows[0], dict):
        rows = [tuple(r[c] for c in columns) for r in rows]
    return pd.DataFrame(rows, columns=columns)
