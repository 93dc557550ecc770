"""Secrets against plain searches of each text.  All credentials are made up for the test."""

from __future__ import annotations

import hashlib
import re

from cabcorpus.llm.secret_scan import find_secrets, run_secret_report

EXAMPLE = "hunter2hunter2"
LIVE = "Zx81kQ0pLm77aVt3Bn9s"


def plain_spans(text):
    found = []
    for no, (kind, pattern, group, least) in enumerate([
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
            ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]):
        found += [(m.start(), no, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return [s for *_, s in sorted(found)]


TEXTS = [None, "", "no secrets at all", f"é PassWord: '{EXAMPLE}' and API_KEY={LIVE}", f"in use: {LIVE}!", f"see {EXAMPLE} here",
         "password: token: abcdefghijklmnop", "toKen=abcdefghijklmnop secret=short token = \"" + "0a" * 20 + '"',
         "AKIAAKIA" + "X9" * 7 + " AKIA0123 deadbeefdeadbeefg ", f"passwd={EXAMPLE}", f"secret: {EXAMPLE}", "Ab3" * 30, "x" * 60_000 + "=1" + "f0" * 9]


def test_spans_by_kind_and_ownership(spark):
    rows = [(i, t, f"repo{i}", f"owner{i % 7}", "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc bigint, text string, repo string, who string, value string").repartition(4)
    found = {r.doc: r.secrets for r in find_secrets(docs, "doc", "text", "repo", "who").collect()}
    assert found.keys() == set(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in found[i] if s.kind != "bare"] == plain_spans(text or "")
    assert [(s.live, s.owners, s.repositories) for s in found[3]] == [(False, 3, 4), (True, 2, 2)]
    assert [(s.kind, s.live) for s in found[4]] == [("bare", True)] and found[5] == []  # assigned elsewhere; a copied example
    assert [s.kind for s in found[11]] == ["bare"]


def test_repeated_rows_and_missing_owners(spark):
    rows = [(1, f"token={LIVE}", None)] * 3 + [(None, f"token={LIVE}", None)]
    docs = spark.createDataFrame(rows, "id bigint, text string, owner string")
    found = find_secrets(docs, "id", "text", "owner", "owner").collect()
    assert len(found) == 4 and all(len(r.secrets) == 1 and r.secrets[0].live for r in found)
    assert find_secrets(docs.limit(0), "id", "text", "owner", "owner").count() == 0


def test_report_over_documents(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    report = run_secret_report(spark, odd_dir).collect()
    assert len(report) == len(texts) and any(r.n_assign for r in report)
    for r in report:
        spans = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("bare")] == spans
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex"))
