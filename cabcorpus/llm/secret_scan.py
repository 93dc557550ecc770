"""Credentials in texts, judged by who else holds them.

A password in a tutorial looks like a live one.  What tells them apart is
ownership: an example is copied by many owners, a live credential stays with
one.

1. Every text is searched for assignments (``password = ...``), access key ids
   and long hexadecimal strings, which are always reported, and for *bare*
   strings that may be credentials.
2. The values, as digests, are counted over the whole corpus by distinct
   repositories and owners.
3. A value that few owners hold is *live-looking*, a widely copied one an
   *example*.  A bare string is reported if it is live-looking and either mixes
   small letters, capitals and digits, or is assigned as a secret elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.tables import staged
from cabcorpus.sources.files import read_table

# The kinds of spans, in the order in which those with one start are listed.
KINDS = ["assign", "access", "hex", "bare"]
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ASSIGNED_CHARS = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
# Strings that can be credentials without any name before them.
BARE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
MIXED_CHARS = 20
# Held by more owners than this, a value is a copied example.
MAX_OWNERS = 2

_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary()), ("mixed", pa.bool_())])
_SPAN_TYPE = "struct<start: bigint, kind: int, end: bigint, value: binary, mixed: boolean>"


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` of all strings in a text that may be secrets, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEXADECIMAL.finditer(text)]
    found.sort()
    bare, next_, covered = [], 0, 0
    for m in BARE.finditer(text):
        if m[0].isalpha():
            continue
        while next_ < len(found) and found[next_][0] < m.end():
            covered = max(covered, found[next_][2])
            next_ += 1
        if covered <= m.start():
            bare.append((m.start(), 3, m.end(), m[0]))
    return sorted(found + bare)


def _mixed(value: str) -> bool:
    return (len(value) >= MIXED_CHARS and any("a" <= c <= "z" for c in value) and any("A" <= c <= "Z" for c in value)
            and any("0" <= c <= "9" for c in value))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[(start, kind, end, blake2b(value.encode(), digest_size=16).digest(), _mixed(value))
                  for start, kind, end, value in candidates(text or "")] for text in batch.column(3).to_pylist()]
        rows = [[dict(zip(("start", "kind", "end", "value", "mixed"), s)) for s in row] for row in spans]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rows, pa.list_(_SPAN))], ["id", "repository", "owner", "spans"])


def find_secrets(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str,
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row for each row of ``docs``: its id and ``secrets``, an array in the
    order of the text of kind, start, end (in code points, exclusive), the number
    of distinct ``repositories`` and ``owners`` that hold the value, and whether it
    looks ``live``.

    Null texts count as empty.  A null repository or owner is not counted, so a
    value without any known owner looks live.  Rows that repeat an id are each
    reported.  Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{repository_col}`").cast("string").alias("repository"),
                        F.col(f"`{owner_col}`").cast("string").alias("owner"), F.col(f"`{text_col}`").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    scanned = staged(texts.mapInArrow(_scan, f"id {id_type}, repository string, owner string, spans array<{_SPAN_TYPE}>")
                     .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = scanned.select("row", "repository", "owner", F.explode("spans").alias("span")).select("row", "repository", "owner", "span.*")

    # Equal holders of a value are one row before the value's own group is formed.
    holders = spans.groupBy("value", "repository", "owner").agg(F.max(F.col("kind") == 0).alias("assigned"))
    ownership = staged(holders.groupBy("value").agg(F.countDistinct("repository").alias("repositories"),
                                                    F.countDistinct("owner").alias("owners"), F.max("assigned").alias("assigned")),
                       "secret-owners")
    live = F.col("owners") <= max_owners
    reported = (F.col("kind") < KINDS.index("bare")) | live & (F.col("mixed") | F.col("assigned"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    judged = (spans.join(ownership, "value").where(reported)
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "start", F.col("kind").alias("order"), "end", kind.alias("kind"), "repositories", "owners", live.alias("live")))).alias("found")))
    secrets = F.expr("transform(coalesce(found, array()), s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end, "
                     "'repositories', s.repositories, 'owners', s.owners, 'live', s.live))").alias("secrets")
    clean = scanned.where(F.size("spans") == 0).select("row", "id")
    held = scanned.where(F.size("spans") > 0).select("row", "id").join(judged, "row", "left")
    return held.unionByName(clean, allowMissingColumns=True).select(F.col("id").alias(id_col), secrets)


def run_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; a document is a repository of its own, its source the owner."""
    docs = read_table(spark, data_dir, "documents").withColumn("repository", F.col("doc_id"))
    found = find_secrets(docs, "doc_id", "text", "repository", "source")

    def number(condition: str):
        return F.size(F.expr(f"filter(secrets, s -> {condition})")).cast("bigint")

    def listed(condition: str):
        return F.array_join(F.expr(f"transform(filter(secrets, s -> {condition}), s -> concat_ws(':', s.kind, s.start, s.end))"), ",")

    return found.select("doc_id", *[number(f"s.kind = '{k}'").alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed("s.kind <> 'bare'"), 256).alias("base_sha256"), listed("true").alias("spans"),
                        number("s.live").alias("n_live"), number("not s.live").alias("n_examples"))
