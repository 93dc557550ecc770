"""Exact Jaccard links between sets that share a bucket.

Candidate search puts sets into buckets; here every pair inside a bucket is
compared exactly.  Pairs are counted where they are found and never written
out, so a group of many similar sets costs comparisons, not rows.  A bucket of
more than ``BLOCK`` sets is dealt out as pairs of blocks, each compared by a
task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcorpus.llm.tables import staged

BLOCK = 400
_COLUMNS = 2048


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1  # an element of one set only cannot be shared
    column = np.cumsum(shared) - 1
    kept = shared[element]
    owner, element = owner[kept], column[element[kept]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(element, [start, start + _COLUMNS])
        part = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        part[owner[a:b], element[a:b] - start] = 1
        total += part @ part.T
    return total


def _smallest_reachable(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected to."""
    labels = np.arange(len(links))
    while True:
        lower = np.minimum(labels, np.where(links, labels, len(links)).min(axis=1))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _compare(group: list[dict], at_least: float) -> list[tuple]:
    """``(node, root, n_links)`` of the sets in one part of a bucket that link."""
    group = sorted(group, key=lambda r: r["node"])
    sets = [r["elements"] for r in group]
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    links = shared >= at_least * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(links, False)
    bucket, low, high = (group[0][c] for c in ("bucket", "low", "high"))
    if low != high:
        first = np.array([r["own"] == low for r in group])
        links &= first[:, None] != first[None, :]
    if not links.any():
        return []
    # A pair that meets in several buckets counts in the smallest.
    counted = links.copy()
    holders: dict[int, list[int]] = {}
    for i, row in enumerate(group):
        for other in row["buckets"]:
            if other < bucket:
                holders.setdefault(other, []).append(i)
    for rows in holders.values():
        if len(rows) > 1:
            counted[np.ix_(rows, rows)] = False
    n_links = counted @ np.array([r["size"] for r in group])
    roots = _smallest_reachable(links)
    return [(group[i]["node"], group[roots[i]]["node"], int(n_links[i])) for i in np.flatnonzero(links.any(axis=1))]


def _compare_parts(at_least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, key, found = [], None, []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*found)) or [(), (), ()]
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int64())],
                ["node", "root", "n_links"])

        for batch in batches:
            lists = batch.column("elements")
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            for i, row in enumerate(batch.drop_columns(["elements"]).to_pylist()):
                if key != (own_key := (row["bucket"], row["low"], row["high"])):
                    if len(group) > 1:
                        found.extend(_compare(group, at_least))
                    group, key = [], own_key
                # A copy: the batch can go while its group is still open.
                group.append(row | {"elements": values[offsets[i]:offsets[i + 1]].copy()})
            if len(found) > 10_000:
                yield flush()
        if len(group) > 1:
            found.extend(_compare(group, at_least))
        yield flush()
    return compare


def shared_buckets(members: DataFrame) -> DataFrame:
    """``(node, bucket, n)`` of the buckets that hold several nodes, as a written
    table; of buckets with the same members, one stays."""
    groups = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
              .where("n > 1").groupBy("members", "n").agg(F.min("bucket").alias("bucket")))
    return staged(members.join(staged(groups.select("bucket", "n"), "bucket-sizes"), "bucket"), "bucket-members")


def verified_links(members: DataFrame, sets: DataFrame, at_least: float, block: int = BLOCK) -> DataFrame:
    """Compare the sets of every bucket.

    ``members`` comes from :func:`shared_buckets`; ``sets`` has one row for each
    node in it: ``node``, ``size`` (how many rows the set stands for) and
    ``elements`` (sorted distinct hashes).  Returns ``(node, root, n_links)``:
    the smallest node found connected to ``node``, and the rows that its new
    links stand for.  A node may occur several times; its links add up.
    """
    buckets = members.groupBy("node").agg(F.collect_list("bucket").alias("buckets"))
    blocks = F.ceil(F.col("n") / block)
    parts = (members.join(buckets, "node")
             .withColumn("own", F.pmod(F.xxhash64("node"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
             .select("node", "bucket", "buckets", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    key = ["bucket", "low", "high"]
    return (parts.join(sets, "node").repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(_compare_parts(at_least), "node binary, root binary, n_links bigint"))


def linked_through_hubs(members: DataFrame, sets: DataFrame, at_least: float, block: int = BLOCK) -> DataFrame:
    """``(node, root)`` links that connect what all links of a bucket connect.

    Where only the connected groups matter, most pairs of a bucket need no
    comparison: every set is first compared with the bucket's *hub*, the set
    that stands for the most rows.  Two sets linked to the hub are connected
    already, so only pairs with a set that is not linked to it are left.  A
    large group of near copies thus costs one comparison for each of its sets.

    ``members`` and ``sets`` are those of :func:`verified_links`.
    """
    sets = staged(sets, "compared-elements")
    sized = members.join(sets.select("node", "size"), "node")
    hubs = sized.groupBy("bucket").agg(F.max(F.struct("size", "node"))["node"].alias("hub"))
    hub_sets = staged(hubs.join(sets.select(F.col("node").alias("hub"), F.col("elements").alias("hub_elements")), "hub"),
                      "bucket-hubs")
    shared = F.size(F.array_intersect("elements", "hub_elements"))
    union = F.size("elements") + F.size("hub_elements") - shared
    compared = staged(members.join(sets.select("node", "elements"), "node").join(hub_sets, "bucket")
                      .select("node", "bucket", "hub", (shared >= at_least * union - 1e-9).alias("linked")), "hub-links")

    # Blocks of sets without a link to the hub come first; each meets every block.
    counts = compared.groupBy("bucket").agg(F.count_if(~F.col("linked")).alias("apart"), F.count_if("linked").alias("near"))
    first, second = F.ceil(F.col("apart") / block), F.ceil(F.col("near") / block)
    own = F.when(F.col("linked"), first + F.pmod(F.xxhash64("node"), second)).otherwise(F.pmod(F.xxhash64("node"), first))
    partners = F.sequence(F.lit(0).cast("bigint"), F.when(F.col("linked"), first).otherwise(first + second) - 1)
    parts = (compared.join(counts.where("apart > 0"), "bucket")
             .select("node", "bucket", own.alias("own"), F.explode(partners).alias("other"))
             .select("node", "bucket", F.array().cast("array<bigint>").alias("buckets"), "own",
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    key = ["bucket", "low", "high"]
    rest = (parts.join(sets, "node").repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(_compare_parts(at_least), "node binary, root binary, n_links bigint"))
    return (compared.where("linked and node <> hub").select("node", F.col("hub").alias("root"))
            .unionByName(rest.select("node", "root")).distinct())
