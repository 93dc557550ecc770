"""Links through hubs connect the same sets as all pairs do."""

from __future__ import annotations

import random

from cabcorpus.llm.links import linked_through_hubs


def groups_of(nodes, pairs) -> set[frozenset]:
    group = {n: {n} for n in nodes}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {frozenset(g) for g in group.values()}


def test_hubs_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    bases = [set(rng.sample(range(10_000), 30)) for _ in range(4)]
    sets = {}
    for i in range(120):  # chains of near copies of four sets, all in one bucket, some in a second
        base = bases[rng.randrange(4)]
        sets[bytes([i])] = sorted((base - set(rng.sample(sorted(base), 3))) | set(rng.sample(range(10_000), 2)))
    buckets = {0: list(sets), 1: [n for n in sets if n[0] % 3 == 0]}
    members = spark.createDataFrame([(bytearray(n), b, len(ns)) for b, ns in buckets.items() for n in ns],
                                    "node binary, bucket bigint, n bigint")
    rows = spark.createDataFrame([(bytearray(n), 1 + n[0] % 5, e) for n, e in sets.items()],
                                 "node binary, size bigint, elements array<bigint>")
    found = [(bytes(r.node), bytes(r.root)) for r in linked_through_hubs(members, rows, 0.8, block=7).collect()]
    pairs = [(a, b) for a in sets for b in sets
             if a < b and len(set(sets[a]) & set(sets[b])) >= 0.8 * len(set(sets[a]) | set(sets[b]))]
    assert pairs and groups_of(sets, found) == groups_of(sets, pairs)
