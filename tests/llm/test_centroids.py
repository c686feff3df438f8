"""Centroid clustering against the same rounds in plain Python, with odd vectors and ties."""

from __future__ import annotations

import hashlib
import math
import random

from genefold.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, grid int"


def plain_clusters(rows, clusters=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    middle = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(place(v)[1], []).append(v)
        middle = [[sum(xs) // len(groups[n]) for xs in zip(*groups[n])] if n in groups else c for n, c in enumerate(middle)]
    found = [(i, *place(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted((i, n, d, sum(e for _, e, m in found if m == n), total,
                   hashlib.sha256(",".join(map(str, middle[n])).encode()).hexdigest()) for i, d, n in found)


def vectors(n: int, seed: int) -> list[tuple]:
    pick = random.Random(seed)
    centre = [[pick.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    # Multiples of 1/64 keep the single-precision column exact.
    return [(i, [round((c + pick.gauss(0, 0.1)) * 64) / 64 for c in pick.choice(centre)], "x", 1) for i in range(n)]


def test_clusters_equal_a_plain_computation(spark):
    rows = vectors(200, 1)
    rows += [(1000, None, "x", 1), (1001, [], None, 1), (1002, [0.5] * 63, "x", 1), (1003, [None] + [0.5] * 63, "x", 1),
             (1004, [float("nan")] * 64, "x", 1), (1005, [float("-inf")] + [0.0] * 63, "x", 1), (1006, [0.0] * 64, "x", 1),
             rows[3], rows[3], (1007, rows[4][1], "x", 1)]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == plain_clusters(rows)


def test_few_equal_and_no_vectors(spark):
    rows = [(i, [0.25] * 64, None, None) for i in range(5)] + [(9, [1.0] * 64, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, centroids.cluster_vectors(df).collect())) == plain_clusters(rows)
    empty = centroids.cluster_vectors(df.limit(0))
    assert empty.count() == 0
    assert empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
