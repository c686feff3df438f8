"""Centroid clustering of vectors on a whole-number grid, with column expressions alone.

Every component becomes a whole number, so distances, sums and means are exact
and do not depend on how rows are spread over tasks.  The centroids of a round
stand in the plan as literal arrays; a row picks the least (distance, number)
among them, and one aggregation sums every component per cluster.
"""

from __future__ import annotations

import hashlib
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.llm.common import read_landed, stored

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3


def on_grid(vectors: DataFrame, key: str, vector: str, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``key`` and ``grid``: floor(scale * x) of each component, for vectors with exactly ``components`` finite ones."""
    x = F.col(vector).cast("array<double>")
    whole = (F.size(x) == components) & F.forall(x, lambda v: F.abs(v) < float("inf"))
    return vectors.where(whole).select(F.col(key), F.transform(x, lambda v: F.floor(v * scale)).alias("grid"))


def nearest(centroids: list[list[int]]) -> Column:
    """The squared ``distance`` and number (``cluster``) of the nearest centroid; of equally near ones the first."""

    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with("grid", F.lit(centroid).cast("array<bigint>"), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), operator.add)

    return F.array_min(F.array(*[
        F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def first_centroids(grids: DataFrame, key: str, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids, hashed together with ``seed``, come first."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    return [r["grid"] for r in grids.orderBy(place.asc_nulls_last(), "grid").limit(clusters).select("grid").collect()]


def moved_centroids(grids: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the rounded-down mean of the vectors nearest to it; those without any stay.

    One row per cluster reaches Spark's driver.
    """
    sums = [F.sum(F.get("grid", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    found = grids.select("grid", nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*").alias("n"), *sums)
    moved = list(centroids)
    for row in found.collect():
        moved[row["cluster"]] = [total // row["n"] for total in row[2:]]
    return moved


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
                    scale: int = SCALE, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` moves of the centroids.

    Returns ``key``, cluster, distance (squared, on the grid), cluster_inertia
    and inertia (distances summed over the cluster and over all), and
    centroid_sha256 (of the centroid's components, joined by commas).

    Vectors that are null, of another length, or hold a null or non-finite
    component give no row.  Repeated rows count and return each time.  With
    fewer vectors than ``clusters``, each starts a cluster; equal centroids
    leave all but the first empty.  An empty table gives an empty result.
    Other columns are ignored.  Components beyond about 2^22 in size would
    overflow the squares and raise an error.
    """
    grids = stored(on_grid(vectors, key, vector, components, scale), "grid-vectors")
    centroids = first_centroids(grids, key, clusters, seed) or [[0] * components]
    for _ in range(rounds):
        centroids = moved_centroids(grids, centroids)
    placed = stored(grids.select(key, nearest(centroids).alias("n")).select(key, "n.cluster", "n.distance"), "placed-vectors")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    per_cluster = F.lit([inertia.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>")
    return placed.select(
        key, "cluster", "distance", F.get(per_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), F.get(F.lit(digests), F.col("cluster")).alias("centroid_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every landed embedding."""
    return cluster_vectors(read_landed(spark, folder, "embeddings"))
