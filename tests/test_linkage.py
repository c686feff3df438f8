"""Clustering over pair tables gives the merges and leaves of the one-matrix form, also for tied distances."""

from __future__ import annotations

import numpy as np
import pytest

from genefold.operators.linkage import dendrogram_leaves, merge_clusters
from genefold.operators.matrix import complete_linkage, dense_distances, leaf_order
from genefold.plans.expression import linkage_heights


@pytest.mark.parametrize("most_in_task", [1, 4, 2000])
def test_merges_in_passes_equal_greedy_merges(spark, most_in_task):
    rng = np.random.default_rng(5)
    # Small whole coordinates make many tied distances.
    points = {"tied": rng.integers(0, 4, size=(12, 2)).astype(float), "free": rng.normal(size=(9, 3)), "two": np.array([[0.0], [3.0]])}
    pairs, items, want = [], [], {}
    for group, x in points.items():
        d = dense_distances(x)
        merges = complete_linkage(d)
        want[group] = [h for _, _, h in merges], leaf_order(merges, len(x))
        items += [(group, i, str(i)) for i in range(len(x))]
        pairs += [(group, i, j, float(d[i, j])) for i in range(len(x)) for j in range(i + 1, len(x))]
    merges = merge_clusters(spark.createDataFrame(pairs, "group_id string, low int, high int, height double"), most_in_task)
    leaves = dendrogram_leaves(spark.createDataFrame(items, "group_id string, no int, item_id string"), merges)
    rows, placed = merges.collect(), leaves.orderBy("leaf_pos").collect()
    for group, (heights, order) in want.items():
        assert sorted(r.height for r in rows if r.group_id == group) == heights
        assert [int(r.item_id) for r in placed if r.group_id == group] == order


def test_samples_without_cells_are_clustered(spark):
    samples = spark.createDataFrame([("s1", "E", 1), ("s2", "E", 2), ("s3", "E", 3), ("s4", "E", 4), ("u1", "F", 1), ("u2", "F", 2)],
                                    "sample_id string, experiment_id string, pos int")
    cells = spark.createDataFrame([("E", "g", "s1", 1, 1.0), ("E", "g", "s2", 7, 7.0)],
                                  "experiment_id string, gene_id string, sample_id string, read_count long, value double")
    got = [(r.experiment_id, r.step, r.height) for r in linkage_heights(cells, samples, "sample").orderBy("experiment_id", "step").collect()]
    half = 0.5**0.5
    assert got == [("E", 1, 0.0), ("E", 2, pytest.approx(half)), ("E", 3, pytest.approx(2 * half)), ("F", 1, 0.0)]
