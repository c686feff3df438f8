"""Matrix statistics, distances and clustering on a small hand-built matrix and random checks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from genefold.operators.matrix import column_distances, complete_linkage, dense_distances, leaf_order, low_median, row_zscores
from genefold.plans.expression import gene_means, gene_medians, gene_variances, top_variable

ROWS = {
    "a": [1, 2, 3, 4, 5, 6, 7, 45, 2, 3],
    "b": [1, 11, 3, 34, 5, 61, 7, 45, 2, 3],
    "c": [1, 2, 3, 4, 5, 6, 7, 45, 2, 3],
    "d": [1, 2, 3, 41, 5, 61, 7, 45, 21, 3],
}
COLS = "ABCDEFGHIJ"


@pytest.fixture
def cells(spark):
    data = [("E", g, COLS[j], v, float(v)) for g, vals in ROWS.items() for j, v in enumerate(vals)]
    return spark.createDataFrame(data, "experiment_id string, gene_id string, sample_id string, read_count long, value double")


def test_row_statistics(cells):
    means = {r.gene_id: r.mean for r in gene_means(cells).collect()}
    medians = {r.gene_id: r.median for r in gene_medians(cells).collect()}
    variances = {r.gene_id: r.variance for r in gene_variances(cells).collect()}
    lows = {r.gene_id: r.low_median for r in low_median(cells, ["experiment_id", "gene_id"], "value", "low_median").collect()}
    assert means == pytest.approx({"a": 7.8, "b": 17.2, "c": 7.8, "d": 18.9})
    assert medians == pytest.approx({"a": 3.5, "b": 6, "c": 3.5, "d": 6})
    assert lows == pytest.approx({"a": 3, "b": 5, "c": 3, "d": 5})
    assert variances == pytest.approx({"a": 174.4, "b": 462.4, "c": 174.4, "d": 488.1})


def test_low_median_odd_and_single(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 5.0), ("g", 3.0), ("h", 4.0)], "k string, value double")
    got = {r.k: r.low_median for r in low_median(df, ["k"], "value", "low_median").collect()}
    assert got == {"g": 2.0, "h": None}


def test_column_statistics_and_top_rows(cells):
    by_col = cells.withColumnRenamed("gene_id", "g2").withColumnRenamed("sample_id", "gene_id")
    means = {r.gene_id: r.mean for r in gene_means(by_col).collect()}
    medians = {r.gene_id: r.median for r in gene_medians(by_col).collect()}
    assert [means[c] for c in COLS] == pytest.approx([1, 4.25, 3, 20.75, 5, 33.5, 7, 45, 6.75, 3])
    assert [medians[c] for c in COLS] == pytest.approx([1, 2, 3, 19, 5, 33.5, 7, 45, 2, 3])
    top = [r.gene_id for r in top_variable(cells, 3).orderBy("rank").collect()]
    assert top == ["d", "b", "a"]


def test_constant_column_scales_to_null(cells):
    by_col = cells.select("experiment_id", cells.sample_id.alias("gene_id"), cells.gene_id.alias("sample_id"), "value")
    z = row_zscores(by_col, ["experiment_id", "gene_id"], "value", "z")
    assert all(r.z is None for r in z.where("gene_id = 'A'").collect())
    row = [r.z for r in z.where("gene_id = 'D'").collect()]
    assert sum(row) == pytest.approx(0, abs=1e-9) and np.std(row, ddof=1) == pytest.approx(1)


def test_row_distances_blocked_equal_direct(cells):
    d = column_distances(cells, "experiment_id", "sample_id", "gene_id", "value", blocks=3)
    got = {(r.a, r.b): (r.distance ** 2, r.shared) for r in d.collect()}
    assert got[("a", "c")][0] == pytest.approx(0) and got[("b", "d")][0] == pytest.approx(491)
    assert got[("a", "b")][0] == pytest.approx(4006) and got[("a", "d")][0] == pytest.approx(4755)
    assert all(n == 10 for _, n in got.values()) and len(got) == 6


def test_missing_cells_are_skipped_in_distances(spark):
    data = [("E", "g1", "s1", 1.0), ("E", "g1", "s2", 4.0), ("E", "g2", "s1", 2.0), ("E", "g3", "s2", 9.0)]
    df = spark.createDataFrame(data, "e string, g string, s string, v double")
    r = column_distances(df, "e", "g", "s", "v", blocks=2).first()
    assert (r.a, r.b, r.shared, r.distance) == ("s1", "s2", 1, 3.0)


def test_linkage_heights_small_matrix():
    v = np.array([ROWS[k] for k in "abcd"], dtype=float)
    merges = complete_linkage(dense_distances(v))
    assert [h * h for _, _, h in merges] == pytest.approx([0, 491, 4755])
    assert leaf_order(merges, 4) == [0, 2, 1, 3]


def brute_heights(d):
    clusters = [[i] for i in range(len(d))]
    out = []
    while len(clusters) > 1:
        best = min(((max(d[a][b] for a in clusters[i] for b in clusters[j]), i, j)
                    for i in range(len(clusters)) for j in range(i + 1, len(clusters))))
        h, i, j = best
        out.append(h)
        clusters[i] += clusters[j]
        del clusters[j]
    return out


def test_linkage_matches_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(50):
        x = rng.normal(size=(int(rng.integers(2, 25)), 4))
        d = dense_distances(x)
        got = [h for _, _, h in complete_linkage(d)]
        assert got == pytest.approx(brute_heights(d))
        assert all(b >= a for a, b in zip(got, got[1:]))
        assert sorted(leaf_order(complete_linkage(d), len(x))) == list(range(len(x)))


def shrinking_linkage(d):
    """Reference greedy: delete the merged row and column each step, merge the first closest pair."""
    dist = np.array(d, dtype=float)
    np.fill_diagonal(dist, np.inf)
    labels, m, out = list(range(len(d))), len(d), []
    for step in range(m - 1):
        i, j = sorted(divmod(int(np.argmin(dist)), dist.shape[0]))
        out.append((min(labels[i], labels[j]), max(labels[i], labels[j]), float(dist[i, j])))
        merged = np.maximum(dist[i], dist[j])
        dist[i], dist[:, i] = merged, merged
        dist[i, i] = np.inf
        dist = np.delete(np.delete(dist, j, axis=0), j, axis=1)
        labels[i] = m + step
        del labels[j]
    return out


def test_linkage_equals_shrinking_reference_with_ties():
    rng = np.random.default_rng(11)
    for _ in range(60):
        m = int(rng.integers(2, 30))
        # Small integer coordinates make many tied distances.
        d = dense_distances(rng.integers(0, 3, size=(m, 2)).astype(float))
        assert complete_linkage(d) == shrinking_linkage(d)


def test_single_item_has_no_merges():
    assert complete_linkage(np.zeros((1, 1))) == [] and leaf_order([], 1) == [0]
    assert math.isclose(dense_distances(np.array([[0.0, 3.0], [4.0, 0.0]]))[0, 1], 5.0)


def test_dense_cells_first_value_and_missing():
    from genefold.operators.matrix import dense_cells

    rows, cols, v, present = dense_cells(np.array(["r2", "r1", "r1", "r2"]), np.array(["b", "a", "a", "a"]),
                                         np.array([5.0, 1.0, 9.0, np.nan]))
    assert list(rows) == ["r1", "r2"] and list(cols) == ["a", "b"]
    assert v.tolist() == [[1.0, 0.0], [0.0, 5.0]]
    assert present.tolist() == [[True, False], [False, True]]


def test_leaf_order_follows_hclust_left_right_rule():
    # Item 1 joins the cluster {0, 2}: a single item goes left of a cluster.
    assert leaf_order([(0, 2, 1.0), (1, 3, 2.0)], 3) == [1, 0, 2]
    # Two clusters: the one formed first goes left, whatever leaves they hold.
    assert leaf_order([(2, 3, 1.0), (0, 1, 1.5), (4, 5, 3.0)], 4) == [2, 3, 0, 1]
    # Two single items: index order.
    assert leaf_order([(0, 1, 1.0)], 2) == [0, 1]
