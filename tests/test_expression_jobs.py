"""Expression jobs on a small made-up experiment set with odd shapes (one sample, one gene, missing cells)."""

from __future__ import annotations

import pytest

from genefold.plans.expression import (
    approx_medians,
    cluster_order,
    heatmap_cells,
    linkage_heights,
    ordered_samples,
    rejected_cells,
    sample_pair_distances,
    top_gene_pair_distances,
    valid_cells,
    wide_matrix,
)


@pytest.fixture
def tables(spark):
    samples = spark.createDataFrame(
        [("s1", "E1", 1, "c1", "untrt"), ("s2", "E1", 2, None, "trt"), ("s3", "E1", 3, "c0", "trt"),
         ("s4", "E1", 4, "c0", "Untrt "), ("t1", "E2", 1, "c9", "trt")],
        "sample_id string, experiment_id string, pos int, cell string, dex string",
    )
    counts = spark.createDataFrame(
        [("g1", "s1", 10), ("g1", "s2", 0), ("g1", "s3", 5), ("g1", "s4", 7),
         ("g2", "s1", 1), ("g2", "s2", 100), ("g2", "s3", None), ("g2", "s4", 3),
         ("g3", "s1", 4), ("g3", "s2", 4), ("g3", "s3", 4), ("g3", "s4", 4),
         ("g1", "t1", 3), ("g1", "zz", 5)],
        "gene_id string, sample_id string, read_count long",
    )
    catalog = spark.createDataFrame([("g1", "One"), ("g2", None)], "ensembl_id string, gene_symbol string")
    return counts, samples, catalog


def test_rejects_and_order(tables):
    counts, samples, _ = tables
    reasons = {(r.gene_id, r.sample_id): r.reason for r in rejected_cells(counts, samples).collect()}
    assert reasons == {("g2", "s3"): "missing count", ("g1", "zz"): "unknown sample"}
    order = {r.sample_id: r.col_pos for r in ordered_samples(samples).collect()}
    assert order == {"s4": 1, "s3": 2, "s2": 3, "s1": 4, "t1": 1}


def test_heatmap_table(tables):
    counts, samples, catalog = tables
    cells = valid_cells(counts, samples)
    rows = heatmap_cells(cells, samples, catalog).collect()
    genes = {(r.gene_id, r.gene_rank, r.label) for r in rows}
    assert genes == {("g2", 1, "g2"), ("g1", 2, "One / g1"), ("g3", 3, "g3")}
    assert all(r.z is None for r in rows if r.gene_id == "g3")
    assert {r.experiment_id for r in rows} == {"E1"}


def test_distances_and_clustering_run_on_edge_shapes(tables):
    counts, samples, _ = tables
    cells = valid_cells(counts, samples)
    d = {(r.sample_a, r.sample_b): r.genes for r in sample_pair_distances(cells, blocks=2).collect()}
    assert d[("s1", "s3")] == 2 and d[("s1", "s2")] == 3 and len(d) == 6
    assert top_gene_pair_distances(cells, samples).count() == 3
    heights = linkage_heights(cells, samples, "sample").orderBy("step").collect()
    assert [r.step for r in heights] == [1, 2, 3]
    assert linkage_heights(cells, samples, "gene").count() == 2
    order = cluster_order(cells, samples).collect()
    assert sorted(r.item_id for r in order if r.axis == "sample") == ["s1", "s2", "s3", "s4"]


def test_wide_matrix_aligns_values_to_sample_order(tables):
    counts, samples, catalog = tables
    cells = valid_cells(counts, samples)
    rows = {(r.experiment_id, r.gene_id): r for r in wide_matrix(cells, samples, catalog).collect()}
    g2 = rows[("E1", "g2")]
    assert g2.sample_ids == ["s4", "s3", "s2", "s1"] and g2.values == [3.0, None, 100.0, 1.0]
    assert rows[("E2", "g1")].values == [3.0] and rows[("E1", "g1")].label == "One / g1"


def test_approx_median_is_an_observed_value_within_rank_error(spark):
    values = [(i * 7919) % 1000 for i in range(2001)]
    df = spark.createDataFrame([("E", "g", float(v)) for v in values], "experiment_id string, gene_id string, value double")
    r = approx_medians(df).first()
    ordered = sorted(values)
    assert r.n == 2001 and r.approx_median in values
    lo = sum(1 for v in ordered if v < r.approx_median)
    hi = sum(1 for v in ordered if v <= r.approx_median)
    assert lo - 0.01 * 2001 <= 2001 / 2 <= hi + 0.01 * 2001
