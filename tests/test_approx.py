"""Approximate statistics stay within their stated error bounds against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from genefold.plans.catalog import approx_genes_per_term, term_gene_counts
from genefold.plans.expression import approx_gene_medians, load_expression_cells


def test_genes_per_term_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = approx_genes_per_term(spark, folder)
    exact = term_gene_counts(spark, folder).select("go_id", F.col("links").alias("exact_links"), "genes")
    for r in approx.join(exact, "go_id", "full").collect():
        assert r.links == r.exact_links
        if r.genes >= 1000:
            assert abs(r.approx_genes - r.genes) <= 0.05 * r.genes
        else:
            assert abs(r.approx_genes - r.genes) <= 50


def test_gene_medians_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cells = load_expression_cells(spark, folder)
    approx = approx_gene_medians(spark, folder)
    ranks = cells.join(approx, ["experiment_id", "gene_id"]).groupBy("experiment_id", "gene_id", "n").agg(
        F.sum(F.when(F.col("value") < F.col("approx_median"), 1).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("value") <= F.col("approx_median"), 1).otherwise(0)).alias("upto"),
        F.sum(F.when(F.col("value") == F.col("approx_median"), 1).otherwise(0)).alias("hits"),
    )
    for r in ranks.collect():
        assert r.hits >= 1
        assert r.below - 0.01 * r.n <= r.n / 2 <= r.upto + 0.01 * r.n
