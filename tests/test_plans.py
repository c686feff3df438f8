"""Physical-plan checks: Python only where intended, no single-partition windows, pushdown to the scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from genefold.plans import (
    catalog,
)

PYTHON_ALLOWED = {"sample_distances", "top_gene_distances", "gene_linkage_heights", "sample_linkage_heights",
                  "heatmap_cluster_order"}
# A global count attached to the top rows runs as a one-row scalar subquery.
SINGLE_PARTITION_ALLOWED = {"search_gene_summaries"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    text = formatted(catalog.mart_query(spark, f"{data_dir}/sf0.001"))
    pushed = [ln for ln in text.splitlines() if ln.startswith("PushedFilters")][0]
    assert "EqualTo(dataset,hsapiens_gene_ensembl)" in pushed and "In(chromosome" in pushed
    schema = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")][0]
    assert "canonical_transcript" not in schema and "description" not in schema
