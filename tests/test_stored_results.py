"""Jobs leave what they return, and what they reject, as stored tables and files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from genefold.plans import  expression, requests


def same_rows(a, b) -> bool:
    texts = [df.select(F.to_json(F.struct(*a.columns)).alias("row")) for df in (a, b)]
    return texts[0].exceptAll(texts[1]).isEmpty() and texts[1].exceptAll(texts[0]).isEmpty()


@pytest.mark.parametrize("job", [
    requests.stage_genes,
    expression.expression_heatmap_table])
def test_table_is_stored_and_replaced(spark, data_dir, scratch, job):
    out = f"{scratch}/table"
    for folder in ("sf0.001", "odd"):
        returned = job(spark, f"{data_dir}/{folder}", out)
        assert returned.count() > 0
        assert same_rows(returned, spark.read.parquet(out))


def test_requests_and_routes(spark, data_dir, scratch):
    rows = requests.request_validation(spark, f"{data_dir}/odd", scratch)
    invalid, keys = (spark.read.parquet(f"{scratch}/{name}") for name in ("quarantine", "keys"))
    assert invalid.count() == rows.where("NOT is_valid").count() > 0
    assert keys.count() == rows.where("is_valid").count() > 0
    routes = requests.route_ids_by_prefix(spark, f"{data_dir}/odd", scratch)
    unrouted = spark.read.parquet(f"{scratch}/unrouted")
    assert unrouted.count() == routes.where("dataset IS NULL").count() > 0


def test_cells_by_experiment(spark, data_dir, scratch):
    rows = expression.load_expression_cells(spark, f"{data_dir}/odd", scratch)
    rejected = spark.read.parquet(f"{scratch}/quarantine")
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"missing count", "unknown sample"}
    folders = {p.name for p in Path(scratch, "cells").glob("experiment_id=*")}
    assert len(folders) == rows.select("experiment_id").distinct().count() > 0
