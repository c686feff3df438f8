"""Jobs return every record: no hidden limits, whole tables as stream input, any root folder name."""

from __future__ import annotations

import os

import pytest

from genefold.plans.catalog import search_records
from genefold.plans.expression import wide_matrix
from genefold.sources.json_tree import read_payload_tree
from genefold.sources.tables import SCHEMAS, Tables
from genefold.streaming.payload_ingest import stream_payload_ingest
from genefold.streaming.request_runs import stream_request_runs


@pytest.fixture(scope="module")
def one_gene(spark, tmp_path_factory):
    """Made-up tables: one gene with 30 summary records and 30 papers on each."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "gene_catalog": [("ENSG1", "ABC1", "homo_sapiens", None, None, "1", 1, 1, 2, "hsapiens_gene_ensembl", None)],
        "summary_catalog": [(str(i), "ABC1", "Homo sapiens", "9606", None, None, None, 1, f"a kinase (type {i})", i) for i in range(30)],
        "protein_catalog": [("P1", "ABC1", "Homo sapiens", None, True, "reviewed (Swiss-Prot)", 1)],
        "paper_links": [(str(i), f"{i}-{j}", j) for i in range(30) for j in range(30)],
    }
    for name in ("gene_catalog", "summary_catalog", "protein_catalog", "paper_links", "papers", "raw_payloads", "term_links", "term_catalog"):
        spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_search_terms(spark, one_gene):
    records = Tables(spark, one_gene).summary_catalog
    found = search_records(records, [("gene_symbol", "abc1"), ("taxon_id", "9606"), (None, "KINASE")]).collect()
    assert len(found) == 20 and found[0]["total"] == 30
    assert [r["entrez_id"] for r in search_records(records, [(None, "(type 7)")]).collect()] == ["7"]
    assert search_records(records, [(None, "k.nase")]).count() == 0


def test_streams_read_folders_and_replaced_tables(spark, data_dir, scratch):
    source = Tables(spark, f"{data_dir}/sf0.001")
    for parts, share in ((3, "pos % 2 = 0"), (2, "true")):
        source.gene_requests.filter(share).repartition(parts).write.mode("overwrite").parquet(f"{scratch}/gene_requests.parquet")
        assert stream_request_runs(spark, scratch).agg({"requests": "sum"}).first()[0] == source.gene_requests.filter(share).count()
    source.raw_payloads.repartition(3).write.parquet(f"{scratch}/raw_payloads.parquet")
    assert stream_payload_ingest(spark, scratch).count() == stream_payload_ingest(spark, f"{data_dir}/sf0.001").count() > 0


@pytest.mark.parametrize("name", ["1", "go"])
def test_payload_tree_under_any_root(spark, scratch, name):
    root = f"{scratch}/{name}"
    os.makedirs(f"{root}/go/ENSG00000000011")
    for path in ("go/ENSG00000000011/GO_1.json", "deep.json"):
        with open(f"{root}/{path}", "w") as file:
            file.write("{}")
    rows = {(r["source"], r["gene_key"], r["record_key"]) for r in read_payload_tree(spark, root, ["go"]).collect()}
    assert rows == {("go", "ENSG00000000011", "GO_1"), ("", "", "")}


def test_wide_matrix_fills_gaps(spark):
    samples = spark.createDataFrame([(s, "e", i, None, "trt") for i, s in enumerate("abcd")], SCHEMAS["expression_samples"])
    cells = spark.createDataFrame([("e", "g1", "a", 1.0), ("e", "g1", "d", 4.0), ("e", "g2", "b", 0.0)], "experiment_id string, gene_id string, sample_id string, value double")
    catalog = spark.createDataFrame([], SCHEMAS["gene_catalog"])
    got = {r["gene_id"]: r["values"] for r in wide_matrix(cells, samples, catalog).collect()}
    assert got == {"g1": [1.0, None, None, 4.0], "g2": [None, 0.0, None, None]}
