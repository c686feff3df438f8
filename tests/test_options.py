"""Switches of the parsers and lookups, the lower-case summary dialect, and gene cross-references."""

from __future__ import annotations

import datetime as dt


from genefold.functions.text import dataset_name
from genefold.plans.catalog import gene_xref_rows
from genefold.plans.requests import interactions_touching

T0 = dt.datetime(2024, 1, 1)


def payloads(spark, rows):
    return spark.createDataFrame([(i + 1, *r, T0) for i, r in enumerate(rows)],
                                 "payload_id bigint, source string, gene_key string, record_key string, body string, "
                                 "fetched_at timestamp").select("payload_id", "source", "gene_key", "record_key",
                                                                "fetched_at", "body")


def test_interactions_among_requested_only(spark):
    edges = spark.createDataFrame([(1, "A", "B", "x"), (2, "A", "Z", "x"), (3, "Y", "Z", "x"), (4, "B", "B", "x")],
                                  "interaction_id bigint, gene_a string, gene_b string, experimental_system string")
    ids = spark.createDataFrame([("A",), ("B",)], "ensembl_id string")
    assert sorted(r.interaction_id for r in interactions_touching(edges, ids).collect()) == [1, 2, 4]
    only = interactions_touching(edges, ids, include_interactors=False)
    assert sorted(r.interaction_id for r in only.collect()) == [1, 4]


def test_first_initial_dataset_name(spark):
    df = spark.createDataFrame([("Canis lupus familiaris",), ("mus_musculus",), (None,)], "o string")
    got = [tuple(r) for r in df.select(dataset_name("o"), dataset_name("o", all_initials=False)).collect()]
    assert got == [("clfamiliaris_gene_ensembl", "cfamiliaris_gene_ensembl"),
                   ("mmusculus_gene_ensembl", "mmusculus_gene_ensembl"), (None, None)]


def test_gene_xrefs_need_both_kinds(spark):
    catalog = spark.createDataFrame(
        [("G1", "ABC", "homo_sapiens"), ("G2", "DEF", "homo_sapiens"), ("G3", None, "homo_sapiens"),
         ("G4", "ABC", None), ("G5", "ABC", "homo_sapiens")],
        "ensembl_id string, gene_symbol string, organism string",
    )
    summaries = spark.createDataFrame(
        [("11", "ABC", "Homo sapiens", 1), ("12", "ABC", "Homo sapiens", 2), ("21", "DEF", "Homo sapiens", 1)],
        "entrez_id string, gene_symbol string, organism string, rank int",
    )
    proteins = spark.createDataFrame(
        [("P1", "ABC", "Homo sapiens", "UniProtKB reviewed (Swiss-Prot)"),
         ("P1", "ABC", "Homo sapiens", "UniProtKB reviewed (Swiss-Prot)"),
         ("Q2", "DEF", "Homo sapiens", "UniProtKB unreviewed (TrEMBL)"),
         ("P3", "ABC", "Mus musculus", "UniProtKB reviewed (Swiss-Prot)")],
        "uniprot_id string, gene_symbol string, organism string, entry_type string",
    )
    rows = gene_xref_rows(catalog, summaries, proteins).collect()
    got = sorted((r.ensembl_id, r.mart_dataset, r.xref_db or "", r.xref_id or "") for r in rows)
    assert got == [
        ("G1", "hsapiens_gene_ensembl", "EntrezGene", "11"), ("G1", "hsapiens_gene_ensembl", "EntrezGene", "12"),
        ("G1", "hsapiens_gene_ensembl", "Swiss-Prot", "P1"),
        ("G2", "hsapiens_gene_ensembl", "", ""), ("G3", "hsapiens_gene_ensembl", "", ""), ("G4", None, "", ""),
        ("G5", "hsapiens_gene_ensembl", "EntrezGene", "11"), ("G5", "hsapiens_gene_ensembl", "EntrezGene", "12"),
        ("G5", "hsapiens_gene_ensembl", "Swiss-Prot", "P1"),
    ]
