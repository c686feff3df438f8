"""The word index against a plain comparison of words."""

from __future__ import annotations

import re

from genefold.plans.search_forms import form_hits

GENES = [("TP53", "homo_sapiens"), ("tp53", "homo_sapiens"), ("NKX2-5", "homo_sapiens"), ("A.C", "mus_musculus"), ("--", "homo_sapiens"),
         ("homo", "homo_sapiens"), (None, "homo_sapiens"), ("X", None), ("kinase", "mus_musculus"), ("absent1", "homo_sapiens"), ("TP53", "homo_sapiens")]
RECORDS = [
    ("10", "TP53", "Homo sapiens", "Guards the genome.", 2), ("2", "Tp53", "homo sapiens", None, 2), ("3", "ABC", "Mus musculus", "a (c) kinase", 1),
    ("4", "NKX2-5", "Homo sapiens", "heart; 5 copies of NKX2", 9), ("5", None, "Homo sapiens", "TP53-like, not tp530", 1), ("6", "A.C", "Mus musculus", "", 7),
    ("7", "--", "Homo sapiens", "--", 1), ("8", "AxC", "Mus musculus", None, 1), ("tp53", "other", "Danio rerio", None, 1)]


def words(*texts) -> set[str]:
    return set(re.findall(r"[^\W_]+", " ".join(t for t in texts if t).lower()))


def test_hits_equal_a_plain_comparison(spark):
    genes = spark.createDataFrame([(f"g{i}", *g) for i, g in enumerate(GENES)], "ensembl_id string, gene_symbol string, organism string")
    records = spark.createDataFrame(RECORDS, "entrez_id string, gene_symbol string, organism string, summary string, rank int")
    got = {(r.gene_symbol, r.organism, r.form): (r.total, r.first_id) for r in form_hits(genes, records).collect()}
    expected = {}
    for symbol, organism in {g for g in GENES if None not in g}:
        name = organism.replace("_", " ")
        sought, both = words(symbol), words(symbol, name)
        tests = {
            "fields": lambda r: r[1] is not None and r[1].lower() == symbol.lower() and r[2].lower() == name,
            "free": lambda r: bool(sought) and both <= words(*r[:4]),
            "symbol": lambda r: bool(sought) and sought <= words(*r[:4]),
        }
        for form, meets in tests.items():
            hits = sorted((r[4], r[0]) for r in RECORDS if meets(r))
            expected[symbol, organism, form] = (len(hits), hits[0][1] if hits else None)
    assert got == expected
    assert form_hits(genes.limit(0), records).count() == 0
