"""Order-dependent picks on hand-built inputs."""

from __future__ import annotations

from genefold.operators.ranking import first_n_per_key, pick_per_key, position_in_list, rows_at_max, suffix_repeats
from genefold.plans.catalog import preferred_accessions


def test_pick_first_and_last(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "b"), ("k", 3, "c"), ("j", 2, "d")], "k string, r int, v string")
    last = {r.k: r.v for r in pick_per_key(df, ["k"], ["r", "v"], last=True).collect()}
    first = {r.k: r.v for r in pick_per_key(df, ["k"], ["r", "v"]).collect()}
    assert last == {"k": "c", "j": "d"} and first == {"k": "a", "j": "d"}


def test_first_n_per_key(spark):
    df = spark.createDataFrame([("k", i, str(i)) for i in range(30)] + [("j", 1, "x")], "k string, r int, v string")
    got = first_n_per_key(df, ["k"], ["r"], 20, rank_col="rank")
    rows = got.where("k = 'k'").orderBy("rank").collect()
    assert [r.r for r in rows] == list(range(20)) and [r["rank"] for r in rows] == list(range(1, 21))


def test_suffix_every_repeat_after_the_first(spark):
    chrs = "chr1 chr3 chr3 chr4 chr5 chr1 chr2 chr3 chr4 chr7 chr7 chr4".split()
    df = spark.createDataFrame([("o", i + 1, c) for i, c in enumerate(chrs)], "o string, pos int, c string")
    got = suffix_repeats(df, ["o"], "c", "pos", "label").orderBy("pos").collect()
    assert [r.pos for r in got if r.label.endswith("_b")] == [3, 6, 8, 9, 11, 12]
    assert got[11].label == "chr4_b"


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([("e", "a", 5.0), ("e", "b", 5.0), ("e", "c", 1.0), ("f", "d", 0.0)],
                               "e string, g string, m double")
    got = {(r.e, r.g) for r in rows_at_max(df, ["e"], "m", "max_m").collect()}
    assert got == {("e", "a"), ("e", "b"), ("f", "d")}


def test_order_by_list_positions(spark):
    keys = spark.createDataFrame([(1, "G2"), (2, "G1"), (3, "G2")], "pos int, id string")
    df = spark.createDataFrame([("G1",), ("G2",), ("X",), (None,)], "id string")
    got = {r.id: r.p for r in position_in_list(df, "id", keys, "id", "pos", "p").collect()}
    assert got == {"G1": 2, "G2": 1, "X": 0, None: 0}


def test_preferred_accession_tiers(spark):
    catalog = spark.createDataFrame([("G1", "T1"), ("G2", "T2"), ("G3", None), ("G4", "T4")],
                                    "ensembl_id string, canonical_transcript string")
    reviewed, plain = "UniProtKB reviewed (Swiss-Prot)", "UniProtKB unreviewed (TrEMBL)"
    hits = [("A1", "T1", False, plain, 1), ("A2", "T1", None, reviewed, 2), ("A3", "T1", False, reviewed, 3),
            ("B1", "T2", False, plain, 1), ("B2", "T2", False, reviewed, 2), ("B3", "T2", False, reviewed, 3),
            ("B4", "T2", True, plain, 4),
            ("D2", "T4", False, plain, 2), ("D1", "T4", False, plain, 2)]
    proteins = spark.createDataFrame(hits, "uniprot_id string, transcript_id string, is_canonical boolean, "
                                           "entry_type string, rank int")
    got = {r.ensembl_id: r.uniprot_id for r in preferred_accessions(catalog, proteins).collect()}
    assert got == {"G1": "A3", "G2": "B4", "G3": None, "G4": "D1"}
