"""Vector operators, list splitting and JSON id/record extraction on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from genefold.functions.lists import split_list
from genefold.operators.vectors import positions_where, recode, to_long, update_positions, zip_by_position
from genefold.sources.payloads import json_records, ranked_ids


def vector(spark, values, kind="string"):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"pos int, value {kind}")


def ordered(df, col="value"):
    return [r[col] for r in df.orderBy("pos").collect()]


def test_recode_and_positions(spark):
    veg = vector(spark, ["apple", "orange", "mango", "lemon", "cabage", "carrot", "onion", None])
    assert ordered(positions_where(veg, F.col("value") == "mango"), "pos") == [3]
    fixed = recode(veg, "value", {"mango": "pear", "cabage": "cabbage"})
    assert ordered(fixed) == ["apple", "orange", "pear", "lemon", "cabbage", "carrot", "onion", None]
    assert ordered(recode(veg, "value", {})) == ordered(veg)


def test_update_every_other_position(spark):
    v = vector(spark, [1, 2, 3, 41, 5, 61, 7, 45, 21, 3, 7, 8, 11], "int")
    out = update_positions(v, "value", F.col("value") * 2 + 7, start=1, step=2)
    assert ordered(out) == [9, 2, 13, 41, 17, 61, 21, 45, 49, 3, 21, 8, 29]
    one = update_positions(v, "value", F.lit(0), at=[4])
    assert ordered(one)[:5] == [1, 2, 3, 0, 5]


def test_zip_by_position_multiplies_elementwise(spark):
    z = zip_by_position({"a": vector(spark, [1, 2, 3, 4], "int"), "b": vector(spark, [3, 4, 2, 4], "int")})
    assert [r.a * r.b for r in z.orderBy("pos").collect()] == [3, 8, 6, 16]
    ragged = zip_by_position({"a": vector(spark, [1, 2], "int"), "b": vector(spark, [5], "int")})
    assert [(r.pos, r.a, r.b) for r in ragged.orderBy("pos").collect()] == [(1, 1, 5), (2, 2, None)]


def test_to_long_melts_columns(spark):
    df = spark.createDataFrame([("r1", 1.0, 2.0), ("r2", None, 4.0)], "row_id string, A double, B double")
    cells = {(r.row_id, r.col_id): r.value for r in to_long(df, ["row_id"], ["A", "B"]).collect()}
    assert cells == {("r1", "A"): 1.0, ("r1", "B"): 2.0, ("r2", "A"): None, ("r2", "B"): 4.0}


def test_split_list(spark):
    df = spark.createDataFrame([(" a; b;c ",), ("x|y",), (None,), ("",)], "s string")
    got = [r.p for r in df.select(split_list("s").alias("p")).collect()]
    assert got == [["a", "b;c"], ["x|y"], None, [""]]
    pipes = [r.p for r in df.select(split_list("s", "|").alias("p")).collect()]
    assert pipes[1] == ["x", "y"]
    chars = [r.p for r in df.select(split_list("s", "").alias("p")).collect()]
    assert chars[1] == ["x", "|", "y"] and chars[3] == []


def test_ranked_ids_first_link_set_only(spark):
    # Made-up responses: two link sets (only the first counts), an empty list and broken text.
    bodies = [
        ("g1", '{"linksets": [{"linksetdbs": [{"links": ["11", "12"]}, {"links": ["99"]}]}]}'),
        ("g2", '{"linksets": [{"linksetdbs": [{"links": []}]}]}'),
        ("g3", '{"linksets": [{"linksetdbs": [{"links": ["31"'),
    ]
    df = spark.createDataFrame(bodies, "gene string, body string")
    rows = df.select(F.inline(ranked_ids("body", "linksets[0].linksetdbs[0].links", "gene")))
    assert sorted(tuple(r) for r in rows.collect()) == [("g1", 1, "11"), ("g1", 2, "12")]
    hits = spark.createDataFrame([("t", '{"esearchresult": {"idlist": ["7", "5"]}}')], "k string, body string")
    got = hits.select(F.inline(ranked_ids("body", "esearchresult.idlist", "k"))).collect()
    assert [(r.rank, r.id) for r in got] == [(1, "7"), (2, "5")]


def test_json_records_to_rows(spark):
    # Made-up mart output: a record array, an empty array and a non-array body.
    bodies = [("q1", '[{"ensembl_id": "G1", "go_id": "GO:1"}, {"ensembl_id": "G1", "go_id": null}]'),
              ("q2", "[]"), ("q3", '{"error": "timeout"}')]
    df = spark.createDataFrame(bodies, "q string, body string")
    rows = df.select("q", F.inline_outer(json_records("body", "ensembl_id STRING, go_id STRING")))
    got = sorted((r.q, r.ensembl_id, r.go_id or "") for r in rows.where(F.col("ensembl_id").isNotNull()).collect())
    assert got == [("q1", "G1", ""), ("q1", "G1", "GO:1")]
