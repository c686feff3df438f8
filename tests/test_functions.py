"""Scalar column builders."""

from __future__ import annotations

from pyspark.sql import functions as F

from genefold.functions import text
from genefold.functions.lists import render_list


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_species_and_dataset_names(spark):
    rows = [("mus_musculus",), ("canis_lupus_familiaris",), ("homo_sapiens",), (None,)]
    assert one(spark, text.species_name("o"), rows, "o string") == [
        "Mus musculus", "Canis lupus familiaris", "Homo sapiens", None]
    assert one(spark, text.dataset_name("o"), rows, "o string") == [
        "mmusculus_gene_ensembl", "clfamiliaris_gene_ensembl", "hsapiens_gene_ensembl", None]


def test_request_ids_normalise_and_validate(spark):
    rows = [(" ensg00000000011 ",), ("ENSMUSG00000001831",), ("test_error",), ("NA",), ("",), ("ENSG0001",), (None,),
            ("\tENSG00000000011\n",)]
    norm = one(spark, text.normalized_id("i"), rows, "i string")
    assert norm == ["ENSG00000000011", "ENSMUSG00000001831", "TEST_ERROR", "NA", "", "ENSG0001", None,
                    "ENSG00000000011"]
    valid = one(spark, text.is_gene_id(text.normalized_id("i")), rows, "i string")
    assert valid == [True, True, False, False, False, False, False, True]


def test_labels(spark):
    rows = [("Box", "domain", "G1"), (None, "family", "G2"), ("arm", None, "G3")]
    assert one(spark, text.feature_label("n", "t"), rows, "n string, t string, g string") == [
        "Box(domain)", None, None]
    assert one(spark, text.display_label("n", "g"), rows, "n string, t string, g string") == [
        "Box / G1", "G2", "arm / G3"]


def test_file_safe_ids_round_trip_first_colon(spark):
    rows = [("GO:0000003",), ("GO:1:2",)]
    enc = one(spark, text.file_safe_id("i"), rows, "i string")
    assert enc == ["GO_0000003", "GO_1_2"]
    dec = one(spark, text.decode_file_safe_id(text.file_safe_id("i")), rows, "i string")
    assert dec == ["GO:0000003", "GO:1_2"]


def test_positional_update_and_floor_mod(spark):
    values = [1, 2, 3, 41, 5, 61, 7, 45, 21, 3, 7, 8, 11]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "pos int, v long")
    updated = df.select("pos", F.when(F.pmod(F.col("pos") - 1, F.lit(2)) == 0, 2 * F.col("v") + 7).otherwise(
        F.col("v")).alias("u")).orderBy("pos")
    assert [r.u for r in updated.collect()] == [9, 2, 13, 41, 17, 61, 21, 45, 49, 3, 21, 8, 29]
    mods = df.select("pos", text.floor_mod("v", 7).alias("m")).orderBy("pos")
    assert [r.m for r in mods.collect()] == [1, 2, 3, 6, 5, 5, 0, 3, 0, 3, 0, 1, 4]
    neg = spark.createDataFrame([(-7,), (7,), (-1,)], "v long")
    assert [r[0] for r in neg.select(text.floor_mod("v", 3)).collect()] == [2, 1, 2]
    assert [r[0] for r in neg.select(text.floor_div("v", 3)).collect()] == [-3, 2, -1]


def test_paste_helpers(spark):
    df = spark.createDataFrame([("test ", "with ", "32")], "a string, b string, c string")
    assert df.select(text.paste_capitalized("a", "b", "c")).first()[0] == "Test With 32"
    files = spark.createDataFrame([("file5",), ("File2",)], "f string")
    fixed = files.select(text.paste(F.regexp_replace("f", "^f", "F"), F.lit("2021"), sep="_"))
    assert [r[0] for r in fixed.collect()] == ["File5_2021", "File2_2021"]
    assert files.select(text.overwrite_at("f", 1, "F")).first()[0] == "File5"


def test_r_text_forms(spark):
    cases = [(32.0, "32"), (100000.0, "1e+05"), (123456.0, "123456"), (0.1, "0.1"), (1 / 3, "0.333333333333333"),
             (1e-4, "1e-04"), (0.0001234, "0.0001234"), (1e15, "1e+15"), (-2.5, "-2.5"), (0.0, "0"),
             (10000.0, "10000"), (1e300, "1e+300"), (float("nan"), "NaN"), (float("-inf"), "-Inf"), (None, "NA"),
             (0.1 + 0.2, "0.3"), (-0.000012, "-1.2e-05"), (1e5 + 1, "100001")]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    assert [r[0] for r in df.select(text.r_text("x", "double")).collect()] == [want for _, want in cases]
    flags = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in flags.select(text.r_text("b", "boolean")).collect()] == ["TRUE", "FALSE", "NA"]
    row = spark.createDataFrame([("test ", "with ", 32.0, None)], "a string, b string, c double, d boolean")
    assert row.select(text.paste_capitalized("a", "b", "c", types={2: "double"})).first()[0] == "Test With 32"
    assert row.select(text.paste("c", "d", sep="-", types={0: "double", 1: "boolean"})).first()[0] == "32-NA"


def test_log_is_null_for_non_positive(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-2.0,), (3.0,)], "x double")
    got = [r[0] for r in df.select(text.log_plus("x", 2.0, 1.0)).collect()]
    assert got[:2] == [0.0, 1.0] and got[2] is None and abs(got[3] - 2.0) < 1e-12


def test_render_list(spark):
    df = spark.createDataFrame([(["GO:1", "GO:2"],), (None,)], "a array<string>")
    assert [r[0] for r in df.select(render_list("a")).collect()] == ["['GO:1', 'GO:2']", None]
