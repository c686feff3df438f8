"""JSON payload trees in, R-style text matrices out."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from genefold.plans.expression import write_wide_csv
from genefold.sources.sinks import delimited_lines, labeled_csv_header, labeled_csv_lines


def put(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_labeled_csv_and_delimited_lines(spark):
    df = spark.createDataFrame([("a", 1.5, "x"), ("b", None, 'say "hi"')], "name string, v double, s string")
    lines = [r.line for r in labeled_csv_lines(df, "name", ["v", "s"]).orderBy("name").collect()]
    assert lines == ['"a",1.5,"x"', '"b",NA,"say ""hi"""']
    assert labeled_csv_header(["v", "s"]) == '"","v","s"'
    # Whole doubles are written as R writes them, as in a saved matrix of vectors.
    vectors = spark.createDataFrame([("myvector3a", 1.0, 45.0, 2.0)], "name string, A double, H double, I double")
    assert labeled_csv_lines(vectors, "name", ["A", "H", "I"]).first().line == '"myvector3a",1,45,2'
    chrs = spark.createDataFrame([("chr2", "chr7", "chr7_b")], "a string, b string, c string")
    assert delimited_lines(chrs, ["a", "b", "c"]).first().line == '"chr2" "chr7" "chr7_b"'
    mixed = spark.createDataFrame([("x", 2.0, None)], "a string, b double, c string")
    assert delimited_lines(mixed, ["a", "b", "c"]).first().line == '"x" 2 NA'


def test_wide_csv_per_experiment(spark, scratch):
    wide = spark.createDataFrame(
        [("E1", "g1", "One / g1", ["s2", "s1"], [3.0, None]), ("E1", "g2", "g2", ["s2", "s1"], [1.0, 2.0])],
        "experiment_id string, gene_id string, label string, sample_ids array<string>, values array<double>",
    )
    write_wide_csv(wide, f"{scratch}/wide")
    text = [ln for f in sorted(glob.glob(f"{scratch}/wide/experiment_id=E1/part-*")) for ln in open(f).read().splitlines()]
    assert text == ['"","s2","s1"', '"One / g1",3,NA', '"g2",1,2']
    assert F is not None
