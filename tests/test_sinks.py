"""Writers: the idempotent payload upsert, per-run text files and stored reports."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from genefold.plans.requests import request_validation, write_request_lists
from genefold.sources.payloads import latest_payloads
from genefold.sources.sinks import append_to_ledger, merge_current_payloads, write_text_per_group
from genefold.sources.tables import read_table


def sorted_rows(df):
    return sorted(tuple(r) for r in df.select("source", "gene_key", "record_key", "payload_id", "versions").collect())


def test_upsert_is_idempotent_and_resumes(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/odd", "raw_payloads")
    first = raw.where(F.col("payload_id") % 2 == 0)
    store = f"{scratch}/store"
    merge_current_payloads(spark, first, store)
    # Re-delivery: the first half again plus the rest; then the whole input once more.
    merge_current_payloads(spark, raw, store)
    again = merge_current_payloads(spark, raw, store)
    assert sorted_rows(again) == sorted_rows(latest_payloads(raw))


def test_upsert_stopped_after_the_ledger_write_finishes_on_rerun(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/odd", "raw_payloads")
    store = f"{scratch}/store"
    merge_current_payloads(spark, raw.where(F.col("payload_id") % 3 == 0), store)
    # A merge that wrote the ledger and stopped before updating the current table.
    append_to_ledger(spark, raw.where(F.col("payload_id") % 3 == 1), f"{store}/ledger")
    done = merge_current_payloads(spark, raw, store)
    assert sorted_rows(done) == sorted_rows(latest_payloads(raw))


def test_text_per_group_has_header_then_ordered_lines(spark, scratch):
    lines = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (2, 2, "x"), (1, 2, "b")], "g long, pos int, line string")
    write_text_per_group(lines, f"{scratch}/out", "g", ["pos"], "HEADER")
    for g, expected in ((1, ["HEADER", "a", "b", "c"]), (2, ["HEADER", "x"])):
        (file,) = glob.glob(f"{scratch}/out/g={g}/part-*")
        assert open(file).read().splitlines() == expected


def test_request_lists_split(spark, data_dir, scratch):
    validated = request_validation(spark, f"{data_dir}/odd")
    write_request_lists(validated, scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    good = spark.read.parquet(f"{scratch}/keys")
    assert bad.count() + good.count() == validated.count()
    assert bad.where("is_valid").count() == 0 and os.path.isdir(f"{scratch}/keys")


def test_save_table_replaces_and_drops(spark, scratch):
    from genefold.sources.sinks import drop_tables, save_table

    first = spark.createDataFrame([("G1", 1)], "ensembl_id string, strand int")
    stored = save_table(spark, first, "annotation_scratch.genes", location=f"{scratch}/db")
    assert [tuple(r) for r in stored.collect()] == [("G1", 1)]
    second = spark.createDataFrame([("G2", -1), ("G3", None)], "ensembl_id string, strand int")
    again = save_table(spark, second, "annotation_scratch.genes")
    assert sorted(r.ensembl_id for r in again.collect()) == ["G2", "G3"]
    assert again.schema.simpleString() == "struct<ensembl_id:string,strand:int>"
    drop_tables(spark, ["annotation_scratch.genes", "annotation_scratch.missing"])
    assert not spark.catalog.tableExists("annotation_scratch.genes")
