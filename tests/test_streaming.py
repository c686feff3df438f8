"""Streaming jobs equal their batch counterparts under any file order, batch split and restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from genefold.plans.requests import validate_requests
from genefold.sources.payloads import classify, latest_payloads
from genefold.sources.tables import read_table
from genefold.streaming.payload_ingest import quarantine_table, run_ingest
from genefold.streaming.request_runs import run_request_totals


def split_table(df, out: str, parts: int, key: str) -> list[str]:
    """Write ``df`` as ``parts`` files in a shuffled order of ``key`` (later files hold older and newer rows)."""
    bucket = F.pmod(F.xxhash64(key), F.lit(parts))
    paths = []
    for i in range(parts):
        path = f"{out}/part{i}"
        df.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def test_payload_stream_equals_batch_with_restart(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/odd", "raw_payloads")
    landing = f"{scratch}/landing"
    split_table(raw, f"{scratch}/staged", 4, "payload_id")
    staged = [spark.read.parquet(f"{scratch}/staged/part{i}") for i in range(4)]
    store = f"{scratch}/store"
    keys = ["source", "gene_key", "record_key"]
    # First two files land, the stream runs and stops.
    for i in (0, 1):
        staged[i].coalesce(1).write.mode("append").parquet(landing)
    run_ingest(spark, landing, store, max_files_per_trigger=1)
    # The rest land (including late rows for keys already seen); the stream resumes.
    for i in (2, 3):
        staged[i].coalesce(1).write.mode("append").parquet(landing)
    # Compacting every two batches, the current table is read from a snapshot plus later batches.
    got = run_ingest(spark, landing, store, max_files_per_trigger=1, compact_every=2)
    expected = latest_payloads(raw)
    cols = [*keys, "payload_id", "fetched_at", "body", "versions"]
    assert rows(got.select(*cols), keys) == rows(expected.select(*cols), keys)
    # A rerun with nothing new neither loses nor double counts.
    again = run_ingest(spark, landing, store)
    assert rows(again.select(*cols), keys) == rows(expected.select(*cols), keys)
    unreadable = classify(raw).where(F.col("status") == "unreadable")
    assert sorted(r.payload_id for r in quarantine_table(spark, store).collect()) == sorted(
        r.payload_id for r in unreadable.collect()
    )


def test_request_stream_equals_batch(spark, data_dir, scratch):
    reqs = read_table(spark, f"{data_dir}/odd", "gene_requests")
    landing = f"{scratch}/landing"
    for i, path in enumerate(split_table(reqs, f"{scratch}/staged", 3, "request_id")):
        spark.read.parquet(path).write.mode("append").parquet(landing)
        if i == 0:
            run_request_totals(spark, landing, f"{scratch}/store", max_files_per_trigger=1)
    got = run_request_totals(spark, landing, f"{scratch}/store", max_files_per_trigger=1, compact_every=2)
    v = validate_requests(reqs)
    expected = v.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(F.when(F.col("is_valid"), F.col("normalized_id"))).alias("distinct_valid"),
        F.sum(F.when(F.col("is_valid"), 0).otherwise(1)).cast("bigint").alias("invalid"),
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"),
    )
    cols = ["run_id", "requests", "distinct_valid", "invalid", "first_at", "last_at"]
    assert rows(got.select(*cols), ["run_id"]) == rows(expected.select(*cols), ["run_id"])
