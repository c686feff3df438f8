"""Streaming request totals per run: requests, distinct valid ids, invalid ids, first and last time.

Two checkpointed streaming queries: one aggregates counts and times per run;
the other de-duplicates valid (run, id) pairs (streaming deduplication keeps
one state entry per pair) and counts them per run.  Both log updated runs per
micro-batch; the read side joins the latest totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from genefold.functions.text import is_gene_id, normalized_id
from genefold.session import fresh_work_path
from genefold.sources.tables import SCHEMAS, stream_path
from genefold.streaming.updates import compact_if_due, latest_updates, write_update_batch

TOTALS_SCHEMA = "run_id BIGINT, requests BIGINT, invalid BIGINT, first_at TIMESTAMP, last_at TIMESTAMP"
DISTINCT_SCHEMA = "run_id BIGINT, distinct_valid BIGINT"


def request_stream(spark: SparkSession, source_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["gene_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_run_totals(requests: DataFrame, store: str) -> list[StreamingQuery]:
    norm = requests.withColumn("normalized_id", normalized_id("requested_id")).withColumn(
        "is_valid", is_gene_id(F.col("normalized_id"))
    )
    totals = norm.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(~F.col("is_valid"), 1).otherwise(0)).cast("bigint").alias("invalid"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    distinct_valid = (
        norm.where("is_valid").select("run_id", "normalized_id").dropDuplicates(["run_id", "normalized_id"])
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_valid"))
    )
    out = []
    for name, df in (("totals", totals), ("distinct_valid", distinct_valid)):
        out.append(
            df.writeStream.outputMode("update")
            .foreachBatch(write_update_batch(f"{store}/{name}"))
            .option("checkpointLocation", f"{store}/checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
    return out


def run_totals(spark: SparkSession, store: str) -> DataFrame:
    totals = latest_updates(spark, f"{store}/totals", ["run_id"], TOTALS_SCHEMA)
    valid = latest_updates(spark, f"{store}/distinct_valid", ["run_id"], DISTINCT_SCHEMA)
    joined = totals.join(valid, "run_id", "left")
    return joined.select(
        "run_id", "requests", F.coalesce("distinct_valid", F.lit(0)).cast("bigint").alias("distinct_valid"),
        "invalid", "first_at", "last_at",
    )


def run_request_totals(spark: SparkSession, source_dir: str, store: str,
                       max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Process every request file available now (resuming from checkpoints) and return per-run totals.

    Each update log is compacted once ``compact_every`` batches have piled up since its last snapshot.
    """
    for q in start_run_totals(request_stream(spark, source_dir, max_files_per_trigger), store):
        q.awaitTermination()
    compact_if_due(spark, f"{store}/totals", ["run_id"], TOTALS_SCHEMA, every=compact_every)
    compact_if_due(spark, f"{store}/distinct_valid", ["run_id"], DISTINCT_SCHEMA, every=compact_every)
    return run_totals(spark, store)


def stream_request_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed ``gene_requests`` table into a new store and return per-run totals."""
    return run_request_totals(spark, stream_path(folder, "gene_requests"), fresh_work_path(spark, "streams", "request_runs"))
