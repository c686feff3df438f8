"""Streaming payload ingest: keep the latest usable payload per key as payloads land.

Rows may arrive in any order and in any batch split.  A stateful streaming
aggregation keeps, per (source, gene_key, record_key), the greatest
``(fetched_at, payload_id)`` among usable rows and the count of all rows; the
bodies stay in the landed files and are joined when the table is read. Because ``max`` is order-independent, a late row (older clock) never
replaces a newer one and nothing is dropped for arriving late -- there is no
watermark.  Unreadable payloads go to a quarantine file sink.  Both queries
checkpoint under the store folder, so a restart resumes without loss or
double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from genefold.session import fresh_work_path
from genefold.sources.payloads import KEY_COLUMNS, payload_status, usable
from genefold.sources.tables import SCHEMAS, stream_path
from genefold.streaming.updates import compact_if_due, latest_updates, write_update_batch

CURRENT_SCHEMA = (
    "source STRING, gene_key STRING, record_key STRING, "
    "cur STRUCT<fetched_at: TIMESTAMP, payload_id: BIGINT>, versions BIGINT"
)


def payload_stream(spark: SparkSession, source_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files (Parquet, ``raw_payloads`` schema) read as a stream."""
    reader = spark.readStream.schema(SCHEMAS["raw_payloads"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_ingest(payloads: DataFrame, store: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the current-payload aggregation and the quarantine sink over a payload stream."""
    winner = F.max(F.when(usable(True), F.struct("fetched_at", "payload_id")))
    current = payloads.groupBy(*KEY_COLUMNS).agg(winner.alias("cur"), F.count(F.lit(1)).alias("versions"))
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    q_current = (
        current.writeStream.outputMode("update")
        .foreachBatch(write_update_batch(f"{store}/current_updates"))
        .option("checkpointLocation", f"{store}/checkpoints/current")
        .trigger(**trigger)
        .start()
    )
    rejects = payloads.where(payload_status("body") == "unreadable")
    q_quarantine = (
        rejects.writeStream.format("parquet")
        .option("checkpointLocation", f"{store}/checkpoints/quarantine")
        .option("path", f"{store}/quarantine")
        .trigger(**trigger)
        .start()
    )
    return [q_current, q_quarantine]


def current_table(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """The current payload table as maintained by the stream, with each payload's body from the landed files.

    A payload that landed twice counts once.
    """
    latest = latest_updates(spark, f"{store}/current_updates", KEY_COLUMNS, CURRENT_SCHEMA)
    current = latest.where(F.col("cur").isNotNull()).select(*KEY_COLUMNS, "cur.payload_id", "cur.fetched_at", "versions")
    bodies = spark.read.schema(SCHEMAS["raw_payloads"]).parquet(source_dir).select("payload_id", "body").dropDuplicates(["payload_id"])
    return current.join(bodies, "payload_id").select(*KEY_COLUMNS, "payload_id", "fetched_at", "body", "versions")


def quarantine_table(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["raw_payloads"]).parquet(f"{store}/quarantine")


def run_ingest(spark: SparkSession, source_dir: str, store: str,
               max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Process every payload file available now (resuming from the checkpoint) and return the current table.

    The update log is compacted once ``compact_every`` batches have piled up
    since its last snapshot.
    """
    queries = start_ingest(payload_stream(spark, source_dir, max_files_per_trigger), store)
    for q in queries:
        q.awaitTermination()
    compact_if_due(spark, f"{store}/current_updates", KEY_COLUMNS, CURRENT_SCHEMA, every=compact_every)
    return current_table(spark, source_dir, store)


def stream_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed ``raw_payloads`` table into a new store and return the resulting current payload table.

    ``run_ingest`` with a store of one's own resumes where the last call stopped.
    """
    return run_ingest(spark, stream_path(folder, "raw_payloads"), fresh_work_path(spark, "streams", "payload_ingest"))
