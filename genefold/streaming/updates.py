"""An update log for streaming aggregations without a transactional table format.

A stateful aggregation in ``update`` mode emits, per micro-batch, the new
value of every key it touched.  ``write_update_batch`` stores those rows under
``batch_id=<n>``; replaying a batch after a failure overwrites the same folder,
so the log is exactly-once together with the query's checkpoint.  Readers take
the row of the highest batch per key.

The log grows by one folder per batch.  ``compact_updates`` writes the latest
row per key through batch n as a snapshot under ``<log>_compacted/through=<n>``
and, once that write has committed, appends n to ``<log>_snapshots``.  Readers
take the newest listed snapshot and only the batches after it, both chosen by
partition pruning, so reading stays proportional to the keys plus the recent
batches however long the stream has run; a snapshot that is still being
written, or whose writer failed, is never listed and never read.  Nothing is
deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_update_batch(path: str):
    """A ``foreachBatch`` function appending a micro-batch's updated keys to the log at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _read(spark: SparkSession, path: str, schema: str | None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def _versions(spark: SparkSession, path: str, schema: str | None) -> DataFrame | None:
    """Snapshot rows and later log rows with a common ``_version`` (snapshot: its batch, log: batch_id)."""
    log = _read(spark, path, None if schema is None else f"{schema}, batch_id BIGINT")
    listed = _read(spark, f"{path}_snapshots", "through BIGINT")
    if listed is None:
        return None if log is None else log.withColumnRenamed("batch_id", "_version")
    newest = listed.select(F.max("through")).scalar()
    snaps = spark.read.schema(f"{schema}, through BIGINT") if schema is not None else spark.read
    base = snaps.parquet(f"{path}_compacted").where(F.col("through") == newest).withColumnRenamed("through", "_version")
    if log is None:
        return base
    recent = log.where(F.col("batch_id") > newest).withColumnRenamed("batch_id", "_version")
    return base.unionByName(recent)


def latest_updates(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The latest logged row per key (from the newest snapshot and the batches after it)."""
    rows = _versions(spark, path, schema)
    if rows is None:
        raise FileNotFoundError(f"no update log at {path}")
    values = [c for c in rows.columns if c not in keys and c != "_version"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_version").alias("_v"))
    return latest.select(*keys, "_v.*")


def compact_updates(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> int | None:
    """Snapshot the latest row per key through the newest logged batch and list it; returns that batch id.

    The snapshot folder is replaced if it exists, and listed only after its
    write has committed, so a compaction that stopped half-way is simply run
    again.
    """
    log = _read(spark, path, None if schema is None else f"{schema}, batch_id BIGINT")
    if log is None:
        return None
    through = int(log.select(F.max("batch_id")).first()[0])
    listed = _newest_snapshot(spark, path)
    if listed is not None and listed >= through:
        return listed
    rows = _versions(spark, path, schema).where(F.col("_version") <= through)
    values = [c for c in rows.columns if c not in keys and c != "_version"]
    snapshot = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_version").alias("_v")).select(*keys, "_v.*")
    snapshot.write.mode("overwrite").parquet(f"{path}_compacted/through={through}")
    spark.createDataFrame([(through,)], "through BIGINT").coalesce(1).write.mode("append").parquet(
        f"{path}_snapshots"
    )
    return through


def _newest_snapshot(spark: SparkSession, path: str) -> int | None:
    listed = _read(spark, f"{path}_snapshots", "through BIGINT")
    if listed is None:
        return None
    newest = listed.select(F.max("through")).first()[0]
    return None if newest is None else int(newest)


def compact_if_due(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None,
                   every: int = 20) -> int | None:
    """Compact the log once ``every`` or more batches have been written since the newest snapshot."""
    log = _read(spark, path, None if schema is None else f"{schema}, batch_id BIGINT")
    if log is None:
        return None
    newest = _newest_snapshot(spark, path)
    recent = log if newest is None else log.where(F.col("batch_id") > newest)
    if recent.select("batch_id").distinct().count() < every:
        return newest
    return compact_updates(spark, path, keys, schema)
