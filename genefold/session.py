"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from runtime
# sizes (broadcasting a side only when its measured size is under the
# threshold), splits skewed shuffle partitions and coalesces tiny ones.  Stream
# state (one current payload per key) lives in RocksDB on local disk with
# changelog checkpoints, not in executor memory.
SCALE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "genefold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (UI off, UTC clock), plus ``conf``."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**SCALE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, stored tables written by default and lineage cuts go
    there, so they survive the loss of any executor.  A cluster must name the
    folder; only a local session without the setting gets a fresh temporary
    folder (and the setting pointing at it).
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables and checkpoints")
    root = tempfile.mkdtemp(prefix="genefold-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([work_root(spark), "genefold", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared work folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)
