"""The streaming update log: latest row per key, compaction snapshots and their listing."""

from __future__ import annotations

from genefold.streaming.updates import compact_if_due, compact_updates, latest_updates, write_update_batch

SCHEMA = "k STRING, v BIGINT"


def log_batches(spark, path, batches, start=0):
    write = write_update_batch(path)
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, SCHEMA), start + i)


def latest(spark, path):
    return {r.k: r.v for r in latest_updates(spark, path, ["k"], SCHEMA).collect()}


def test_compaction_keeps_latest_and_later_batches_win(spark, scratch):
    path = f"{scratch}/log"
    log_batches(spark, path, [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]])
    before = latest(spark, path)
    assert compact_updates(spark, path, ["k"], SCHEMA) == 2
    assert latest(spark, path) == before == {"a": 2, "b": 1, "c": 3}
    assert compact_updates(spark, path, ["k"], SCHEMA) == 2
    log_batches(spark, path, [[("b", 5)], [("d", 4), ("a", 7)]], start=3)
    assert latest(spark, path) == {"a": 7, "b": 5, "c": 3, "d": 4}
    assert compact_updates(spark, path, ["k"], SCHEMA) == 4
    assert latest(spark, path) == {"a": 7, "b": 5, "c": 3, "d": 4}


def test_unlisted_snapshot_is_never_read(spark, scratch):
    path = f"{scratch}/log"
    log_batches(spark, path, [[("a", 1)], [("a", 2)]])
    # A snapshot folder whose compaction stopped before listing it, holding a stale value.
    spark.createDataFrame([("a", 99)], SCHEMA).write.parquet(f"{path}_compacted/through=1")
    assert latest(spark, path) == {"a": 2}
    assert compact_updates(spark, path, ["k"], SCHEMA) == 1
    assert latest(spark, path) == {"a": 2}


def test_compaction_when_due(spark, scratch):
    path = f"{scratch}/log"
    log_batches(spark, path, [[("a", i)] for i in range(3)])
    assert compact_if_due(spark, path, ["k"], SCHEMA, every=5) is None
    log_batches(spark, path, [[("b", i)] for i in range(2)], start=3)
    assert compact_if_due(spark, path, ["k"], SCHEMA, every=5) == 4
    assert latest(spark, path) == {"a": 2, "b": 1}
