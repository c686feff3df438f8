"""SimHash near-duplicates: covering masks find every pair of close fingerprints.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles.  To link fingerprints at a small bit distance, every fingerprint
is looked up in a few tables, each of which ignores a structured half of the
bits.  The masks cover all sets of up to ``distance`` differing bits, so every
linked pair shares a bucket in some table: none is lost to chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.llm.common import read_landed, stored
from genefold.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Buckets with more fingerprints than this are split by exact midpoints instead of compared in one task.
BUCKET_LIMIT = 20_000


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number; zero without words.

    ASCII letters count in lower case.  Fewer words than ``width`` make one
    shingle of all of them; repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends[min(width, len(words)) - 1 :].tolist())],
                      dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 4096):
        part = np.unpackbits(hashes[at : at + 4096].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return F.pandas_udf(each, "long")(text)


def covering_masks(distance: int) -> list[int]:
    """Masks such that any ``distance`` bits are all ignored by at least one of them.

    Bit ``i`` gets a non-zero vector of ``distance + 1`` binary digits, and mask
    ``v`` keeps the bits whose vector has an odd overlap with ``v``.  For up to
    ``distance`` bits, the equations "even overlap" always have a solution
    ``v`` other than zero, and that mask ignores them all.
    """
    top = 2 ** (distance + 1)
    vectors = [1 + i % (top - 1) for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, top)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _bucket_links(members: np.ndarray, distance: int) -> list[dict]:
    """Each fingerprint of a bucket linked to the first of its local component.

    A fingerprint leaves the pool as soon as it is reached, so a tight group of
    many copies costs little more than one comparison each.
    """
    rest = np.asarray(members, dtype=np.int64)
    if rest.size == 2:
        a, b = rest.tolist()
        return [{"a": a, "b": b}] if ((a ^ b) & (2**64 - 1)).bit_count() <= distance else []
    links = []
    while rest.size > 1:
        first, frontier, rest = int(rest[0]), rest[:1], rest[1:]
        while frontier.size and rest.size:
            near = np.zeros(rest.size, dtype=bool)
            for at in range(0, frontier.size, 128):
                differing = np.bitwise_count((frontier[at : at + 128, None] ^ rest[None, :]).view(np.uint64))
                near |= (differing <= distance).any(axis=0)
            frontier, rest = rest[near], rest[~near]
            links += [{"a": first, "b": x} for x in frontier.tolist()]
    return links


def close_links(prints: DataFrame, distance: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints (column ``print``, distinct) within ``distance``.

    The links span each group; not every close pair gets its own link.  Buckets
    beyond ``bucket_limit`` are regrouped by midpoints: two fingerprints within
    ``distance`` share a value that each reaches by flipping at most half as
    many of the ignored bits, so linking every holder of such a value to the
    smallest one gives the same groups without comparing pairs.
    """
    masks = covering_masks(distance)
    table = F.explode(F.array(*[F.struct(F.lit(v).alias("v"), F.lit(_signed(m)).alias("mask")) for v, m in enumerate(masks)]))
    rows = prints.select("print", table.alias("t")).select(
        F.col("t.v").alias("v"), F.col("print").bitwiseAND(F.col("t.mask")).alias("key"), "print")
    crowded = rows.groupBy("v", "key").agg(F.count("*").alias("size")).filter("size > 1")
    # Every fingerprint comes once per mask, which size estimates miss: without the hint, millions of keys may be broadcast.
    members = stored(rows.join(crowded.hint("merge"), ["v", "key"]), "simhash-buckets")

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for buckets in batches:
            yield pd.Series([_bucket_links(b, distance) for b in buckets])

    compared = (
        members.filter(F.col("size") <= bucket_limit).groupBy("v", "key").agg(F.collect_list("print").alias("prints"))
        .select(F.inline(F.pandas_udf(each, "array<struct<a:long,b:long>>")("prints")))
    )
    # Flips of up to half the distance (rounded up) among the bits that mask v ignores.  The value
    # that names a link is held by a fingerprint at most half the distance (rounded down) away.
    free = [[_signed(1 << i) for i in range(BITS) if not m >> i & 1] for m in masks]
    reach = F.array(F.lit(0).cast("long"))
    bits = F.element_at(F.array(*[F.array(*[F.lit(x) for x in f]) for f in free]), F.col("v") + 1)
    for _ in range((distance + 1) // 2):
        step = reach
        reach = F.array_distinct(F.concat(step, F.flatten(F.transform(step, lambda x: F.transform(bits, lambda y: x.bitwiseXOR(y))))))
    crowd = members.filter(F.col("size") > bucket_limit).select(
        "v", "key", "print", F.explode(reach).alias("flip")).withColumn("middle", F.col("print").bitwiseXOR(F.col("flip")))
    lowest = crowd.filter(F.bit_count("flip") <= distance // 2).groupBy("v", "key", "middle").agg(F.min("print").alias("a"))
    regrouped = crowd.join(lowest.hint("merge"), ["v", "key", "middle"]).filter("a <> print").select("a", F.col("print").alias("b"))
    return compared.union(regrouped).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``doc_id``, ``print`` (signed), ``row_key`` and ``component_id`` of every document, one row each.

    Fingerprints within ``distance`` bits are linked, and ``component_id`` is
    the smallest id reachable over links.  Texts without words share the
    fingerprint zero.  Repeated rows and ids each keep their row; null ids never
    name a component unless it has no other.  Further columns are ignored.
    """
    row = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.struct(F.xxhash64(F.col(doc_id), F.col(text)).alias("a"), F.xxhash64(F.lit(7), F.col(doc_id), F.col(text)).alias("b")).alias("row_key"),
        fingerprints(F.col(text), width).alias("print"),
    )
    row = stored(row, "simhash-prints")
    prints = row.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = stored(close_links(prints.select("print"), distance, bucket_limit), "simhash-links")
    groups = connected_components(links, "a", "b")
    placed = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # From a written table, the join can deal the copies of one text out to several tasks.
    by_print = stored(placed.join(named, "component").select("print", "component", "component_id"), "simhash-groups")
    return row.join(by_print, "print").select("doc_id", "print", "row_key", "component", "component_id")


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns."""
    groups = near_duplicates(docs, doc_id, text, **options)
    chosen = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))).getField("row_key").alias("row_key")
    ).select("row_key")
    key = F.struct(F.xxhash64(F.col(doc_id), F.col(text)).alias("a"), F.xxhash64(F.lit(7), F.col(doc_id), F.col(text)).alias("b"))
    return (
        docs.select(F.struct(*docs.columns).alias("row"), key.alias("row_key"))
        .join(chosen, "row_key").dropDuplicates(["row_key"]).select("row.*")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every landed document."""
    return near_duplicates(read_landed(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
