"""Complete-linkage clustering of any number of items per group, from a table of pair distances.

Items are numbered within their group, and a merged cluster keeps the lower of
its two numbers.  The closest pair merges first; of equally close pairs the one
with the smallest lower number, then the smallest higher number.  Two clusters
that are each other's first choice merge at some point whatever happens
elsewhere, so large groups merge all such pairs at once, pass after pass, as
joins over the pair table.  What is left of a group, at most ``MOST_IN_TASK``
clusters, is finished in one task with the same result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genefold.operators.matrix import complete_linkage, leaf_order
from genefold.session import fresh_work_path

#: Clusters that one task finishes: its distance matrix takes 32 MB.
MOST_IN_TASK = 2_000
MERGES = "group_id string, low int, high int, height double"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts the lineage."""
    path = fresh_work_path(df.sparkSession, "linkage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _finish(pdf: pd.DataFrame) -> pd.DataFrame:
    numbers, at = np.unique(pdf[["low", "high"]].to_numpy(), return_inverse=True)
    low, high = at.reshape(-1, 2).T
    distance = np.zeros((len(numbers), len(numbers)))
    distance[low, high] = distance[high, low] = pdf["height"]
    first, rows = numbers.tolist(), []
    for a, b, height in complete_linkage(distance):
        kept, gone = sorted((first[a], first[b]))
        first.append(kept)
        rows.append((pdf["group_id"].iloc[0], kept, gone, height))
    return pd.DataFrame(rows, columns=["group_id", "low", "high", "height"])


def merge_clusters(pairs: DataFrame, most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """All merges of each group: ``group_id``, ``low``, ``high``, ``height``; cluster ``high`` joins ``low``.

    ``pairs`` has the same columns, with every pair of items ``low < high`` of a
    group once and its distance as ``height``.  Sorted by height, low and high,
    the merges are in the order in which they happen.
    """
    pairs, merges = stored(pairs.select("group_id", "low", "high", "height")), None
    while True:
        large = pairs.groupBy("group_id").count().filter(F.col("count") > most_in_task * (most_in_task - 1) // 2)
        if large.isEmpty():
            break
        choice = F.struct("height", "low", "high").alias("pair")
        ends = pairs.join(large.select("group_id"), "group_id", "left_semi").select(
            "group_id", F.explode(F.array("low", "high")).alias("item"), choice)
        first = ends.groupBy("group_id", "item").agg(F.min("pair").alias("pair"))
        mutual = stored(first.groupBy("group_id", "pair").count().filter("count = 2").select(
            "group_id", "pair.low", "pair.high", "pair.height"))
        merges = mutual if merges is None else merges.union(mutual)
        for end in ("low", "high"):
            moved = mutual.select("group_id", F.col("high").alias(end), F.col("low").alias("kept"))
            pairs = pairs.join(moved, ["group_id", end], "left").withColumn(end, F.coalesce("kept", end)).drop("kept")
        pairs = stored(pairs.filter("low <> high").groupBy(
            "group_id", F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).agg(F.max("height").alias("height")))
    rest = pairs.groupBy("group_id").applyInPandas(_finish, MERGES)
    return rest if merges is None else merges.union(rest)


def _leaves(pdf: pd.DataFrame) -> pd.DataFrame:
    """Leaf positions from one row per item: the merge in which its cluster joined a lower one (none for the first item)."""
    items = pdf.sort_values("no")
    place = {no: i for i, no in enumerate(items["no"])}
    joined = items.dropna(subset=["height"]).sort_values(["height", "low", "no"])
    node, merges = {}, []
    for step, (low, high, height) in enumerate(zip(joined["low"].astype(int), joined["no"], joined["height"])):
        a, b = node.get(low, place[low]), node.get(high, place[high])
        merges.append((min(a, b), max(a, b), height))
        node[low] = len(items) + step
    order = leaf_order(merges, len(items))
    return pd.DataFrame({"group_id": items["group_id"].iloc[0], "item_id": items["item_id"].to_numpy()[order],
                         "leaf_pos": np.arange(1, len(order) + 1, dtype="int32")})


def dendrogram_leaves(items: DataFrame, merges: DataFrame) -> DataFrame:
    """``group_id``, ``item_id`` and ``leaf_pos`` from left to right; ``items`` has ``group_id``, ``no``, ``item_id``.

    A task holds one short row for each item of a group.
    """
    rows = items.join(merges.withColumnRenamed("high", "no"), ["group_id", "no"], "left")
    return rows.select("group_id", "no", "item_id", "low", "height").groupBy("group_id").applyInPandas(
        _leaves, "group_id string, item_id string, leaf_pos int")
