"""Labelled-matrix operators on long ``(row, column, value)`` cells.

Statistics per row or column are grouped aggregations.  Pairwise distances
between columns would, as a self-join, emit every column pair once per row;
instead rows are hashed into blocks and each block's partial sums for all
column pairs are computed with numpy inside ``applyInPandas``, then summed by
a final grouped aggregation -- the shuffle carries pair totals per block, not
per row.  Hierarchical clustering finishes each (bounded) distance matrix per
group with numpy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_variance(value: str) -> F.Column:
    """Aggregate: sample variance of an integer column from exact decimal sums; null for n < 2.

    The result depends only on the multiset of values, never on how partial
    aggregates were merged, so rankings by variance are partition-independent.
    """
    x = F.col(value).cast("decimal(38,0)")
    n = F.count(value).cast("decimal(38,0)")
    s1 = F.sum(x)
    s2 = F.sum(x * x)
    num = n * s2 - s1 * s1
    den = n * (n - F.lit(1))
    return F.when(F.count(value) >= 2, num.cast("double") / den.cast("double"))


def low_median(cells: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """The swapped-parity median: with k = n div 2 over sorted values s[1..n],
    even n gives s[k] and odd n gives (s[k] + s[k+1]) / 2; n = 1 gives null.

    Values are first counted per (group, value) with partial aggregation, so
    the ranked window runs over distinct values with their counts, not over
    every cell: a group with many cells but few distinct counts stays small.
    Position p is covered by the value whose running count range holds p.
    """
    counted = cells.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = counted.withColumn("_hi", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys))
    )
    lo = F.col("_hi") - F.col("_c") + 1
    k = F.floor(F.col("_n") / 2)

    def covers(p: F.Column) -> F.Column:
        return (lo <= p) & (p <= F.col("_hi"))

    even = (F.col("_n") % 2) == 0
    # Each chosen position contributes the value once; two positions on one value count it twice.
    weight = F.when(even, F.when(covers(k), 1)).otherwise(
        F.when(k >= 1, F.when(covers(k), 1).otherwise(0) + F.when(covers(k + 1), 1).otherwise(0))
    )
    return (
        ranked.groupBy(*keys)
        .agg(
            (F.sum(F.col(value) * weight) / F.sum(F.when(weight > 0, weight))).alias(out),
            F.max("_n").alias("_n"),
        )
        .select(*keys, F.col("_n").cast("bigint").alias("n"), out)
    )


def row_zscores(cells: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """(value - mean) / sample sd within each group; null when the sd is 0 or undefined."""
    stats = cells.groupBy(*keys).agg(F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s"))
    joined = cells.join(stats, list(keys), "inner")
    z = F.when(F.col("_s") > 0, (F.col(value) - F.col("_m")) / F.col("_s"))
    return joined.withColumn(out, z).drop("_m", "_s")


PAIR_SCHEMA = "group_id STRING, a STRING, b STRING, sq DOUBLE, shared BIGINT"


def dense_cells(rows: np.ndarray, cols: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Long cells to a dense matrix: sorted row ids, sorted column ids, values (0 where missing), presence.

    A repeated (row, column) cell keeps its first value; a NaN (null) value is
    a missing cell, though its row and column still appear.
    """
    row_ids, r = np.unique(rows, return_inverse=True)
    col_ids, c = np.unique(cols, return_inverse=True)
    vals = np.asarray(values, dtype=float)
    ok = ~np.isnan(vals)
    r, c, vals = r[ok], c[ok], vals[ok]
    _, first = np.unique(r * len(col_ids) + c, return_index=True)
    v = np.zeros((len(row_ids), len(col_ids)))
    present = np.zeros(v.shape, dtype=bool)
    v[r[first], c[first]] = vals[first]
    present[r[first], c[first]] = True
    return row_ids, col_ids, v, present


def _block_pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial squared differences and shared-row counts for the column pairs of one row block and pair of tiles."""
    _, cols, v, present = dense_cells(pdf["row_id"].to_numpy(), pdf["col_id"].to_numpy(), pdf["value"].to_numpy())
    low, high = pdf["_low"].iloc[0], pdf["_high"].iloc[0]
    in_low = np.isin(cols, pdf.loc[pdf["_tile"] == low, "col_id"].unique())
    places = np.arange(len(cols))
    a, b, sq, shared = [places[:0]], [places[:0]], [np.zeros(0)], [places[:0]]
    for i in places[in_low]:
        others = places[i + 1 :] if low == high else places[~in_low]
        both = present[:, [i]] & present[:, others]
        d = (v[:, [i]] - v[:, others]) * both
        a.append(np.minimum(i, others))
        b.append(np.maximum(i, others))
        sq.append((d * d).sum(axis=0))
        shared.append(both.sum(axis=0))
    return pd.DataFrame({
        "group_id": pdf["group_id"].iloc[0],
        "a": cols[np.concatenate(a)].astype(object),
        "b": cols[np.concatenate(b)].astype(object),
        "sq": np.concatenate(sq),
        "shared": np.concatenate(shared).astype("int64"),
    })


# Dense cells (block rows x the columns of two tiles) one distance task may hold, and the columns of a tile.
DENSE_CELLS_PER_BLOCK = 4_000_000
COLUMNS_PER_TILE = 512


def column_distances(cells: DataFrame, group: str, row: str, col: str, value: str, blocks: int | None = None,
                     dense_cells_per_block: int = DENSE_CELLS_PER_BLOCK, columns_per_tile: int = COLUMNS_PER_TILE) -> DataFrame:
    """Euclidean distance between every pair of columns a < b within each group, over rows present in both.

    Returns ``(group, a, b, shared, distance)`` for pairs with at least one
    shared row.  Rows are hashed into blocks and columns into tiles per group;
    a task holds one row block for two tiles, so neither many rows nor many
    columns of one group end up in a single task.  The numbers of blocks and
    tiles follow each group's size, from sketches of one aggregation pass.
    ``blocks`` fixes the number of row blocks instead.
    """
    prepared = cells.select(
        F.col(group).cast("string").alias("group_id"),
        F.col(row).cast("string").alias("row_id"),
        F.col(col).cast("string").alias("col_id"),
        F.col(value).cast("double").alias("value"),
    )
    n_rows, n_cols = F.approx_count_distinct("row_id"), F.approx_count_distinct("col_id")
    held = n_rows * F.least(n_cols, F.lit(2 * columns_per_tile))
    sizes = prepared.groupBy("group_id").agg(
        F.ceil(n_cols / columns_per_tile).cast("int").alias("_tiles"),
        (F.greatest(F.lit(1), F.ceil(held / dense_cells_per_block)) if blocks is None else F.lit(blocks)).alias("_blocks"),
    )
    placed = prepared.join(sizes, "group_id", "inner").select(
        "group_id", "row_id", "col_id", "value", F.pmod(F.xxhash64("row_id"), F.col("_blocks")).alias("_block"),
        F.pmod(F.xxhash64("col_id"), F.col("_tiles")).cast("int").alias("_tile"),
        F.explode(F.sequence(F.lit(0), F.greatest(F.lit(1), "_tiles") - 1)).alias("_other"),
    )
    tiled = placed.withColumn("_low", F.least("_tile", "_other")).withColumn("_high", F.greatest("_tile", "_other")).drop("_other")
    partial = tiled.groupBy("group_id", "_block", "_low", "_high").applyInPandas(_block_pair_sums, PAIR_SCHEMA)
    summed = partial.groupBy("group_id", "a", "b").agg(F.sum("sq").alias("sq"), F.sum("shared").alias("shared"))
    # A pair meets in a block whenever both columns have rows there; only pairs sharing a row have a distance.
    return summed.where(F.col("shared") > 0).select(
        F.col("group_id").alias(group), "a", "b", "shared", F.sqrt(F.greatest(F.col("sq"), F.lit(0.0))).alias("distance")
    )


def dense_distances(v: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of a dense matrix, computed from direct differences."""
    m = v.shape[0]
    d = np.zeros((m, m))
    for i in range(m):
        diff = v[i + 1 :] - v[i]
        d[i, i + 1 :] = np.sqrt((diff * diff).sum(axis=1))
    return d + d.T


def complete_linkage(d: np.ndarray) -> list[tuple[int, int, float]]:
    """Complete-linkage merges of a distance matrix, greedy: always merge the closest pair of clusters.

    Returns ``(left, right, height)`` per step, where clusters are numbered as
    in a dendrogram: leaves ``0..m-1`` and the merge at step s creates
    cluster ``m + s``.  Ties go to the pair that comes first in the current
    cluster order (a merged cluster takes the place of its first member).

    Each row keeps its minimum and the first column reaching it.  Complete
    linkage only ever raises distances, so after a merge only rows whose
    minimum pointed at one of the two merged clusters are rescanned; a row
    whose minimum is now also reached by the merged cluster, further left,
    points at it instead.  That keeps a step near O(m) and the whole run near
    O(m^2) time in an m x m matrix.
    """
    m = d.shape[0]
    if m < 2:
        return []
    dist = np.array(d, dtype=float, copy=True)
    np.fill_diagonal(dist, np.inf)
    active = np.ones(m, dtype=bool)
    labels = list(range(m))
    row_min = dist.min(axis=1)
    row_arg = dist.argmin(axis=1)
    merges = []
    for step in range(m - 1):
        i = int(np.argmin(row_min))
        j = int(row_arg[i])
        merges.append((min(labels[i], labels[j]), max(labels[i], labels[j]), float(dist[i, j])))
        merged = np.maximum(dist[i], dist[j])
        dist[i, :] = merged
        dist[:, i] = merged
        dist[j, :] = np.inf
        dist[:, j] = np.inf
        active[j] = False
        row_min[j] = np.inf
        labels[i] = m + step
        stale = np.flatnonzero(active & ((row_arg == i) | (row_arg == j)))
        stale = np.union1d(stale, [i])
        rows = dist[stale]
        row_min[stale] = rows.min(axis=1)
        row_arg[stale] = rows.argmin(axis=1)
        tie = active & (merged == row_min) & (row_arg > i)
        tie[stale] = False
        row_arg[tie] = i
    return merges


def leaf_order(merges: list[tuple[int, int, float]], m: int) -> list[int]:
    """Left-to-right leaf order of the dendrogram, with the left/right rule of R's ``hclust``.

    At each merge a single item goes left of a cluster, two single items go
    in index order, and two clusters in the order they were formed.  With
    leaves numbered ``0..m-1`` and clusters ``m + step``, that is the merge's
    pair in ascending order, as ``complete_linkage`` reports it.
    """
    if m == 0:
        return []
    children = {m + step: (min(a, b), max(a, b)) for step, (a, b, _) in enumerate(merges)}
    root = m + len(merges) - 1 if merges else 0
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if node < m:
            out.append(node)
        else:
            left, right = children[node]
            stack.extend([right, left])
    return out