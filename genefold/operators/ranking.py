"""Order-dependent picks: last or first per key, top-n per key, first occurrence, ties.

Order is always an explicit column list; nothing relies on the physical order
of rows.  Picks that need one row per key use grouped ``min``/``max`` over a
struct (partial aggregation, skew-safe); top-n uses a ranked window that
Spark plans as a ``WindowGroupLimit`` (a per-partition top-n before the
shuffle), so a hot key ships at most n rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], last: bool = False) -> DataFrame:
    """One row per key: the first (or last) by ``order`` ascending; ``order`` must break all ties.

    ``order`` entries may be Columns, e.g. ``F.desc``-free tricks such as
    ``-F.col("rank")`` to flip a numeric component.
    """
    order_cols = [c.alias(f"_o{i}") for i, c in enumerate(_cols(order))]
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*order_cols, F.struct(*payload).alias("_row"))
    agg = F.max(packed) if last else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_pick")).select(*keys, "_pick._row.*")


def first_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int | None,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows per key by ``order`` (ties must be broken by ``order``); all rows if ``n`` is None."""
    if n is None and rank_col is None:
        return df
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    ranked = df.withColumn("_rn", F.row_number().over(w))
    ranked = ranked if n is None else ranked.where(F.col("_rn") <= n)
    return ranked.withColumnRenamed("_rn", rank_col) if rank_col else ranked.drop("_rn")


def suffix_repeats(df: DataFrame, group: Sequence[str], value: str, order: str, out: str, suffix: str = "_b") -> DataFrame:
    """``out`` is ``value`` on the first row (by ``order``) of each (group, value) and ``value + suffix`` after.

    A third occurrence gets the same suffix, so it still collides.  The first
    row per value comes from a grouped ``min`` joined back on the value, not a
    window, so a value repeated across a third of the table is not pulled into
    one task.
    """
    firsts = df.groupBy(*group, value).agg(F.min(order).alias("_first"))
    joined = df.join(firsts, [*group, value], "left")
    label = F.when(F.col(order) == F.col("_first"), F.col(value)).otherwise(F.concat(F.col(value), F.lit(suffix)))
    return joined.withColumn(out, label).drop("_first")


def rows_at_max(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Every row whose ``value`` equals the group's maximum (ties give several rows)."""
    maxima = df.groupBy(*group).agg(F.max(value).alias(out))
    return df.join(maxima, list(group), "inner").where(F.col(value) == F.col(out))


def position_in_list(df: DataFrame, col: str, keys: DataFrame, key_col: str, pos_col: str, out: str) -> DataFrame:
    """``ORDER BY FIELD``: the first position of each value in an ordered key list, 0 when unlisted."""
    first_pos = keys.groupBy(F.col(key_col).alias("_k")).agg(F.min(pos_col).alias("_p"))
    joined = df.join(first_pos, df[col] == first_pos["_k"], "left")
    return joined.withColumn(out, F.coalesce("_p", F.lit(0))).drop("_k", "_p")
