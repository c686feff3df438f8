"""Ordered vectors as tables: ``(pos, value)`` rows with a 1-based position.

R-style vector work -- recoding values, finding and updating positions,
binding vectors side by side, melting a table into labelled cells -- keeps
the order as data (the ``pos`` column), so every step is a column
expression or an equi-join on ``pos`` and runs on any number of partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def recode(df: DataFrame, col: str, mapping: Mapping, out: str | None = None) -> DataFrame:
    """Replace exact values of ``col`` by ``mapping``; other values (and nulls) stay as they are."""
    if not mapping:
        return df.withColumn(out or col, F.col(col))
    expr = None
    for old, new in mapping.items():
        cond = F.col(col) == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return df.withColumn(out or col, expr.otherwise(F.col(col)))


def positions_where(df: DataFrame, predicate: Column, pos: str = "pos") -> DataFrame:
    """All 1-based positions where ``predicate`` holds (a null predicate does not)."""
    return df.where(F.coalesce(predicate, F.lit(False))).select(pos)


def update_positions(df: DataFrame, col: str, expr: Column, *, at: Sequence[int] | None = None,
                     start: int = 1, step: int | None = None, pos: str = "pos") -> DataFrame:
    """Set ``col`` to ``expr`` at chosen positions and keep it elsewhere.

    Positions are either listed (``at``) or every ``step``-th from ``start``
    (``start=1, step=2`` is positions 1, 3, 5, ...).
    """
    if at is not None:
        chosen = F.col(pos).isin(list(at))
    elif step is not None:
        chosen = (F.col(pos) >= start) & (F.pmod(F.col(pos) - start, F.lit(step)) == 0)
    else:
        raise ValueError("give the positions (at=) or a stride (step=)")
    return df.withColumn(col, F.when(chosen, expr).otherwise(F.col(col)))


def zip_by_position(vectors: Mapping[str, DataFrame], pos: str = "pos", value: str = "value") -> DataFrame:
    """Bind vectors side by side: one row per position, one column per named vector (null where one is shorter)."""
    frames = [v.select(pos, F.col(value).alias(name)) for name, v in vectors.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, pos, "full")
    return out


def to_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "col_id",
            value: str = "value") -> DataFrame:
    """Table to labelled cells: one ``(ids..., name, value)`` row per id row and listed column."""
    return df.unpivot(list(ids), list(columns), name, value)
