"""Sorted, de-duplicated list aggregates and list rendering.

Reports hold lists of distinct values sorted case-insensitively (``chromatin
binding`` before ``DNA binding``), with the exact value as tie-break, and an
empty list reads as null.  ``collect_set`` gathers distinct ``(sort key,
value)`` structs with partial (map-side) aggregation, so a gene with many rows
ships only its distinct values through the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_empty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def collect_sorted(value: Column | str, when: Column | None = None, sort_key: Column | str | None = None) -> Column:
    """Aggregate: distinct non-null values sorted by (lower(sort key), value); null when none.

    ``when`` restricts the rows that contribute (a pivot by bucket), and
    ``sort_key`` orders by another column than the value itself.
    """
    v = _col(value)
    k = F.lower(v if sort_key is None else _col(sort_key))
    keep = v.isNotNull() if when is None else (v.isNotNull() & when)
    pairs = F.collect_set(F.when(keep, F.struct(k.alias("k"), v.alias("v"))))
    return null_if_empty(F.transform(F.array_sort(pairs), lambda s: s["v"]))


def render_list(arr: Column | str) -> Column:
    """``['a', 'b']`` text of a list; null stays null."""
    a = _col(arr)
    return F.concat(F.lit("["), F.array_join(F.transform(a, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", "), F.lit("]"))


def split_list(c: Column | str, sep: str = "; ") -> Column:
    """Array of the parts of a joined list: the text is trimmed, then split on ``sep`` taken literally.

    Null stays null; an empty separator splits into single characters.
    """
    text = F.trim(_col(c))
    if sep == "":
        return F.when(text == "", F.array()).otherwise(F.split(text, ""))
    return F.split(text, re.escape(sep))
