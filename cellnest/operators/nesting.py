"""Left-join enrichment and nesting of child rows under a parent key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left equi-join: every left row is kept, matched once per right row.

    Null keys match nothing (plain SQL equality), not even a null right key.
    No broadcast hint is given: adaptive execution switches to a broadcast
    join only when the right side's measured size is below its threshold, and
    splits skewed left partitions otherwise.
    """
    return left.join(right, on=on, how="left")


def _null_first_compare(x: Column, y: Column) -> Column:
    """-1, 0 or 1 comparing two values, nulls first."""
    return (
        F.when(x.isNull() & y.isNull(), 0)
        .when(x.isNull(), -1)
        .when(y.isNull(), 1)
        .when(x < y, -1)
        .when(x > y, 1)
        .otherwise(0)
    )


def sorted_by(array: Column, keys: Sequence[str]) -> Column:
    """Sort an array of structs by the named fields in order, nulls first.

    Unlike sorting by the whole struct, this works for children that hold
    fields which cannot be ordered (maps), since only ``keys`` are compared.
    """

    def compare(left: Column, right: Column) -> Column:
        out = F.lit(0)
        for k in reversed(list(keys)):
            c = _null_first_compare(left[k], right[k])
            out = F.when(c != 0, c).otherwise(out)
        return out

    return F.array_sort(array, compare)


def nest(
    df: DataFrame,
    by: str | Sequence[str],
    entry: Column,
    into: str,
    count_as: str | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Collect one ``entry`` struct per row of each ``by`` group into a sorted array.

    Duplicates are kept.  The array is sorted by the entry struct itself, field
    by field, nulls first and text by code point, so the order is independent
    of how the rows were shuffled; ``order`` names entry fields to sort by
    instead (for entries holding maps).  ``collect_list`` aggregates partially
    on the map side, so a hot key is pre-combined in every input task before
    the shuffle.  ``count_as`` adds the array length as an int column.
    """
    keys = [by] if isinstance(by, str) else list(by)
    collected = F.collect_list(entry)
    arranged = sorted_by(collected, order) if order else F.sort_array(collected)
    out = df.groupBy(*keys).agg(arranged.alias(into))
    if count_as:
        out = out.withColumn(count_as, F.size(into))
    return out
