"""Snapshot comparison and history operators.

Comparisons tag each side and group once, instead of joining the two sides:
grouping treats null as equal to null, needs a single shuffle, and combines
copies on the map side, so a hot key or a large group of copies stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tagged(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    cols = list(cols)
    return left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )


def multiset_diff(left: DataFrame, right: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows that differ between two datasets, ignoring order and counting duplicates.

    For each distinct row with ``m`` copies on the left and ``n`` on the right:
    ``side = left_only`` and ``copies = m - n`` when ``m > n``, ``right_only``
    and ``n - m`` when ``n > m``; nothing when they are equal.
    """
    cols = list(cols or left.columns)
    counts = _tagged(left, right, cols).groupBy(*cols).agg(F.sum("_l").alias("m"), F.sum("_r").alias("n"))
    return counts.where(F.col("m") != F.col("n")).select(
        F.when(F.col("m") > F.col("n"), "left_only").otherwise("right_only").alias("side"),
        *cols,
        F.abs(F.col("m") - F.col("n")).cast("bigint").alias("copies"),
    )


def set_changes(old: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples present in exactly one side: ``ADDED`` (new only) or ``REMOVED`` (old only)."""
    cols = list(cols)
    seen = _tagged(old, new, cols).groupBy(*cols).agg(F.max("_l").alias("o"), F.max("_r").alias("n"))
    return seen.where(F.col("o") != F.col("n")).select(
        *cols, F.when(F.col("n") == 1, "ADDED").otherwise("REMOVED").alias("change")
    )


def group_set_changes(old: DataFrame, new: DataFrame, key: str, members: Sequence[str]) -> DataFrame:
    """Keys whose set of distinct member tuples differs between two snapshots.

    ``change`` is ADDED (rows only in new), REMOVED (only in old) or CHANGED,
    with the number of distinct tuples on each side.
    """
    members = list(members)
    seen = (
        _tagged(old, new, [key, *members])
        .groupBy(key, *members)
        .agg(F.max("_l").alias("o"), F.max("_r").alias("n"))
    )
    per_key = seen.groupBy(key).agg(
        F.sum("o").cast("bigint").alias("old_count"),
        F.sum("n").cast("bigint").alias("new_count"),
        F.count_if(F.col("o") != F.col("n")).alias("differences"),
    )
    change = (
        F.when(F.col("old_count") == 0, "ADDED").when(F.col("new_count") == 0, "REMOVED").otherwise("CHANGED")
    )
    return per_key.where(F.col("differences") > 0).select(key, change.alias("change"), "old_count", "new_count")


def differing(columns: Sequence[str], prefix: str = "") -> tuple[list[Column], Column]:
    """Aggregates plus an expression listing, in order, the columns whose values differ in a group.

    ``min`` and ``max`` of a one-field struct treat null as a value, so a
    column differs exactly when they disagree.
    """
    aggs = []
    for c in columns:
        aggs.append(F.min(F.struct(c)).alias(f"_min_{c}"))
        aggs.append(F.max(F.struct(c)).alias(f"_max_{c}"))
    names = F.array_compact(F.array(*[F.when(F.col(f"_min_{c}") != F.col(f"_max_{c}"), F.lit(c)) for c in columns]))
    return aggs, names


def change_records(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Change records between two snapshots of a keyed table.

    Exact repeats collapse.  ``INSERT`` (new only), ``DELETE`` (old only),
    ``UPDATE`` (both, different) with ``changed_columns`` in column order, or
    ``CONFLICT`` when a key has two or more different rows on either side.
    Unchanged keys give no row.
    """
    columns = list(columns)
    rows = _tagged(old.distinct(), new.distinct(), [key, *columns])
    aggs, names = differing(columns)
    per_key = rows.groupBy(key).agg(F.sum("_l").alias("o"), F.sum("_r").alias("n"), *aggs)
    op = (
        F.when((F.col("o") > 1) | (F.col("n") > 1), "CONFLICT")
        .when(F.col("o") == 0, "INSERT")
        .when(F.col("n") == 0, "DELETE")
        .when(F.size(names) > 0, "UPDATE")
    )
    out = per_key.select(key, op.alias("operation"), names.alias("_names"))
    return out.where(F.col("operation").isNotNull()).select(
        key, "operation", F.when(F.col("operation") == "UPDATE", F.col("_names")).alias("changed_columns")
    )


def pick_one(df: DataFrame, keys: Sequence[str], columns: Sequence[str], into: str = "_row") -> DataFrame:
    """One row per ``keys``: the greatest ``columns`` struct, a deterministic choice among differing rows."""
    return df.groupBy(*keys).agg(F.max(F.struct(*columns)).alias(into)).select(
        *keys, *[F.col(f"{into}.{c}").alias(c) for c in columns]
    )


def upsert(current: DataFrame | None, snapshot: DataFrame, key: str, columns: Sequence[str], seen: str, seen_value) -> DataFrame:
    """Merge one snapshot into a current-state table keyed by ``key``.

    New keys are inserted, existing keys take the snapshot's row and
    ``seen = seen_value``; keys missing from the snapshot are kept.  Re-applying
    a snapshot already merged changes nothing: the merge keeps, per key, the
    greatest ``(seen, columns)`` struct, which is the same after a repeat.
    """
    columns = list(columns)
    incoming = snapshot.select(key, *columns).withColumn(seen, F.lit(seen_value).cast("date"))
    both = incoming if current is None else current.select(key, *columns, seen).unionByName(incoming)
    return pick_one(both, [key], [seen, *columns]).select(key, *columns, seen)


def version_history(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    snapshot_col: str,
    snapshots: Sequence,
) -> DataFrame:
    """Versioned history (slowly changing dimension, type 2) from a series of snapshots.

    Consecutive snapshots in which a key is present with equal values form one
    version.  ``valid_from`` is its first snapshot; ``valid_to`` the next
    snapshot after its last one (null when it lasts to the final snapshot);
    ``is_current`` marks open versions.  ``snapshots`` is the ordered list of
    snapshot dates; a key's several different rows on one date are reduced
    to one deterministic row first.
    """
    columns = list(columns)
    order = F.array(*[F.lit(str(s)).cast("date") for s in snapshots])
    one = pick_one(df, [key, snapshot_col], columns).withColumn(
        "_snap", F.array_position(order, F.col(snapshot_col)).cast("int")
    )
    w = Window.partitionBy(key).orderBy("_snap")
    values = F.struct(*columns)
    starts = (
        F.lag("_snap").over(w).isNull()
        | (F.lag("_snap").over(w) != F.col("_snap") - 1)
        | ~values.eqNullSafe(F.lag(values).over(w))
    )
    marked = one.withColumn("_start", starts.cast("int"))
    versioned = marked.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = versioned.groupBy(key, "_version").agg(
        F.min(F.struct("_snap", *columns)).alias("_first"),
        F.max("_snap").alias("_last"),
    )
    valid_to = F.get(order, F.col("_last"))  # 0-based index of the next snapshot
    return grouped.select(
        key,
        *[F.col(f"_first.{c}").alias(c) for c in columns],
        F.get(order, F.col("_first._snap") - 1).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def merge_versions(current: DataFrame, snapshot: DataFrame, key: str, columns: Sequence[str], day) -> DataFrame:
    """Merge one snapshot into the open versions of a history.

    Returns the versions that are open afterwards and those that this snapshot
    closes: keys that are missing or have other values end on ``day``.  Versions
    closed earlier are never read, so the work doesn't grow with the history.
    Merging the latest snapshot again closes and opens nothing.
    """
    columns = list(columns)
    names = [key, *columns]
    old = current.where("is_current").select(F.struct(*names).alias("_old"), "valid_from")
    new = pick_one(snapshot, [key], columns).select(F.struct(*names).alias("_new"))
    both = old.join(new, F.col(f"_old.{key}").eqNullSafe(F.col(f"_new.{key}")) & F.col("_old").isNotNull() & F.col("_new").isNotNull(), "full")
    today, never = F.lit(str(day)).cast("date"), F.lit(None).cast("date")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    kept = F.when(F.col("_old").isNotNull(), F.struct(F.col("_old").alias("_row"), F.col("valid_from"), F.when(~same, today).alias("valid_to")))
    opened = F.when(F.col("_new").isNotNull() & ~same, F.struct(F.col("_new").alias("_row"), today.alias("valid_from"), never.alias("valid_to")))
    versions = both.select(F.explode(F.array_compact(F.array(kept, opened))).alias("_v"))
    return versions.select(
        *[F.col(f"_v._row.{c}").alias(c) for c in names], "_v.valid_from", "_v.valid_to", F.col("_v.valid_to").isNull().alias("is_current")
    )
