"""Comparison of stored datasets by hashes of key ranges: only ranges that differ are read.

A dataset is stored in folders (branches) of key ranges (leaves), and beside it a
hash of each range.  Rows are read only where the hashes of two datasets disagree, so
the cost of a comparison grows with the differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnest.operators.snapshots import multiset_diff

# Folders of a stored dataset, and key ranges in each.  Their product bounds the hashes of a dataset.
BRANCHES = 64
LEAVES = 256


def _hashed_parts(value: Column, kind: T.DataType) -> list[Column]:
    """A value as inputs of a hash function in which nulls count; the function itself skips them."""
    if isinstance(kind, T.StructType):
        inner = [part for f in kind for part in _hashed_parts(value.getField(f.name), f.dataType)]
    elif isinstance(kind, T.ArrayType):
        inner = [F.size(value), F.transform(value, lambda v: F.xxhash64(*_hashed_parts(v, kind.elementType)))]
    else:
        inner = [value]
    return [value.isNull(), *inner]


def store_hashed(df: DataFrame, folder: str, key: str, branches: int = BRANCHES, leaves: int = LEAVES) -> None:
    """Store ``df`` in a new folder by ranges of the hashed ``key``, with the hashes of these ranges.

    A range's hash is two sums over its rows, so neither their order nor the way they
    were split over tasks matters, and repeated rows count.  A key that holds
    much of the table is spread over several files of its branch.
    """
    spark = df.sparkSession
    place = F.pmod(F.xxhash64(*_hashed_parts(F.col(key), df.schema[key].dataType)), F.lit(branches * leaves))
    placed = df.select(F.struct(*df.columns).alias("row"), F.floor(place / leaves).cast("int").alias("branch"), (place % leaves).cast("int").alias("leaf"))
    placed.hint("rebalance", "branch").sortWithinPartitions("branch", "leaf").write.partitionBy("branch").parquet(f"{folder}/rows")
    parts = _hashed_parts(F.col("row"), df.schema)
    sums = [F.sum(F.xxhash64(F.lit(i), *parts).cast("decimal(20,0)")).alias(f"hash{i}") for i in (1, 2)]
    ranges = _rows(spark, folder, df.schema, None).groupBy("branch", "leaf").agg(F.count("*").alias("rows"), *sums)
    ranges.coalesce(1).write.parquet(f"{folder}/hashes")


def _rows(spark: SparkSession, folder: str, schema: T.StructType, branches: list[int] | None) -> DataFrame:
    """Stored rows (``row, leaf, branch``) of all or some branches; other branches' files aren't even listed."""
    stored = T.StructType([T.StructField("row", schema), T.StructField("leaf", T.IntegerType()), T.StructField("branch", T.IntegerType())])
    if branches == []:
        return spark.createDataFrame([], stored)
    root = f"{folder}/rows"
    return spark.read.schema(stored).option("basePath", root).parquet(*([root] if branches is None else [f"{root}/branch={b}" for b in branches]))


def differing_ranges(spark: SparkSession, left: str, right: str) -> tuple[set, set]:
    """``(branch, leaf)`` of each side's key ranges whose rows the other side doesn't have alike.

    Only hashes are read: at most one small row for each range of a dataset.
    """
    here, there = ({tuple(r) for r in spark.read.parquet(f"{f}/hashes").select("branch", "leaf", "rows", "hash1", "hash2").collect()} for f in (left, right))
    return {r[:2] for r in here - there}, {r[:2] for r in there - here}


def rows_in_ranges(spark: SparkSession, folder: str, ranges: set, schema: T.StructType) -> DataFrame:
    """The stored rows of some key ranges; files of other branches aren't opened."""
    wanted = spark.createDataFrame(sorted(ranges), "branch int, leaf int")
    rows = _rows(spark, folder, schema, sorted({branch for branch, _ in ranges}))
    return rows.join(F.broadcast(wanted), ["branch", "leaf"], "left_semi").select("row.*")


def stored_diff(spark: SparkSession, left: str, right: str, schema: T.StructType) -> DataFrame:
    """What ``multiset_diff`` returns for two datasets stored by ``store_hashed``, read only where they differ.

    Datasets stored with different numbers of ranges give the same result, but nearly all is read.
    """
    sides = zip((left, right), differing_ranges(spark, left, right), strict=True)
    return multiset_diff(*[rows_in_ranges(spark, folder, ranges, schema) for folder, ranges in sides])
