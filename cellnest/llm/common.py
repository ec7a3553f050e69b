"""Helpers shared by the corpus operators: stored steps and running totals over skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellnest.session import run_folder

# Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that survive a lost executor, and a
    table used several times is computed only once.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def documents(spark, sf_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def before(
    df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str | Column], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows of the group that come earlier.

    Rows are ordered by ``bucket`` and then by ``order``.  Only the bucket
    totals are summed across a whole group; rows are sorted inside their own
    bucket, so a group holding most of the table is still spread over as
    many tasks as it has buckets.  ``group`` and ``bucket`` must not be null.
    """
    keys = [*group, bucket]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    earlier = W.partitionBy(*group).orderBy(bucket).rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = W.partitionBy(*keys).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    summed = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(offsets, keys).withColumn(name, F.col("_offset") + F.col("_inside")).drop("_offset", "_inside")


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number
