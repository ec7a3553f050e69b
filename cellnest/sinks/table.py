"""Catalog table output partitioned by business columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def write_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str],
    path: str | None = None,
    only: str | None = None,
) -> None:
    """Create a partitioned catalog table, or replace the partitions ``df`` holds.

    On first write the table is created partitioned by ``partition_by`` (at
    ``path`` when given, else in the warehouse).  Later writes overwrite only
    the partitions present in ``df``, leaving the others as they are.  With
    ``only``, the value of a single partition column that all rows have, that
    partition is replaced even if ``df`` is empty.

    Rows are gathered by partition before they are written, in tasks of even size, so
    that the number of files grows with the bytes only.
    """
    spark = df.sparkSession
    cols = list(partition_by)
    df = df.hint("rebalance", *cols)
    if spark.catalog.tableExists(name):
        table_cols = spark.table(name).columns
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(key)
        spark.conf.set(key, "dynamic" if only is None else "static")
        try:
            if only is not None:
                rest = ", ".join(f"`{c}`" for c in table_cols if c != cols[0])
                spark.sql(
                    f"INSERT OVERWRITE TABLE {name} PARTITION (`{cols[0]}` = '{only}') SELECT {rest} FROM {{df}}", df=df
                )
                return
            df.select(*table_cols).write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set(key, previous)
        return
    writer = df.write.format("parquet").partitionBy(*cols)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int, path: str) -> None:
    """Create a catalog table at ``path`` whose rows are bucketed by ``key``, so that joins on it need no shuffle.

    Rows are gathered by bucket first; otherwise every task would write a file for each bucket.
    """
    gathered = df.repartition(buckets, key)
    gathered.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
