"""Profile the feeds: missing, different and most frequent values of every column and snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnest import schemas
from cellnest.sources.feeds import load


def _as_text(field: T.StructField) -> Column:
    """A value as text that differs whenever the value does, whatever the session's time zone."""
    column = F.col(field.name)
    return F.unix_micros(column).cast("string") if isinstance(field.dataType, T.TimestampType) else column.cast("string")


def column_profile(df: DataFrame, by: str = "load_date") -> DataFrame:
    """Per value of ``by`` and other column: rows, nulls, different values and rows of the most frequent one.

    The table is read once.  Equal values are counted in each task before they are
    shuffled, so a value that most rows hold is one row of each task.
    """
    cells = [F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in df.schema if f.name != by]
    values = df.select(by, F.explode(F.array(*cells)).alias("cell")).groupBy(by, "cell.column_name", "cell.value").agg(F.count("*").alias("rows"))
    known = F.col("value").isNotNull()
    return values.groupBy(by, "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).alias("null_count"),
        F.count_if(known).alias("distinct_values"),
        F.coalesce(F.max(F.when(known, F.col("rows"))), F.lit(0)).alias("top_count"),
    )


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the three feeds per snapshot, before they go into events."""
    out = None
    for feed in schemas.FEEDS:
        part = column_profile(load(spark, root, feed)).select(F.lit(feed).alias("source"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def _column_profile_sql(feed: str, column: str) -> str:
    return f"""
SELECT '{feed}' AS source, load_date, '{column}' AS column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_values,
       coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top_count
FROM (SELECT load_date, {column} AS v, count(*) AS n FROM {feed} GROUP BY ALL) GROUP BY load_date"""


# Reference SQL (DuckDB dialect): one grouping for each column.
FEED_PROFILE_SQL = "\nUNION ALL".join(
    _column_profile_sql(feed, name) for feed, schema in schemas.FEEDS.items() for name in schema.fieldNames() if name != "load_date"
)
