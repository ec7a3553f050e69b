"""Per-account link counts maintained as link rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnest import schemas
from cellnest.session import run_folder
from cellnest.sources.feeds import stream_path, table_path
from cellnest.streaming.runner import run_available

COUNTS = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("party_id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)


def link_counts_stream(links: DataFrame) -> DataFrame:
    """Running link counts per (load date, account, party) as a streaming aggregation.

    State is kept per party of an account, not per account, so an account
    holding a large share of the links is spread over many state keys.
    """
    return (
        links.where(F.col("account_id").isNotNull())
        .groupBy("load_date", "account_id", "party_id")
        .agg(F.count("*").alias("n"))
    )


def write_versions(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Store a micro-batch's updated counts under its batch id (replays overwrite themselves)."""
    (
        batch.withColumn("version", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(folder)
    )


def current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (load date, account): links and distinct non-null parties from the latest stored counts."""
    stored = spark.read.schema(COUNTS).parquet(folder)
    latest = stored.withColumn(
        "_last", F.max("version").over(Window.partitionBy("load_date", "account_id", "party_id"))
    ).where(F.col("version") == F.col("_last"))
    return latest.groupBy("load_date", "account_id").agg(
        F.sum("n").cast("bigint").alias("links"),
        F.count("party_id").cast("bigint").alias("distinct_parties"),
    )


def stream_party_list_state(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Maintain per-account link counts over the links stream (then restart once); return the counts."""
    folder = folder or run_folder(spark, "stream-links")
    for _ in range(2):
        links = spark.readStream.schema(schemas.PARTIES).parquet(stream_path(table_path(root, "parties")))
        writer = link_counts_stream(links).writeStream.outputMode("update").foreachBatch(
            lambda df, bid: write_versions(df, bid, f"{folder}/counts")
        )
        run_available(writer, f"{folder}/checkpoint")
    return current_counts(spark, f"{folder}/counts")


# Reference SQL (DuckDB dialect): the counts the stream converges to.
STREAM_PARTY_LIST_STATE_SQL = """
SELECT load_date, account_id, count(*) AS links, count(DISTINCT party_id) AS distinct_parties
FROM parties WHERE account_id IS NOT NULL GROUP BY 1, 2
"""
