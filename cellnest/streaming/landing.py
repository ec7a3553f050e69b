"""Landing lines ingested continuously: each micro-batch is judged, typed and quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnest import schemas
from cellnest.session import run_folder
from cellnest.sources import landing as L
from cellnest.sources.feeds import stream_path, table_path
from cellnest.streaming.runner import run_available

LANDING = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)


def write_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Judge one micro-batch and write accepted and rejected lines of every feed.

    Output folders are keyed by the batch id and overwritten dynamically, so
    a batch replayed after a failure replaces its own output: no repeats.
    The batch is persisted while its three feeds are judged, so its input is
    read once.
    """
    batch = batch.persist()
    try:
        _write_feeds(batch, batch_id, folder)
    finally:
        batch.unpersist()


def _write_feeds(batch: DataFrame, batch_id: int, folder: str) -> None:
    for feed in schemas.FEEDS:
        judged = L.judge(batch, feed)
        out = (
            judged.withColumn("outcome", F.when(F.col("accepted"), "accepted").otherwise("rejected"))
            .withColumn("load_date", F.when(F.col("accepted"), F.col("load_date")))
            .withColumn("ingest_batch", F.lit(batch_id))
            .drop("accepted")
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_batch", "outcome", "load_date")
            .parquet(f"{folder}/{feed}")
        )


def decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per data line: whether it was accepted, and its load date when it was."""
    out = None
    for feed in schemas.FEEDS:
        stored = T.StructType(
            [
                T.StructField("file_name", T.StringType()),
                T.StructField("line_no", T.LongType()),
                T.StructField("ingest_batch", T.LongType()),
                T.StructField("outcome", T.StringType()),
                T.StructField("load_date", T.DateType()),
            ]
        )
        part = spark.read.schema(stored).parquet(f"{folder}/{feed}").select(
            F.lit(feed).alias("feed"),
            "file_name",
            "line_no",
            (F.col("outcome") == "accepted").alias("accepted"),
            "load_date",
        )
        out = part if out is None else out.unionByName(part)
    return out


def stream_landing_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ingest the landing lines as a stream (then restart once); return every line's decision."""
    folder = folder or run_folder(spark, "stream-landing")
    for _ in range(2):
        lines = spark.readStream.schema(LANDING).parquet(stream_path(table_path(root, "landing_lines")))
        writer = lines.writeStream.foreachBatch(lambda df, bid: write_batch(df, bid, f"{folder}/tables"))
        run_available(writer, f"{folder}/checkpoint")
    return decisions(spark, f"{folder}/tables")
