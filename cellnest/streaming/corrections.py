"""Feed files that arrive late, again or out of order, as a stream: a file's newest delivery replaces all it brought before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnest import schemas
from cellnest.session import run_folder
from cellnest.sinks.files import write_partitioned
from cellnest.sources import landing as L
from cellnest.sources.feeds import stream_path, table_path
from cellnest.streaming.landing import LANDING
from cellnest.streaming.runner import run_available

DELIVERED = T.StructType([*LANDING.fields, T.StructField("delivery_no", T.LongType())])
DELIVERY = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("delivery_no", T.LongType())])


def write_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add one micro-batch: typed rows by load date, rejected lines beside them, and which deliveries it had lines of.

    A batch has partitions of its own, so one that is run again after a failure replaces its own
    rows.  The deliveries come last: rows count only once their delivery is listed.
    """
    batch = batch.persist()
    try:
        for feed in schemas.FEEDS:
            out = L.judge(batch, feed, keep=["delivery_no"]).withColumn("outcome", F.when(F.col("accepted"), "accepted").otherwise("rejected"))
            out = out.withColumn("ingest_batch", F.lit(batch_id)).drop("accepted")
            write_partitioned(out, f"{folder}/{feed}", ["ingest_batch", "outcome", "load_date"])
        deliveries = batch.select("file_name", "delivery_no").distinct().withColumn("ingest_batch", F.lit(batch_id))
        write_partitioned(deliveries, f"{folder}/deliveries", ["ingest_batch"])
    finally:
        batch.unpersist()


def read_corrected(spark: SparkSession, folder: str, feed: str, outcome: str | None = None) -> DataFrame:
    """A feed's rows from each file's newest delivery: its typed rows (``accepted``), its quarantine (``rejected``) or both.

    Rows of earlier deliveries are never read again, whatever their load dates and whichever delivery
    arrived first.  A delivery without data lines leaves its file no rows.  A line stored twice counts once.
    """
    columns = [*DELIVERY.fields, T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()), *schemas.FEEDS[feed].fields]
    extra = [T.StructField(c, T.StringType()) for c in ("reason", "bad_column", "outcome")]
    rows = spark.read.schema(T.StructType([*columns, *extra])).parquet(f"{folder}/{feed}")
    rows = rows.where(F.col("outcome") == outcome) if outcome else rows
    newest = spark.read.schema(DELIVERY).parquet(f"{folder}/deliveries").groupBy("file_name").agg(F.max("delivery_no").alias("delivery_no"))
    return rows.join(newest, ["file_name", "delivery_no"], "left_semi").dropDuplicates(["file_name", "line_no"])


def stream_landing_corrections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ingest delivered files as a stream (then restart once); return every line that counts and what became of it."""
    folder = folder or run_folder(spark, "stream-corrections")
    for _ in range(2):
        lines = spark.readStream.schema(DELIVERED).parquet(stream_path(table_path(root, "delivered_lines")))
        writer = lines.writeStream.foreachBatch(lambda df, batch_id: write_batch(df, batch_id, f"{folder}/tables"))
        run_available(writer, f"{folder}/checkpoint")
    decided = [
        read_corrected(spark, f"{folder}/tables", feed).select(
            F.lit(feed).alias("feed"), "file_name", "delivery_no", "line_no", "line", (F.col("outcome") == "accepted").alias("accepted"), "load_date"
        )
        for feed in schemas.FEEDS
    ]
    return reduce(DataFrame.unionByName, decided)
