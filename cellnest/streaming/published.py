"""Deduplicating the event topic as a stream, with state bounded by a watermark."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellnest.plans.published import parse_events
from cellnest.session import run_folder
from cellnest.sources.feeds import stream_path, table_path
from cellnest.streaming.runner import run_available

MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)
FIRST = "event_id string, msg_key string, kafka_partition int, msg_offset bigint, published_at timestamp"
SEEN = "published_ms bigint"
WATERMARK = "6 hours"
WATERMARK_MS = 6 * 3600 * 1000


def keep_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit an event id's first delivery once; later copies are dropped.

    Within a micro-batch the first delivery is the earliest (time, partition,
    offset).  The id's state is dropped once the watermark passes its first
    delivery plus the watermark delay.
    """
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(list(batches), ignore_index=True)
    if state.exists:
        return
    first = rows.sort_values(["published_at", "kafka_partition", "msg_offset"]).head(1)
    # Milliseconds since 1970 don't depend on the session's time zone, as pandas timestamps do.
    seen_at = int(first["published_ms"].iloc[0])
    state.update((seen_at,))
    state.setTimeoutTimestamp(seen_at + WATERMARK_MS)
    yield first[["event_id", "msg_key", "kafka_partition", "msg_offset", "published_at"]]


def first_delivery_stream(messages: DataFrame) -> DataFrame:
    """Valid messages reduced to each event id's first delivery, as a stream."""
    valid = parse_events(messages).where("valid").select(
        F.col("event.eventHeader.eventIdentifier").alias("event_id"),
        "msg_key",
        "kafka_partition",
        "msg_offset",
        "published_at",
        F.unix_millis("published_at").alias("published_ms"),
    )
    return (
        valid.withWatermark("published_at", WATERMARK)
        .groupBy("event_id")
        .applyInPandasWithState(keep_first, FIRST, SEEN, "append", GroupStateTimeout.EventTimeTimeout)
    )


def stream_published_dedup(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Deduplicate the topic dump as a stream (then restart once); return the kept deliveries."""
    folder = folder or run_folder(spark, "stream-dedup")
    for _ in range(2):
        msgs = spark.readStream.schema(MESSAGES).parquet(
            stream_path(table_path(root, "published_messages"))
        )
        writer = first_delivery_stream(msgs).writeStream.format("parquet").option("path", f"{folder}/out")
        run_available(writer.outputMode("append"), f"{folder}/checkpoint")
    return spark.read.schema(FIRST).parquet(f"{folder}/out")


# Reference SQL (DuckDB dialect): the first delivery of every valid event.
STREAM_PUBLISHED_DEDUP_SQL = """
WITH v AS (SELECT *, json_extract_string(msg_value, '$.eventHeader.eventIdentifier') AS event_id
           FROM published_messages WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END)
SELECT event_id, arg_min(msg_key, (published_at, kafka_partition, msg_offset)) AS msg_key,
       arg_min(kafka_partition, (published_at, kafka_partition, msg_offset)) AS kafka_partition,
       arg_min(msg_offset, (published_at, kafka_partition, msg_offset)) AS msg_offset,
       min(published_at) AS published_at
FROM v GROUP BY 1
"""
