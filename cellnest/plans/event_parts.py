"""Publish events above the topic's message limit as numbered parts that together hold the whole party list."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.operators.envelope import JSON_OPTIONS, event_json, to_events
from cellnest.operators.parts import cut_lists
from cellnest.plans import contracts as C
from cellnest.plans.common import RUN_DATE
from cellnest.plans.events import snapshot_inputs
from cellnest.session import run_folder
from cellnest.sinks import topic as K

PART_LIMIT_BYTES = 16_384
_OPEN, _CLOSE = ',"partyRelations":[', "]}}"


def event_parts(accounts: DataFrame, parties: DataFrame, addresses: DataFrame, limit: int = PART_LIMIT_BYTES) -> DataFrame:
    """``key, part_no, part_count, value``: contract events as one message each, or cut at ``limit`` bytes.

    Each part of a cut event repeats its header, keys and other cells and holds the next party
    entries, as many as fit and at least one.  An event without entries is never cut.  The
    list of a cut event is never built in one task.
    """
    spark, folder = accounts.sparkSession, run_folder(accounts.sparkSession, "event-heads")
    entries = C.relation_address_join(parties, addresses).where(F.col("account_id").isNotNull())
    entries = entries.select("account_id", *C.PARTY_CELLS, F.to_json(F.struct(*C.PARTY_CELLS), JSON_OPTIONS).alias("entry"))
    sizes = entries.groupBy("account_id").agg((F.sum(F.octet_length("entry") + 1) - 1).alias("list_bytes"))
    heads = to_events(C.contract_projection(accounts), "account_id", C.CONTRACT_CELLS, carry=["account_id"])
    heads = heads.select("account_id", event_json().alias("head")).join(sizes, "account_id", "left")
    room = F.lit(limit) - F.octet_length("head") - len(_OPEN) - len(_CLOSE) + 2
    # Stored, so that all parts of an event bear the same random id.
    heads.select("*", room.cast("long").alias("room")).write.parquet(folder)
    heads = spark.read.parquet(folder)
    long = heads.where("list_bytes > room")
    cut = cut_lists(
        entries.join(long.select("account_id", "room").distinct(), "account_id"), "account_id", "room", C.PARTY_CELLS, "entry"
    )
    whole = heads.where("list_bytes IS NULL OR list_bytes <= room").select("account_id", "room", "head", "list_bytes")
    lists = entries.join(whole.select("account_id").distinct(), "account_id", "left_semi").groupBy("account_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct(*C.PARTY_CELLS, "entry")))["entry"], ",").alias("texts")
    )
    value = F.when(F.col("texts").isNull(), F.col("head")).otherwise(F.concat(F.expr("left(head, length(head) - 2)"), F.lit(_OPEN), "texts", F.lit(_CLOSE)))
    shape = lambda df: df.select(F.col("account_id").alias("key"), "part_no", "part_count", value.alias("value"))
    single = whole.join(lists, "account_id", "left").withColumns({"part_no": F.lit(1), "part_count": F.lit(1)})
    return shape(single).unionByName(shape(long.join(cut, ["account_id", "room"])))


def contract_events_in_parts(
    spark: SparkSession, root: str, load_date: str | date = RUN_DATE, limit: int = PART_LIMIT_BYTES, environment: str = "prod", outbox: str | None = None
) -> DataFrame:
    """Publish one date's events, those above ``limit`` bytes in parts; return the parts as published.

    Each message carries its number and the event's number of parts as headers.
    """
    folder = run_folder(spark, "event-parts")
    event_parts(*snapshot_inputs(spark, root, load_date), limit).write.parquet(folder)
    parts = spark.read.parquet(folder)
    header = lambda name: F.struct(F.lit(name).alias("key"), F.encode(F.col(name).cast("string"), "UTF-8").alias("value"))
    records = parts.select(F.lit(K.environment_topic(environment)).alias("topic"), "key", "value", F.array(header("part_no"), header("part_count")).alias("headers"))
    K.publish(records, K.TopicSettings.from_conf(spark), outbox)
    return parts
