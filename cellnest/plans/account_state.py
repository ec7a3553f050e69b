"""The consumer's side of the change events: a stored state of all accounts that each day's messages update."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnest.functions.cells import inserted
from cellnest.operators.envelope import JSON_OPTIONS
from cellnest.operators.nesting import nest
from cellnest.plans import contracts as C
from cellnest.plans.changes import delete_messages, update_messages
from cellnest.plans.common import PREVIOUS_DATE, RUN_DATE
from cellnest.plans.events import snapshot_inputs
from cellnest.schemas import EVENT
from cellnest.session import run_folder, stored_once

STATE = T.StructType([T.StructField("account_id", T.StringType()), T.StructField("payload", EVENT["payload"].dataType)])
APPLIED = T.StructType([T.StructField("event_id", T.StringType())])
VERSION = T.StructType([T.StructField("version", T.LongType())])


def published_inputs(spark: SparkSession, root: str, load_date: str | date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One snapshot as its events tell it: one row per active account, and instants in milliseconds.

    Of several different rows of an account, the one whose JSON text comes first stands for it.
    """
    accounts, parties, addresses = snapshot_inputs(spark, root, load_date)
    text = F.to_json(F.struct(*C.CONTRACT_CELLS), JSON_OPTIONS)
    texts = C.contract_projection(accounts, [F.struct(*accounts.columns).alias("_row")]).select("account_id", "_row", text.alias("_text"))
    chosen = texts.groupBy("account_id").agg(F.min_by("_row", "_text").alias("_row")).select("_row.*")
    instant = lambda df, c: df.withColumn(c, F.date_trunc("millisecond", c))
    return instant(chosen, "account_start_date"), instant(parties, "relation_start_date"), addresses


def changed_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """``account_id, payload`` after ``changes(account_id, change)``, at most one for each account.

    Inserts bring an account's whole payload, deletes take the account away, updates replace the cells they
    have.  Their party entries are added and removed as counted rows: only lists that
    change are opened, and a very long one is spread over many tasks.
    """
    relations = F.col("change.partyRelations")
    operation = F.col("change.contractIdentifier.operation")
    moved = changes.where((operation == "UPDATE") & relations.isNotNull())
    came = moved.select("account_id", F.explode(relations).alias("e"))
    gone = F.col("e.partyIdentifier.operation") == "DELETE"
    cells = [F.when(F.col("e")[c].isNotNull(), inserted(F.when(gone, F.col("e")[c]["oldValue"]).otherwise(F.col("e")[c]["newValue"]))).alias(c) for c in C.PARTY_CELLS]
    held = state.join(moved.select("account_id"), "account_id", "left_semi").select("account_id", F.explode("payload.partyRelations").alias("e"))
    entries = held.select("account_id", *[F.col("e")[c].alias(c) for c in C.PARTY_CELLS], F.lit(1).alias("n"))
    entries = entries.unionByName(came.select("account_id", *cells, F.when(gone, -1).otherwise(1).alias("n")))
    left = entries.groupBy("account_id", *C.PARTY_CELLS).agg(F.sum("n").alias("n")).where("n > 0")
    lists = nest(left.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))), "account_id", F.struct(*C.PARTY_CELLS), "_entries")

    both = state.join(changes, "account_id", "full").where(operation.isNull() | (operation != "DELETE")).join(lists, "account_id", "left")
    cell = lambda c: F.when(F.col("change")[c].isNotNull(), inserted(F.col("change")[c]["newValue"])).otherwise(F.col("payload")[c])
    whole = F.when((operation == "UPDATE") & relations.isNotNull(), F.col("_entries")).otherwise(F.coalesce(relations, F.col("payload.partyRelations")))
    return both.select("account_id", F.struct(*[cell(c).alias(c) for c in C.CONTRACT_CELLS], whole.alias("partyRelations")).alias("payload"))


def _versions(spark: SparkSession, folder: str) -> list[int]:
    # Creates the list on first use and changes nothing later.
    spark.createDataFrame([], VERSION).write.mode("append").parquet(f"{folder}/versions")
    return sorted(r[0] for r in spark.read.schema(VERSION).parquet(f"{folder}/versions").collect())


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    """``account_id, payload`` of every account in the newest version of the stored state."""
    versions = _versions(spark, folder)
    return spark.read.schema(STATE).parquet(f"{folder}/state-{versions[-1]}") if versions else spark.createDataFrame([], STATE)


def write_state(state: DataFrame, folder: str, applied: DataFrame | None = None) -> None:
    """Store a new version of the state and the ids of the messages that led to it.

    It counts once it is listed, after all its rows, so a run that stops half-way changes nothing.
    """
    spark = state.sparkSession
    version = max([time.time_ns() // 1_000, *(v + 1 for v in _versions(spark, folder))])
    state.write.parquet(f"{folder}/state-{version}")
    (spark.createDataFrame([], APPLIED) if applied is None else applied).write.parquet(f"{folder}/applied-{version}")
    spark.createDataFrame([(version,)], VERSION).coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def apply_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Apply change messages ``key, value`` to the state stored in ``folder``; return the new state.

    A message counts once, however often it is delivered and in whichever call.  One call takes at most one
    change for each account, that is one day's messages; several days are applied one after the other.
    """
    spark = messages.sparkSession
    event = F.from_json("value", EVENT, JSON_OPTIONS)
    read = messages.select(F.col("key").alias("account_id"), event.alias("event"))
    read = read.select("account_id", F.col("event.eventHeader.eventIdentifier").alias("event_id"), F.col("event.payload").alias("change"))
    versions = _versions(spark, folder)
    known = spark.read.schema(APPLIED).parquet(*[f"{folder}/applied-{v}" for v in versions]) if versions else spark.createDataFrame([], APPLIED)
    new = stored_once(read.dropDuplicates(["event_id"]).join(known, "event_id", "left_anti"), "new-changes")
    if not new.isEmpty():
        write_state(changed_state(read_state(spark, folder), new.select("account_id", "change")), folder, new.select("event_id"))
    return read_state(spark, folder)


def day_messages(old: Sequence[DataFrame], new: Sequence[DataFrame]) -> DataFrame:
    """All change messages between two snapshots: accounts that came, changed and went."""
    accounts, parties, addresses = new
    came = accounts.join(old[0].select("account_id"), "account_id", "left_anti")
    links = parties.join(came.select("account_id"), "account_id", "left_semi")
    inserts = C.contract_messages(C.contract_events(came, links, addresses))
    return reduce(DataFrame.unionByName, [inserts, update_messages(old, new), delete_messages(old, new)])


def contract_state_from_events(
    spark: SparkSession, root: str, old: str | date = PREVIOUS_DATE, new: str | date = RUN_DATE, folder: str | None = None
) -> DataFrame:
    """Store the old date's account states, apply the change messages up to the new date, and return the states as JSON.

    The messages are delivered twice, as a topic may do; the second delivery changes nothing.
    """
    folder = folder or run_folder(spark, "account-state")
    before, after = published_inputs(spark, root, old), published_inputs(spark, root, new)
    events = C.contract_events(*before)
    write_state(events.select(F.col("payload.contractIdentifier.newValue").alias("account_id"), "payload"), folder)
    messages = stored_once(day_messages(before, after), "change-messages")
    for _ in range(2):
        state = apply_messages(messages, folder)
    return state.select("account_id", F.to_json("payload", JSON_OPTIONS).alias("payload"))
