"""Contract events emitted continuously as account snapshot rows arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest import schemas
from cellnest.operators.envelope import EventSpec, run_time, to_events
from cellnest.plans import contracts as C
from cellnest.session import run_folder
from cellnest.sources.feeds import load, stream_path, table_path
from cellnest.streaming.runner import run_available

MESSAGE_SCHEMA = "load_date date, key string, value string"


def account_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Account rows read as a stream from a folder (or file) of Parquet, typed by the declared schema.

    A micro-batch takes all new files unless ``files_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(schemas.ACCOUNTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def stored_party_lists(spark: SparkSession, parties: DataFrame, addresses: DataFrame, folder: str) -> DataFrame:
    """Party lists per (load date, account) built once and stored.

    The static side of a stream-static join is re-evaluated for every
    micro-batch; storing the nested lists turns that into a plain scan.
    """
    C.party_relations(parties, addresses, ["load_date"]).write.parquet(folder)
    return spark.read.parquet(folder)


def streaming_contract_messages(
    accounts: DataFrame,
    relations: DataFrame,
    spec: EventSpec = EventSpec(),
    event_time: str | None = None,
) -> DataFrame:
    """Keyed events for a stream of account rows, joined to stored party lists.

    ``relations`` holds one ``partyRelations`` list per (load_date,
    account_id).  Each active row is joined (stream-static left join) to the
    list of its own load date, so the event equals the batch job's event for
    that date.
    """
    active = accounts.where(F.col("active_ind") == 1)
    contracts = C.contract_projection(active, ["load_date"])
    rows = contracts.join(relations, ["load_date", "account_id"], "left")
    events = to_events(
        rows, "account_id", C.CONTRACT_CELLS + ["partyRelations"], spec,
        event_time=event_time or run_time(), carry=["load_date"],
    )
    return C.contract_messages(events, spec, carry=["load_date"])


def stream_contract_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the streaming job over the accounts feed (twice: the second run resumes and finds nothing new).

    Returns the sink's contents, ``(load_date, key, value)``.
    """
    folder = folder or run_folder(spark, "stream-contract-events")
    lists = f"{folder}/party-lists-{uuid.uuid4().hex}"
    relations = stored_party_lists(spark, load(spark, root, "parties"), load(spark, root, "party_address"), lists)
    for _ in range(2):
        msgs = streaming_contract_messages(account_stream(spark, stream_path(table_path(root, "accounts"))), relations)
        writer = msgs.writeStream.format("parquet").option("path", f"{folder}/out").outputMode("append")
        run_available(writer, f"{folder}/checkpoint")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/out")
