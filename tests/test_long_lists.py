"""Messages of accounts whose party lists run over all snapshots."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cellnest import schemas
from cellnest.plans import contracts as C
from cellnest.plans import events

FREE = re.compile(r'"(eventIdentifier|eventDateTime)":"[^"]*"')
DAYS = [date(2024, 1, d) for d in range(1, 13)]
START = datetime(2020, 1, 2)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Invented feeds of twelve days: nearly nothing changes between them."""
    accounts = [(d, 1, a, "CORE", START, "Alder Ltd", None, "TIN", "T-1", "B01", "Norway") for d in DAYS for a in ("001", "002")]
    parties = [(d, "001", p, "OWNER", START) for d in DAYS for p in ("P2", "P1", "P3", None)]
    addresses = [(d, "P1", "1 Quay Road", None, "Málaga", "00150", "Spain", date(2019, 5, 1)) for d in DAYS]
    addresses += [(DAYS[0], "P1", None, None, None, None, None, None), (DAYS[1], "P3", '2 "Hill", Lane', None, "Arica", "10000", "Chile", None)]
    folder = str(tmp_path_factory.mktemp("long-lists"))
    # The last link and the last account row come twice.
    for name, rows in (("accounts", accounts + accounts[-2:]), ("parties", parties + parties[-2:]), ("party_address", addresses)):
        spark.createDataFrame(rows, schemas.FEEDS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_messages_equal_those_of_nested_events(spark, root):
    texts = lambda df: sorted((r.key, FREE.sub("-", r.value)) for r in df.collect())
    nested = C.contract_events(*events.snapshot_inputs(spark, root, None))
    found = texts(events.contract_event_messages_all_snapshots(spark, root))
    assert len(found) == 26 and found == texts(C.contract_messages(nested))


def test_equal_entries_are_carried_once(spark, root):
    _, parties, addresses = events.snapshot_inputs(spark, root, None)
    entries = C.counted_party_relations(parties, addresses).select(F.explode("partyRelations").alias("e"))
    found = [(r.party, r.times) for r in entries.select(F.col("e.partyIdentifier.newValue").alias("party"), "e.times").collect()]
    assert found == [(None, 13), ("P1", 12), ("P1", 144), ("P2", 12), ("P3", 13)]


def test_long_messages_of_one_account_are_written_by_several_tasks(spark, root):
    # As with large feeds: no broadcast joins, no merged partitions.
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        messages = events.contract_event_messages_all_snapshots(spark, root)
        rows = messages.select("key", "value", F.spark_partition_id().alias("task")).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert len({r.task for r in rows if r.key == "001"}) > 1
