"""The main job over configured sources, against filtering the stored tables by hand."""

import json

import pytest
from pyspark.sql import functions as F

from cellnest.plans import contracts, events
from cellnest.plans.common import RUN_DATE
from cellnest.sources.feeds import load
from cellnest.sources.settings import configured_sources


def contents(df):
    return sorted((r.key, json.dumps(json.loads(r.value)["payload"])) for r in df.collect())


def test_places_formats_and_filters_come_from_settings(spark, sf0001, tmp_path):
    load(spark, sf0001, "accounts").createOrReplaceTempView("configured_accounts")
    addresses = load(spark, sf0001, "party_address")
    blanks = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    addresses.write.options(header="true", escape='"', emptyValue="", **blanks).csv(f"{tmp_path}/addresses")
    settings = f"""
[accounts]
table = configured_accounts
where = active_ind = 1 AND country LIKE 'I%'
[parties]
path = {sf0001}/parties.parquet
where = relation_type = 'OWNER'
[party_address]
path = {tmp_path}/addresses
format = csv
where =
"""
    rows = load(spark, sf0001, "accounts", RUN_DATE).where((F.col("active_ind") == 1) & F.col("country").startswith("I"))
    links = load(spark, sf0001, "parties", RUN_DATE).where(F.col("relation_type") == "OWNER")
    want = contracts.contract_messages(contracts.contract_events(rows, links, addresses.where(F.col("load_date") == RUN_DATE)))
    got = contents(events.configured_event_messages(spark, settings, RUN_DATE))
    assert got == contents(want) and got


def test_settings_need_every_feed():
    with pytest.raises(ValueError, match="party_address"):
        configured_sources("[accounts]\ntable = a\n[parties]\ntable = b\n")
    found = configured_sources("[accounts]\ntable = a\n[parties]\ntable = b\n[party_address]\ntable = c\n")
    assert found["accounts"].where == "active_ind = 1" and not found["parties"].where
