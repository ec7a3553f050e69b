"""The main job's event text on a small invented fixture, one row per edge case."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellnest import schemas
from cellnest.operators.envelope import EventSpec
from cellnest.plans import contracts as C
from cellnest.plans import events
from cellnest.sources.feeds import read_accounts, read_addresses, read_parties
from cellnest.sources.files import Source

# Invented rows (not real data): nulls, blanks, an unparseable time, an
# inactive and a null-status account, links to unknown and null accounts, a
# null party id, a party with two addresses, an all-null address and a
# second snapshot.
ACCOUNTS_CSV = """load_date,active_ind,account_id,source_sys,account_start_date,legal_title_1,legal_title_2,tax_id_type,tax_id,branch_code,country
2024-01-31,1,001,CORE,2020-01-02T03:04:05.000+05:30,Alder Ltd,Birch Trust,TIN,T-1,B01,Norway
2024-01-31,1,002,CORE,2021-06-01T00:00:00.000Z,,Cedar Café,TIN,T-2,B02,Chile
2024-01-31,1,003,WEB,2022-03-04T12:00:00.000Z,,,,,,Kenya
2024-01-31,0,004,WEB,2022-03-05T12:00:00.000Z,Dogwood Co,,TIN,T-4,B01,Peru
2024-01-31,,005,WEB,2022-03-06T12:00:00.000Z,Elm Co,,TIN,T-5,B01,Peru
2024-01-31,1,006,CORE,not-a-time,"Fir, Gorse & Co",,TIN,T-6,B03,Japan
2024-01-30,1,001,CORE,2020-01-02T03:04:05.000+05:30,Alder Ltd,Birch Trust,TIN,T-1,B01,Norway
"""
PARTIES_CSV = """load_date,account_id,party_id,relation_type,relation_start_date
2024-01-31,001,P2,SIGNER,2020-02-01T00:00:00.000Z
2024-01-31,001,P1,OWNER,2020-01-02T00:00:00.000Z
2024-01-31,002,P3,OWNER,2021-06-01T00:00:00.000Z
2024-01-31,004,P1,OWNER,2022-03-05T00:00:00.000Z
2024-01-31,999,P1,OWNER,2022-03-05T00:00:00.000Z
2024-01-31,,P1,OWNER,2022-03-05T00:00:00.000Z
2024-01-31,006,,SIGNER,2023-01-01T00:00:00.000Z
2024-01-31,006,P4,OWNER,2023-01-01T00:00:00.000Z
2024-01-30,001,P1,OWNER,2020-01-02T00:00:00.000Z
"""
ADDRESSES_CSV = """load_date,party_id,address_line_1,address_line_2,city,postal_code,country_of_address,address_start_date
2024-01-31,P1,1 Quay Road,,Oslo,00150,Norway,2019-05-01
2024-01-31,P3,2 Hill Lane,Unit 4,Talca,34600,Chile,2018-01-01
2024-01-31,P3,3 Bay Street,,Arica,10000,Chile,2022-01-01
2024-01-31,P4,,,,,,
2024-01-31,,4 Lost Way,,Kobe,65000,Japan,2020-01-01
2024-01-30,P1,1 Quay Road,,Oslo,00150,Norway,2019-05-01
"""

FIXED_ID = "00000000-0000-4000-8000-000000000000"
FIXED_TIME = "2024-02-01T06:00:00+0000"
HEADER = (
    '{"eventHeader":{"eventIdentifier":"%s","eventType":"Contract","majorSchemaVersion":1,'
    '"minorSchemaVersion":0,"eventDateTime":"%s"}' % (FIXED_ID, FIXED_TIME)
)


def write(folder: str, name: str, text: str, header_rename: bool = False) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    if header_rename:
        first, rest = text.split("\n", 1)
        text = ",".join(f"col_{i}" for i, _ in enumerate(first.split(","))) + "\n" + rest
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture(scope="module")
def fixture_dirs():
    root = tempfile.mkdtemp(prefix="cellnest-fixture-")
    return {
        "plain": {n: write(f"{root}/plain", n, t) for n, t in
                  [("accounts", ACCOUNTS_CSV), ("parties", PARTIES_CSV), ("party_address", ADDRESSES_CSV)]},
        "renamed": {n: write(f"{root}/renamed", n, t, True) for n, t in
                    [("accounts", ACCOUNTS_CSV), ("parties", PARTIES_CSV), ("party_address", ADDRESSES_CSV)]},
    }


def messages(spark, dirs, load_date):
    src = {n: Source(path=p, format="csv", schema=schemas.FEEDS[n]) for n, p in dirs.items()}
    acc = read_accounts(spark, src["accounts"], load_date)
    par = read_parties(spark, src["parties"], load_date)
    adr = read_addresses(spark, src["party_address"], load_date)
    ev = C.contract_events(acc, par, adr, EventSpec(), event_id=F.lit(FIXED_ID), event_time=FIXED_TIME)
    return {r.key: r.value for r in C.contract_messages(ev).collect()}, C.contract_messages(ev)


def test_one_event_per_active_account_of_the_date(spark, fixture_dirs):
    by_key, df = messages(spark, fixture_dirs["plain"], "2024-01-31")
    assert df.count() == 4
    assert sorted(by_key) == ["001", "002", "003", "006"]


def test_exact_text_of_account_001(spark, fixture_dirs):
    by_key, _ = messages(spark, fixture_dirs["plain"], "2024-01-31")
    expected = (
        HEADER + ',"keys":[{"keyField":"contractIdentifier","keyValue":"001"}],"payload":{'
        '"contractIdentifier":{"operation":"INSERT","newValue":"001"},'
        '"sourceSystemIdentifier":{"operation":"INSERT","newValue":"CORE"},'
        '"contactStartDateTime":{"operation":"INSERT","newValue":"2020-01-01T21:34:05.000Z"},'
        '"contractTitle":{"operation":"INSERT","newValue":[{"contractTitleLineType":"lgl_ttl_ln_1","contractTitleLine":"Alder Ltd"},'
        '{"contractTitleLineType":"lgl_ttl_ln_2","contractTitleLine":"Birch Trust"}]},'
        '"taxIdentifier":{"operation":"INSERT","newValue":{"taxIdType":"TIN","taxId":"T-1"}},'
        '"contractBranchCode":{"operation":"INSERT","newValue":"B01"},'
        '"contractCountry":{"operation":"INSERT","newValue":"Norway"},'
        '"partyRelations":[{"partyIdentifier":{"operation":"INSERT","newValue":"P1"},'
        '"partyRelationshipType":{"operation":"INSERT","newValue":"OWNER"},'
        '"partyRelationStartDateTime":{"operation":"INSERT","newValue":"2020-01-02T00:00:00.000Z"},'
        '"partyAddress":{"operation":"INSERT","newValue":{"addressLine1":"1 Quay Road","addressCity":"Oslo",'
        '"addressPostalCode":"00150","addressCountry":"Norway","addressStartDate":"2019-05-01"}}},'
        '{"partyIdentifier":{"operation":"INSERT","newValue":"P2"},'
        '"partyRelationshipType":{"operation":"INSERT","newValue":"SIGNER"},'
        '"partyRelationStartDateTime":{"operation":"INSERT","newValue":"2020-02-01T00:00:00.000Z"}}]}}'
    )
    assert by_key["001"] == expected


def test_surviving_title_keeps_its_tag_and_party_repeats_per_address(spark, fixture_dirs):
    by_key, _ = messages(spark, fixture_dirs["plain"], "2024-01-31")
    ev = json.loads(by_key["002"])["payload"]
    assert ev["contractTitle"]["newValue"] == [{"contractTitleLineType": "lgl_ttl_ln_2", "contractTitleLine": "Cedar Café"}]
    lines = [e["partyAddress"]["newValue"]["addressLine1"] for e in ev["partyRelations"]]
    assert lines == ["2 Hill Lane", "3 Bay Street"]


def test_empty_values_are_kept_and_missing_lists_are_absent(spark, fixture_dirs):
    by_key, _ = messages(spark, fixture_dirs["plain"], "2024-01-31")
    raw = by_key["003"]
    ev = json.loads(raw)["payload"]
    assert ev["contractTitle"] == {"operation": "INSERT", "newValue": []}
    assert ev["taxIdentifier"] == {"operation": "INSERT", "newValue": {}}
    assert ev["contractBranchCode"] == {"operation": "INSERT"}
    assert "partyRelations" not in ev
    assert "oldValue" not in raw


def test_bad_time_null_party_and_all_null_address(spark, fixture_dirs):
    by_key, _ = messages(spark, fixture_dirs["plain"], "2024-01-31")
    ev = json.loads(by_key["006"])["payload"]
    assert ev["contactStartDateTime"] == {"operation": "INSERT"}
    entries = ev["partyRelations"]
    assert entries[0]["partyIdentifier"] == {"operation": "INSERT"} and "partyAddress" not in entries[0]
    assert entries[1]["partyAddress"] == {"operation": "INSERT", "newValue": {}}
    assert ev["contractTitle"]["newValue"][0]["contractTitleLine"] == "Fir, Gorse & Co"


def test_no_date_lets_all_snapshots_through(spark, fixture_dirs):
    _, df = messages(spark, fixture_dirs["plain"], None)
    rows = df.collect()
    assert len(rows) == 5
    firsts = [json.loads(r.value)["payload"]["partyRelations"] for r in rows if r.key == "001"]
    assert len(firsts) == 2 and all(len(p) == 5 for p in firsts)


def test_header_names_do_not_matter(spark, fixture_dirs):
    a, _ = messages(spark, fixture_dirs["plain"], "2024-01-31")
    b, _ = messages(spark, fixture_dirs["renamed"], "2024-01-31")
    assert a == b


def test_header_spelling_can_follow_older_consumers(spark, fixture_dirs):
    src = {n: Source(path=p, format="csv", schema=schemas.FEEDS[n]) for n, p in fixture_dirs["plain"].items()}
    spec = EventSpec(header_field="eventHandler", id_field="EventIdentifier")
    ev = C.contract_events(
        read_accounts(spark, src["accounts"], "2024-01-31"),
        read_parties(spark, src["parties"], "2024-01-31"),
        read_addresses(spark, src["party_address"], "2024-01-31"),
        spec,
    )
    value = C.contract_messages(ev, spec).first().value
    assert value.startswith('{"eventHandler":{"EventIdentifier":"')


def test_stored_tables_give_fresh_ids_and_one_run_time(spark, sf0001):
    df = events.contract_event_messages(spark, sf0001)
    parsed = df.select(F.get_json_object("value", "$.eventHeader.eventIdentifier").alias("id"),
                       F.get_json_object("value", "$.eventHeader.eventDateTime").alias("t"))
    stats = parsed.agg(F.count("*"), F.countDistinct("id"), F.countDistinct("t")).first()
    assert stats[0] == stats[1] and stats[2] == 1
    assert parsed.where(~F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0


def test_roundtrip_is_exact(spark, sf001):
    rows = events.event_json_roundtrip(spark, sf001)
    assert rows.where(~F.col("roundtrip_equal")).count() == 0


def test_plan_has_no_python_and_no_nested_loop(spark, sf001):
    df = events.contract_event_messages(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "PushedFilters: [IsNotNull(active_ind), IsNotNull(load_date), EqualTo(active_ind,1)" in plan


def test_text_does_not_depend_on_the_session_time_zone(spark, fixture_dirs):
    utc, _ = messages(spark, fixture_dirs["plain"], "2024-01-31")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ist, _ = messages(spark, fixture_dirs["plain"], "2024-01-31")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert ist == utc


def test_repartitioned_inputs_give_the_same_events(spark, sf0001):
    import re

    from cellnest.plans.events import snapshot_inputs

    def strip(v):
        return re.sub(r'"(eventIdentifier|eventDateTime)":"[^"]*"', "-", v)

    acc, par, adr = snapshot_inputs(spark, sf0001, "2026-10-03")
    plain = sorted(strip(r.value) for r in C.contract_messages(C.contract_events(acc, par, adr)).collect())
    shuffled = C.contract_events(acc.repartition(7), par.repartition(3, "party_id"), adr.repartition(5))
    assert sorted(strip(r.value) for r in C.contract_messages(shuffled).collect()) == plain
    assert len(plain) == acc.count()
