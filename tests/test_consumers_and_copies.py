"""States kept from change messages, customers' orders, masked copies, corrected files. All rows added here are made up."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from cellnest.plans.account_state import apply_messages, contract_state_from_events, day_messages, published_inputs, read_state
from cellnest.plans.common import PREVIOUS_DATE, RUN_DATE, snapshot_dates
from cellnest.plans.customer_orders import customer_order_events, order_events
from cellnest.plans.events import contract_event_messages
from cellnest.plans.history import account_history_scd2
from cellnest.plans.masking import  masked_feed_copy
from cellnest.session import run_folder, stored_once
from cellnest.sinks.topic import read_outbox
from cellnest.sources.feeds import load
from cellnest.streaming.corrections import stream_landing_corrections


def states(spark, root, day):
    """The payload of each account's event on a date; of several, the first as text."""
    found = defaultdict(list)
    for r in contract_event_messages(spark, root, day).collect():
        found[r.key].append(json.dumps(json.loads(r.value)["payload"], ensure_ascii=False, separators=(",", ":")))
    return {key: min(texts) for key, texts in found.items()}


def test_messages_lead_from_one_state_to_the_next(spark, sf0001):
    folder = run_folder(spark, "test-state")
    rows = contract_state_from_events(spark, sf0001, folder=folder).collect()
    want = states(spark, sf0001, RUN_DATE)
    assert len(rows) == len(want) and {r.account_id: r.payload for r in rows} == want
    assert want != states(spark, sf0001, PREVIOUS_DATE)
    # Back again: inserts become deletes, and accounts that went return.
    back = stored_once(day_messages(published_inputs(spark, sf0001, RUN_DATE), published_inputs(spark, sf0001, PREVIOUS_DATE)), "back")
    operations = {json.loads(r.value)["payload"]["contractIdentifier"]["operation"] for r in back.collect()}
    assert operations == {"INSERT", "UPDATE", "DELETE"}
    apply_messages(back.union(back), folder)
    apply_messages(back.limit(3), folder)
    text = F.to_json("payload", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"})
    assert {r[0]: r[1] for r in read_state(spark, folder).select("account_id", text).collect()} == states(spark, sf0001, PREVIOUS_DATE)


def cells(row, leave_out):
    cell = lambda v: {"operation": "INSERT"} if v is None else {"operation": "INSERT", "newValue": v}
    return {k: cell(v) for k, v in row.items() if k != leave_out}


def test_customers_carry_their_orders_and_lines(spark):
    customers = [{"c_custkey": 1, "c_name": "a"}, {"c_custkey": 2, "c_name": None}, {"c_custkey": 3, "c_name": ""}]
    orders = [{"o_orderkey": k, "o_custkey": c, "o_note": n} for k, c, n in [(12, 1, "x"), (11, 1, None), (13, None, "lost"), (14, 9, "lost"), (15, 3, "z")]]
    lines = [{"l_orderkey": k, "l_part": p, "l_linenumber": n} for k, p, n in [(12, 5, 2), (12, 6, 1), (12, 4, None), (15, 1, 1), (15, 1, 1), (99, 1, 1)]]
    frames = [
        spark.createDataFrame(rows, schema).repartition(3)
        for rows, schema in (
            (customers, "c_custkey long, c_name string"),
            (orders, "o_orderkey long, o_custkey long, o_note string"),
            (lines, "l_orderkey long, l_part long, l_linenumber int"),
        )
    ]
    want = {}
    for c in customers:
        payload = cells(c, None)
        for o in sorted((o for o in orders if o["o_custkey"] == c["c_custkey"]), key=lambda o: o["o_orderkey"]):
            mine = sorted((x for x in lines if x["l_orderkey"] == o["o_orderkey"]), key=lambda x: x["l_linenumber"] or 0)
            entry = cells(o, "o_custkey") | ({"lines": [cells(x, "l_orderkey") for x in mine]} if mine else {})
            payload.setdefault("orders", []).append(entry)
        want[str(c["c_custkey"])] = json.dumps(payload)
    got = order_events(*frames).collect()
    assert {r.key: json.dumps(json.loads(r.value)["payload"]) for r in got} == want and len(got) == 3
    event = json.loads(got[0].value)
    assert event["eventHeader"]["eventType"] == "Customer" and event["keys"] == [{"keyField": "c_custkey", "keyValue": got[0].key}]


def test_customer_events_are_published_as_returned(spark, sf0001):
    outbox = run_folder(spark, "test-outbox")
    rows = customer_order_events(spark, sf0001, outbox=outbox)
    assert Counter(map(tuple, rows.collect())) == Counter((r.key, r.value) for r in read_outbox(spark, outbox).collect())
    orders = spark.read.parquet(f"{sf0001}/orders.parquet").join(spark.read.parquet(f"{sf0001}/customer.parquet"), F.expr("o_custkey = c_custkey"))
    lines = spark.read.parquet(f"{sf0001}/lineitem.parquet").join(orders, F.expr("l_orderkey = o_orderkey"))
    found = [o for r in rows.collect() for o in json.loads(r.value)["payload"].get("orders", [])]
    assert len(found) == orders.count() and sum(len(o.get("lines", [])) for o in found) == lines.count()
    assert all(o["o_orderdate"]["newValue"].endswith("Z") for o in found if "newValue" in o["o_orderdate"])


def without_masks(value):
    """An event's payload without the values that are masked; party entries in any order."""
    payload = json.loads(value)["payload"]
    hide = lambda cell, *names: [cell["newValue"].update({n: "?"}) for n in names if n in cell.get("newValue", {})]
    payload["contractIdentifier"]["newValue"] = "?"
    hide(payload["taxIdentifier"], "taxId")
    for line in payload["contractTitle"]["newValue"]:
        line["contractTitleLine"] = "?"
    for entry in payload.get("partyRelations", []):
        if "newValue" in entry["partyIdentifier"]:
            entry["partyIdentifier"]["newValue"] = "?"
        hide(entry.get("partyAddress", {}), "addressLine1", "addressLine2")
    payload["partyRelations"] = sorted(json.dumps(e) for e in payload.get("partyRelations", []))
    return json.dumps(payload)


def test_masked_copies_give_events_of_the_same_shape(spark, sf0001):
    of = lambda events: Counter(without_masks(r.value) for r in events.collect())
    assert of(masked_feed_copy(spark, sf0001, secret="one")) == of(contract_event_messages(spark, sf0001))


RESULT = ["file_name", "delivery_no", "line_no", "line", "outcome", "load_date"]


def test_a_history_goes_on_from_its_stored_versions(spark, sf0001):
    of = lambda df: Counter(map(tuple, df.collect()))
    whole, dates = of(account_history_scd2(spark, sf0001)), snapshot_dates(spark, sf0001)
    folder = run_folder(spark, "test-history")
    for day in dates:
        last = account_history_scd2(spark, sf0001, [day], folder)
    assert of(last) == whole
    assert of(account_history_scd2(spark, sf0001, dates[-1:], folder)) == whole
    # An earlier snapshot merged again takes later ones back until they are merged too.
    assert of(account_history_scd2(spark, sf0001, dates[1:2], folder)) == of(account_history_scd2(spark, sf0001, dates[:2]))
    assert of(account_history_scd2(spark, sf0001, dates[2:], folder)) == whole
