"""Deliveries and party events against plain Python over the stored tables."""

import csv
import datetime as dt
import io
import json
import os
import re
from collections import Counter, defaultdict

import duckdb
from cellnest.plans.deliveries import contract_events_as_of, schema_drift
from cellnest.plans.party_view import party_events
from cellnest.sinks.table import ensure_database, write_table
from cellnest.sources.feeds import load


def delivered(root):
    """Lines per feed, file and delivery, in order."""
    rows = duckdb.sql(f"SELECT feed, file_name, delivery_no, line_no, line FROM '{root}/delivered_lines.parquet' ORDER BY ALL").fetchall()
    found = defaultdict(list)
    for feed, name, number, line_no, line in rows:
        found[feed, name, number].append((line_no, line[:-1] if line.endswith("\r") else line))
    return found


def fields(text):
    return next(csv.reader(io.StringIO(text)), [""])


def data(lines):
    return [fields(text) for line_no, text in lines if line_no > 1 and text.strip(" ")]


def kind_of(values):
    """The first type that all values parse as."""

    def real(value, shape, read):
        try:
            return bool(re.fullmatch(shape, value, re.ASCII)) and read(value) is not None
        except ValueError:
            return False

    within = lambda bits: lambda v: int(v) if -(2**bits) <= int(v) < 2**bits else None
    offset = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)"
    checks = {
        "int": lambda v: real(v, r"[+-]?\d+", within(31)),
        "bigint": lambda v: real(v, r"[+-]?\d+", within(63)),
        "double": lambda v: real(v, r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", float),
        "timestamp": lambda v: real(v, offset, dt.datetime.fromisoformat),
        "date": lambda v: real(v, r"\d{4}-\d\d-\d\d", dt.date.fromisoformat),
        "boolean": lambda v: v.lower() in ("true", "false"),
    }
    return next((name for name, check in checks.items() if all(map(check, values))), "string")


def test_schema_drift_names_the_file_that_changed_a_column(spark, sf0001):
    want, names, kinds = set(), {}, defaultdict(dict)
    for (feed, name, number), lines in sorted(delivered(sf0001).items()):
        header = next((fields(text.removeprefix("\ufeff")) for line_no, text in lines if line_no == 1), [])
        place = (feed, name, number)
        if feed in names:
            for i in range(max(len(header), len(names[feed]))):
                before, after = (h[i] if i < len(h) else None for h in (names[feed], header))
                if before != after:
                    want.add((*place, i + 1, "name", before, after))
        names[feed] = header
        columns = defaultdict(list)
        for row in data(lines):
            for i, value in enumerate(row):
                if value != "":
                    columns[i].append(value)
        for i, values in columns.items():
            kind = kind_of(values)
            if kinds[feed].get(i, kind) != kind:
                want.add((*place, i + 1, "type", kinds[feed][i], kind))
            kinds[feed][i] = kind
    got = [tuple(r) for r in schema_drift(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and set(got) == want and {r[4] for r in got} == {"name", "type"}


def test_party_events_nest_accounts_and_addresses(spark, sf0001):
    table = lambda name: duckdb.sql(f"SELECT * FROM '{os.path.join(sf0001, name)}.parquet' WHERE load_date = '2026-10-03'").fetchall()
    active = {r[2] for r in table("accounts") if r[1] == 1}
    links, homes = defaultdict(Counter), defaultdict(Counter)
    for _, account, party, kind, start in table("parties"):
        if party is not None and account in active:
            links[party][account, kind, start and start.timestamp()] += 1
    for _, party, *address in table("party_address"):
        homes[party][tuple(str(v) if isinstance(v, dt.date) else v for v in address)] += 1
    got = {r.key: json.loads(r.value) for r in party_events(spark, sf0001).collect()}
    assert set(got) == set(links)
    value = lambda cell: cell.get("newValue")
    for party, event in got.items():
        assert event["eventHeader"]["eventType"] == "Party" and event["keys"] == [{"keyField": "partyIdentifier", "keyValue": party}]
        payload, relations = event["payload"], []
        for entry in payload["contractRelations"]:
            start = value(entry["partyRelationStartDateTime"])
            relations.append((value(entry["contractIdentifier"]), value(entry["partyRelationshipType"]), start and dt.datetime.fromisoformat(start).timestamp()))
        assert Counter(relations) == links[party] and relations == sorted(relations, key=lambda r: [(v is not None, v or 0) for v in r])
        fields = ["addressLine1", "addressLine2", "addressCity", "addressPostalCode", "addressCountry", "addressStartDate"]
        assert Counter(tuple(value(a).get(f) for f in fields) for a in payload.get("partyAddresses", [])) == homes.get(party, Counter())
        assert "partyAddresses" not in payload or payload["partyAddresses"]
