"""Update and delete events against the main job's events of both dates."""

import json
from collections import Counter

import pytest

from cellnest.plans import changes
from cellnest.plans.common import PREVIOUS_DATE, RUN_DATE
from cellnest.plans.events import contract_event_messages


def payloads(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.key, []).append(json.loads(r.value)["payload"])
    return found


@pytest.fixture(scope="module")
def states(spark, sf001):
    return [payloads(contract_event_messages(spark, sf001, d)) for d in (PREVIOUS_DATE, RUN_DATE)]


def as_deleted(cell):
    return {"operation": "DELETE"} | ({"oldValue": cell["newValue"]} if "newValue" in cell else {})


def entries_only_in(one, other):
    text = lambda p: [json.dumps(e, sort_keys=True) for e in p.get("partyRelations", [])]
    left = Counter(text(one)) - Counter(text(other))
    return [json.loads(e) for e in text(one) if left[e] > 0 and not left.subtract([e])]


def test_deletes_hold_the_last_event_of_accounts_that_are_gone(spark, sf001, states):
    old, new = states
    got = payloads(changes.contract_delete_events(spark, sf001))
    assert got.keys() == old.keys() - new.keys() and got
    for key, (event,) in got.items():
        want = []
        for p in old[key]:
            relations = [{c: as_deleted(v) for c, v in e.items()} for e in p.get("partyRelations", [])]
            cells = {c: as_deleted(v) for c, v in p.items() if c != "partyRelations"}
            want.append(cells | ({"partyRelations": relations} if relations else {}))
        assert event in want


def test_updates_hold_only_what_changed(spark, sf001, states):
    old, new = states
    got = payloads(changes.contract_update_events(spark, sf001))
    assert got
    single = lambda events: all(e == events[0] for e in events)
    for key in old.keys() & new.keys():
        if not (single(old[key]) and single(new[key])):
            continue
        was, now = old[key][0], new[key][0]
        want = {}
        for c in (was.keys() | now.keys()) - {"partyRelations"}:
            if was[c] != now[c] or c == "contractIdentifier":
                values = {"newValue": now[c].get("newValue"), "oldValue": was[c].get("newValue")}
                want[c] = {"operation": "UPDATE"} | {k: v for k, v in values.items() if v is not None}
        gone = [{c: as_deleted(v) for c, v in e.items()} for e in entries_only_in(was, now)]
        if relations := entries_only_in(now, was) + gone:
            want["partyRelations"] = relations
        assert got.get(key) == ([want] if len(want) > 1 else None)
    assert all(len(events) == 1 for events in got.values()) and got.keys() <= old.keys() & new.keys()
