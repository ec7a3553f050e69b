"""Sending only what a topic lacks, late files, events in parts and merged files. All rows added here are made up."""

import json
import random
import re
from collections import Counter, defaultdict

import pytest
from cellnest.operators.parts import cut_lists
from cellnest.plans.common import RUN_DATE
from cellnest.plans.event_parts import event_parts
from cellnest.plans.events import contract_event_messages, snapshot_inputs
from cellnest.sources.feeds import load


def same_payload(text):
    """A comparable form of an event's payload in which the order of party entries doesn't matter."""
    payload = json.loads(text)["payload"]
    if "partyRelations" in payload:
        payload["partyRelations"] = sorted(json.dumps(e, sort_keys=True) for e in payload["partyRelations"])
    return json.dumps(payload, sort_keys=True)


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


FREE = re.compile(r'"(eventIdentifier|eventDateTime)":"[^"]*"')


def by_account(events):
    found = defaultdict(Counter)
    for r in events.collect():
        found[r.key][FREE.sub("", r.value)] += 1
    return found


def cut_by_hand(entries, room):
    parts = [[]]
    for text in entries:
        if parts[-1] and len(",".join([*parts[-1], text]).encode()) > room:
            parts.append([])
        parts[-1].append(text)
    return [",".join(p) for p in parts]


@pytest.mark.parametrize("stretches", [1, 3, 40])
def test_lists_are_cut_as_if_read_in_order(spark, stretches):
    rng = random.Random(stretches)
    lists = {f"list {i}": [f"{n:04}" + "é" * rng.choice([0, 1, 5, 30]) for n in range(size)] for i, size in enumerate([1, 2, 9, 700, 30])}
    rows = [(name, room, text) for name, texts in lists.items() for room in (25, 60) for text in texts]
    rng.shuffle(rows)
    entries = spark.createDataFrame(rows, "name string, room int, text string")
    got = defaultdict(dict)
    for r in cut_lists(entries, "name", "room", ["text"], "text", stretches).collect():
        got[r.name, r.room][r.part_no] = (r.part_count, r.texts)
    for (name, room), parts in got.items():
        want = cut_by_hand(lists[name], room)
        assert [parts[i] for i in range(1, len(parts) + 1)] == [(len(want), w) for w in want]
    assert len(got) == 10


def test_parts_join_to_the_whole_event(spark, sf0001):
    inputs = snapshot_inputs(spark, sf0001, RUN_DATE)
    joined = defaultdict(dict)
    for r in event_parts(*inputs, limit=3_000).collect():
        event = json.loads(r.value)
        relations = event["payload"].pop("partyRelations", None)
        assert len(r.value.encode()) <= 3_000 or len(relations or [0]) == 1
        joined[json.dumps(event)][r.part_no] = (r.part_count, relations)
    whole = Counter()
    for head, parts in joined.items():
        assert sorted(parts) == list(range(1, len(parts) + 1)) and {n for n, _ in parts.values()} == {len(parts)}
        event = json.loads(head)
        if parts[1][1] is not None:
            event["payload"]["partyRelations"] = [e for i in sorted(parts) for e in parts[i][1]]
        whole[FREE.sub("", json.dumps(event, ensure_ascii=False, separators=(",", ":")))] += 1
    assert whole == sum(by_account(contract_event_messages(spark, sf0001)).values(), Counter())
    assert max(len(p) for p in joined.values()) > 5
