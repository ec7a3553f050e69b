"""Each deterministic job equals its reference SQL over the stored tables."""

from __future__ import annotations

import re

import pytest

from cellnest.plans import events
from tests.support import assert_same, sql_rows


FREE_FIELDS = re.compile(r'"(eventIdentifier|eventDateTime)":"[^"]*"')


@pytest.mark.parametrize(
    "job,sql",
    [
        (events.contract_event_messages, events.CONTRACT_EVENTS_SQL),
        (events.contract_event_messages_all_snapshots, events.CONTRACT_EVENTS_ALL_SNAPSHOTS_SQL),
    ],
    ids=["one_date", "all_snapshots"],
)
def test_event_text_matches_reference_sql(spark, sf001, job, sql):
    got = [(r.key, FREE_FIELDS.sub(r'"\1":"-"', r.value)) for r in job(spark, sf001).collect()]
    assert_same(got, sql_rows(sf001, sql))
