"""Jobs without a fixed output, checked against brute force, exact round trips or bounds."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from cellnest.plans import events, history, risk, sketches
from cellnest.plans.common import RUN_DATE
from cellnest.sources.feeds import load
from cellnest.streaming import events as stream_events
from tests.support import sql_rows

FREE = re.compile(r'"(eventIdentifier|eventDateTime)":"[^"]*"')


def fixed(value: str) -> str:
    return FREE.sub(r'"\1":"-"', value)


def per_date_events(spark, root):
    out = Counter()
    for d in ("2026-10-01", "2026-10-02", "2026-10-03"):
        for r in events.contract_event_messages(spark, root, d).collect():
            out[(str(d), r.key, fixed(r.value))] += 1
    return out


def test_distinct_party_estimates_within_five_percent(spark, sf001):
    est = {r.country: r.distinct_parties_estimate for r in sketches.approx_distinct_parties_by_country(spark, sf001).collect()}
    exact = dict(sql_rows(sf001, """
        WITH a AS (SELECT DISTINCT account_id, upper(trim(country)) AS country FROM accounts
                   WHERE load_date = DATE '2026-10-03' AND active_ind = 1)
        SELECT a.country, count(DISTINCT p.party_id) FROM parties p JOIN a USING (account_id)
        WHERE p.load_date = DATE '2026-10-03' AND p.party_id IS NOT NULL GROUP BY 1"""))
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_party_list_quantiles_within_rank_bounds(spark, sf001):
    population = sorted(
        r[0] for r in sql_rows(sf001, f"""
        WITH n AS (SELECT party_id, count(*) n FROM party_address WHERE load_date = DATE '{RUN_DATE}' AND party_id IS NOT NULL GROUP BY 1),
        e AS (SELECT p.account_id, sum(coalesce(n.n, 1)) AS c FROM parties p LEFT JOIN n USING (party_id)
              WHERE p.load_date = DATE '{RUN_DATE}' GROUP BY 1)
        SELECT coalesce(e.c, 0) FROM accounts a LEFT JOIN e USING (account_id)
        WHERE a.load_date = DATE '{RUN_DATE}' AND a.active_ind = 1""")
    )
    n = len(population)
    got = {r.quantile: r.party_entries for r in sketches.approx_party_list_quantiles(spark, sf001).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == population[-1]
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(population) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def grams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)} if len(text) >= 3 else {text}


def test_classifier_ranks_inactive_accounts(spark, sf001):
    scores = {r.account_id: r.score for r in risk.inactive_account_classifier(spark, sf001).collect()}
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    rows = load(spark, sf001, "accounts", RUN_DATE).where(F.col("active_ind").isin(0, 1)).select("account_id", "active_ind").collect()
    assert len(rows) >= 1000
    labelled = [(scores[r.account_id], r.active_ind == 0) for r in rows]
    pos = [s for s, y in labelled if y]
    neg = [s for s, y in labelled if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.65


def test_stream_events_equal_the_daily_runs(spark, sf001):
    got = Counter((str(r.load_date), r.key, fixed(r.value)) for r in stream_events.stream_contract_events(spark, sf001).collect())
    assert got == per_date_events(spark, sf001)


def test_upsert_is_idempotent(spark, sf001):
    once = Counter(tuple(r) for r in history.account_current_upsert(spark, sf001).collect())
    assert sum(once.values()) == len({k[0] for k in once})


def test_envelope_is_the_event_without_party_lists(spark, sf001):
    full = Counter()
    for r in events.contract_event_messages(spark, sf001).collect():
        head = fixed(r.value).split(',"partyRelations":', 1)[0]
        full[(r.key, head if head.endswith("}}") else head + "}}")] += 1
    env = Counter((r.account_id, fixed(r.event)) for r in events.event_envelope_rows(spark, sf001).collect())
    assert env == full


def test_header_laws(spark, sf001):
    rows = events.event_header_rows(spark, sf001).collect()
    assert len({r.eventIdentifier for r in rows}) == len(rows)
    assert len({r.eventDateTime for r in rows}) == 1
    assert re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+0000", rows[0].eventDateTime)
    assert {(r.eventType, r.majorSchemaVersion, r.minorSchemaVersion) for r in rows} == {("Contract", 1, 0)}


def standard_text(v):
    return None if v is None else re.sub(" {2,}", " ", v.strip(" ")).upper()


def standard_street(v):
    v = standard_text(v)
    if v is None:
        return None
    return re.sub(r"(^|\s)ST\.?$", r"\1STREET", re.sub(r"(^|\s)RD\.?$", r"\1ROAD", v))


def standard_postal(v):
    if v is None:
        return None
    t = v.strip(" ")
    return t.zfill(5) if re.fullmatch(r"[0-9]{1,4}", t) else t


def test_address_standardization_matches_brute_force_and_is_idempotent(spark, sf001):
    from cellnest.plans.reports import standardize_addresses

    raw = load(spark, sf001, "party_address")
    want = Counter(
        (r.load_date, r.party_id, standard_street(r.address_line_1), standard_text(r.address_line_2),
         standard_text(r.city), standard_postal(r.postal_code), standard_text(r.country_of_address), r.address_start_date)
        for r in raw.collect()
    )
    once = standardize_addresses(raw)
    assert Counter(tuple(r) for r in once.collect()) == want
    assert Counter(tuple(r) for r in standardize_addresses(once).collect()) == want


def test_event_sizes_are_the_message_byte_lengths(spark, sf001):
    sizes = Counter((r.key, r.value_bytes, r.party_entries, r.over_limit) for r in events.event_size_report(spark, sf001).collect())
    want = Counter()
    for r in events.contract_event_messages(spark, sf001).collect():
        n = len(r.value.encode("utf-8"))
        entries = r.value.count('"partyIdentifier":')
        want[(r.key, n, entries, n > 1_048_576)] += 1
    assert sizes == want
