"""A history updated snapshot by snapshot equals the one computed from all snapshots together."""

from __future__ import annotations

from collections import Counter

from cellnest.operators.snapshots import version_history
from cellnest.plans.history import merged_history, party_address_history_scd2

DAYS = ["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04"]
# Made-up keys: one unchanged, one changed, one that leaves and returns, one with nulls, one without a key.
ROWS = [
    *[("same", "a", d) for d in DAYS],
    *[("changed", v, d) for v, d in zip("aabb", DAYS, strict=True)],
    ("returns", "a", DAYS[0]),
    ("returns", "a", DAYS[2]),
    ("nulls", None, DAYS[1]),
    ("nulls", "a", DAYS[2]),
    (None, "a", DAYS[0]),
    (None, "a", DAYS[1]),
    ("same", "a", DAYS[3]),
]


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_merges_equal_the_whole_history_and_repeats_change_nothing(spark):
    rows = spark.createDataFrame(ROWS, "id string, v string, load_date string").selectExpr("id", "v", "date(load_date) load_date")
    whole = rows_of(version_history(rows, "id", ["v"], "load_date", DAYS))
    assert rows_of(merged_history(spark, rows, "id", ["v"], DAYS)) == whole
    assert rows_of(merged_history(spark, rows, "id", ["v"], DAYS + DAYS[-1:])) == whole
    assert merged_history(spark, rows, "id", ["v"], []).count() == 0


def test_address_sets_have_one_open_version_per_current_party(spark, sf001):
    history = party_address_history_scd2(spark, sf001)
    addresses = spark.read.parquet(f"{sf001}/party_address.parquet")
    last = addresses.agg({"load_date": "max"}).first()[0]
    now = addresses.where(addresses.load_date == last).where("party_id is not null").select("party_id").distinct()
    assert history.where("is_current").count() == now.count()
    assert history.where("valid_to <= valid_from").count() == 0
