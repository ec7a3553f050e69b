"""Results stay whole and exact when one account and one party hold a third of the links."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cellnest.plans import events
from cellnest.sources.feeds import load
from tests.support import assert_same, sql_rows

FREE = re.compile(r'"(eventIdentifier|eventDateTime)":"[^"]*"')
HOT_ACCOUNT = "5820913377"


@pytest.fixture(scope="module")
def skewed_root(spark, sf001, tmp_path_factory):
    """Tables of the run date with two planted hot keys (rows derived from the stored ones)."""
    root = str(tmp_path_factory.mktemp("skewed"))
    accounts = load(spark, sf001, "accounts", "2026-10-03")
    links = load(spark, sf001, "parties", "2026-10-03")
    addresses = load(spark, sf001, "party_address", "2026-10-03")
    n = links.count()
    # One account gets extra links to existing parties until it holds about a third of all rows.
    extra = links.where(F.col("party_id").isNotNull()).select(
        "load_date", F.lit(HOT_ACCOUNT).alias("account_id"), "party_id", "relation_type", "relation_start_date"
    ).limit(n // 2)
    # One party is linked to every other active account: a third of the rest of the links.
    active = accounts.where("active_ind = 1").select("account_id").distinct()
    hot_party = active.select(
        F.lit("2026-10-03").cast("date").alias("load_date"), "account_id",
        F.lit("4242424242").alias("party_id"), F.lit("SIGNER").alias("relation_type"),
        F.lit(None).cast("timestamp").alias("relation_start_date"),
    ).where(F.pmod(F.xxhash64("account_id"), F.lit(2)) == 0)
    accounts.write.parquet(f"{root}/accounts.parquet")
    links.unionByName(extra).unionByName(hot_party).write.parquet(f"{root}/parties.parquet")
    addresses.write.parquet(f"{root}/party_address.parquet")
    for name in ("landing_lines", "feed_manifests", "published_messages"):
        load_raw = spark.read.parquet(f"{sf001}/{name}.parquet")
        load_raw.write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture()
def skew_settings(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_keys_really_are_hot(spark, skewed_root):
    links = load(spark, skewed_root, "parties")
    total = links.count()
    assert links.where(F.col("account_id") == HOT_ACCOUNT).count() * 3 >= total * 0.9


def test_events_stay_exact_under_skew(spark, skewed_root, skew_settings):
    got = [(r.key, FREE.sub(r'"\1":"-"', r.value)) for r in events.contract_event_messages(spark, skewed_root).collect()]
    assert_same(got, sql_rows(skewed_root, events.CONTRACT_EVENTS_SQL))
