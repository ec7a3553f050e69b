"""Stored hashes, feeds stored by party, and counts of a run, against the plain jobs."""

from collections import Counter

from pyspark.sql import functions as F

from cellnest import schemas
from cellnest.operators.hash_tree import differing_ranges, rows_in_ranges, store_hashed, stored_diff
from cellnest.operators.snapshots import multiset_diff
from cellnest.plans.events import contract_event_messages
from cellnest.plans.feed_tables import contract_events_from_buckets, store_feeds, stored_party_lists
from cellnest.plans.history import account_snapshot_diff, stored_snapshot_diff
from cellnest.plans.reports import reconcile_counts
from cellnest.plans.run_counts import run_with_counts, write_counted_events
from cellnest.session import run_folder
from tests.support import assert_same
from tests.test_renewed_events import FREE


def payloads(messages):
    """Keys and texts of messages, without the ids and times that every run makes anew."""
    return Counter((r.key, FREE.sub("", r.value)) for r in messages.collect())


def test_stored_snapshots_differ_as_the_snapshots_do(spark, sf0001):
    assert_same(stored_snapshot_diff(spark, sf0001).collect(), account_snapshot_diff(spark, sf0001).collect())


def test_only_ranges_that_differ_are_read(spark):
    kind = "id long, name string, tags array<string>, pair struct<a: string, b: string>"
    rows = [(i % 900, f"n{i}", ["x", None], ("p", None)) for i in range(1_000)]
    changed = [*rows[1:], (5, "new", None, None), rows[7], (1, "n1", [None, "x"], ("p", None))]
    changed[20] = (*rows[21][:3], (None, "p"))
    old, new = (spark.createDataFrame(r, kind) for r in (rows, changed))
    folders = {name: run_folder(spark, name) for name in ("old", "copy", "new", "none")}
    for name, df, leaves in (("old", old, 16), ("copy", old.repartition(3), 16), ("new", new, 16), ("none", old.limit(0), 4)):
        store_hashed(df, folders[name], "id", branches=8, leaves=4 * leaves)
    assert differing_ranges(spark, folders["old"], folders["copy"]) == (set(), set())
    ranges, _ = differing_ranges(spark, folders["old"], folders["new"])
    assert 1 <= len(ranges) <= 5
    assert len(rows_in_ranges(spark, folders["old"], ranges, old.schema).inputFiles()) <= 5
    for left, right, plain in (("old", "new", (old, new)), ("new", "none", (new, old.limit(0))), ("none", "old", (old.limit(0), old))):
        assert_same(stored_diff(spark, folders[left], folders[right], old.schema).collect(), multiset_diff(*plain).collect())
    assert stored_diff(spark, folders["old"], folders["copy"], old.schema).count() == 0


def test_main_job_over_feeds_stored_by_party(spark, sf0001):
    assert payloads(contract_events_from_buckets(spark, sf0001)) == payloads(contract_event_messages(spark, sf0001))


def test_links_stored_by_party_join_without_a_shuffle(spark, sf0001):
    store_feeds(spark, sf0001, "by_party", "2026-10-03", buckets=8)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links, addresses = spark.table("by_party.parties"), spark.table("by_party.party_address")
        plan = links.join(addresses, "party_id", "left")._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        lists = stored_party_lists(spark, "by_party")
        assert lists.count() == spark.read.parquet(f"{sf0001}/parties.parquet").where("load_date = '2026-10-03'").select("account_id").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_counts_of_a_run_equal_the_report(spark, sf0001, sf001):
    for root in (sf0001, sf001):
        folder = run_folder(spark, "counted")
        assert_same(run_with_counts(spark, root, folder=folder).collect(), reconcile_counts(spark, root).collect())
        assert payloads(spark.read.parquet(folder)) == payloads(contract_event_messages(spark, root))


def test_counts_of_runs_with_empty_feeds(spark, sf0001):
    full = {n: spark.read.schema(s).parquet(f"{sf0001}/{n}.parquet").where("load_date = '2026-10-03'") for n, s in schemas.FEEDS.items() if n in ("accounts", "parties", "party_address")}
    sizes = {n: df.count() for n, df in full.items()}
    for empty in full:
        feeds = {n: df.where(F.lit(n != empty)) for n, df in full.items()}
        got = write_counted_events(feeds["accounts"], feeds["parties"], feeds["party_address"], run_folder(spark, "counted"))
        want = [0 if n == empty else sizes[n] for n in ("accounts", "parties", "party_address")]
        assert [got["accounts_read"], got["links_read"], got["addresses_read"]] == want
        if empty == "accounts":
            assert got["links_orphaned"] == sizes["parties"] and got["events"] == 0
        if empty == "parties":
            assert got["events_without_party"] == got["events"] > 0
