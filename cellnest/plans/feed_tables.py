"""Feeds stored by join key, so that the main job joins links to addresses without a shuffle.

A daily load pays for the shuffle once; every job that reads the tables later
saves it.  Parties with very many links would overfill their bucket, which one
task reads.  Their rows, and links without a party, go to tables of their own, where
Spark's joins split them as usual.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest import schemas
from cellnest.operators.envelope import EventSpec
from cellnest.operators.nesting import nest
from cellnest.plans import contracts as C
from cellnest.plans.common import RUN_DATE, resolve_date
from cellnest.session import run_folder, stored_once
from cellnest.sinks.table import ensure_database, write_bucketed
from cellnest.sources.feeds import feed_source, load, read_accounts

# Choose as many buckets as keep one of them, for one date, at a few hundred MB.
BUCKETS = 32
# A party with more than this share of an average bucket's rows is kept apart; at most BUCKETS / HOT_SHARE parties are.
HOT_SHARE = 0.25


def store_feeds(spark: SparkSession, root: str, database: str, load_date: str | date, buckets: int = BUCKETS) -> None:
    """Store one date's links and addresses in new tables of ``database``, bucketed and sorted by party."""
    ensure_database(spark, database)
    feeds = {name: load(spark, root, name, load_date) for name in ("parties", "party_address")}
    hot = None
    for feed in feeds.values():
        limit = feed.count() / buckets * HOT_SHARE
        found = feed.where("party_id IS NOT NULL").groupBy("party_id").count().where(F.col("count") > max(limit, 1_000)).select("party_id")
        hot = found if hot is None else hot.union(found)
    hot = stored_once(hot.distinct(), "hot-parties")
    for name, feed in feeds.items():
        known = feed.where("party_id IS NOT NULL")
        apart = known.join(F.broadcast(hot), "party_id", "left_semi").unionByName(feed.where("party_id IS NULL"))
        write_bucketed(known.join(F.broadcast(hot), "party_id", "left_anti"), f"{database}.{name}", "party_id", buckets, run_folder(spark, name))
        apart.write.format("parquet").option("path", run_folder(spark, f"{name}-hot")).saveAsTable(f"{database}.{name}_hot")


def stored_party_lists(spark: SparkSession, database: str) -> DataFrame:
    """One party list per account from the tables of ``store_feeds``; the join on ``party_id`` needs no shuffle."""
    joined = None
    for suffix in ("", "_hot"):
        links, addresses = (spark.table(f"{database}.{name}{suffix}") for name in ("parties", "party_address"))
        part = C.relation_address_join(links.select(*schemas.PARTIES.fieldNames()), addresses)
        joined = part if joined is None else joined.unionByName(part)
    return nest(joined, "account_id", F.struct(*C.PARTY_CELLS), "partyRelations")


def contract_events_from_buckets(
    spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE, database: str | None = None, spec: EventSpec = EventSpec()
) -> DataFrame:
    """The main job over links and addresses stored by party; stores them first unless ``database`` has them."""
    d = resolve_date(spark, root, load_date)
    if database is None:
        database = "feeds_" + run_folder(spark, "feeds").rpartition("-")[2]
        store_feeds(spark, root, database, d)
    accounts = read_accounts(spark, feed_source(root, "accounts"), d)
    return C.contract_messages(C.events_with_parties(accounts, stored_party_lists(spark, database), spec))
