"""Counts taken while the main job runs, instead of reading its inputs once more."""

from __future__ import annotations

from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellnest.operators.envelope import EventSpec
from cellnest.plans import contracts as C
from cellnest.plans.common import RUN_DATE, resolve_date
from cellnest.session import run_folder
from cellnest.sources.feeds import load

METRICS = (
    "accounts_read", "accounts_active", "accounts_filtered", "links_read", "links_orphaned", "addresses_read",
    "events", "events_without_party", "party_entries", "entries_without_address", "largest_party_list",
)


def _counts(observation: Observation) -> dict[str, int]:
    """What was counted; nothing if Spark dropped that branch of the plan because it turned out empty."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}


def write_counted_events(
    accounts: DataFrame, parties: DataFrame, addresses: DataFrame, folder: str, spec: EventSpec = EventSpec()
) -> dict[str, int]:
    """Write the messages of the main job to a new folder and return the counts of that run by name.

    Spark adds the counts up as rows pass, so nothing is read twice.  Party lists of unknown
    accounts reach the last join too; there they are counted and left out.  If executors
    are lost, rows that pass again count again: compare ``events`` with the rows
    written, and use ``reconcile_counts`` where they differ.
    """
    active = F.col("active_ind") == 1
    seen = {name: Observation(name) for name in ("accounts", "links", "addresses", "events")}
    accounts_seen = accounts.observe(seen["accounts"], F.count(F.lit(1)).alias("accounts_read"), F.count_if(active).alias("accounts_active"))
    links_seen = parties.observe(seen["links"], F.count(F.lit(1)).alias("links_read"))
    addresses_seen = addresses.observe(seen["addresses"], F.count(F.lit(1)).alias("addresses_read")).where("party_id IS NOT NULL")
    # A link has an entry for each address of its party; the entry of the first address stands for the link.
    number = F.row_number().over(W.partitionBy("party_id").orderBy("party_id"))
    numbered = C.address_projection(addresses_seen.withColumn("_number", number), ["_number"])
    entries = C.relation_projection(links_seen).join(numbered, "party_id", "left")
    lists = entries.groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.struct(*C.PARTY_CELLS))).alias("partyRelations"),
        F.count_if(F.coalesce("_number", F.lit(1)) == 1).alias("_links"),
        F.count_if(F.col("_number").isNull()).alias("_no_address"),
    )
    contracts = C.contract_projection(accounts_seen.where(active), [F.lit(True).alias("_known")])
    known = F.col("_known").isNotNull()
    size = F.when(F.col("partyRelations").isNull(), 0).otherwise(F.size("partyRelations")).cast("long")
    total = lambda value: F.coalesce(F.sum(F.when(known, value)), F.lit(0))
    joined = contracts.join(lists, "account_id", "full").observe(
        seen["events"],
        F.count_if(known).alias("events"),
        F.count_if(known & F.col("partyRelations").isNull()).alias("events_without_party"),
        total(size).alias("party_entries"),
        total(F.col("_no_address")).alias("entries_without_address"),
        F.coalesce(F.max(F.when(known, size)), F.lit(0)).alias("largest_party_list"),
        F.coalesce(F.sum(F.when(~known, F.col("_links"))), F.lit(0)).alias("links_orphaned"),
    )
    C.contract_messages(C.nested_events(joined.where(known), spec)).write.parquet(folder)
    counts = {name: value for observation in seen.values() for name, value in _counts(observation).items()}
    if "accounts_read" not in counts:
        counts |= {"accounts_read": accounts.count(), "accounts_active": accounts.where(active).count()}
    for name, feed in (("links_read", parties), ("addresses_read", addresses)):
        if name not in counts:
            counts[name] = feed.count()
    counts["accounts_filtered"] = counts["accounts_read"] - counts["accounts_active"]
    return {name: int(counts.get(name) or 0) for name in METRICS}


def run_with_counts(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE, folder: str | None = None) -> DataFrame:
    """Run the main job for one date into ``folder`` and return ``metric, value`` as counted during the run."""
    d = resolve_date(spark, root, load_date)
    inputs = [load(spark, root, name, d) for name in ("accounts", "parties", "party_address")]
    counts = write_counted_events(*inputs, folder or run_folder(spark, "counted-events"))
    return spark.createDataFrame(list(counts.items()), "metric string, value long")
