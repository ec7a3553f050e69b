"""Helpers shared by the jobs: snapshot resolution and table loading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.sources.feeds import load

# Default snapshot dates of the jobs: the three daily feed snapshots, and the
# landing load that is still arriving.  Every job takes its date as a parameter.
FIRST_DATE = "2026-10-01"
PREVIOUS_DATE = "2026-10-02"
RUN_DATE = "2026-10-03"
LANDING_DATE = "2026-10-04"


def snapshot_dates(spark: SparkSession, root: str, table: str = "accounts") -> list[date]:
    """The distinct load dates of a feed, ascending (a small driver-side list)."""
    rows = load(spark, root, table).select("load_date").distinct().where(F.col("load_date").isNotNull()).collect()
    return sorted(r[0] for r in rows)


def latest_snapshot(spark: SparkSession, root: str, table: str = "accounts") -> date:
    """The most recent load date of a feed: the default snapshot of a daily run."""
    return snapshot_dates(spark, root, table)[-1]


def resolve_date(spark: SparkSession, root: str, load_date: str | date | None, table: str = "accounts") -> str:
    """``load_date`` as text, defaulting to the feed's latest snapshot."""
    if load_date is None:
        load_date = latest_snapshot(spark, root, table)
    return str(load_date)


def consecutive_pair(
    spark: SparkSession,
    root: str,
    old: str | date | None,
    new: str | date | None,
    table: str = "accounts",
) -> tuple[str, str]:
    """Old and new dates of a snapshot comparison, defaulting to the last two snapshots."""
    if old is None or new is None:
        dates = snapshot_dates(spark, root, table)
        new = new or dates[-1]
        earlier = [d for d in dates if str(d) < str(new)]
        old = old or earlier[-1]
    return str(old), str(new)


def active_account_ids(accounts: DataFrame) -> DataFrame:
    """Distinct account ids having a row with ``active_ind = 1``."""
    return accounts.where(F.col("active_ind") == 1).select("account_id").distinct()
