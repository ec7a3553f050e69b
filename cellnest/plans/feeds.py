"""Feed reading jobs: typed reads with the configured and run-time filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellnest.plans.common import PREVIOUS_DATE
from cellnest.sources.feeds import feed_source, read_accounts, read_addresses, read_parties
from cellnest.sources.files import Source, read_source


def active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The typed accounts feed over all load dates, keeping only active accounts."""
    return read_accounts(spark, feed_source(root, "accounts"))


def all_links(spark: SparkSession, root: str) -> DataFrame:
    """The typed account-party links feed; its configured filter is blank."""
    return read_parties(spark, feed_source(root, "parties"))


def all_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The typed party address feed; its configured filter is blank."""
    return read_addresses(spark, feed_source(root, "party_address"))


def filtered_accounts(
    spark: SparkSession, root: str, predicate: str = "country = 'India' AND source_sys = 'CBS'"
) -> DataFrame:
    """Accounts rows for which a run-time SQL predicate is true."""
    return read_source(spark, feed_source(root, "accounts", where=predicate))


def accounts_of_snapshot(spark: SparkSession, root: str, load_date: str | date | None = PREVIOUS_DATE) -> DataFrame:
    """Accounts rows of one snapshot (all snapshots when ``load_date`` is None)."""
    return read_source(spark, feed_source(root, "accounts"), load_date)


def owner_links(
    spark: SparkSession, root: str, predicate: str = "relation_type = 'OWNER'", source: Source | None = None
) -> DataFrame:
    """The links table resolved from catalog or files, restricted by a run-time predicate."""
    src = source or feed_source(root, "parties")
    return read_source(spark, Source(src.path, src.table, src.format, src.schema, predicate, src.options))


# Reference SQL (DuckDB dialect) of the feed reads.
_ACCOUNTS = ("load_date, active_ind, account_id, source_sys, account_start_date, legal_title_1, legal_title_2, "
             "tax_id_type, tax_id, branch_code, country")
READ_ACCOUNTS_SQL = f"SELECT {_ACCOUNTS} FROM accounts WHERE active_ind = 1"
READ_PARTIES_SQL = "SELECT load_date, account_id, party_id, relation_type, relation_start_date FROM parties"
READ_ADDRESSES_SQL = (
    "SELECT load_date, party_id, address_line_1, address_line_2, city, postal_code, country_of_address, "
    "address_start_date FROM party_address"
)
RUNTIME_FILTER_SQL = f"SELECT {_ACCOUNTS} FROM accounts WHERE country = 'India' AND source_sys = 'CBS'"
SNAPSHOT_FILTER_SQL = f"SELECT {_ACCOUNTS} FROM accounts WHERE load_date = DATE '2026-10-02'"
READ_SOURCE_SQL = (
    "SELECT load_date, account_id, party_id, relation_type, relation_start_date FROM parties WHERE relation_type = 'OWNER'"
)
TABLE_SCAN_SQL = f"SELECT {_ACCOUNTS} FROM accounts"
