"""Typed readers for the three source feeds, with their configured filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellnest import schemas
from cellnest.sources.files import Source, read_source

# Filter every environment configures for the accounts feed; the link and
# address feeds are configured with a blank filter.
ACTIVE_ACCOUNTS = "active_ind = 1"


def table_path(root: str, name: str) -> str:
    """Location of a feed stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path a streaming file source accepts: a folder as is, a single file as a one-file glob."""
    if path.endswith(".parquet") and "*" not in path:
        head, _, tail = path.rpartition("/")
        return f"{head}/{tail[0]}[{tail[1]}]{tail[2:]}"
    return path


def feed_source(root: str, name: str, where: str = "") -> Source:
    """A Parquet source for one feed under ``root``, read with its declared schema."""
    return Source(path=table_path(root, name), schema=schemas.FEEDS[name], where=where)


def read_accounts(spark: SparkSession, source: Source, load_date: str | date | None = None) -> DataFrame:
    """Typed accounts, keeping only ``active_ind = 1`` on top of the source's own predicate."""
    where = ACTIVE_ACCOUNTS if not source.where.strip() else f"({source.where}) AND {ACTIVE_ACCOUNTS}"
    return read_source(spark, Source(source.path, source.table, source.format, source.schema, where, source.options), load_date)


def read_parties(spark: SparkSession, source: Source, load_date: str | date | None = None) -> DataFrame:
    """Typed account-party links; the configured filter is blank."""
    return read_source(spark, source, load_date)


def read_addresses(spark: SparkSession, source: Source, load_date: str | date | None = None) -> DataFrame:
    """Typed party addresses; the configured filter is blank."""
    return read_source(spark, source, load_date)


def load(spark: SparkSession, root: str, name: str, load_date: str | date | None = None) -> DataFrame:
    """A whole feed table (optionally one snapshot), typed by its declared schema."""
    return read_source(spark, feed_source(root, name), load_date)
