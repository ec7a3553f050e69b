"""Feeds for a test environment: ids, names and street lines masked, everything else as it is."""

from __future__ import annotations

import hashlib
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest import schemas
from cellnest.plans import contracts as C
from cellnest.plans.common import RUN_DATE
from cellnest.session import conf_get, run_folder
from cellnest.sinks.files import read_partitioned, write_partitioned
from cellnest.sources.feeds import load
from cellnest.sources.files import snapshot_filter

MASKED_COLUMNS = ["account_id", "party_id", "tax_id", "legal_title_1", "legal_title_2", "address_line_1", "address_line_2"]
SECRET_SETTING = "spark.cellnest.masking.secret"


def masked(value: Column | str, secret: str) -> Column:
    """Text that stands for ``value``: equal for equal values only, and not to be traced back without the secret.

    Nulls stay null.  The mask is a keyed hash of 128 bits.  It is taken in a pandas function because a
    key in a built-in expression would show in query plans and event logs.
    """
    key = hashlib.blake2b(secret.encode()).digest()
    mask = lambda text: None if text is None else "m" + hashlib.blake2b(text.encode(), key=key, digest_size=16).hexdigest()

    @F.pandas_udf("string")
    def of(values: pd.Series) -> pd.Series:
        return pd.Series([mask(v) for v in values], dtype=object)

    return of(value)


def masked_feed(rows: DataFrame, secret: str) -> DataFrame:
    """A feed's rows with its sensitive columns masked, in the same order of columns."""
    return rows.select(*[masked(c, secret).alias(c) if c in MASKED_COLUMNS else c for c in rows.columns])


def copy_masked_feeds(spark: SparkSession, root: str, folder: str, secret: str | None = None) -> None:
    """Write masked copies of the three feeds, all load dates and repeats included, as tables partitioned by load date.

    The secret comes from the session's settings unless it is given.  The same one gives the same masks
    in every table and run, so joins find the same partners in the copies.
    """
    secret = secret or conf_get(spark, SECRET_SETTING)
    if not secret:
        raise ValueError(f"set {SECRET_SETTING} to the secret that masks depend on")
    for feed, schema in schemas.FEEDS.items():
        write_partitioned(masked_feed(load(spark, root, feed).select(*schema.fieldNames()), secret), f"{folder}/{feed}", ["load_date"])


def masked_feed_copy(
    spark: SparkSession, root: str, load_date: str | date = RUN_DATE, secret: str | None = None, folder: str | None = None
) -> DataFrame:
    """Copy the feeds masked, and run the main job over the copies: its events have the shape of the real ones."""
    folder = folder or run_folder(spark, "masked-feeds")
    copy_masked_feeds(spark, root, folder, secret)
    accounts, parties, addresses = (
        snapshot_filter(read_partitioned(spark, f"{folder}/{feed}", schema), load_date) for feed, schema in schemas.FEEDS.items()
    )
    return C.contract_messages(C.contract_events(accounts.where("active_ind = 1"), parties, addresses))
