"""Files that arrive late for a date already processed: store their new rows and renew only the events they change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest import schemas
from cellnest.plans import contracts as C
from cellnest.plans.common import RUN_DATE, active_account_ids
from cellnest.session import run_folder
from cellnest.sinks.files import read_partitioned
from cellnest.sources import landing as L
from cellnest.sources.files import snapshot_filter


def new_rows(lines: DataFrame, feed: str, table: DataFrame, load_date: str | date) -> DataFrame:
    """The accepted rows of a date among raw lines, each once, that ``table`` doesn't hold yet.

    Rows are equal if all their columns are, nulls included.
    """
    landed = L.accepted_rows(L.judge(lines, feed), feed).select(*schemas.FEEDS[feed].fieldNames())
    return snapshot_filter(landed, load_date).subtract(snapshot_filter(table, load_date))


def changed_accounts(added: dict[str, DataFrame], parties: DataFrame) -> DataFrame:
    """Ids of all accounts whose events change with the added rows; ``parties`` are all links, added ones included.

    Every added row that reaches an event changes it: an account's row is another event,
    a link or an address another party entry or a first address in it.
    """
    moved = parties.join(added["party_address"].select("party_id").distinct(), "party_id", "left_semi")
    ids = active_account_ids(added["accounts"]).unionByName(added["parties"].select("account_id")).unionByName(moved.select("account_id"))
    return ids.where(F.col("account_id").isNotNull()).distinct()


def apply_late_files(spark: SparkSession, lines: DataFrame, tables: str, load_date: str | date = RUN_DATE) -> DataFrame:
    """Add late rows of one date to the stored feed tables; return the events of the accounts they change.

    ``tables`` is a folder with the three feeds, each partitioned by load date.  Only accounts that the
    new rows reach are joined and nested again, whatever the size of the snapshot.  The
    events are stored before the tables grow: a run that stops in between is repeated
    in full, and applying the same files once more adds and returns nothing.
    """
    folder = run_folder(spark, "late-files")
    added, whole = {}, {}
    for feed, schema in schemas.FEEDS.items():
        table = snapshot_filter(read_partitioned(spark, f"{tables}/{feed}", schema), load_date)
        new_rows(lines, feed, table, load_date).write.parquet(f"{folder}/{feed}")
        added[feed] = spark.read.schema(schema).parquet(f"{folder}/{feed}")
        whole[feed] = table.unionByName(added[feed])
    changed = changed_accounts(added, whole["parties"])
    accounts = whole["accounts"].where("active_ind = 1").join(changed, "account_id", "left_semi")
    links = whole["parties"].join(changed, "account_id", "left_semi")
    events = C.contract_messages(C.contract_events(accounts, links, whole["party_address"]))
    events.write.parquet(f"{folder}/events")
    for feed, rows in added.items():
        rows.write.mode("append").partitionBy("load_date").parquet(f"{tables}/{feed}")
    return spark.read.schema(events.schema).parquet(f"{folder}/events")
