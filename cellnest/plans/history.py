"""Snapshot-to-snapshot jobs: differences, change records and account history."""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnest import schemas
from cellnest.operators import snapshots as S
from cellnest.operators.hash_tree import store_hashed, stored_diff
from cellnest.plans.common import PREVIOUS_DATE, RUN_DATE, snapshot_dates
from cellnest.session import run_folder
from cellnest.sources.feeds import load

ACCOUNT_COLUMNS = [c for c in schemas.ACCOUNTS.fieldNames() if c != "load_date"]


def snapshot_rows(spark: SparkSession, root: str, load_date: str | date | None = PREVIOUS_DATE) -> DataFrame:
    """Accounts rows of one snapshot (every snapshot when ``load_date`` is None)."""
    return load(spark, root, "accounts", load_date)


def account_snapshot_diff(
    spark: SparkSession, root: str, old: str | date = PREVIOUS_DATE, new: str | date = RUN_DATE
) -> DataFrame:
    """Rows that differ between two account snapshots, counting duplicates."""
    left = load(spark, root, "accounts", old).select(*ACCOUNT_COLUMNS)
    right = load(spark, root, "accounts", new).select(*ACCOUNT_COLUMNS)
    diff = S.multiset_diff(left, right, ACCOUNT_COLUMNS)
    ordered = ["active_ind", "account_id"] + [c for c in ACCOUNT_COLUMNS if c not in ("active_ind", "account_id")]
    return diff.select("side", *ordered, "copies")


def stored_snapshot_diff(
    spark: SparkSession, root: str, old: str | date = PREVIOUS_DATE, new: str | date = RUN_DATE
) -> DataFrame:
    """``account_snapshot_diff`` over snapshots stored with hashes: only key ranges that differ are read.

    A daily job stores each snapshot once and compares it with the one of the day before.
    """
    folders = []
    for day in (old, new):
        folders.append(run_folder(spark, "hashed-accounts"))
        store_hashed(load(spark, root, "accounts", day).select(*ACCOUNT_COLUMNS), folders[-1], "account_id")
    schema = load(spark, root, "accounts").select(*ACCOUNT_COLUMNS).schema
    ordered = ["active_ind", "account_id"] + [c for c in ACCOUNT_COLUMNS if c not in ("active_ind", "account_id")]
    return stored_diff(spark, *folders, schema).select("side", *ordered, "copies")


def snapshot_change_events(
    spark: SparkSession, root: str, old: str | date = PREVIOUS_DATE, new: str | date = RUN_DATE
) -> DataFrame:
    """Account change records (INSERT, DELETE, UPDATE, CONFLICT) between two snapshots."""
    o = load(spark, root, "accounts", old).drop("load_date")
    n = load(spark, root, "accounts", new).drop("load_date")
    return S.change_records(o, n, "account_id", schemas.ACCOUNT_ATTRIBUTES)


def party_link_changes(
    spark: SparkSession, root: str, old: str | date = PREVIOUS_DATE, new: str | date = RUN_DATE
) -> DataFrame:
    """Account-party links added or removed between two snapshots."""
    triple = ["account_id", "party_id", "relation_type"]
    return S.set_changes(load(spark, root, "parties", old), load(spark, root, "parties", new), triple)


def address_changes(
    spark: SparkSession, root: str, old: str | date = PREVIOUS_DATE, new: str | date = RUN_DATE
) -> DataFrame:
    """Parties whose set of addresses was added, removed or changed between two snapshots."""
    o = load(spark, root, "party_address", old).where(F.col("party_id").isNotNull())
    n = load(spark, root, "party_address", new).where(F.col("party_id").isNotNull())
    out = S.group_set_changes(o, n, "party_id", schemas.ADDRESS_FIELDS)
    return out.select("party_id", "change", F.col("old_count").alias("old_addresses"), F.col("new_count").alias("new_addresses"))


def _persist(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write a state table to the shared work folder and read it back, cutting the lineage."""
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def account_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge each daily snapshot, in date order, into one current-state accounts table.

    The state is written after every merge, so each merge starts from a
    stored table rather than a growing lineage.  The last snapshot is then
    applied a second time, which leaves the table unchanged.
    """
    accounts = load(spark, root, "accounts")
    attrs = [c for c in ACCOUNT_COLUMNS if c != "account_id"]
    base = run_folder(spark, "account-current")
    dates = snapshot_dates(spark, root)
    current = None
    for i, d in enumerate(dates + dates[-1:]):
        snap = accounts.where(F.col("load_date") == F.lit(d)).distinct()
        current = _persist(spark, S.upsert(current, snap, "account_id", attrs, "last_seen", str(d)), f"{base}/v{i}")
    return current


MERGES = T.StructType([T.StructField("merge", T.LongType()), T.StructField("load_date", T.DateType())])


def valid_merges(merges: list[tuple[int, date]]) -> list[tuple[int, date]]:
    """The merges that make up a history, oldest date first.

    A snapshot merged again takes the place of its earlier merge and of all merges of later
    dates, which were built on that one.
    """
    valid: list[tuple[int, date]] = []
    for merge, day in sorted(merges, reverse=True):
        if not valid or day < valid[-1][1]:
            valid.append((merge, day))
    return valid[::-1]


def merged_history(
    spark: SparkSession, rows: DataFrame, key: str, columns: list[str], dates: list, folder: str | None = None
) -> DataFrame:
    """Maintain a versioned history of ``rows`` in ``folder``, merging the snapshots of ``dates`` one after the other.

    A later call on the same folder goes on from the snapshot before its own ones and reads
    only the versions still open then.  Each merge adds a part with the versions it
    closed and those that are open, and counts once it is listed, after its rows: a run that stops
    in between leaves the history as it was.  The history is every closed version and
    the last part's open ones.
    """
    folder = folder or run_folder(spark, "history")
    fields = rows.select(key, *columns).schema.fields
    extra = [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType()), T.StructField("is_current", T.BooleanType())]
    schema = T.StructType([*fields, *extra])
    part = lambda merge: f"{folder}/merge-{merge}"
    versions = lambda merges: spark.read.schema(schema).parquet(*map(part, merges)) if merges else spark.createDataFrame([], schema)
    # Creates the list on the first call and changes nothing later.
    spark.createDataFrame([], MERGES).write.mode("append").parquet(f"{folder}/merges")
    merges = [tuple(r) for r in spark.read.schema(MERGES).parquet(f"{folder}/merges").collect()]
    for day in dates:
        day = date.fromisoformat(str(day))
        before = [merge for merge, d in valid_merges(merges) if d < day]
        # A merge that stopped half-way may have left a part behind, so numbers follow the clock.
        merge = max([time.time_ns() // 1_000, *(m + 1 for m, _ in merges)])
        S.merge_versions(versions(before[-1:]), rows.where(F.col("load_date") == F.lit(day)), key, columns, day).write.parquet(part(merge))
        spark.createDataFrame([(merge, day)], MERGES).coalesce(1).write.mode("append").parquet(f"{folder}/merges")
        merges.append((merge, day))
    valid = [merge for merge, _ in valid_merges(merges)]
    return versions(valid).where("not is_current").union(versions(valid[-1:]).where("is_current"))


def account_history_scd2(spark: SparkSession, root: str, dates: list | None = None, folder: str | None = None) -> DataFrame:
    """Account history as versions with validity ranges, kept as a table that each snapshot updates.

    A daily run names its own date and the folder of the stored history; by default all snapshots
    are merged into a new one.
    """
    attrs = [c for c in ACCOUNT_COLUMNS if c != "account_id"]
    return merged_history(spark, load(spark, root, "accounts"), "account_id", attrs, dates or snapshot_dates(spark, root), folder)


def party_address_history_scd2(spark: SparkSession, root: str, dates: list | None = None, folder: str | None = None) -> DataFrame:
    """History of each party's set of addresses as versions with validity ranges, continued like that of the accounts."""
    rows = load(spark, root, "party_address").where(F.col("party_id").isNotNull())
    addresses = F.sort_array(F.collect_set(F.struct(*schemas.ADDRESS_FIELDS)))
    sets = rows.groupBy("party_id", "load_date").agg(addresses.alias("addresses"))
    return merged_history(spark, sets, "party_id", ["addresses"], dates or snapshot_dates(spark, root, "party_address"), folder)


# Reference SQL (DuckDB dialect) of the snapshot comparisons.

_ACCOUNT_COLS = ("active_ind, account_id, source_sys, account_start_date, legal_title_1, legal_title_2, "
                 "tax_id_type, tax_id, branch_code, country")

DATASET_DIFF_SQL = f"""
WITH t AS (
  SELECT {_ACCOUNT_COLS}, 1 AS l, 0 AS r FROM accounts WHERE load_date = DATE '2026-10-02'
  UNION ALL SELECT {_ACCOUNT_COLS}, 0, 1 FROM accounts WHERE load_date = DATE '2026-10-03'),
g AS (SELECT {_ACCOUNT_COLS}, sum(l) AS m, sum(r) AS n FROM t GROUP BY ALL)
SELECT CASE WHEN m > n THEN 'left_only' ELSE 'right_only' END AS side, {_ACCOUNT_COLS},
       abs(m - n)::BIGINT AS copies
FROM g WHERE m <> n
"""

PARTY_LINK_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT account_id, party_id, relation_type FROM parties WHERE load_date = DATE '2026-10-02'),
n AS (SELECT DISTINCT account_id, party_id, relation_type FROM parties WHERE load_date = DATE '2026-10-03')
SELECT *, 'ADDED' AS change FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL
SELECT *, 'REMOVED' AS change FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
"""

ADDRESS_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT party_id, address_line_1, address_line_2, city, postal_code, country_of_address, address_start_date
           FROM party_address WHERE load_date = DATE '2026-10-02' AND party_id IS NOT NULL),
n AS (SELECT DISTINCT party_id, address_line_1, address_line_2, city, postal_code, country_of_address, address_start_date
      FROM party_address WHERE load_date = DATE '2026-10-03' AND party_id IS NOT NULL),
diff AS (SELECT party_id FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
         UNION SELECT party_id FROM (SELECT * FROM n EXCEPT SELECT * FROM o)),
oc AS (SELECT party_id, count(*) AS c FROM o GROUP BY 1),
nc AS (SELECT party_id, count(*) AS c FROM n GROUP BY 1)
SELECT d.party_id,
       CASE WHEN oc.c IS NULL THEN 'ADDED' WHEN nc.c IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       coalesce(oc.c, 0)::BIGINT AS old_addresses, coalesce(nc.c, 0)::BIGINT AS new_addresses
FROM diff d LEFT JOIN oc USING (party_id) LEFT JOIN nc USING (party_id)
"""

SNAPSHOT_CHANGE_EVENTS_SQL = """
WITH o AS (SELECT DISTINCT * EXCLUDE (load_date) FROM accounts WHERE load_date = DATE '2026-10-02'),
n AS (SELECT DISTINCT * EXCLUDE (load_date) FROM accounts WHERE load_date = DATE '2026-10-03'),
oc AS (SELECT account_id, count(*) AS c FROM o GROUP BY 1),
nc AS (SELECT account_id, count(*) AS c FROM n GROUP BY 1),
k AS (SELECT account_id FROM oc UNION SELECT account_id FROM nc)
SELECT account_id, operation, changed_columns FROM (
  SELECT k.account_id,
    CASE WHEN coalesce(oc.c, 0) > 1 OR coalesce(nc.c, 0) > 1 THEN 'CONFLICT'
         WHEN oc.c IS NULL THEN 'INSERT' WHEN nc.c IS NULL THEN 'DELETE'
         WHEN len(ch) > 0 THEN 'UPDATE' END AS operation,
    CASE WHEN coalesce(oc.c, 0) = 1 AND coalesce(nc.c, 0) = 1 AND len(ch) > 0 THEN ch END AS changed_columns
  FROM k LEFT JOIN oc USING (account_id) LEFT JOIN nc USING (account_id)
  LEFT JOIN (
    SELECT o.account_id, list_filter([
      CASE WHEN o.active_ind IS DISTINCT FROM n.active_ind THEN 'active_ind' END,
      CASE WHEN o.source_sys IS DISTINCT FROM n.source_sys THEN 'source_sys' END,
      CASE WHEN o.account_start_date IS DISTINCT FROM n.account_start_date THEN 'account_start_date' END,
      CASE WHEN o.legal_title_1 IS DISTINCT FROM n.legal_title_1 THEN 'legal_title_1' END,
      CASE WHEN o.legal_title_2 IS DISTINCT FROM n.legal_title_2 THEN 'legal_title_2' END,
      CASE WHEN o.tax_id_type IS DISTINCT FROM n.tax_id_type THEN 'tax_id_type' END,
      CASE WHEN o.tax_id IS DISTINCT FROM n.tax_id THEN 'tax_id' END,
      CASE WHEN o.branch_code IS DISTINCT FROM n.branch_code THEN 'branch_code' END,
      CASE WHEN o.country IS DISTINCT FROM n.country THEN 'country' END], lambda x: x IS NOT NULL) AS ch
    FROM o JOIN n USING (account_id)
    WHERE o.account_id IN (SELECT account_id FROM oc WHERE c = 1) AND n.account_id IN (SELECT account_id FROM nc WHERE c = 1)
  ) d USING (account_id)
) WHERE operation IS NOT NULL
"""

_PICK_ORDER = ("active_ind DESC NULLS LAST, source_sys DESC NULLS LAST, account_start_date DESC NULLS LAST, "
               "legal_title_1 DESC NULLS LAST, legal_title_2 DESC NULLS LAST, tax_id_type DESC NULLS LAST, "
               "tax_id DESC NULLS LAST, branch_code DESC NULLS LAST, country DESC NULLS LAST")

ACCOUNT_CURRENT_UPSERT_SQL = f"""
SELECT account_id, active_ind, source_sys, account_start_date, legal_title_1, legal_title_2, tax_id_type,
       tax_id, branch_code, country, load_date AS last_seen
FROM accounts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY load_date DESC, {_PICK_ORDER}) = 1
"""

ACCOUNT_HISTORY_SCD2_SQL = f"""
WITH snaps AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS s FROM (SELECT DISTINCT load_date FROM accounts)),
one AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY account_id, load_date ORDER BY {_PICK_ORDER}) = 1),
x AS (SELECT one.*, snaps.s FROM one JOIN snaps USING (load_date)),
m AS (SELECT *, CASE WHEN lag(s) OVER w IS NULL OR lag(s) OVER w <> s - 1
                      OR lag(row(active_ind, source_sys, account_start_date, legal_title_1, legal_title_2, tax_id_type, tax_id, branch_code, country)) OVER w
                         IS DISTINCT FROM row(active_ind, source_sys, account_start_date, legal_title_1, legal_title_2, tax_id_type, tax_id, branch_code, country)
                 THEN 1 ELSE 0 END AS st
      FROM x WINDOW w AS (PARTITION BY account_id ORDER BY s)),
v AS (SELECT *, sum(st) OVER (PARTITION BY account_id ORDER BY s ROWS UNBOUNDED PRECEDING) AS ver FROM m),
g AS (SELECT account_id, ver, min(s) AS first_s, max(s) AS last_s FROM v GROUP BY 1, 2)
SELECT v.account_id, v.active_ind, v.source_sys, v.account_start_date, v.legal_title_1, v.legal_title_2,
       v.tax_id_type, v.tax_id, v.branch_code, v.country, v.load_date AS valid_from, nx.load_date AS valid_to,
       nx.load_date IS NULL AS is_current
FROM g JOIN v ON v.account_id = g.account_id AND v.ver = g.ver AND v.s = g.first_s
LEFT JOIN snaps nx ON nx.s = g.last_s + 1
"""
