"""Data-quality and sizing reports over one snapshot of the feeds.

All reports are single aggregate plans: rows are pre-aggregated on the map
side before any shuffle, so a key holding a large share of the rows (the
omnibus account, a widely shared party) never lands whole in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellnest import schemas
from cellnest.functions import text
from cellnest.operators import snapshots as S
from cellnest.plans.common import RUN_DATE, active_account_ids, resolve_date
from cellnest.plans.events import party_entry_counts
from cellnest.sources.feeds import load

TOP_PARTY_LISTS = 100


def _snapshot(spark: SparkSession, root: str, name: str, load_date: str | date | None) -> DataFrame:
    return load(spark, root, name, resolve_date(spark, root, load_date))


def branch_country_summary(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Accounts and active accounts per branch and normalised country of one snapshot."""
    acc = _snapshot(spark, root, "accounts", load_date)
    return (
        acc.select("branch_code", text.code("country").alias("country"), "account_id", "active_ind")
        .groupBy("branch_code", "country")
        .agg(
            F.countDistinct("account_id").alias("accounts"),
            F.countDistinct(F.when(F.col("active_ind") == 1, F.col("account_id"))).alias("active_accounts"),
        )
    )


def title_completeness(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Active account rows counted by which legal title lines they carry (all four cases listed)."""
    acc = _snapshot(spark, root, "accounts", load_date).where(F.col("active_ind") == 1)
    t1, t2 = F.col("legal_title_1").isNotNull(), F.col("legal_title_2").isNotNull()
    counts = acc.agg(
        F.count_if(t1 & t2).alias("both"),
        F.count_if(t1 & ~t2).alias("line_1_only"),
        F.count_if(~t1 & t2).alias("line_2_only"),
        F.count_if(~t1 & ~t2).alias("none"),
    )
    return counts.select(
        F.expr("stack(4, 'both', both, 'line_1_only', line_1_only, 'line_2_only', line_2_only, 'none', none)").alias(
            "title_case", "events"
        )
    ).select("title_case", F.col("events").cast("bigint"))


def tax_id_conflicts(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Tax identifiers carried by two or more distinct accounts in one snapshot."""
    acc = _snapshot(spark, root, "accounts", load_date).where(F.col("tax_id").isNotNull())
    pairs = acc.select("tax_id", "account_id").distinct()
    return (
        pairs.groupBy("tax_id")
        .agg(F.count("*").alias("accounts"), F.sort_array(F.collect_list("account_id")).alias("account_ids"))
        .where(F.col("accounts") >= 2)
    )


def party_account_counts(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Per party of one snapshot: its links, distinct accounts and distinct relation types."""
    links = _snapshot(spark, root, "parties", load_date).where(F.col("party_id").isNotNull())
    return links.groupBy("party_id").agg(
        F.count("*").alias("links"),
        F.countDistinct("account_id").alias("accounts"),
        F.countDistinct(text.code("relation_type")).alias("relation_types"),
    )


def multi_address_parties(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Parties with two or more address rows in one snapshot, and how many are distinct."""
    addr = _snapshot(spark, root, "party_address", load_date).where(F.col("party_id").isNotNull())
    # Count copies per distinct address first, so repeated rows collapse map-side.
    per_tuple = addr.groupBy("party_id", *schemas.ADDRESS_FIELDS).agg(F.count("*").alias("n"))
    return (
        per_tuple.groupBy("party_id")
        .agg(F.sum("n").alias("address_rows"), F.count("*").alias("distinct_addresses"))
        .where(F.col("address_rows") >= 2)
    )


def parties_without_address(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Linked parties of one snapshot with no address row, and how many accounts they serve."""
    d = resolve_date(spark, root, load_date)
    links = load(spark, root, "parties", d).where(F.col("party_id").isNotNull())
    addressed = load(spark, root, "party_address", d).select("party_id").where(F.col("party_id").isNotNull()).distinct()
    return (
        links.join(addressed, "party_id", "left_anti")
        .groupBy("party_id")
        .agg(F.countDistinct("account_id").alias("linked_accounts"))
    )


def account_status(accounts: DataFrame) -> DataFrame:
    """One row per account id: whether any of its rows is active."""
    return accounts.groupBy("account_id").agg(F.max(F.col("active_ind") == 1).alias("is_active"))


def orphan_party_links(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Links of one snapshot that name no active account, with the reason they are dropped."""
    d = resolve_date(spark, root, load_date)
    links = load(spark, root, "parties", d)
    status = account_status(load(spark, root, "accounts", d)).withColumn("known", F.lit(True))
    joined = links.join(status, "account_id", "left")
    reason = (
        F.when(F.col("account_id").isNull(), "null_account")
        .when(F.col("known").isNull(), "unknown_account")
        .when(~F.coalesce(F.col("is_active"), F.lit(False)), "inactive_account")
    )
    return joined.select("account_id", "party_id", "relation_type", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def largest_party_lists(
    spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE, top: int = TOP_PARTY_LISTS
) -> DataFrame:
    """The accounts whose events carry the most party entries (top ``top``, ties by account id)."""
    d = resolve_date(spark, root, load_date)
    active = active_account_ids(load(spark, root, "accounts", d))
    entries = party_entry_counts(load(spark, root, "parties", d), load(spark, root, "party_address", d))
    ranked = active.join(entries, "account_id", "left").select(
        "account_id", F.coalesce(F.col("party_entries"), F.lit(0)).cast("bigint").alias("party_entries")
    )
    # orderBy + limit plans a distributed top-k (per-partition top-k, then a merge).
    top_rows = ranked.orderBy(F.col("party_entries").desc(), F.col("account_id").asc()).limit(top)
    return top_rows.select(
        F.row_number().over(_top_order()).cast("int").alias("rank"), "account_id", "party_entries"
    )


def _top_order():
    return Window.orderBy(F.col("party_entries").desc(), F.col("account_id").asc())


def _metrics(df: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', cast({n} as bigint)" for n in names)
    return df.select(F.expr(f"stack({len(names)}, {pairs})").alias("metric", "value"))


def reconcile_counts(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Rows read, filtered, orphaned and emitted by one run of the main job, and its largest party list."""
    d = resolve_date(spark, root, load_date)
    accounts = load(spark, root, "accounts", d)
    links = load(spark, root, "parties", d)
    addresses = load(spark, root, "party_address", d)
    active_flag = F.col("active_ind") == 1
    acc = accounts.agg(
        F.count("*").alias("accounts_read"),
        F.count_if(active_flag).alias("accounts_active"),
    ).select(
        "accounts_read",
        "accounts_active",
        (F.col("accounts_read") - F.col("accounts_active")).alias("accounts_filtered"),
        F.col("accounts_active").alias("events"),
    )
    active_ids = active_account_ids(accounts).withColumn("hit", F.lit(True))
    lnk = links.join(active_ids, "account_id", "left").agg(
        F.count("*").alias("links_read"), F.count_if(F.col("hit").isNull()).alias("links_orphaned")
    )
    adr = addresses.agg(F.count("*").alias("addresses_read"))
    per_party = addresses.where(F.col("party_id").isNotNull()).groupBy("party_id").agg(F.count("*").alias("n_addr"))
    per_account = (
        links.select("account_id", "party_id")
        .join(per_party, "party_id", "left")
        .groupBy("account_id")
        .agg(
            F.sum(F.coalesce(F.col("n_addr"), F.lit(1))).alias("entries"),
            F.count_if(F.col("n_addr").isNull()).alias("no_address"),
        )
    )
    ev = (
        accounts.where(active_flag)
        .select("account_id")
        .join(per_account, "account_id", "left")
        .agg(
            F.count_if(F.col("entries").isNull()).alias("events_without_party"),
            F.coalesce(F.sum("entries"), F.lit(0)).alias("party_entries"),
            F.coalesce(F.sum("no_address"), F.lit(0)).alias("entries_without_address"),
            F.coalesce(F.max("entries"), F.lit(0)).alias("largest_party_list"),
        )
    )
    return (
        _metrics(acc, ["accounts_read", "accounts_active", "accounts_filtered"])
        .unionByName(_metrics(lnk, ["links_read", "links_orphaned"]))
        .unionByName(_metrics(adr, ["addresses_read"]))
        .unionByName(_metrics(acc, ["events"]))
        .unionByName(_metrics(ev, ["events_without_party", "party_entries", "entries_without_address", "largest_party_list"]))
    )


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Per load date: rows, distinct rows, groups of exact copies and surplus copies."""
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
    return copies.groupBy("load_date").agg(
        F.lit(table_name).alias("table_name"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
    ).select(
        "table_name", "load_date", "rows", "distinct_rows", "repeated_groups",
        (F.col("rows") - F.col("distinct_rows")).alias("surplus_rows"),
    )


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in each source table and snapshot."""
    out = None
    for name in ("accounts", "parties", "party_address"):
        part = repeated_rows(load(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def conflicting_account_versions(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with two or more different rows in one snapshot, and which columns disagree."""
    acc = load(spark, root, "accounts").distinct()
    cols = [c for c in schemas.ACCOUNTS.fieldNames() if c not in ("account_id", "load_date")]
    aggs, names = S.differing(cols)
    grouped = acc.groupBy("account_id", "load_date").agg(F.count("*").alias("versions"), *aggs)
    return grouped.where(F.col("versions") >= 2).select("account_id", "load_date", "versions", names.alias("differing_columns"))


def latest_account_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each account's row from its latest snapshot, repeats collapsed.

    ``max`` of a struct led by ``load_date`` picks the latest row in one
    partially-aggregated pass; among differing rows of that date it picks
    one deterministically.
    """
    acc = load(spark, root, "accounts")
    cols = schemas.ACCOUNTS.fieldNames()
    latest = acc.groupBy("account_id").agg(F.max(F.struct(*cols)).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def code_standardization(spark: SparkSession, root: str) -> DataFrame:
    """Links with standardised codes and their account's standardised source system and country."""
    links = load(spark, root, "parties")
    acc = (
        load(spark, root, "accounts")
        .select("load_date", "account_id", text.code("source_sys").alias("source_sys"), text.code("country").alias("country"))
        .distinct()
    )
    std = links.select(
        "load_date", "account_id", "party_id", text.code("relation_type").alias("relation_type")
    )
    return std.join(acc, ["load_date", "account_id"], "left").select(
        "load_date", "account_id", "party_id", "relation_type", "source_sys", "country"
    )


def address_standardization(spark: SparkSession, root: str) -> DataFrame:
    """Every address row with standardised street lines, city, country and postal code."""
    return standardize_addresses(load(spark, root, "party_address"))


def standardize_addresses(addresses: DataFrame) -> DataFrame:
    """Standardise address text for matching and reporting (idempotent)."""
    return addresses.select(
        "load_date",
        "party_id",
        text.street_line("address_line_1").alias("address_line_1"),
        text.squeezed("address_line_2").alias("address_line_2"),
        text.squeezed("city").alias("city"),
        text.postal_code("postal_code").alias("postal_code"),
        text.squeezed("country_of_address").alias("country_of_address"),
        "address_start_date",
    )


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what each report returns; the test suite compares the jobs with it.

BRANCH_COUNTRY_SUMMARY_SQL = """
SELECT branch_code, upper(trim(country)) AS country,
       count(DISTINCT account_id) AS accounts,
       count(DISTINCT CASE WHEN active_ind = 1 THEN account_id END) AS active_accounts
FROM accounts WHERE load_date = DATE '2026-10-03'
GROUP BY 1, 2
"""

TITLE_COMPLETENESS_SQL = """
WITH a AS (SELECT * FROM accounts WHERE load_date = DATE '2026-10-03' AND active_ind = 1),
c AS (SELECT unnest(['both', 'line_1_only', 'line_2_only', 'none']) AS title_case)
SELECT c.title_case, count(a.account_id) AS events
FROM c LEFT JOIN a ON c.title_case = CASE
    WHEN a.legal_title_1 IS NOT NULL AND a.legal_title_2 IS NOT NULL THEN 'both'
    WHEN a.legal_title_1 IS NOT NULL THEN 'line_1_only'
    WHEN a.legal_title_2 IS NOT NULL THEN 'line_2_only'
    ELSE 'none' END
GROUP BY 1
"""

TAX_ID_CONFLICTS_SQL = """
SELECT tax_id, count(DISTINCT account_id) AS accounts, list(DISTINCT account_id ORDER BY account_id) AS account_ids
FROM accounts WHERE load_date = DATE '2026-10-03' AND tax_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT account_id) >= 2
"""

PARTY_ACCOUNT_COUNTS_SQL = """
SELECT party_id, count(*) AS links, count(DISTINCT account_id) AS accounts,
       count(DISTINCT upper(trim(relation_type))) AS relation_types
FROM parties WHERE load_date = DATE '2026-10-03' AND party_id IS NOT NULL
GROUP BY 1
"""

MULTI_ADDRESS_PARTIES_SQL = """
SELECT party_id, count(*) AS address_rows,
       count(DISTINCT (address_line_1, address_line_2, city, postal_code, country_of_address, address_start_date)) AS distinct_addresses
FROM party_address WHERE load_date = DATE '2026-10-03' AND party_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

PARTIES_WITHOUT_ADDRESS_SQL = """
SELECT p.party_id, count(DISTINCT p.account_id) AS linked_accounts
FROM parties p
WHERE p.load_date = DATE '2026-10-03' AND p.party_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM party_address a WHERE a.load_date = DATE '2026-10-03' AND a.party_id = p.party_id)
GROUP BY 1
"""

ORPHAN_PARTY_LINKS_SQL = """
WITH s AS (SELECT account_id, bool_or(active_ind = 1) AS is_active FROM accounts
           WHERE load_date = DATE '2026-10-03' GROUP BY 1)
SELECT p.account_id, p.party_id, p.relation_type,
       CASE WHEN p.account_id IS NULL THEN 'null_account'
            WHEN s.account_id IS NULL THEN 'unknown_account'
            ELSE 'inactive_account' END AS reason
FROM parties p LEFT JOIN s ON p.account_id = s.account_id
WHERE p.load_date = DATE '2026-10-03' AND (p.account_id IS NULL OR s.account_id IS NULL OR NOT coalesce(s.is_active, false))
"""

# Party entries per account as the events count them: each link times its
# party's address rows, at least one.
_ENTRIES_CTE = """
n AS (SELECT party_id, count(*) AS n FROM party_address WHERE load_date = DATE '2026-10-03' AND party_id IS NOT NULL GROUP BY 1),
e AS (SELECT p.account_id, sum(coalesce(n.n, 1)) AS entries, count(*) FILTER (WHERE n.n IS NULL) AS no_address
      FROM parties p LEFT JOIN n ON p.party_id = n.party_id
      WHERE p.load_date = DATE '2026-10-03' GROUP BY 1)
"""

LARGEST_PARTY_LISTS_SQL = f"""
WITH {_ENTRIES_CTE},
act AS (SELECT DISTINCT account_id FROM accounts WHERE load_date = DATE '2026-10-03' AND active_ind = 1),
r AS (SELECT act.account_id, coalesce(e.entries, 0)::BIGINT AS party_entries FROM act LEFT JOIN e USING (account_id))
SELECT CAST(row_number() OVER (ORDER BY party_entries DESC, account_id) AS INTEGER) AS rank, account_id, party_entries
FROM r ORDER BY party_entries DESC, account_id LIMIT 100
"""

RECONCILE_COUNTS_SQL = f"""
WITH {_ENTRIES_CTE},
a AS (SELECT * FROM accounts WHERE load_date = DATE '2026-10-03'),
act AS (SELECT DISTINCT account_id FROM a WHERE active_ind = 1),
p AS (SELECT * FROM parties WHERE load_date = DATE '2026-10-03'),
ev AS (SELECT e.entries, e.no_address FROM a LEFT JOIN e USING (account_id) WHERE a.active_ind = 1)
SELECT * FROM (VALUES
  ('accounts_read', (SELECT count(*) FROM a)),
  ('accounts_active', (SELECT count(*) FROM a WHERE active_ind = 1)),
  ('accounts_filtered', (SELECT count(*) FROM a WHERE active_ind IS DISTINCT FROM 1)),
  ('links_read', (SELECT count(*) FROM p)),
  ('links_orphaned', (SELECT count(*) FROM p WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM act))),
  ('addresses_read', (SELECT count(*) FROM party_address WHERE load_date = DATE '2026-10-03')),
  ('events', (SELECT count(*) FROM a WHERE active_ind = 1)),
  ('events_without_party', (SELECT count(*) FROM ev WHERE entries IS NULL)),
  ('party_entries', (SELECT coalesce(sum(entries), 0) FROM ev)),
  ('entries_without_address', (SELECT coalesce(sum(no_address), 0) FROM ev)),
  ('largest_party_list', (SELECT coalesce(max(entries), 0) FROM ev))
) t(metric, value)
"""

DUPLICATE_ROWS_REPORT_SQL = """
WITH g AS (
  SELECT 'accounts' AS table_name, load_date, count(*) AS n FROM accounts
    GROUP BY load_date, active_ind, account_id, source_sys, account_start_date, legal_title_1, legal_title_2,
      tax_id_type, tax_id, branch_code, country
  UNION ALL SELECT 'parties', load_date, count(*) FROM parties GROUP BY load_date, account_id, party_id, relation_type, relation_start_date
  UNION ALL SELECT 'party_address', load_date, count(*) FROM party_address
    GROUP BY load_date, party_id, address_line_1, address_line_2, city, postal_code, country_of_address, address_start_date)
SELECT table_name, load_date, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups, (sum(n) - count(*))::BIGINT AS surplus_rows
FROM g GROUP BY 1, 2
"""

LATEST_ACCOUNT_ROWS_SQL = """
SELECT load_date, active_ind, account_id, source_sys, account_start_date, legal_title_1, legal_title_2,
       tax_id_type, tax_id, branch_code, country
FROM accounts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY load_date DESC, active_ind DESC NULLS LAST,
  source_sys DESC NULLS LAST, account_start_date DESC NULLS LAST, legal_title_1 DESC NULLS LAST,
  legal_title_2 DESC NULLS LAST, tax_id_type DESC NULLS LAST, tax_id DESC NULLS LAST,
  branch_code DESC NULLS LAST, country DESC NULLS LAST) = 1
"""

CODE_STANDARDIZATION_SQL = """
WITH a AS (SELECT DISTINCT load_date, account_id, upper(trim(source_sys)) AS source_sys, upper(trim(country)) AS country FROM accounts)
SELECT p.load_date, p.account_id, p.party_id, upper(trim(p.relation_type)) AS relation_type, a.source_sys, a.country
FROM parties p LEFT JOIN a ON p.load_date = a.load_date AND p.account_id = a.account_id
"""

CONFLICTING_ACCOUNT_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM accounts)
SELECT account_id, load_date, count(*) AS versions,
  list_filter([
    CASE WHEN count(DISTINCT row(active_ind)) > 1 THEN 'active_ind' END,
    CASE WHEN count(DISTINCT row(source_sys)) > 1 THEN 'source_sys' END,
    CASE WHEN count(DISTINCT row(account_start_date)) > 1 THEN 'account_start_date' END,
    CASE WHEN count(DISTINCT row(legal_title_1)) > 1 THEN 'legal_title_1' END,
    CASE WHEN count(DISTINCT row(legal_title_2)) > 1 THEN 'legal_title_2' END,
    CASE WHEN count(DISTINCT row(tax_id_type)) > 1 THEN 'tax_id_type' END,
    CASE WHEN count(DISTINCT row(tax_id)) > 1 THEN 'tax_id' END,
    CASE WHEN count(DISTINCT row(branch_code)) > 1 THEN 'branch_code' END,
    CASE WHEN count(DISTINCT row(country)) > 1 THEN 'country' END], lambda x: x IS NOT NULL) AS differing_columns
FROM d GROUP BY 1, 2 HAVING count(*) >= 2
"""

# DuckDB's upper() uses simple case mapping; text with letters whose upper case
# is longer (such as the sharp s) would need full mapping, as the job applies.
ADDRESS_STANDARDIZATION_SQL = r"""
WITH s AS (
  SELECT load_date, party_id,
         upper(regexp_replace(trim(address_line_1, ' '), ' {2,}', ' ', 'g')) AS l1,
         upper(regexp_replace(trim(address_line_2, ' '), ' {2,}', ' ', 'g')) AS address_line_2,
         upper(regexp_replace(trim(city, ' '), ' {2,}', ' ', 'g')) AS city,
         trim(postal_code, ' ') AS pc,
         upper(regexp_replace(trim(country_of_address, ' '), ' {2,}', ' ', 'g')) AS country_of_address,
         address_start_date
  FROM party_address)
SELECT load_date, party_id,
       regexp_replace(regexp_replace(l1, '(^|\s)RD\.?$', '\1ROAD'), '(^|\s)ST\.?$', '\1STREET') AS address_line_1,
       address_line_2, city,
       CASE WHEN regexp_full_match(pc, '[0-9]{1,4}') THEN lpad(pc, 5, '0') ELSE pc END AS postal_code,
       country_of_address, address_start_date
FROM s
"""
