"""Contract event jobs: the main job and its building blocks, one snapshot at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.functions.cells import inserted
from cellnest.operators.envelope import (
    JSON_OPTIONS,
    EventSpec,
    attach_constants,
    event_header,
    event_json,
    event_keys,
    to_events,
)
from cellnest.operators.nesting import nest
from cellnest.plans import contracts as C
from cellnest.plans.common import RUN_DATE, resolve_date
from cellnest import schemas
from cellnest.schemas import ADDRESS_FIELDS, event_schema
from cellnest.sources.feeds import feed_source, load, read_accounts, read_addresses, read_parties
from cellnest.sources.files import Source, read_source
from cellnest.sources.settings import configured_sources

MESSAGE_LIMIT_BYTES = 1_048_576


def snapshot_inputs(spark: SparkSession, root: str, load_date: str | date | None):
    """Active accounts, links and addresses of one snapshot (all snapshots when None)."""
    accounts = read_accounts(spark, feed_source(root, "accounts"), load_date)
    parties = read_parties(spark, feed_source(root, "parties"), load_date)
    addresses = read_addresses(spark, feed_source(root, "party_address"), load_date)
    return accounts, parties, addresses


def contract_event_messages(
    spark: SparkSession,
    root: str,
    load_date: str | date | None = RUN_DATE,
    spec: EventSpec = EventSpec(),
) -> DataFrame:
    """The main job: one keyed JSON change event per active account row of one load date.

    Every source is restricted to the load date (default: the latest
    snapshot), accounts to ``active_ind = 1``; the result is the
    ``(key, value)`` pair a topic sink takes.
    """
    d = resolve_date(spark, root, load_date)
    accounts, parties, addresses = snapshot_inputs(spark, root, d)
    return C.contract_messages(C.contract_events(accounts, parties, addresses, spec))


def feed_event_messages(
    spark: SparkSession,
    accounts_source,
    parties_source,
    addresses_source,
    load_date: str | date | None,
    spec: EventSpec = EventSpec(),
) -> DataFrame:
    """The main job over any three sources (files of any format, or catalog tables).

    The load-date restriction and the active filter apply to every kind of
    source alike.
    """
    accounts = read_accounts(spark, accounts_source, load_date)
    parties = read_parties(spark, parties_source, load_date)
    addresses = read_addresses(spark, addresses_source, load_date)
    return C.contract_messages(C.contract_events(accounts, parties, addresses, spec))


def catalog_event_messages(
    spark: SparkSession, database: str, load_date: str | date | None = RUN_DATE, spec: EventSpec = EventSpec()
) -> DataFrame:
    """The main job reading ``accounts``, ``parties`` and ``party_address`` from a catalog database."""
    src = {name: Source(table=f"{database}.{name}") for name in ("accounts", "parties", "party_address")}
    return feed_event_messages(spark, src["accounts"], src["parties"], src["party_address"], load_date, spec)


def csv_event_messages(
    spark: SparkSession, folders: dict[str, str], load_date: str | date | None, spec: EventSpec = EventSpec()
) -> DataFrame:
    """The main job reading the three feeds from folders of headed CSV files under declared schemas."""
    src = {n: Source(path=folders[n], format="csv", schema=schemas.FEEDS[n]) for n in ("accounts", "parties", "party_address")}
    return feed_event_messages(spark, src["accounts"], src["parties"], src["party_address"], load_date, spec)


def configured_event_messages(
    spark: SparkSession, settings: str, load_date: str | date | None, spec: EventSpec = EventSpec()
) -> DataFrame:
    """The main job with each feed's place, format and row filter taken from settings (see ``configured_sources``).

    The predicates stand as configured, for catalog tables as for files; the
    load date restricts every feed on top of them.
    """
    sources = configured_sources(settings)
    accounts, parties, addresses = (read_source(spark, sources[n], load_date) for n in ("accounts", "parties", "party_address"))
    return C.contract_messages(C.contract_events(accounts, parties, addresses, spec))


def contract_event_messages_all_snapshots(spark: SparkSession, root: str, spec: EventSpec = EventSpec()) -> DataFrame:
    """The main job with no load date: every snapshot flows through the joins together.

    An account in three snapshots gives three events, and each carries the
    links and addresses of all snapshots.
    """
    accounts, parties, addresses = snapshot_inputs(spark, root, None)
    return C.long_list_messages(accounts, parties, addresses, spec)


def change_cell_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every accounts row's branch code wrapped as an insert change cell."""
    return load(spark, root, "accounts").select("account_id", "load_date", inserted("branch_code").alias("branch_cell"))


def tagged_lines_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every accounts row's legal title lines folded into tagged entries."""
    return load(spark, root, "accounts").select("account_id", "load_date", C.contract_title().alias("titles"))


def pack_struct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every accounts row's tax id type and number packed into one struct."""
    return load(spark, root, "accounts").select("account_id", "load_date", C.tax_identifier().alias("tax"))


def contract_projection_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every accounts row as its key plus the seven contract cells."""
    return C.contract_projection(load(spark, root, "accounts"))


def relation_projection_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every link row as its two keys plus three relation cells."""
    return C.relation_projection(load(spark, root, "parties"))


def address_projection_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every address row as its party id plus one cell holding the six-field address."""
    return C.address_projection(load(spark, root, "party_address"))


def relation_address_rows(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Links of one snapshot left-joined to that snapshot's addresses on party id."""
    d = resolve_date(spark, root, load_date)
    parties = load(spark, root, "parties", d)
    addresses = load(spark, root, "party_address", d).select(
        "party_id", *ADDRESS_FIELDS, F.lit(True).alias("has_address")
    )
    joined = parties.join(addresses, "party_id", "left")
    return joined.select(
        "account_id",
        "party_id",
        "relation_type",
        "relation_start_date",
        *ADDRESS_FIELDS,
        F.coalesce(F.col("has_address"), F.lit(False)).alias("has_address"),
    )


def addresses_per_party(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Each party's address rows of one snapshot nested into one sorted array."""
    d = resolve_date(spark, root, load_date)
    addresses = load(spark, root, "party_address", d)
    return nest(addresses, "party_id", F.struct(*ADDRESS_FIELDS), "addresses", count_as="address_count").select(
        "party_id", "address_count", "addresses"
    )


def party_relations_rows(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Each account's party list of one snapshot, its length and its JSON text."""
    d = resolve_date(spark, root, load_date)
    parties = load(spark, root, "parties", d)
    addresses = load(spark, root, "party_address", d)
    rel = C.party_relations(parties, addresses)
    return rel.select(
        "account_id",
        F.size("partyRelations").alias("entries"),
        F.to_json("partyRelations", JSON_OPTIONS).alias("party_relations"),
    )


def contract_party_rows(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Active contracts left-joined to their party lists: the list length, null when no link."""
    d = resolve_date(spark, root, load_date)
    accounts, parties, addresses = snapshot_inputs(spark, root, d)
    counts = party_entry_counts(parties, addresses)
    return accounts.join(counts, "account_id", "left").select("account_id", F.col("party_entries").cast("int").alias("party_entries"))


def attach_constant_rows(
    spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE, spec: EventSpec = EventSpec()
) -> DataFrame:
    """Active account rows of one snapshot with the event type and schema versions attached."""
    d = resolve_date(spark, root, load_date)
    accounts = read_accounts(spark, feed_source(root, "accounts"), d)
    return attach_constants(accounts.select("account_id"), spec)


def event_header_rows(
    spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE, spec: EventSpec = EventSpec()
) -> DataFrame:
    """A fresh header for every active account row of one snapshot."""
    d = resolve_date(spark, root, load_date)
    accounts = read_accounts(spark, feed_source(root, "accounts"), d)
    return accounts.select("account_id", event_header(spec).alias("h")).select("account_id", "h.*")


def event_key_rows(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """The business key list of every active account row of one snapshot."""
    d = resolve_date(spark, root, load_date)
    accounts = read_accounts(spark, feed_source(root, "accounts"), d)
    return accounts.select("account_id", event_keys("account_id").alias("keys"))


def event_envelope_rows(
    spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE, spec: EventSpec = EventSpec()
) -> DataFrame:
    """Active contract rows of one snapshot reshaped to header, keys and a seven-cell payload."""
    d = resolve_date(spark, root, load_date)
    accounts = read_accounts(spark, feed_source(root, "accounts"), d)
    events = to_events(C.contract_projection(accounts), "account_id", C.CONTRACT_CELLS, spec, carry=["account_id"])
    return events.select("account_id", event_json(spec).alias("event"))


def event_json_roundtrip(spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE) -> DataFrame:
    """Whether each event's JSON parses back under the event schema to the same text."""
    messages = contract_event_messages(spark, root, load_date)
    parsed = F.from_json("value", event_schema(), {"timeZone": "UTC"})
    again = F.to_json(parsed, JSON_OPTIONS)
    return messages.select("key", F.coalesce(again == F.col("value"), F.lit(False)).alias("roundtrip_equal"))


def party_entry_counts(parties: DataFrame, addresses: DataFrame) -> DataFrame:
    """Party entries per account as the events count them, without building the lists.

    Each link contributes its party's address rows, at least one.  Addresses
    are counted per party first, so the join carries one row per party and
    the hot parties of a skewed feed never multiply rows.
    """
    per_party = addresses.where(F.col("party_id").isNotNull()).groupBy("party_id").agg(F.count("*").alias("n_addr"))
    per_link = parties.select("account_id", "party_id").join(per_party, "party_id", "left")
    return per_link.groupBy("account_id").agg(
        F.sum(F.coalesce(F.col("n_addr"), F.lit(1))).cast("bigint").alias("party_entries")
    )


def event_size_report(
    spark: SparkSession, root: str, load_date: str | date | None = RUN_DATE, limit: int = MESSAGE_LIMIT_BYTES
) -> DataFrame:
    """Each event message's UTF-8 size and party entries, flagged when above the topic limit."""
    d = resolve_date(spark, root, load_date)
    accounts, parties, addresses = snapshot_inputs(spark, root, d)
    events = C.contract_events(accounts, parties, addresses)
    return events.select(
        F.col("payload.contractIdentifier.newValue").alias("key"),
        F.octet_length(event_json()).cast("bigint").alias("value_bytes"),
        F.coalesce(F.size("payload.partyRelations"), F.lit(0)).cast("bigint").alias("party_entries"),
    ).withColumn("over_limit", F.col("value_bytes") > F.lit(limit))


# Reference SQL (DuckDB dialect) of the deterministic building blocks.

RELATION_ADDRESS_JOIN_SQL = """
SELECT p.account_id, p.party_id, p.relation_type, p.relation_start_date,
       a.address_line_1, a.address_line_2, a.city, a.postal_code, a.country_of_address, a.address_start_date,
       a.party_id IS NOT NULL AS has_address
FROM (SELECT * FROM parties WHERE load_date = DATE '2026-10-03') p
LEFT JOIN (SELECT * FROM party_address WHERE load_date = DATE '2026-10-03') a ON p.party_id = a.party_id
"""

CONTRACT_PARTY_JOIN_SQL = """
WITH n AS (SELECT party_id, count(*) AS n FROM party_address WHERE load_date = DATE '2026-10-03' AND party_id IS NOT NULL GROUP BY 1),
e AS (SELECT p.account_id, sum(coalesce(n.n, 1)) AS entries FROM parties p LEFT JOIN n ON p.party_id = n.party_id
      WHERE p.load_date = DATE '2026-10-03' GROUP BY 1)
SELECT a.account_id, CAST(e.entries AS INTEGER) AS party_entries
FROM accounts a LEFT JOIN e ON a.account_id = e.account_id
WHERE a.load_date = DATE '2026-10-03' AND a.active_ind = 1
"""

ATTACH_CONSTANTS_SQL = """
SELECT account_id, 'Contract' AS eventType, 1::BIGINT AS majorSchemaVersion, 0::BIGINT AS minorSchemaVersion
FROM accounts WHERE load_date = DATE '2026-10-03' AND active_ind = 1
"""

# The party list as compact JSON: members with a null value are left out,
# instants in UTC with milliseconds and Z, entries in (party, type, start,
# address) order with nulls first.
def _cell(v: str) -> str:
    return "'{\"operation\":\"INSERT\"' || coalesce(',\"newValue\":' || " + v + ", '') || '}'"


_ADDRESS_VALUE = (
    "'{' || ltrim(coalesce(',\"addressLine1\":' || to_json(address_line_1), '') ||"
    " coalesce(',\"addressLine2\":' || to_json(address_line_2), '') ||"
    " coalesce(',\"addressCity\":' || to_json(city), '') ||"
    " coalesce(',\"addressPostalCode\":' || to_json(postal_code), '') ||"
    " coalesce(',\"addressCountry\":' || to_json(country_of_address), '') ||"
    " coalesce(',\"addressStartDate\":\"' || strftime(address_start_date, '%Y-%m-%d') || '\"', ''), ',') || '}'"
)
_START = "'\"' || strftime(p.relation_start_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z\"'"


def _party_lists(where_parties: str, where_addresses: str) -> str:
    """Party lists per account as JSON text, one row per account among the links."""
    return f"""
p AS (SELECT * FROM parties WHERE {where_parties}),
a AS (SELECT *, {_cell(_ADDRESS_VALUE)} AS cell FROM party_address WHERE {where_addresses}),
j AS (
  SELECT p.account_id, p.party_id, p.relation_type, p.relation_start_date,
         a.address_line_1, a.address_line_2, a.city, a.postal_code, a.country_of_address, a.address_start_date,
         a.party_id IS NOT NULL AS matched,
         '{{"partyIdentifier":' || {_cell("to_json(p.party_id)")} ||
         ',"partyRelationshipType":' || {_cell("to_json(p.relation_type)")} ||
         ',"partyRelationStartDateTime":' || {_cell(_START)} ||
         coalesce(',"partyAddress":' || a.cell, '') || '}}' AS entry
  FROM p LEFT JOIN a ON p.party_id = a.party_id),
lists AS (
  SELECT account_id, CAST(count(*) AS INTEGER) AS entries,
         '[' || string_agg(entry, ',' ORDER BY party_id NULLS FIRST, relation_type NULLS FIRST,
                relation_start_date NULLS FIRST, matched, address_line_1 NULLS FIRST, address_line_2 NULLS FIRST,
                city NULLS FIRST, postal_code NULLS FIRST, country_of_address NULLS FIRST,
                address_start_date NULLS FIRST) || ']' AS party_relations
  FROM j GROUP BY 1)
"""


PARTY_RELATIONS_SQL = (
    "WITH "
    + _party_lists("load_date = DATE '2026-10-03'", "load_date = DATE '2026-10-03'")
    + "SELECT account_id, entries, party_relations FROM lists"
)

_TITLE = (
    "'{\"contractTitleLineType\":\"{tag}\",\"contractTitleLine\":' || to_json({col}) || '}'"
)
_CONTRACT = (
    "'{\"eventHeader\":{\"eventIdentifier\":\"-\",\"eventType\":\"Contract\",\"majorSchemaVersion\":1,"
    "\"minorSchemaVersion\":0,\"eventDateTime\":\"-\"},\"keys\":[{\"keyField\":\"contractIdentifier\","
    "\"keyValue\":' || to_json(c.account_id) || '}],\"payload\":{\"contractIdentifier\":' || "
    + _cell("to_json(c.account_id)")
    + " || ',\"sourceSystemIdentifier\":' || " + _cell("to_json(c.source_sys)")
    + " || ',\"contactStartDateTime\":' || "
    + _cell("'\"' || strftime(c.account_start_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z\"'")
    + " || ',\"contractTitle\":' || "
    + _cell("'[' || concat_ws(',', CASE WHEN c.legal_title_1 IS NOT NULL THEN "
            + _TITLE.replace("{tag}", "lgl_ttl_ln_1").replace("{col}", "c.legal_title_1")
            + " END, CASE WHEN c.legal_title_2 IS NOT NULL THEN "
            + _TITLE.replace("{tag}", "lgl_ttl_ln_2").replace("{col}", "c.legal_title_2")
            + " END) || ']'")
    + " || ',\"taxIdentifier\":' || "
    + _cell("'{' || ltrim(coalesce(',\"taxIdType\":' || to_json(c.tax_id_type), '') || "
            "coalesce(',\"taxId\":' || to_json(c.tax_id), ''), ',') || '}'")
    + " || ',\"contractBranchCode\":' || " + _cell("to_json(c.branch_code)")
    + " || ',\"contractCountry\":' || " + _cell("to_json(c.country)")
    + " || coalesce(',\"partyRelations\":' || l.party_relations, '') || '}}'"
)


def _contract_events_sql(where: str) -> str:
    return (
        "WITH "
        + _party_lists(where, where)
        + f", c AS (SELECT * FROM accounts WHERE {where} AND active_ind = 1)\n"
        + f"SELECT c.account_id AS key, {_CONTRACT} AS value FROM c LEFT JOIN lists l ON c.account_id = l.account_id"
    )


# The whole event text of the main job with the two free header fields
# (eventIdentifier, eventDateTime) written as "-": for one load date, and
# with every snapshot flowing through the joins together.
CONTRACT_EVENTS_SQL = _contract_events_sql("load_date = DATE '2026-10-03'")
CONTRACT_EVENTS_ALL_SNAPSHOTS_SQL = _contract_events_sql("TRUE")


# Reference SQL (DuckDB dialect) of the struct-valued building blocks, with
# cells as {operation, newValue, oldValue} structs.
def _cell_struct(v: str) -> str:
    return f"{{'operation': 'INSERT', 'newValue': {v}, 'oldValue': NULL}}"


CHANGE_CELL_SQL = f"SELECT account_id, load_date, {_cell_struct('branch_code')} AS branch_cell FROM accounts"
PACK_STRUCT_SQL = "SELECT account_id, load_date, {'taxIdType': tax_id_type, 'taxId': tax_id} AS tax FROM accounts"
_TITLES = (
    "list_filter([CASE WHEN legal_title_1 IS NOT NULL THEN {'contractTitleLineType': 'lgl_ttl_ln_1', "
    "'contractTitleLine': legal_title_1} END, CASE WHEN legal_title_2 IS NOT NULL THEN "
    "{'contractTitleLineType': 'lgl_ttl_ln_2', 'contractTitleLine': legal_title_2} END], lambda x: x IS NOT NULL)"
)
TAGGED_LINES_SQL = f"SELECT account_id, load_date, {_TITLES} AS titles FROM accounts"
RELATION_PROJECTION_SQL = f"""
SELECT account_id, party_id, {_cell_struct('party_id')} AS partyIdentifier,
       {_cell_struct('relation_type')} AS partyRelationshipType,
       {_cell_struct('relation_start_date')} AS partyRelationStartDateTime
FROM parties
"""
ADDRESS_PROJECTION_SQL = f"""
SELECT party_id, {_cell_struct("{'addressLine1': address_line_1, 'addressLine2': address_line_2, 'addressCity': city, "
                              "'addressPostalCode': postal_code, 'addressCountry': country_of_address, "
                              "'addressStartDate': address_start_date}")} AS partyAddress
FROM party_address
"""
CONTRACT_PROJECTION_SQL = f"""
SELECT account_id, {_cell_struct('account_id')} AS contractIdentifier,
       {_cell_struct('source_sys')} AS sourceSystemIdentifier,
       {_cell_struct('account_start_date')} AS contactStartDateTime,
       {_cell_struct(_TITLES)} AS contractTitle,
       {_cell_struct("{'taxIdType': tax_id_type, 'taxId': tax_id}")} AS taxIdentifier,
       {_cell_struct('branch_code')} AS contractBranchCode,
       {_cell_struct('country')} AS contractCountry
FROM accounts
"""
EVENT_KEYS_SQL = """
SELECT account_id, [{'keyField': 'contractIdentifier', 'keyValue': account_id}] AS keys
FROM accounts WHERE load_date = DATE '2026-10-03' AND active_ind = 1
"""
NEST_CHILDREN_SQL = """
SELECT party_id, CAST(count(*) AS INTEGER) AS address_count,
       list({'address_line_1': address_line_1, 'address_line_2': address_line_2, 'city': city,
             'postal_code': postal_code, 'country_of_address': country_of_address,
             'address_start_date': address_start_date}
            ORDER BY address_line_1 NULLS FIRST, address_line_2 NULLS FIRST, city NULLS FIRST,
                     postal_code NULLS FIRST, country_of_address NULLS FIRST, address_start_date NULLS FIRST) AS addresses
FROM party_address WHERE load_date = DATE '2026-10-03' GROUP BY 1
"""

# Message sizes: the id (36 characters) and time (24 characters) replace the
# two "-" placeholders of the reference text, adding 58 bytes.
EVENT_SIZE_REPORT_SQL = (
    "WITH "
    + _party_lists("load_date = DATE '2026-10-03'", "load_date = DATE '2026-10-03'")
    + ", c AS (SELECT * FROM accounts WHERE load_date = DATE '2026-10-03' AND active_ind = 1),\n"
    + f"v AS (SELECT c.account_id AS key, {_CONTRACT} AS value, coalesce(l.entries, 0) AS entries "
    + "FROM c LEFT JOIN lists l ON c.account_id = l.account_id)\n"
    + "SELECT key, (octet_length(encode(value)) + 58)::BIGINT AS value_bytes, entries::BIGINT AS party_entries, "
    + "octet_length(encode(value)) + 58 > 1048576 AS over_limit FROM v"
)

# Every emitted event parses back to exactly the same text.
EVENT_JSON_ROUNDTRIP_SQL = """
SELECT account_id AS key, true AS roundtrip_equal
FROM accounts WHERE load_date = DATE '2026-10-03' AND active_ind = 1
"""
