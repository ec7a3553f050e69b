"""The account mapping: accounts, their parties and addresses as contract events.

Plan shape (one lazy Catalyst plan)::

    links     -> relation cells --+
                                  +- LEFT JOIN party_id -> nest per account_id --+
    addresses -> address cell ----+                                              |
    accounts (active) -> contract cells -----------------------> LEFT JOIN account_id
                                                                                 |
                   (key, JSON value) <- {header, keys, payload} <----------------+

Children are nested before the parent join, so parent rows never fan out, and
the aggregate's hash partitioning on ``account_id`` is reused by that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellnest.functions.cells import inserted, packed, tagged
from cellnest.operators.envelope import JSON_OPTIONS, EventSpec, to_events, to_messages
from cellnest.operators.nesting import enrich, nest

# Tags of the two legal title lines, in order.
TITLE_TAGS = [("lgl_ttl_ln_1", "legal_title_1"), ("lgl_ttl_ln_2", "legal_title_2")]

# Address struct field names and the address columns they come from.
ADDRESS_MAPPING = {
    "addressLine1": "address_line_1",
    "addressLine2": "address_line_2",
    "addressCity": "city",
    "addressPostalCode": "postal_code",
    "addressCountry": "country_of_address",
    "addressStartDate": "address_start_date",
}

CONTRACT_CELLS = [
    "contractIdentifier",
    "sourceSystemIdentifier",
    "contactStartDateTime",
    "contractTitle",
    "taxIdentifier",
    "contractBranchCode",
    "contractCountry",
]
PARTY_CELLS = ["partyIdentifier", "partyRelationshipType", "partyRelationStartDateTime", "partyAddress"]


def contract_title() -> Column:
    """The account's legal title lines as tagged entries, nulls skipped."""
    return tagged(TITLE_TAGS, "contractTitleLineType", "contractTitleLine")


def tax_identifier() -> Column:
    """The account's tax id type and number packed into one struct."""
    return packed({"taxIdType": "tax_id_type", "taxId": "tax_id"})


def contract_projection(accounts: DataFrame, extras: Sequence[Column | str] = ()) -> DataFrame:
    """Account rows to ``account_id`` plus the seven contract cells.

    ``extras`` are columns kept in front (for example ``load_date``).
    """
    return accounts.select(
        *extras,
        "account_id",
        inserted("account_id").alias("contractIdentifier"),
        inserted("source_sys").alias("sourceSystemIdentifier"),
        inserted("account_start_date").alias("contactStartDateTime"),
        inserted(contract_title()).alias("contractTitle"),
        inserted(tax_identifier()).alias("taxIdentifier"),
        inserted("branch_code").alias("contractBranchCode"),
        inserted("country").alias("contractCountry"),
    )


def relation_projection(parties: DataFrame, extras: Sequence[Column | str] = ()) -> DataFrame:
    """Link rows to ``account_id``, ``party_id`` and three relation cells."""
    return parties.select(
        *extras,
        "account_id",
        "party_id",
        inserted("party_id").alias("partyIdentifier"),
        inserted("relation_type").alias("partyRelationshipType"),
        inserted("relation_start_date").alias("partyRelationStartDateTime"),
    )


def address_projection(addresses: DataFrame, extras: Sequence[Column | str] = ()) -> DataFrame:
    """Address rows to ``party_id`` and one cell holding the six-field address.

    The cell is built before the left join, so "no address" stays a null cell
    while an all-null address row is a cell with an empty value.
    """
    return addresses.select(*extras, "party_id", inserted(packed(ADDRESS_MAPPING)).alias("partyAddress"))


def relation_address_join(parties: DataFrame, addresses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Relation cells left-joined to address cells on ``party_id`` (and ``by``)."""
    by = list(by)
    return enrich(relation_projection(parties, by), address_projection(addresses, by), by + ["party_id"])


def party_relations(parties: DataFrame, addresses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One ``partyRelations`` array per ``account_id`` (and ``by``) among the links.

    Links are left-joined to addresses (a party with N addresses gives N
    entries), then nested per account, sorted by party id, type, start and
    address with nulls first.
    """
    by = list(by)
    joined = relation_address_join(parties, addresses, by)
    return nest(joined, by + ["account_id"], F.struct(*PARTY_CELLS), "partyRelations")


def contract_party_join(contracts: DataFrame, relations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Left-join contracts to their nested party lists; contracts with no party keep a null list."""
    return enrich(contracts, relations, list(by) + ["account_id"])


def contract_events(
    accounts: DataFrame,
    parties: DataFrame,
    addresses: DataFrame,
    spec: EventSpec = EventSpec(),
    event_id: Column | None = None,
    event_time: str | Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Nested contract events, one per (already filtered) account row.

    ``carry`` names columns present on all three inputs (e.g. ``load_date``)
    that are kept beside the event; party lists are then nested and joined per
    (carry, account_id), so each snapshot only sees its own links.  With no
    carry every link of an account joins every one of its rows.  ``event_id``
    may refer to account columns (see ``stable_event_id``).
    """
    return events_with_parties(accounts, party_relations(parties, addresses, carry), spec, event_id, event_time, carry)


def events_with_parties(
    accounts: DataFrame,
    relations: DataFrame,
    spec: EventSpec = EventSpec(),
    event_id: Column | None = None,
    event_time: str | Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Nested contract events of account rows and party lists that are already nested (see ``contract_events``)."""
    carry = list(carry)
    extras: list[Column | str] = list(carry)
    if event_id is not None:
        extras.append(event_id.alias("_event_id"))
    rows = contract_party_join(contract_projection(accounts, extras), relations, carry)
    return nested_events(rows, spec, F.col("_event_id") if event_id is not None else None, event_time, carry)


def nested_events(
    rows: DataFrame,
    spec: EventSpec = EventSpec(),
    event_id: Column | None = None,
    event_time: str | Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rows of contract cells and their party list, reshaped to events."""
    return to_events(
        rows,
        key="account_id",
        payload=CONTRACT_CELLS + ["partyRelations"],
        spec=spec,
        event_id=event_id,
        event_time=event_time,
        carry=carry,
    )


def contract_messages(events: DataFrame, spec: EventSpec = EventSpec(), carry: Sequence[str] = ()) -> DataFrame:
    """Keyed JSON messages of contract events: key is the contract identifier."""
    return to_messages(events, "payload.contractIdentifier.newValue", spec, carry)


def counted_party_relations(parties: DataFrame, addresses: DataFrame) -> DataFrame:
    """The lists of ``party_relations`` with equal entries held once, each with its number of ``times``.

    Over several snapshots, an unchanged link meets an unchanged address once
    for every pair of snapshots.  The party id is a grouping key, so that equal
    entries are counted where the join leaves them.
    """
    entries = relation_address_join(parties, addresses).groupBy("account_id", "party_id", *PARTY_CELLS)
    return nest(entries.agg(F.count("*").alias("times")), "account_id", F.struct(*PARTY_CELLS, "times"), "partyRelations")


def _entry_text(entry: Column, index: Column) -> Column:
    """A counted entry as JSON text, as often as it counts, with a comma before all but the list's first."""
    text = F.to_json(F.struct(*[entry[c].alias(c) for c in PARTY_CELLS]), JSON_OPTIONS)
    texts = F.repeat(F.concat(F.lit(","), text), entry["times"].cast("int"))
    return F.when(index == 0, F.substr(texts, F.lit(2))).otherwise(texts)


def long_list_messages(
    accounts: DataFrame, parties: DataFrame, addresses: DataFrame, spec: EventSpec = EventSpec()
) -> DataFrame:
    """The keyed JSON messages of ``contract_events`` for very long party lists.

    A list is carried with equal entries counted and becomes text only in the
    finished message, which is put together in one step.  Before that, the
    messages are dealt over all tasks, those of one account too.
    """
    heads = contract_messages(to_events(contract_projection(accounts), "account_id", CONTRACT_CELLS, spec), spec)
    heads = heads.select(F.col("key").alias("account_id"), F.col("value").alias("head"))
    # The head holds the event's own id, drawn before the join, so it deals equal account rows apart as well.
    rows = contract_party_join(heads, counted_party_relations(parties, addresses)).repartition("head")
    opened = F.concat(F.expr("left(head, length(head) - 2)"), F.lit(',"partyRelations":['))
    whole = F.concat_ws("", opened, F.transform("partyRelations", _entry_text), F.lit("]}}"))
    return rows.select(
        F.col("account_id").alias("key"),
        F.when(F.col("partyRelations").isNull(), F.col("head")).otherwise(whole).alias("value"),
    )
