"""Events from the parties' side: one for each customer, with addresses and accounts nested in it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.functions.cells import inserted
from cellnest.operators.envelope import EventSpec, to_events, to_messages
from cellnest.operators.nesting import enrich, nest
from cellnest.plans import contracts as C
from cellnest.plans.common import RUN_DATE, active_account_ids
from cellnest.plans.events import snapshot_inputs

PARTY_EVENT = EventSpec(event_type="Party", key_field="partyIdentifier")
RELATION_CELLS = ["contractIdentifier", "partyRelationshipType", "partyRelationStartDateTime"]


def party_events(spark: SparkSession, root: str, load_date: str | date = RUN_DATE, spec: EventSpec = PARTY_EVENT) -> DataFrame:
    """One keyed JSON event per party that is linked to an active account.

    The payload has the party's id, its addresses (left out if there are none) and one
    entry for each of its links to active accounts.  Both lists are nested per party before they
    are joined, so a party's addresses and links never multiply.
    """
    accounts, parties, addresses = snapshot_inputs(spark, root, load_date)
    links = parties.where(F.col("party_id").isNotNull()).join(active_account_ids(accounts), "account_id", "left_semi")
    cells = C.relation_projection(links).withColumn("contractIdentifier", inserted("account_id"))
    relations = nest(cells, "party_id", F.struct(*RELATION_CELLS), "contractRelations")
    homes = nest(C.address_projection(addresses), "party_id", F.col("partyAddress"), "partyAddresses")
    rows = enrich(relations, homes, "party_id").withColumn("partyIdentifier", inserted("party_id"))
    events = to_events(rows, "party_id", ["partyIdentifier", "partyAddresses", "contractRelations"], spec)
    return to_messages(events, "payload.partyIdentifier.newValue", spec)
