"""Change events between two snapshots: what was updated, and which accounts are gone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.functions.cells import deleted, updated
from cellnest.operators.envelope import to_events, to_messages
from cellnest.operators.nesting import nest
from cellnest.operators.snapshots import multiset_diff
from cellnest.plans import contracts as C
from cellnest.plans.common import PREVIOUS_DATE, RUN_DATE
from cellnest.plans.events import snapshot_inputs


def _deleted_entry(entry: Column) -> Column:
    """A party entry whose cells say that their values are gone; a party without an address stays so."""
    return F.struct(*[F.when(entry[c].isNotNull(), deleted(entry[c]["newValue"])).alias(c) for c in C.PARTY_CELLS])


def delete_messages(old: Sequence[DataFrame], new: Sequence[DataFrame]) -> DataFrame:
    """Delete events of the accounts in ``old`` and not in ``new``, each active accounts, links and addresses of a date."""
    accounts, parties, addresses = old
    gone = accounts.join(new[0].select("account_id"), "account_id", "left_anti").dropDuplicates(["account_id"])
    links = parties.join(gone.select("account_id"), "account_id", "left_semi")
    cells = [deleted(F.col("payload")[c]["newValue"]).alias(c) for c in C.CONTRACT_CELLS]
    relations = F.transform("payload.partyRelations", _deleted_entry).alias("partyRelations")
    events = C.contract_events(gone, links, addresses).withColumn("payload", F.struct(*cells, relations))
    return to_messages(events, "payload.contractIdentifier.oldValue")


def contract_delete_events(
    spark: SparkSession, root: str, old: str | date = PREVIOUS_DATE, new: str | date = RUN_DATE
) -> DataFrame:
    """One keyed JSON event per account that was active on the old date and is not on the new one.

    The event is the account's last one, each cell holding its value as
    ``oldValue`` under the operation DELETE, so a consumer can drop all of it.
    Only the links of such accounts are joined and nested.
    """
    return delete_messages(snapshot_inputs(spark, root, old), snapshot_inputs(spark, root, new))


def _relation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``account_id, partyRelations``: entries only in ``new`` as inserts, then those only in ``old`` as deletes.

    Entries are compared as flat rows, copies counted, and only those that
    differ are nested: an account with millions of parties costs what changed.
    """
    diff = multiset_diff(old, new, ["account_id", *C.PARTY_CELLS])
    rows = diff.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    lists = nest(rows, ["account_id", "side"], F.struct(*C.PARTY_CELLS), "entries")
    of = lambda side: F.first(F.when(F.col("side") == side, F.col("entries")), ignorenulls=True)
    sides = lists.groupBy("account_id").agg(of("right_only").alias("added"), of("left_only").alias("removed"))
    none = F.array()
    return sides.select(
        "account_id",
        F.concat(F.coalesce("added", none), F.coalesce(F.transform("removed", _deleted_entry), none)).alias("partyRelations"),
    )


def update_messages(old: Sequence[DataFrame], new: Sequence[DataFrame]) -> DataFrame:
    """Update events of the accounts in both ``old`` and ``new``, each active accounts, links and addresses of a date."""
    instant = lambda c: F.date_trunc("millisecond", c)
    states, entries = [], []
    for accounts, parties, addresses in (old, new):
        cells = C.contract_projection(accounts.withColumn("account_start_date", instant("account_start_date")))
        states.append(cells.groupBy("account_id").agg(F.min(F.struct(*[F.col(c)["newValue"].alias(c) for c in C.CONTRACT_CELLS])).alias("state")))
        entries.append(C.relation_address_join(parties.withColumn("relation_start_date", instant("relation_start_date")), addresses))
    before, after = F.col("before.state"), F.col("after.state")
    both = states[0].alias("before").join(states[1].alias("after"), "account_id")
    changed = [
        F.when(~before[c].eqNullSafe(after[c]), updated(before[c], after[c])).alias(c) for c in C.CONTRACT_CELLS if c != "contractIdentifier"
    ]
    accounts = both.select("account_id", updated("account_id", "account_id").alias("contractIdentifier"), *changed)
    rows = accounts.join(_relation_changes(*entries), "account_id", "left")
    some = F.coalesce(*[F.when(F.col(c).isNotNull(), True) for c in [*C.CONTRACT_CELLS[1:], "partyRelations"]])
    return to_messages(to_events(rows.where(some), "account_id", [*C.CONTRACT_CELLS, "partyRelations"]))


def contract_update_events(
    spark: SparkSession, root: str, old: str | date = PREVIOUS_DATE, new: str | date = RUN_DATE
) -> DataFrame:
    """One keyed JSON event per account that is active on both dates and whose event would differ.

    The payload holds only what changed: a cell with both values for each
    attribute, and the party entries that came or went.  Instants are compared
    as published, in milliseconds.  Of several different rows of an account on
    one date the smallest stands for it.
    """
    return update_messages(snapshot_inputs(spark, root, old), snapshot_inputs(spark, root, new))
