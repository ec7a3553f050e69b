"""Change events of a business's own tables: customers with their orders, and these with their lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.functions.cells import inserted
from cellnest.operators.envelope import EventSpec, to_events, to_messages
from cellnest.operators.nesting import enrich, nest
from cellnest.session import stored_once
from cellnest.sinks import topic as K
from cellnest.sources.feeds import table_path

CUSTOMER_EVENT = EventSpec(event_type="Customer", key_field="c_custkey")


def nested_rows(rows: DataFrame, parent: str, order: str, into: str) -> DataFrame:
    """One list ``into`` per value of ``parent``: the rows that have it, without that column.

    A list is sorted by ``order``, nulls first.  Rows whose ``parent`` is null belong to nobody and are left out.
    """
    plain = F.struct(order, *[c for c in rows.columns if c not in (parent, order)])
    return nest(rows.where(F.col(parent).isNotNull()), parent, plain, into)


def listed_cells(rows: Column, columns: Sequence[str], **children: Sequence[str]) -> Column:
    """A list's rows with each of ``columns`` as an insert cell, then the lists nested in them likewise.

    ``children`` has the columns of each nested list by its name.
    """
    entry = lambda row: F.struct(
        *[inserted(row[c]).alias(c) for c in columns],
        *[listed_cells(row[name], inner).alias(name) for name, inner in children.items()],
    )
    return F.transform(rows, entry)


def order_events(customers: DataFrame, orders: DataFrame, lines: DataFrame, spec: EventSpec = CUSTOMER_EVENT) -> DataFrame:
    """One keyed JSON event per customer row, with its orders and their lines nested in it.

    All columns of the three tables are taken over, whatever they are.  Each level is nested before it
    is joined to the next, so that no row multiplies.  Rows are shuffled with plain values and get their
    cells in the finished lists.  Customers without orders, and orders without lines, have no list.
    """
    with_lines = enrich(orders, nested_rows(lines, "l_orderkey", "l_linenumber", "lines").withColumnRenamed("l_orderkey", "o_orderkey"), "o_orderkey")
    per_customer = nested_rows(with_lines, "o_custkey", "o_orderkey", "orders").withColumnRenamed("o_custkey", "c_custkey")
    key: Column = F.col("c_custkey").cast("string")
    cells = [inserted(c).alias(c) for c in customers.columns]
    order_columns = [c for c in with_lines.columns if c not in ("o_custkey", "lines")]
    placed = listed_cells(F.col("orders"), order_columns, lines=[c for c in lines.columns if c != "l_orderkey"])
    rows = enrich(customers, per_customer, "c_custkey").select(key.alias("_key"), *cells, placed.alias("orders"))
    events = to_events(rows, "_key", [*customers.columns, "orders"], spec, carry=["_key"])
    return to_messages(events, "_key", spec)


def customer_order_events(spark: SparkSession, root: str, environment: str = "prod", outbox: str | None = None) -> DataFrame:
    """Publish the events of all customers to the environment's topic and return them.

    They are stored first: their random ids are the same on the topic and in the result.
    """
    tables = [spark.read.parquet(table_path(root, name)) for name in ("customer", "orders", "lineitem")]
    stored = stored_once(order_events(*tables), "customer-events")
    K.publish(K.records(stored, K.environment_topic(environment, "customer-events")), K.TopicSettings.from_conf(spark), outbox)
    return stored
