"""Feeds whose files are delivered several times and late: events as of a date, and what a delivery changed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellnest import schemas
from cellnest.checks.schema import INFERENCE_ORDER, inferred_checks
from cellnest.plans import contracts as C
from cellnest.session import run_folder
from cellnest.sinks.files import write_partitioned
from cellnest.sources import landing as L
from cellnest.sources.feeds import table_path

AS_OF_DATE = "2026-10-07"
DELIVERY = ["feed", "file_name", "delivery_no"]


def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "delivered_lines"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """The lines of each file's last delivery by number, whichever arrived last."""
    last = lines.groupBy("file_name").agg(F.max("delivery_no").alias("delivery_no"))
    return lines.join(last, ["file_name", "delivery_no"], "left_semi")


def newest_snapshot(spark: SparkSession, lines: DataFrame, feed: str, until: str | date) -> DataFrame:
    """The accepted rows of a feed's latest load date up to ``until``; none if there is no such date.

    Lines are parsed once and stored by load date, so the chosen date is one folder to read.
    """
    schema = schemas.FEEDS[feed]
    folder = run_folder(spark, f"delivered-{feed}")
    rows = L.accepted_rows(L.judge(lines, feed), feed).select(*schema.fieldNames())
    write_partitioned(rows.where(F.col("load_date") <= F.lit(until).cast("date")), folder, ["load_date"])
    # A feed without any row leaves an empty folder, which reads as an empty table.
    stored = spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
    newest = stored.agg(F.max("load_date")).first()[0]
    return stored.where(F.col("load_date") == F.lit(newest).cast("date"))


def contract_events_as_of(spark: SparkSession, root: str, until: str | date = AS_OF_DATE) -> DataFrame:
    """The main job for a date on which a feed may be late: each feed gives its newest snapshot up to that date.

    Of a file sent several times only the last delivery counts.
    """
    lines = valid_lines(delivered_lines(spark, root))
    accounts, parties, addresses = (newest_snapshot(spark, lines, feed, until) for feed in schemas.FEEDS)
    return C.contract_messages(C.contract_events(accounts.where("active_ind = 1"), parties, addresses))


def column_summaries(lines: DataFrame) -> DataFrame:
    """``feed, file_name, delivery_no, pos, name, type`` for each delivery and header or data column of its feed.

    A type is the first that all non-empty fields parse as.  Whether they do is a
    conjunction, so partial results of any tasks merge in any order.
    """
    deliveries = lines.select(*DELIVERY).distinct()
    header = L.split_fields(F.regexp_replace(L.line_text(), f"^{L.BYTE_ORDER_MARK}", ""))
    names = lines.where("line_no = 1").select(*DELIVERY, F.posexplode(header).alias("pos", "name"))
    fields = L.data_lines(lines).select(*DELIVERY, F.posexplode("fields").alias("pos", "field")).where("field <> ''")
    parsed = fields.groupBy(*DELIVERY, "pos").agg(*[F.bool_and(ok).alias(t) for t, ok in inferred_checks(F.col("field")).items()])
    kind = F.coalesce(*[F.when(F.col(t), F.lit(t)) for t in INFERENCE_ORDER[:-1]], F.lit("string"))
    columns = names.join(parsed.select(*DELIVERY, "pos", kind.alias("type")), [*DELIVERY, "pos"], "full")
    width = columns.groupBy("feed").agg(F.max("pos").alias("last"))
    places = deliveries.join(width, "feed").select(*DELIVERY, F.explode(F.sequence(F.lit(0), "last")).alias("pos"))
    return places.join(columns, [*DELIVERY, "pos"], "left")


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which delivered file changed a feed's columns: another name, or values of another type.

    A feed's deliveries follow each other by file name, then delivery number.  A type is compared with
    that of the nearest earlier delivery that has values in the column.
    """
    order = W.partitionBy("feed", "pos").orderBy("file_name", "delivery_no")
    earlier = order.rowsBetween(W.unboundedPreceding, -1)
    compared = column_summaries(delivered_lines(spark, root)).select(
        "*", F.row_number().over(order).alias("nth"), F.lag("name").over(order).alias("old_name"), F.last("type", True).over(earlier).alias("old_type")
    )
    change = lambda kind, old, new: F.struct(F.lit(kind).alias("change"), F.col(old).alias("before"), F.col(new).alias("after"))
    renamed = F.when((F.col("nth") > 1) & ~F.col("name").eqNullSafe(F.col("old_name")), change("name", "old_name", "name"))
    retyped = F.when(F.col("type") != F.col("old_type"), change("type", "old_type", "type"))
    changes = compared.select(*DELIVERY, (F.col("pos") + 1).cast("int").alias("position"), F.explode(F.array(renamed, retyped)).alias("c"))
    return changes.where("c IS NOT NULL").select(*DELIVERY, "position", "c.*")
