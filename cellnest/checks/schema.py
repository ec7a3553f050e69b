"""Validate landed CSV against declared schemas, or infer a schema from the values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnest import schemas
from cellnest.sources import landing as L

# Candidate types of schema inference, in the order they are tried.
INFERENCE_ORDER = ["int", "bigint", "double", "timestamp", "date", "boolean", "string"]
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
OFFSET_INSTANT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"


def validate(lines: DataFrame, feeds: dict[str, T.StructType] | None = None) -> DataFrame:
    """Per feed and declared column: header mismatches, present, failed and missing values.

    Adds one ``_extra`` row per feed counting data lines with more fields
    than declared.  One aggregate pass over the data lines and one over the
    header lines per feed; both are stacked into rows and summed per column.
    """
    feeds = feeds or schemas.FEEDS
    cols = ["position", "column_name", "declared_type", "header_mismatch_files", "present", "failed", "missing"]
    out = None
    for feed, schema in feeds.items():
        width = len(schema.fields)
        rows = L.data_lines(lines.where(F.col("feed") == feed))
        n = F.size("fields")
        aggs = [F.count_if(n > width).alias("extra")]
        for i, f in enumerate(schema.fields):
            raw = F.get(F.col("fields"), i)
            present = raw.isNotNull() & (raw != "")
            _, ok = L.strict_value(raw, f.dataType)
            aggs += [
                F.count_if(present).alias(f"present_{i}"),
                F.count_if(present & ~ok).alias(f"failed_{i}"),
                F.count_if(n <= i).alias(f"missing_{i}"),
            ]
        heads = L.header_lines(lines.where(F.col("feed") == feed))
        head_aggs = [F.count_if(F.size("names") > width).alias("h_extra")]
        for i, f in enumerate(schema.fields):
            name = F.get(F.col("names"), i)
            head_aggs.append(F.count_if(name.isNull() | (F.lower(name) != F.lit(f.name.lower()))).alias(f"h_{i}"))
        ident = [(i + 1, f"'{f.name}'", f"'{f.dataType.simpleString()}'") for i, f in enumerate(schema.fields)]
        extra = ("CAST(NULL AS INT)", "'_extra'", "CAST(NULL AS STRING)")
        data_parts = [f"{p}, {c}, {t}, 0L, present_{i}, failed_{i}, missing_{i}" for i, (p, c, t) in enumerate(ident)]
        data_parts.append(f"{', '.join(extra)}, 0L, extra, 0L, 0L")
        head_parts = [f"{p}, {c}, {t}, h_{i}, 0L, 0L, 0L" for i, (p, c, t) in enumerate(ident)]
        head_parts.append(f"{', '.join(extra)}, h_extra, 0L, 0L, 0L")
        stack = "stack({n}, {parts}) AS (" + ", ".join(cols) + ")"
        data_rows = rows.agg(*aggs).select(F.expr(stack.format(n=len(data_parts), parts=", ".join(data_parts))))
        head_rows = heads.agg(*head_aggs).select(F.expr(stack.format(n=len(head_parts), parts=", ".join(head_parts))))
        summed = (
            data_rows.unionByName(head_rows)
            .groupBy("position", "column_name", "declared_type")
            .agg(*[F.sum(c).alias(c) for c in cols[3:]])
            .select(F.lit(feed).alias("feed"), *cols)
        )
        out = summed if out is None else out.unionByName(summed)
    return out.select(
        "feed",
        F.col("position").cast("int"),
        "column_name",
        "declared_type",
        *[F.col(c).cast("bigint") for c in ("header_mismatch_files", "present", "failed", "missing")],
    )


def inferred_checks(field: Column) -> dict[str, Column]:
    """Whether a non-empty field parses as each candidate type."""
    integer = field.rlike(L.INTEGER_SHAPE)
    return {
        "int": integer & field.try_cast("int").isNotNull(),
        "bigint": integer & field.try_cast("bigint").isNotNull(),
        "double": field.rlike(DECIMAL_SHAPE),
        "timestamp": field.rlike(OFFSET_INSTANT_SHAPE)
        & F.try_to_timestamp(field, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][.SSSSSS][.SSS]XXX")).isNotNull(),
        "date": field.rlike(L.DATE_SHAPE) & F.try_to_date(field, "yyyy-MM-dd").isNotNull(),
        "boolean": F.lower(field).isin("true", "false"),
    }


def infer(lines: DataFrame) -> DataFrame:
    """Per feed and column position: the first candidate type every non-empty field parses as.

    Positions run up to the feed's widest data line; a position with no
    non-empty field is ``string``.  Names come from the header of the feed's
    first file by name, ``_cN`` where that header has no field N.
    """
    rows = L.data_lines(lines)
    cells = rows.select("feed", F.posexplode("fields").alias("pos", "field")).where(F.col("field") != "")
    checks = inferred_checks(F.col("field"))
    per_pos = cells.groupBy("feed", "pos").agg(*[F.bool_and(c).alias(t) for t, c in checks.items()])
    width = rows.groupBy("feed").agg(F.max(F.size("fields")).alias("width"))
    positions = width.select("feed", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("pos"))
    first_file = lines.groupBy("feed").agg(F.min("file_name").alias("file_name"))
    heads = L.header_lines(lines).join(first_file, ["feed", "file_name"]).select("feed", "names")
    typed = positions.join(per_pos, ["feed", "pos"], "left").join(heads, "feed", "left")
    choice = F.coalesce(*[F.when(F.col(t), F.lit(t)) for t in INFERENCE_ORDER[:-1]], F.lit("string"))
    position = (F.col("pos") + 1).cast("int")
    name = F.get(F.col("names"), F.col("pos"))
    return typed.select(
        "feed",
        position.alias("position"),
        F.coalesce(name, F.concat(F.lit("_c"), position.cast("string"))).alias("column_name"),
        choice.alias("inferred_type"),
    )
