"""Resolve a logical table to catalog or files, with run-time filters."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader settings for headed CSV feeds: values bound to the declared schema by
# position, bad values null, instants with an optional offset.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]",
    "dateFormat": "yyyy-MM-dd",
}


@dataclass(frozen=True)
class Source:
    """Where one logical table lives and how to restrict it.

    Exactly one of ``table`` (a catalog name such as ``db.accounts``) or
    ``path`` (a file or folder) is set.  ``where`` is a Spark SQL predicate
    applied at run time; blank keeps every row.  ``schema`` is the declared
    schema for file sources.
    """

    path: str | None = None
    table: str | None = None
    format: str = "parquet"
    schema: T.StructType | None = None
    where: str = ""
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.path is None) == (self.table is None):
            raise ValueError("a Source names exactly one of path or table")


def runtime_filter(df: DataFrame, predicate: str | None) -> DataFrame:
    """Apply a SQL predicate given at run time; a blank predicate keeps every row.

    Rows for which the predicate is null are dropped, as in SQL ``WHERE``.
    """
    if predicate is None or not predicate.strip():
        return df
    return df.where(F.expr(predicate))


def snapshot_filter(df: DataFrame, load_date: str | date | None, column: str = "load_date") -> DataFrame:
    """Keep only rows of one snapshot; ``None`` lets every snapshot through."""
    if load_date is None:
        return df
    return df.where(F.col(column) == F.lit(load_date).cast("date"))


def csv_reader(spark: SparkSession, schema: T.StructType, options: dict[str, str] | None = None):
    """A CSV reader for headed files bound to ``schema`` by position."""
    opts = dict(CSV_OPTIONS)
    opts.update(options or {})
    return spark.read.schema(schema).options(**opts)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a folder of headed CSV files under a declared schema.

    Columns bind by position whatever the header says; empty fields and values
    that do not parse are null (the row stays); short rows are padded with
    nulls and extra fields ignored; instants with offsets become UTC instants.
    Files are looked up recursively, so no folder name becomes a column.
    """
    opts = {"recursiveFileLookup": "true"}
    opts.update(options or {})
    return csv_reader(spark, schema, opts).csv(path)


def infer_csv(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Opt-in: read headed CSV with no declared schema, inferring column types.

    Inference makes a pass over the data and turns codes such as ``00150``
    into integers, so declared schemas stay the default.
    """
    opts = {"header": "true", "inferSchema": "true", "recursiveFileLookup": "true"}
    opts.update(options or {})
    return spark.read.options(**opts).csv(path)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every column and row of a catalog table, as it is."""
    return spark.table(name)


def read_source(spark: SparkSession, source: Source, load_date: str | date | None = None) -> DataFrame:
    """Resolve ``source`` to a DataFrame, then apply its predicate and the snapshot date.

    Catalog and file sources get the same filters, so an inactive row filtered
    from files is filtered from a catalog table too.  Both filters sit directly
    on the scan, where Catalyst pushes them into Parquet or partition pruning.
    """
    if source.table is not None:
        df = spark.table(source.table)
    else:
        fmt = source.format.lower()
        if fmt == "csv":
            if source.schema is None:
                df = infer_csv(spark, source.path, source.options)
            else:
                df = csv_scan(spark, source.path, source.schema, source.options)
        else:
            reader = spark.read.format(fmt).options(**source.options)
            if source.schema is not None:
                reader = reader.schema(source.schema)
            df = reader.load(source.path)
    df = runtime_filter(df, source.where)
    return snapshot_filter(df, load_date)


def is_json_object(text: str) -> Column:
    """Whether a column's text is one complete JSON object; null counts as none."""
    # Placed between other fields, the text leaves them intact only if it is one whole value.
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), F.col(text), F.lit(',"end":1}')))
    return F.coalesce(F.ltrim(F.col(text)).startswith("{") & (keys == F.array(F.lit("v"), F.lit("end"))), F.lit(False))


def json_scan(df: DataFrame, text_col: str, schema: T.StructType, into: str = "event") -> DataFrame:
    """Parse JSON text under a declared nested schema; omitted fields are null.

    Adds ``valid``: true when the text is one complete JSON object.  Invalid
    text gives a null ``into`` column; in a valid one, a field of another type
    than declared is null and the rest stays.
    """
    parsed = F.from_json(F.col(text_col), schema, {"mode": "PERMISSIVE", "timeZone": "UTC"})
    return df.withColumn("valid", is_json_object(text_col)).withColumn(into, F.when(F.col("valid"), parsed))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines files under a declared nested schema."""
    return spark.read.schema(schema).option("timeZone", "UTC").json(path)
