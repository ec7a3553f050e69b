"""Change cells and the small struct/array shapes that go inside them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inserted(value: Column | str) -> Column:
    """Wrap any value as an insert change cell ``{operation, newValue, oldValue}``.

    ``oldValue`` is a null of the value's own type (``when(false, v)`` folds to a
    typed null literal), so the cell can be written to any columnar format.  A
    null value gives a cell whose ``newValue`` is null, never a null cell.
    """
    v = _col(value)
    return F.struct(
        F.lit(INSERT).alias("operation"),
        v.alias("newValue"),
        F.when(F.lit(False), v).alias("oldValue"),
    )


def updated(old: Column | str, new: Column | str) -> Column:
    """Wrap the values before and after a change as an update cell."""
    return F.struct(F.lit(UPDATE).alias("operation"), _col(new).alias("newValue"), _col(old).alias("oldValue"))


def deleted(value: Column | str) -> Column:
    """Wrap a value that is gone as a delete cell; ``newValue`` is a null of the value's type."""
    v = _col(value)
    return F.struct(F.lit(DELETE).alias("operation"), F.when(F.lit(False), v).alias("newValue"), v.alias("oldValue"))


def packed(mapping: Mapping[str, Column | str]) -> Column:
    """Rename flat columns and pack them into one struct: ``{new_name: column}``.

    The struct is present even when every field is null.
    """
    return F.struct(*[_col(c).alias(name) for name, c in mapping.items()])


def tagged(
    lines: Sequence[tuple[str, Column | str]],
    tag_field: str,
    value_field: str,
) -> Column:
    """Fold sibling columns into an ordered array of ``(tag, value)`` structs.

    Lines whose value is null are left out; a surviving line keeps its own tag.
    All lines null gives an empty array, not null.  Empty or blank text is a
    value and is kept; values are text.  Built as a concatenation of zero-or-one-element arrays,
    so the expression stays inside whole-stage code generation.
    """
    entry_type = T.StructType([T.StructField(tag_field, T.StringType(), False), T.StructField(value_field, T.StringType())])
    empty = F.array().cast(T.ArrayType(entry_type, False))
    parts = [
        F.when(
            _col(c).isNotNull(),
            F.array(F.struct(F.lit(tag).alias(tag_field), _col(c).cast("string").alias(value_field))),
        ).otherwise(empty)
        for tag, c in lines
    ]
    return F.concat(*parts)
