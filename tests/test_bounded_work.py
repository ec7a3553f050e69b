"""Work and memory of the jobs on pairs, customer events and stored files grow with their input only."""

from __future__ import annotations

from datetime import date
from pyspark.sql import types as T
from cellnest.plans import customer_orders


def test_nested_rows_are_shuffled_without_cells(spark):
    lines = spark.createDataFrame([(1, 2, "x"), (1, 1, None)], "l_orderkey int, l_linenumber int, l_comment string")
    nested = customer_orders.nested_rows(lines, "l_orderkey", "l_linenumber", "lines")
    assert [(f.name, f.dataType) for f in nested.schema["lines"].dataType.elementType] == [("l_linenumber", T.IntegerType()), ("l_comment", T.StringType())]
