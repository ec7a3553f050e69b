"""Runs that must not lose rows: late files, empty re-runs, odd CSV and JSON, and missing settings."""

import csv
import io
from types import SimpleNamespace

import pytest

from cellnest import schemas
from cellnest.session import checkpoint_dir, run_folder
from cellnest.sinks import table
from cellnest.sources import files as sources

# Made up for the test: doubled quotes, backslashes, commas in quotes and a very long quoted field.
QUOTED = [
    '2026-10-01,1,0001,abc,,"say ""hi"", all","back\\slash",x,y,00150,NL',
    f'2026-10-01,0,0002,abc,,"{"a, b" * 500}{chr(34) * 8000}",,x,"",00150,NL',
    '2026-10-01,1,0003,abc,,"",",",x,y,00150,NL',
]


def test_quoted_csv_reads_like_the_csv_module(spark):
    folder = run_folder(spark, "quoted-csv")
    header = ",".join(schemas.ACCOUNTS.fieldNames())
    spark.createDataFrame([("\n".join([header, *QUOTED]),)], "value string").coalesce(1).write.text(folder)
    text = [i for i, f in enumerate(schemas.ACCOUNTS.fields) if f.dataType.simpleString() == "string"]
    want = sorted([f[i] or None for i in text] for f in csv.reader(io.StringIO("\n".join(QUOTED))))
    got = sorted([r[i] for i in text] for r in sources.csv_scan(spark, folder, schemas.ACCOUNTS).collect())
    assert got == want


def test_only_whole_json_objects_are_valid(spark):
    cases = {'{"a": 1}': (True, 1), ' {"a": "x", "b": "y"}': (True, None), '{"a": 1} tail': (False, None), '{"a": 1}{"a": 2}': (False, None)}
    cases |= {'{"a": 1': (False, None), "[1]": (False, None), '{"a": 1}, "v2": {"a": 2}': (False, None), "": (False, None)}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r.t: (r.valid, r.event.a if r.event else None) for r in sources.json_scan(df, "t", schema_ab()).collect()}
    assert got == cases


def schema_ab():
    from pyspark.sql import types as T

    return T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
