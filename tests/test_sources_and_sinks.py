"""Sources resolve to the same rows whatever the storage; sinks replace only re-written dates."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnest import schemas
from cellnest.plans import feeds
from cellnest.sinks import table
from cellnest.sources.feeds import load, read_accounts
from cellnest.sources.files import Source, read_source


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def write_csv(df, path):
    """Headed CSV that keeps text verbatim (the writer trims blanks unless told not to)."""
    (
        df.write.option("escape", '"').option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .csv(path)
    )


def test_catalog_parquet_and_csv_sources_agree(spark, sf001, tmp_path):
    parties = load(spark, sf001, "parties")
    csv_dir = str(tmp_path / "parties_csv")
    write_csv(parties, csv_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS src_test")
    spark.sql("DROP TABLE IF EXISTS src_test.parties")
    spark.sql(f"CREATE TABLE src_test.parties USING parquet LOCATION '{sf001}/parties.parquet'")
    predicate = "relation_type = 'OWNER'"
    from_files = feeds.owner_links(spark, sf001, predicate)
    from_csv = read_source(spark, Source(path=csv_dir, format="csv", schema=schemas.PARTIES, where=predicate))
    from_table = read_source(spark, Source(table="src_test.parties", where=predicate))
    assert rows(from_files) == rows(from_csv) == rows(from_table)
    assert from_files.where(F.col("relation_type") != "OWNER").count() == 0


def test_active_filter_applies_to_csv_too(spark, sf001, tmp_path):
    csv_dir = str(tmp_path / "accounts_csv")
    write_csv(load(spark, sf001, "accounts"), csv_dir)
    from_csv = read_accounts(spark, Source(path=csv_dir, format="csv", schema=schemas.ACCOUNTS))
    assert rows(from_csv) == rows(feeds.active_accounts(spark, sf001))


def test_table_rewrite_replaces_only_its_dates(spark, sf001, tmp_path):
    table.ensure_database(spark, "sink_test")
    spark.sql("DROP TABLE IF EXISTS sink_test.addr")
    addresses = load(spark, sf001, "party_address")
    table.write_table(addresses, "sink_test.addr", ["load_date"], str(tmp_path / "addr"))
    assert rows(spark.table("sink_test.addr").select(*schemas.PARTY_ADDRESS.fieldNames())) == rows(addresses)
    table.write_table(addresses.where(F.col("load_date") == "2026-10-02"), "sink_test.addr", ["load_date"])
    assert rows(spark.table("sink_test.addr").select(*schemas.PARTY_ADDRESS.fieldNames())) == rows(addresses)


def test_inferred_csv_is_opt_in_and_loses_leading_zeros(spark, tmp_path):
    path = tmp_path / "addr"
    path.mkdir()
    # Made-up rows for the test.
    (path / "part-0.csv").write_text("party_id,postal_code\nP1,00150\nP2,34600\n", encoding="utf-8")
    inferred = read_source(spark, Source(path=str(path), format="csv"))
    assert dict(inferred.dtypes)["postal_code"] == "int"
    assert sorted(r.postal_code for r in inferred.collect()) == [150, 34600]
    declared = read_source(spark, Source(path=str(path), format="csv", schema=T.StructType.fromDDL("party_id string, postal_code string")))
    assert sorted(r.postal_code for r in declared.collect()) == ["00150", "34600"]


def test_topic_settings_keep_credentials_out_of_sight():
    from cellnest.sinks.topic import TopicSettings, environment_topic

    # Made-up credentials for the test.
    s = TopicSettings(bootstrap_servers="broker:9092", api_key="k-123", api_secret="s-456")
    opts = s.writer_options()
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert "s-456" in opts["kafka.sasl.jaas.config"] and opts["kafka.security.protocol"] == "SASL_SSL"
    assert "s-456" not in repr(s) and "k-123" not in repr(s)
    assert environment_topic("PROD") == "contract-events-prod"
