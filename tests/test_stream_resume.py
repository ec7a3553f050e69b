"""Streams resume from their checkpoints when more input arrives: nothing lost, nothing repeated."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from cellnest.plans import events
from cellnest.sources.feeds import load
from cellnest.streaming import events as stream_events
from cellnest.streaming import links as stream_links
from tests.support import assert_same, sql_rows

FREE = re.compile(r'"(eventIdentifier|eventDateTime)":"[^"]*"')


def split_feed(spark, src_root, dst_root, name, first_dates):
    """Copy a feed into a folder as two arrivals: rows of ``first_dates``, then the rest."""
    df = load(spark, src_root, name)
    first = df.where(F.col("load_date").isin(*[F.lit(d).cast("date") for d in first_dates]))
    rest = df.where(~F.col("load_date").isin(*[F.lit(d).cast("date") for d in first_dates]))
    return first, rest, f"{dst_root}/{name}.parquet"


def test_link_counts_resume_with_new_files(spark, sf001, tmp_path):
    root, work = str(tmp_path / "feeds"), str(tmp_path / "work")
    first, rest, path = split_feed(spark, sf001, root, "parties", ["2026-10-01"])
    first.write.parquet(path)
    stream_links.stream_party_list_state(spark, root, work).collect()
    rest.write.mode("append").parquet(path)
    got = stream_links.stream_party_list_state(spark, root, work).collect()
    assert_same(got, sql_rows(sf001, stream_links.STREAM_PARTY_LIST_STATE_SQL))


def test_event_stream_resumes_with_new_account_files(spark, sf001, tmp_path):
    root, work = str(tmp_path / "feeds"), str(tmp_path / "work")
    for name in ("parties", "party_address"):
        load(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    first, rest, path = split_feed(spark, sf001, root, "accounts", ["2026-10-01", "2026-10-02"])
    first.write.parquet(path)
    stream_events.stream_contract_events(spark, root, work).collect()
    rest.write.mode("append").parquet(path)
    got = Counter(
        (str(r.load_date), r.key, FREE.sub("-", r.value)) for r in stream_events.stream_contract_events(spark, root, work).collect()
    )
    want = Counter()
    for d in ("2026-10-01", "2026-10-02", "2026-10-03"):
        for r in events.contract_event_messages(spark, sf001, d).collect():
            want[(d, r.key, FREE.sub("-", r.value))] += 1
    assert got == want


def test_dedup_stream_resumes_with_new_files(spark, sf001, tmp_path):
    from cellnest.streaming import published as stream_published

    root, work = str(tmp_path / "feeds"), str(tmp_path / "work")
    msgs = spark.read.parquet(f"{sf001}/published_messages.parquet")
    cut = msgs.agg(F.percentile_approx("published_at", 0.5)).first()[0]
    path = f"{root}/published_messages.parquet"
    msgs.where(F.col("published_at") <= cut).write.parquet(path)
    stream_published.stream_published_dedup(spark, root, work).collect()
    msgs.where(F.col("published_at") > cut).write.mode("append").parquet(path)
    got = stream_published.stream_published_dedup(spark, root, work).collect()
    assert_same(got, sql_rows(sf001, stream_published.STREAM_PUBLISHED_DEDUP_SQL))
