"""One-pass estimates for sizing runs: distinct parties per country, party-list quantiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.functions import text
from cellnest.plans.common import RUN_DATE
from cellnest.plans.events import party_entry_counts
from cellnest.sources.feeds import load

# HyperLogLog++ relative standard deviation: estimates land within about 3% (3 sigma).
DISTINCT_RSD = 0.01
QUANTILES = [0.5, 0.9, 0.99, 1.0]
# percentile_approx accuracy: rank error at most N / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_parties_by_country(
    spark: SparkSession, root: str, load_date: str | date = RUN_DATE
) -> DataFrame:
    """Estimated distinct parties linked to active accounts, per normalised account country."""
    d = str(load_date)
    active = (
        load(spark, root, "accounts", d)
        .where(F.col("active_ind") == 1)
        .select("account_id", text.code("country").alias("country"))
        .distinct()
    )
    links = load(spark, root, "parties", d).where(F.col("party_id").isNotNull()).select("account_id", "party_id")
    return (
        links.join(active, "account_id")
        .groupBy("country")
        .agg(F.approx_count_distinct("party_id", DISTINCT_RSD).cast("double").alias("distinct_parties_estimate"))
    )


def approx_party_list_quantiles(spark: SparkSession, root: str, load_date: str | date = RUN_DATE) -> DataFrame:
    """Approximate quantiles of party entries per event (the maximum exact)."""
    d = str(load_date)
    events = load(spark, root, "accounts", d).where(F.col("active_ind") == 1).select("account_id")
    counts = party_entry_counts(load(spark, root, "parties", d), load(spark, root, "party_address", d))
    sizes = events.join(counts, "account_id", "left").select(F.coalesce("party_entries", F.lit(0)).alias("n"))
    est = sizes.agg(
        F.percentile_approx("n", QUANTILES, QUANTILE_ACCURACY).alias("q"),
        F.max("n").alias("top"),
    )
    values = F.transform(
        F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("q").alias("value")),
        lambda z: F.struct(
            z["quantile"].alias("quantile"),
            F.when(z["quantile"] == 1.0, F.col("top")).otherwise(z["value"]).cast("bigint").alias("party_entries"),
        ),
    )
    return est.select(F.explode(values).alias("r")).select("r.quantile", "r.party_entries")
