"""Inactivity risk: a classifier trained on earlier snapshots scores the latest one."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.functions import text
from cellnest.operators.snapshots import pick_one
from cellnest.plans.common import FIRST_DATE, PREVIOUS_DATE, RUN_DATE
from cellnest.sources.feeds import load

# Branch codes are hashed into this many categories, so that new branches don't widen the model.
BRANCH_GROUPS = 512
CATEGORICAL = ["source_sys", "country", "branch_group", "start_year"]
NUMERIC = ["age_years", "has_title_1", "has_title_2", "has_tax_type", "has_tax_id"]


def features(accounts: DataFrame, as_of: str) -> DataFrame:
    """Model features of account rows: codes, account age and presence of optional fields.

    ``account_id`` and ``active_ind`` are not features.
    """
    start = F.col("account_start_date")
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date(start)) / F.lit(365.25)
    return accounts.select(
        "*",
        F.coalesce(text.code("source_sys"), F.lit("?")).alias("source_sys_f"),
        F.coalesce(text.code("country"), F.lit("?")).alias("country_f"),
        F.pmod(F.xxhash64("branch_code"), F.lit(BRANCH_GROUPS)).cast("string").alias("branch_group_f"),
        F.coalesce(F.year(start).cast("string"), F.lit("?")).alias("start_year_f"),
        F.coalesce(age, F.lit(0.0)).alias("age_years"),
        *[F.col(c).isNotNull().cast("double").alias(f"has_{n}") for c, n in [
            ("legal_title_1", "title_1"), ("legal_title_2", "title_2"), ("tax_id_type", "tax_type"), ("tax_id", "tax_id")
        ]],
    )


def model_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_f", outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="inactive", regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def inactive_account_classifier(
    spark: SparkSession,
    root: str,
    train_dates: tuple[str, ...] = (FIRST_DATE, PREVIOUS_DATE),
    score_date: str | date = RUN_DATE,
) -> DataFrame:
    """Score each account of ``score_date`` by its learned risk of being inactive (0 to 1)."""
    accounts = load(spark, root, "accounts")
    train = accounts.where(F.col("load_date").isin(*[F.lit(d).cast("date") for d in train_dates])).where(
        F.col("active_ind").isin(0, 1)
    )
    train = features(train, str(score_date)).withColumn("inactive", (F.col("active_ind") == 0).cast("double"))
    model = model_pipeline().fit(train)
    latest = load(spark, root, "accounts", score_date)
    one = pick_one(latest, ["account_id"], [c for c in latest.columns if c != "account_id"])
    scored = model.transform(features(one, str(score_date)))
    return scored.select("account_id", vector_to_array("probability")[1].alias("score"))
