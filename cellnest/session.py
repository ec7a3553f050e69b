"""Session-level helpers: shared work folders and run-wide settings."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a private folder, so that
    ``DataFrame.checkpoint()`` works.  On a cluster executors can't share such a
    folder, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="cellnest-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output.

    Each call returns a new path, so a run never has to delete what an
    earlier run left behind.
    """
    return f"{checkpoint_dir(spark)}/cellnest-runs/{name}-{uuid.uuid4().hex}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of this run and read back: random ids in it stay the same from then on."""
    folder = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder in the warehouse for a permanent table."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/cellnest-tables/{name}-{uuid.uuid4().hex}"


def conf_get(spark: SparkSession, key: str, default: str | None = None) -> str | None:
    """Read a setting from the session configuration, falling back to ``default``."""
    value = spark.conf.get(key, None)
    if value is None:
        value = spark.sparkContext.getConf().get(key, default)
    return value
