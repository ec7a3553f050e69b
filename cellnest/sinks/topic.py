"""Publishing ``(key, value)`` records to a message topic.

Connection settings come from the Spark configuration, never from code or
output: ``spark.cellnest.kafka.bootstrap.servers``, ``spark.cellnest.kafka.api.key``
and ``spark.cellnest.kafka.api.secret`` (plus optional
``spark.cellnest.kafka.security.protocol`` and ``spark.cellnest.kafka.sasl.mechanism``).
The writer needs the ``spark-sql-kafka-0-10_2.13`` package of the running
Spark version on the classpath.  Spark's Kafka sink delivers at least once.

Without configured servers, records go to an outbox folder of Parquet files with
the same ``topic, key, value`` shape if the caller names one; otherwise publishing fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnest.session import conf_get

PREFIX = "spark.cellnest.kafka."

RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TopicSettings:
    bootstrap_servers: str | None = None
    api_key: str | None = None
    api_secret: str | None = None
    security_protocol: str = "SASL_SSL"
    sasl_mechanism: str = "PLAIN"

    @classmethod
    def from_conf(cls, spark: SparkSession) -> "TopicSettings":
        return cls(
            bootstrap_servers=conf_get(spark, PREFIX + "bootstrap.servers"),
            api_key=conf_get(spark, PREFIX + "api.key"),
            api_secret=conf_get(spark, PREFIX + "api.secret"),
            security_protocol=conf_get(spark, PREFIX + "security.protocol", "SASL_SSL"),
            sasl_mechanism=conf_get(spark, PREFIX + "sasl.mechanism", "PLAIN"),
        )

    def writer_options(self) -> dict[str, str]:
        """Options of Spark's Kafka writer; credentials go into the JAAS setting only."""
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers or ""}
        if self.api_key and self.api_secret:
            opts.update(
                {
                    "kafka.security.protocol": self.security_protocol,
                    "kafka.sasl.mechanism": self.sasl_mechanism,
                    "kafka.sasl.jaas.config": (
                        "org.apache.kafka.common.security.plain.PlainLoginModule required "
                        f'username="{self.api_key}" password="{self.api_secret}";'
                    ),
                }
            )
        return opts

    def __repr__(self) -> str:
        return f"TopicSettings(bootstrap_servers={self.bootstrap_servers!r}, credentials=<hidden>)"


def environment_topic(environment: str, base: str = "contract-events") -> str:
    """The topic of an environment: ``<base>-<environment in lower case>``."""
    return f"{base}-{environment.lower()}"


def records(df: DataFrame, topic: str, key: str = "key", value: str = "value") -> DataFrame:
    """Shape rows as topic records ``(topic, key, value)``."""
    return df.select(F.lit(topic).alias("topic"), F.col(key).alias("key"), F.col(value).alias("value"))


def publish(recs: DataFrame, settings: TopicSettings, outbox: str | None = None) -> None:
    """Hand every record to the broker (or to the outbox folder when no servers are set).

    A column ``headers`` with names and binary values is sent along.
    """
    recs = recs.select("topic", "key", "value", *[c for c in recs.columns if c == "headers"])
    if settings.bootstrap_servers:
        recs.write.format("kafka").options(**settings.writer_options()).save()
        return
    if outbox is None:
        raise ValueError("no bootstrap servers configured and no outbox folder given")
    recs.write.mode("append").option("compression", "zstd").parquet(outbox)


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """Records written to an outbox folder."""
    return spark.read.schema(RECORD).parquet(outbox)
