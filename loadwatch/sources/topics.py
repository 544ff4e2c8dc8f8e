"""Message topics backed by Kafka, or by a directory of Parquet files that emulates it.

Both return the columns of `schemas.MESSAGES`, and both publish a column called `payload`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.operators.joins import join_group_stats
from loadwatch.schemas import MESSAGES
from loadwatch.sources.tables import Table

DEFAULT_TOPIC = "table-batches"

# By default, Spark redacts password-like options in plans and logs, but not the private key.
HIDE_PEM_KEY = {"spark.sql.redaction.options.regex": "(?i)url|keystore[.]key"}

_LAST_OFFSETS_SCHEMA = "topic_partition bigint, last_offset bigint"


def mutual_tls_options(
    truststore: str, truststore_password: str, keystore: str, keystore_password: str
) -> dict[str, str]:
    """Build Kafka client options for mutual TLS authentication."""
    return {
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.location": truststore,
        "kafka.ssl.truststore.password": truststore_password,
        "kafka.ssl.keystore.location": keystore,
        "kafka.ssl.keystore.password": keystore_password,
        "kafka.ssl.key.password": keystore_password,
    }


def pem_tls_options(
    ca_cert: str, client_cert: str, key: str, key_password: str | None = None
) -> dict[str, str]:
    """Build mutual TLS options from three PEM files. The key must be in PKCS #8 format.

    The contents are inlined, so executors do not need the files. Set `HIDE_PEM_KEY` on the session.
    """
    options = {
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.type": "PEM",
        "kafka.ssl.truststore.certificates": Path(ca_cert).read_text(),
        "kafka.ssl.keystore.type": "PEM",
        "kafka.ssl.keystore.certificate.chain": Path(client_cert).read_text(),
        "kafka.ssl.keystore.key": Path(key).read_text(),
    }
    return options | ({"kafka.ssl.key.password": key_password} if key_password else {})


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options` are passed through to the connector and override the defaults.

    `format` may name another connector with the same options and columns.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    format: str = "kafka"

    def read_options(self, starting_offsets: str = "latest") -> dict[str, str]:
        """Build reader options. Expired offsets are skipped instead of failing the query."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: str = "latest"
    ) -> DataFrame:
        """Read the topic as a stream. The connector tracks its own offsets in the checkpoint."""
        reader = spark.readStream.format(self.format).options(
            **self.read_options(starting_offsets)
        )
        return from_kafka_columns(reader.load())

    def publish(self, payloads: DataFrame) -> None:
        records = payloads.select(F.col("payload").alias("value"))
        records.write.format(self.format).mode("append").options(
            **self.write_options()
        ).save()


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a table of messages. `options` are passed to Spark's file stream source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> Table:
        return Table(self.path)

    def messages(self, spark: SparkSession) -> DataFrame:
        """Return all messages currently in the topic."""
        return self.table.read_or_empty(spark, MESSAGES)

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: str = "latest"
    ) -> DataFrame:
        """Read the topic as a stream, starting from the 'earliest' or 'latest' offsets.

        As with Kafka, 'latest' is resolved on the first run and saved in the checkpoint, so a
        restart picks up the messages published while the query was stopped.
        """
        if starting_offsets not in ("earliest", "latest"):
            raise ValueError(
                "a folder topic starts at the 'earliest' or the 'latest' offsets"
            )
        messages = self.table.follow(spark, MESSAGES, **self.options)
        initial_offsets = Table(f"{checkpoint}/backlog_ends")
        is_first_run = not Table(checkpoint).exists(spark)
        if is_first_run and starting_offsets == "latest":
            initial_offsets.append(self._log_ends(spark))
        if not initial_offsets.exists(spark):
            return messages
        joined = messages.join(
            initial_offsets.read(spark, _LAST_OFFSETS_SCHEMA), "topic_partition", "left"
        )
        return joined.filter("last_offset IS NULL OR log_offset > last_offset").drop(
            "last_offset"
        )

    def publish(self, payloads: DataFrame) -> None:
        """Append without a shuffle: each task writes after the last offset of its own partition."""
        # The lower 33 bits of this ID are the row index within the Spark partition.
        row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        indexed = payloads.select(
            F.spark_partition_id().cast("long").alias("topic_partition"),
            row_index.alias("place"),
            F.col("payload").cast("binary"),
        )
        last_offsets = self._log_ends(payloads.sparkSession)
        messages = join_group_stats(
            indexed, last_offsets, ["topic_partition"], "left"
        ).withColumns(
            {
                "log_offset": F.expr("coalesce(last_offset + 1, 0) + place"),
                "broker_time": F.current_timestamp(),
            }
        )
        self.table.append(messages.select(*MESSAGES.names))

    def _log_ends(self, spark: SparkSession) -> DataFrame:
        by_partition = self.messages(spark).groupBy("topic_partition")
        return by_partition.agg(F.max("log_offset").alias("last_offset"))


Topic = KafkaTopic | FolderTopic
