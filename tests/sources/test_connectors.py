"""Tests for topic connectors and storage settings. All host names and secrets are fake."""

from loadwatch.schemas import MESSAGES
from loadwatch.sources.azure import abfs_path, service_principal_settings
from loadwatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
    mutual_tls_options,
)
from tests.support import (
    START_TIME,
    make_df,
    group_rows,
    records,
    collect_sorted_tuples,
)


def test_kafka_defaults_to_latest_offsets_and_tolerates_data_loss():
    assert KafkaTopic("broker.example:9092").read_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "table-batches",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def test_kafka_options_apply_to_reads_and_writes_and_are_hidden_from_repr():
    tls_options = mutual_tls_options("trust.jks", "made-up-1", "key.p12", "made-up-2")
    topic = KafkaTopic(
        "broker.example:9093", "loads", tls_options | {"failOnDataLoss": "true"}
    )
    assert (
        tls_options.items()
        <= topic.read_options().items() & topic.write_options().items()
    )
    assert topic.read_options()["failOnDataLoss"] == "true"
    assert topic.write_options()["topic"] == "loads"
    assert "made-up" not in repr(topic)


def test_kafka_records_are_mapped_to_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = from_kafka_columns(
        make_df(spark, schema, [(None, b"{}", 3, 17, START_TIME)])
    )
    assert messages.schema.simpleString() == MESSAGES.simpleString()
    assert collect_sorted_tuples(messages) == [(3, 17, START_TIME, b"{}")]


def test_folder_topic_assigns_consecutive_offsets_per_partition(spark, storage):
    topic = FolderTopic(storage.path("topic"))
    for num_tasks in (2, 3):
        topic.publish(
            spark.range(6, numPartitions=num_tasks).selectExpr("string(id) AS payload")
        )
    partitions = group_rows(records(topic.messages(spark)), "topic_partition")
    offsets = [
        sorted(row["log_offset"] for row in rows)
        for _, rows in sorted(partitions.items())
    ]
    assert offsets == [[0, 1, 2, 3, 4], [0, 1, 2, 3, 4], [0, 1]]


def test_azure_settings_are_scoped_to_one_storage_account():
    host = "lake.dfs.core.windows.net"
    assert abfs_path("lake", "loads", "/delta/") == f"abfss://loads@{host}/delta"
    settings = service_principal_settings("lake", "tenant", "client", "made-up")
    assert all(key.endswith(host) for key in settings)
    assert settings[f"fs.azure.account.auth.type.{host}"] == "OAuth"
    assert "/tenant/" in settings[f"fs.azure.account.oauth2.client.endpoint.{host}"]
