"""Publish finished loads to the ingestion topic."""

from pyspark.sql import DataFrame

from loadwatch.operators.records import encode_json, build_load_records
from loadwatch.sources.topics import Topic


def publish_loads(runs: DataFrame, topic: Topic) -> None:
    """Publish one JSON load message, without a message key, per row of `runs`."""
    topic.publish(encode_json(build_load_records(runs)))
