"""Publish loads to the topic as they finish."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadwatch.jobs.publishing import publish_loads
from loadwatch.sources.topics import Topic
from loadwatch.streaming.triggers import DEFAULT_TRIGGER, for_each_trigger


def start_publishing(
    runs: DataFrame, topic: Topic, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Publish one message per incoming run. After a crash, one trigger's messages may be resent."""
    return for_each_trigger(
        runs,
        lambda batch, _: publish_loads(batch, topic),
        checkpoint,
        trigger,
        reads_once=True,
    )
