"""Streaming ingestion of raw messages into the load table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwatch.operators.records import (
    decode_json,
    assign_row_ids,
    flatten_payload,
    validate_payload,
    assign_micro_batches,
)
from loadwatch.schemas import ARRIVAL, MESSAGE_KEY, QUARANTINE
from loadwatch.sources.tables import Table
from loadwatch.streaming.progress import observe_arrivals
from loadwatch.streaming.triggers import (
    TriggerState,
    TriggerContext,
    append_stream,
    for_each_trigger,
)

INGEST_TRIGGER = "15 seconds"


def start_ingest(
    messages: DataFrame, loads: Table, checkpoint: str, trigger: str = INGEST_TRIGGER
) -> StreamingQuery:
    """Append one `schemas.INGESTED` record per message, even if it cannot be decoded."""
    records = flatten_payload(
        decode_json(_with_micro_batches(messages)), keep=ARRIVAL.names
    )
    return append_stream(records, loads, checkpoint, trigger)


def start_validated_ingest(
    messages: DataFrame,
    loads: Table,
    quarantine: Table,
    checkpoint: str,
    trigger: str = INGEST_TRIGGER,
) -> StreamingQuery:
    """Append valid records to `loads` and invalid messages, as raw bytes, to `quarantine`."""
    route = partial(
        _route_messages, loads=loads, quarantine=quarantine, keep=ARRIVAL.names
    )
    return for_each_trigger(
        validate_payload(_with_micro_batches(messages)), route, checkpoint, trigger
    )


def start_numbered_ingest(
    messages: DataFrame,
    loads: Table,
    checkpoint: str,
    trigger: str = INGEST_TRIGGER,
    quarantine: Table | None = None,
) -> StreamingQuery:
    """Ingest messages and assign each record the `row_id` that the per-table streams order by.

    This requires a sort on every trigger. If `quarantine` is given, messages are also validated.
    """
    row_id_state = TriggerState(checkpoint, "last_row_id", "row_id bigint")

    def process_batch(batch: DataFrame, ctx: TriggerContext) -> None:
        last_row_id = row_id_state.recall(ctx).agg(F.max("row_id")).first()[0] or 0
        numbered = assign_row_ids(batch).withColumn(
            "row_id", last_row_id + F.col("row_id")
        )
        metadata_columns = ["row_id", *ARRIVAL.names]
        if quarantine:
            _route_messages(
                ctx.cache(validate_payload(numbered)),
                ctx,
                loads,
                quarantine,
                metadata_columns,
            )
        else:
            ctx.append(loads, flatten_payload(decode_json(numbered), metadata_columns))
        row_id_state.keep(ctx, batch.agg((last_row_id + F.count("*")).alias("row_id")))

    return for_each_trigger(
        _with_micro_batches(messages), process_batch, checkpoint, trigger
    )


def start_console_tail(
    messages: DataFrame,
    checkpoint: str,
    trigger: str = INGEST_TRIGGER,
    num_rows: int = 20,
) -> StreamingQuery:
    """Print the first `num_rows` messages of each trigger to inspect a producer's output."""
    validated = flatten_payload(
        validate_payload(messages), [*MESSAGE_KEY, "reject_reason"]
    )
    return for_each_trigger(
        validated, lambda batch, _: batch.show(num_rows), checkpoint, trigger
    )


def _with_micro_batches(messages: DataFrame) -> DataFrame:
    return assign_micro_batches(observe_arrivals(messages, "broker_time"))


def _route_messages(
    checked: DataFrame,
    step: TriggerContext,
    loads: Table,
    quarantine: Table,
    keep: Sequence[str],
) -> None:
    step.append(loads, flatten_payload(checked.filter("reject_reason IS NULL"), keep))
    step.append(
        quarantine,
        checked.filter("reject_reason IS NOT NULL").select(*QUARANTINE.names),
    )
