"""Column expressions over the fields of a load record.

A batch id is the producer's unpadded counter followed by the load's start time as yyyyMMddHHmmss.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwatch.functions.times import parse_wire_time, format_utc, whole_seconds_between
from loadwatch.schemas import LOAD_FIELDS, ROW_COUNT

RUNS_PER_CYCLE = 5

_BATCH_ID_PATTERN = r"\A[0-9]{1,18}(?!0000)[0-9]{14}\z"
_TIMESTAMP_DIGITS = 14


def has_failed() -> Column:
    return F.col("process_status") == "failed"


def has_succeeded() -> Column:
    return F.col("process_status") == "success"


def has_content() -> Column:
    """Return false for the all-null record written to the load table for an undecodable message."""
    return F.expr(" OR ".join(f"{name} IS NOT NULL" for name in LOAD_FIELDS))


def non_negative_record_count() -> Column:
    """Return the row count for summing, treating null or corrupt (negative) counts as zero."""
    return F.greatest(ROW_COUNT, F.lit(0))


def load_duration() -> Column:
    """Return the duration in seconds, or null if it is negative or a timestamp is unparseable."""
    seconds = whole_seconds_between(
        parse_wire_time("batch_start_timestamp"), parse_wire_time("batch_end_timestamp")
    )
    return F.when(seconds >= 0, seconds)


def normalize_error_message() -> Column:
    """Return the error's first line with numbers masked and ASCII lowercased, for grouping."""
    first_line = F.substring_index("error_message", "\n", 1)
    masked = F.regexp_replace(first_line, "[0-9]+", "#")
    lowercased = F.translate(
        masked, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.coalesce(F.nullif(F.trim(lowercased), F.lit("")), F.lit("unknown"))


def make_batch_id(counter_col: str, started_at_col: str) -> Column:
    return F.concat(
        F.col(counter_col).cast("string"),
        F.translate(format_utc(started_at_col), "-: ", ""),
    )


def make_run_id(counter_col: Column | str) -> Column:
    return (F.pmod(counter_col, F.lit(RUNS_PER_CYCLE)) + 1).cast("int")


def batch_id_time(batch_id_col: str) -> Column:
    """Extract the start time from a batch id, or return null if the id is malformed."""
    timestamp_str = F.concat(
        F.right(batch_id_col, F.lit(_TIMESTAMP_DIGITS)), F.lit("Z")
    )
    is_well_formed = F.rlike(batch_id_col, F.lit(_BATCH_ID_PATTERN))
    return F.try_to_timestamp(
        F.when(is_well_formed, timestamp_str), F.lit("yyyyMMddHHmmssX")
    )


def batch_id_counter(batch_id_col: str) -> Column:
    """Extract the producer's counter from a batch id. Assumes the id is well-formed."""
    return F.left(batch_id_col, F.length(batch_id_col) - _TIMESTAMP_DIGITS).try_cast(
        "long"
    )
