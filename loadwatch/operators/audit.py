"""Validate stored load records against the producer's message format rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.evaluation import prevent_pushdown
from loadwatch.functions.loads import has_failed, load_duration
from loadwatch.functions.stats import null_as_false
from loadwatch.functions.times import parse_wire_time, utc_date
from loadwatch.schemas import BY_TABLE, ROW_COUNT


def format_rules() -> dict[str, Column]:
    """Return the validation predicates by rule name. A null result counts as a violation."""
    failed = null_as_false(has_failed())
    error = F.col("error_message")
    has_load_time, has_start_time = (
        parse_wire_time(name).isNotNull()
        for name in ("load_timestamp", "table_timestamp")
    )
    return {
        "id": F.col("batch_id") != "",
        "status": F.col("process_status").isin("success", "failed"),
        "stage": F.col("process_stage").isin("raw", "enriched"),
        "count": F.col(ROW_COUNT) >= 0,
        "load_time": F.when(failed, F.isnull("load_timestamp")).otherwise(
            has_load_time
        ),
        "error_text": F.when(failed, error != "").otherwise(error == ""),
        "start_time": has_start_time
        & F.expr("table_timestamp = batch_start_timestamp"),
        "time_order": load_duration().isNotNull(),
    }


def find_rule_violations(loads: DataFrame) -> DataFrame:
    """Return `row_id`, `table_name`, `broken_rules` and `ingest_date` for each invalid record."""
    violations = [
        F.when(~null_as_false(rule), name) for name, rule in format_rules().items()
    ]
    validated = loads.select(
        "row_id",
        "table_name",
        prevent_pushdown(F.concat_ws(",", *violations)).alias("broken_rules"),
        utc_date("ingested_at").alias("ingest_date"),
    )
    invalid = validated.filter("broken_rules != ''")
    return invalid.withColumn("broken_rules", F.split("broken_rules", ","))


def summarise_violations(loads: DataFrame, violations: DataFrame) -> DataFrame:
    """Count violations per upstream table and rule, including zeros, with the first invalid row."""

    def summarise_rule(rule: str) -> Column:
        invalid_row_id = F.when(F.array_contains("broken_rules", rule), F.col("row_id"))
        return F.struct(
            F.lit(rule).alias("rule_name"),
            F.count(invalid_row_id).alias("violations"),
            F.min(invalid_row_id).alias("first_row_id"),
        )

    combined = loads.select(*BY_TABLE).unionByName(violations, allowMissingColumns=True)
    per_table = combined.groupBy(*BY_TABLE).agg(
        F.count_if(F.isnull("broken_rules")).alias("load_count"),
        F.array(*map(summarise_rule, format_rules())).alias("scores"),
    )
    return per_table.select("*", F.inline("scores")).selectExpr(
        *BY_TABLE,
        "rule_name",
        "load_count",
        "violations",
        "violations / load_count AS violation_rate",
        "first_row_id",
    )
