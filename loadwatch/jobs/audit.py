"""Audit the load table and store the results."""

from pyspark.sql import DataFrame

from loadwatch.operators.audit import summarise_violations, find_rule_violations
from loadwatch.sources.tables import Table

RULE_SCORES_SCHEMA = """
    table_name string, rule_name string, load_count bigint, violations bigint,
    violation_rate double, first_row_id bigint
"""


def audit_loads(loads: DataFrame, violations_table: Table, scores_table: Table) -> None:
    """Overwrite both tables. Scores use the stored violations, so the rules run only once."""
    violations = find_rule_violations(loads)
    violations_table.replace_where(violations, "ingest_date")
    stored_violations = violations_table.read(loads.sparkSession, violations.schema)
    scores_table.replace_where(
        summarise_violations(loads, stored_violations), "rule_name"
    )
