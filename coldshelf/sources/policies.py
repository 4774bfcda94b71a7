"""Retention policies: the tables to archive, their key and time columns, and their destinations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

POLICY_SCHEMA = (
    "table_name STRING, run_order INT, key_col STRING, time_col STRING, staging STRING, "
    "destination STRING, table_months STRING, catalog_table STRING"
)

# Policies are configuration, one row per table. Exceeding this limit means the wrong table was passed.
MAX_POLICIES = 10_000

POLICY_ERROR_MESSAGES = {
    "no_destination": "no destination is set",
    "no_table": "the table does not exist",
    "bad_column": "the key or time column is missing, or the time column is not a timestamp",
}


@dataclass(frozen=True)
class Policy:
    """Archival settings for one table. ``table_months`` overrides the default retention period and is validated on use.

    If ``catalog_table`` is set, rows are read from that table or view in the Spark catalog. It is never modified;
    the keys of the archived rows are stored so that its owner can delete them.
    """

    table_name: str
    key_col: str
    time_col: str
    destination: str | None
    staging: str | None = None
    table_months: str | None = None
    run_order: int | None = None
    catalog_table: str | None = None

    def problem(self, schema: StructType | None) -> str | None:
        """Validate the policy against a table schema and return the first applicable ``POLICY_ERROR_MESSAGES`` key, if any."""
        if not self.destination:
            return "no_destination"
        if schema is None:
            return "no_table"
        column_types = {field.name: field.dataType for field in schema}
        is_timestamp = isinstance(
            column_types.get(self.time_col), (TimestampType, TimestampNTZType)
        )
        return None if is_timestamp and self.key_col in column_types else "bad_column"


def read_policies(spark: SparkSession, path: str) -> list[Policy]:
    """Read policies from a CSV file with a header, a JSON Lines file or a Parquet table."""
    if path.endswith(".csv"):
        return load_policies(spark.read.csv(path, header=True))
    if path.endswith((".json", ".jsonl")):
        return load_policies(spark.read.json(path, POLICY_SCHEMA, mode="FAILFAST"))
    return load_policies(spark.read.parquet(path))


def load_policies(df: DataFrame) -> list[Policy]:
    """Collect a policy table into ``Policy`` objects, sorted by run order and table name."""
    present_fields = (
        field for field in StructType.fromDDL(POLICY_SCHEMA) if field.name in df.columns
    )
    rows = df.select(
        *(df[field.name].cast(field.dataType) for field in present_fields)
    ).take(MAX_POLICIES + 1)
    if len(rows) > MAX_POLICIES:
        raise ValueError(
            f"a policy table has one row per table, but this one has over {MAX_POLICIES}"
        )
    policies = (Policy(**row.asDict()) for row in rows)
    return sorted(
        policies, key=lambda policy: (policy.run_order or 0, policy.table_name)
    )
