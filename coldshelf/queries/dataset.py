"""Table schemas, loaders and monthly run settings for the wallet service dataset used by the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldshelf.functions.payloads import parse_payload
from coldshelf.operators.expiry import Expiry, union_with_label
from coldshelf.operators.staged import STAGING_SCHEMA
from coldshelf.plans.archive_run import ArchiveRun
from coldshelf.sources.policies import POLICY_SCHEMA, Policy, load_policies
from coldshelf.sources.scratch import create_scratch_folder
from coldshelf.sources.warehouse import Warehouse

TRANSACTIONS = "wallet_transactions"
REQUESTS = "charge_requests"
CHANGES = "transaction_changes"
TRANSACTIONS_STAGING = "transactions_staging"
REQUESTS_STAGING = "charge_requests_staging"
ARCHIVE_FILES = "archive_files"
RUN_RESULTS = "run_results"
RUN_REQUESTS = "run_requests"
POLICIES = "retention_policies"
LEGAL_HOLDS = "legal_holds"
ARCHIVE_CHECKSUMS = "archive_checksums"

SOURCE_TABLES = (TRANSACTIONS, REQUESTS, CHANGES)
STAGING_TABLE_BY_SOURCE = {
    TRANSACTIONS: TRANSACTIONS_STAGING,
    REQUESTS: REQUESTS_STAGING,
}

_TRANSACTION_COLUMNS = (
    "id BIGINT, created_at TIMESTAMP, account_id BIGINT, kind STRING, amount DECIMAL(22,2), "
    "charge_request_id BIGINT, settled BOOLEAN, memo STRING, tags ARRAY<STRING>, "
    "device STRUCT<os STRING, version STRING>"
)
SCHEMAS = {
    TRANSACTIONS: _TRANSACTION_COLUMNS,
    REQUESTS: (
        "id BIGINT, requested_at TIMESTAMP, account_id BIGINT, amount DECIMAL(22,2), status STRING, "
        "approved_at TIMESTAMP, value_date DATE, fee_rate DOUBLE, fx_rate DECIMAL(38,30), note STRING"
    ),
    CHANGES: f"change_id BIGINT, changed_at TIMESTAMP, op STRING, {_TRANSACTION_COLUMNS}",
    TRANSACTIONS_STAGING: STAGING_SCHEMA,
    REQUESTS_STAGING: STAGING_SCHEMA,
    ARCHIVE_FILES: "file_id STRING, folder STRING, file_name STRING, uploaded_at TIMESTAMP, csv_text STRING",
    RUN_RESULTS: "invocation STRING, site_id BIGINT, recorded_at TIMESTAMP, body STRING",
    RUN_REQUESTS: "request_id BIGINT, as_of TIMESTAMP, default_months STRING, test_days STRING, force_run STRING",
    POLICIES: POLICY_SCHEMA,
    LEGAL_HOLDS: "hold_id BIGINT, account_id BIGINT, held_from TIMESTAMP, held_until TIMESTAMP, reason STRING",
    ARCHIVE_CHECKSUMS: "checksum_id BIGINT, file_id STRING, recorded_at TIMESTAMP, sha256 STRING",
}

# The monthly run on 1 October 2025 (local time) and its cutoff for a six-month retention period.
RUN_TIME = datetime(2025, 9, 30, 17, 35, tzinfo=UTC)
RETENTION_MONTHS = 6
CUTOFF = datetime(2025, 4, 1, 17, 30, tzinfo=UTC)
RUN_ID = "00000000-0000-4000-8000-000000000001"

EXPIRY = {
    TRANSACTIONS: Expiry("id", "created_at", CUTOFF),
    REQUESTS: Expiry("id", "requested_at", CUTOFF),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a dataset table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def get_subschema(table: str, *column_names: str) -> StructType:
    """Return a table's declared schema restricted to the given columns."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return StructType([schema[name] for name in column_names])


def load_expired(
    spark: SparkSession, data_dir: str, name: str = TRANSACTIONS
) -> DataFrame:
    """Load the expired rows of a source table, which the monthly run archives."""
    return EXPIRY[name].expired(load(spark, data_dir, name))


def load_keys(
    spark: SparkSession, data_dir: str, name: str = TRANSACTIONS
) -> DataFrame:
    """Load the key of every row in a source table."""
    return EXPIRY[name].keys(load(spark, data_dir, name))


def load_all_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both staging tables, adding a ``staging_table`` column that identifies each row's origin."""
    return union_with_label(
        {
            name: load(spark, data_dir, name)
            for name in STAGING_TABLE_BY_SOURCE.values()
        },
        "staging_table",
    )


def load_archive_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the uploaded archive files for a source table."""
    return load(spark, data_dir, ARCHIVE_FILES).filter(
        F.col("folder") == get_destination(table)
    )


def policies(spark: SparkSession, data_dir: str) -> list[Policy]:
    """Load the configured retention policies in processing order."""
    return load_policies(load(spark, data_dir, POLICIES))


def get_destination(table: str) -> str:
    """Return the archive destination folder for a table."""
    return f"cold/{table}"


def default_policy(table: str) -> Policy:
    """Build a source table's policy with no table-specific retention period."""
    return Policy(
        table, EXPIRY[table].key, EXPIRY[table].time_col, get_destination(table)
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the given dataset tables."""
    return Warehouse(
        create_scratch_folder(spark, "warehouse"),
        {name: table_path(data_dir, name) for name in tables},
    )


def save_result_table(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a table in a new scratch warehouse and read it back."""
    table = Warehouse(create_scratch_folder(df.sparkSession, "warehouse")).table(name)
    table.replace(df)
    return table.read()


def build_monthly_run(
    warehouse: Warehouse, table: str, run_cls: type[ArchiveRun] = ArchiveRun, **options
) -> ArchiveRun:
    """Build the monthly archive run for a source table in the warehouse, without starting it."""
    return run_cls.in_warehouse(
        warehouse, table, EXPIRY[table], RUN_TIME, get_destination(table), **options
    )


def parse_staged_transactions(staged_df: DataFrame) -> DataFrame:
    """Parse ``id``, ``created_at``, ``amount`` and ``memo`` from staged transaction payloads."""
    schema = get_subschema(TRANSACTIONS, "id", "created_at", "amount", "memo")
    return staged_df.select(
        parse_payload(F.col("payload"), schema).alias("row")
    ).select("row.*")
