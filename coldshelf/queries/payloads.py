"""Queries that serialize rows to JSON payloads and convert payloads to CSV text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldshelf.functions import payloads
from coldshelf.functions.csv_text import escape_cell, needs_quotes
from coldshelf.operators.expiry import union_with_label
from coldshelf.operators.records import (
    profile_header_columns,
    explode_payload_fields,
    build_csv_lines,
)
from coldshelf.operators.staged import (
    SOURCE_KEY,
    build_staging_rows,
    rank_by_key,
    summarize_payload_key_sets,
)
from coldshelf.queries.dataset import (
    EXPIRY,
    REQUESTS,
    REQUESTS_STAGING,
    RUN_ID,
    RUN_TIME,
    STAGING_TABLE_BY_SOURCE,
    TRANSACTIONS,
    TRANSACTIONS_STAGING,
    get_subschema,
    load,
    load_all_staging,
    load_expired,
)


def row_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each charge request to JSON and parse back the fields most prone to loss in a round trip."""
    requests_df = load(spark, data_dir, REQUESTS)
    payload = F.col("payload")
    schema = get_subschema(
        REQUESTS, "id", "requested_at", "value_date", "amount", "fx_rate", "note"
    )
    serialized_df = requests_df.select(
        payloads.serialize_row(requests_df.schema).alias("payload")
    )
    return serialized_df.withColumn(
        "row", payloads.parse_payload(payload, payloads.export_schema(schema))
    ).select(
        F.col("row.id").cast("long").alias("id"),
        payload,
        F.array_join(payloads.payload_field_names(payload), ",").alias("key_names"),
        F.col("row.requested_at").alias("requested_at_text"),
        F.col("row.value_date").alias("value_date_text"),
        "row.amount",
        "row.fx_rate",
        "row.note",
    )


def staging_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging rows that a run would write for the expired charge requests."""
    expired_df = load_expired(spark, data_dir, REQUESTS)
    key = EXPIRY[REQUESTS].key_value()
    staged_df = build_staging_rows(rank_by_key(expired_df, key), RUN_ID, RUN_TIME)
    return staged_df.select(
        "id", SOURCE_KEY, "run_id", F.col("created_at").alias("staged_at"), "payload"
    )


def payload_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source key from every staged payload, flagging missing or invalid keys."""
    return load_all_staging(spark, data_dir).select(
        "staging_table",
        F.col("id").alias("staging_id"),
        "run_id",
        payloads.payload_key_state(F.col("payload")).alias("key_state"),
        payloads.payload_key(F.col("payload")).alias(SOURCE_KEY),
    )


def payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distinct sets of field names in staged payloads to reveal source schema drift."""
    key_set_dfs = {
        name: summarize_payload_key_sets(load(spark, data_dir, name))
        for name in STAGING_TABLE_BY_SOURCE.values()
    }
    return union_with_label(key_set_dfs, "staging_table")


def header_key_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CSV header columns of every staged run of charge requests."""
    return profile_header_columns(load(spark, data_dir, REQUESTS_STAGING))


def cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode staged transactions into one row per payload field, with its archive cell text."""
    return explode_payload_fields(load(spark, data_dir, TRANSACTIONS_STAGING))


def csv_escape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape transaction memos and full document text as CSV cells."""
    columns_by_table = {TRANSACTIONS: ("id", "memo"), "documents": ("doc_id", "text")}
    text_dfs = {
        name: load(spark, data_dir, name).select(*cols).toDF("row_id", "text")
        for name, cols in columns_by_table.items()
    }
    text = F.col("text")
    return union_with_label(text_dfs, "table_name").select(
        "table_name",
        "row_id",
        escape_cell(text).alias("escaped"),
        needs_quotes(text).alias("quoted"),
    )


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CSV header and record lines for every staged run of charge requests."""
    return build_csv_lines(load(spark, data_dir, REQUESTS_STAGING))
