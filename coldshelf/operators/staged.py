"""Build, deduplicate and profile staging rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.columns import evaluate_once
from coldshelf.functions.dates import timestamp_literal, local_month
from coldshelf.functions.fingerprints import hash_as_csv_record, hash_row
from coldshelf.functions.payloads import (
    KEY_FIELD,
    payload_field_names,
    payload_key,
    serialize_row,
)
from coldshelf.operators.windows import Ranking, latest_per_key

STAGING_SCHEMA = "id BIGINT, run_id STRING, payload STRING, created_at TIMESTAMP"
SOURCE_KEY = "source_id"
ROW_HASH = "row_hash"
RECORD_HASH = "record_hash"

# The relative rank error of approximate quantiles is at most 1/accuracy.
_QUANTILE_ACCURACY = 2_000


def rank_by_key(df: DataFrame, key: Column) -> Ranking:
    """Rank source rows by key, so the staging order does not depend on the source's physical layout."""
    return Ranking(
        df.select(key.alias(SOURCE_KEY), F.struct("*").alias("row")), F.col(SOURCE_KEY)
    )


def build_staging_rows(
    ranking: Ranking, run_id: str, staged_at: datetime, first_id: int = 1
) -> DataFrame:
    """Convert the output of :func:`rank_by_key` to staging rows with consecutive ids starting at ``first_id``.

    The source key and two hashes are computed from the typed row and stored with the payload. This lets later
    checks skip reading the payloads and detect values altered by JSON or CSV serialization.
    """
    numbered_df = ranking.numbered("position")
    schema = numbered_df.schema["row"].dataType
    return numbered_df.select(
        F.struct("position", SOURCE_KEY).alias("_place"), "row.*"
    ).select(
        (F.col("_place.position") + (first_id - 1)).alias("id"),
        F.lit(run_id).alias("run_id"),
        serialize_row(schema).alias("payload"),
        timestamp_literal(staged_at).alias("created_at"),
        f"_place.{SOURCE_KEY}",
        hash_row(schema).alias(ROW_HASH),
        hash_as_csv_record(schema).alias(RECORD_HASH),
    )


def with_source_key(staged_df: DataFrame, key_field: str = KEY_FIELD) -> DataFrame:
    """Extract ``SOURCE_KEY`` from each payload, or null if the payload has no valid key."""
    return staged_df.withColumn(
        SOURCE_KEY, evaluate_once(payload_key(F.col("payload"), key_field))
    )


def count_rows_per_run(staged_df: DataFrame) -> DataFrame:
    """Count the staged rows in each run, including duplicates."""
    return staged_df.groupBy("run_id").agg(F.count("*").alias("staged_rows"))


def find_largest_run(staged_df: DataFrame) -> str | None:
    """Return the id of the run with the most rows, breaking ties by smallest id, or None if staging is empty."""
    largest_run = (
        count_rows_per_run(staged_df).orderBy(F.desc("staged_rows"), "run_id").first()
    )
    return largest_run and largest_run.run_id


def count_copies_per_key(staged_df: DataFrame) -> DataFrame:
    """Count rows per run and source key as ``copies``. Rows without a key are grouped under null."""
    return staged_df.groupBy("run_id", SOURCE_KEY).agg(F.count("*").alias("copies"))


def deduplicate_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Keep the latest row per run and source key, with the number of duplicates removed in ``dropped``.

    Rows with a null key cannot be identified as duplicates, so all of them are kept.
    """
    keyed_df = staged_df.withColumn(
        "keyless_id", F.when(F.col(SOURCE_KEY).isNull(), F.col("id"))
    )
    dropped_count = (F.count("*") - 1).alias("dropped")
    return latest_per_key(
        keyed_df, ["run_id", SOURCE_KEY, "keyless_id"], ["id"], dropped_count
    ).drop("keyless_id")


def summarize_payload_key_sets(staged_df: DataFrame) -> DataFrame:
    """Return payload counts, run counts and first and last staging times for each distinct set of top-level keys."""
    per_run_df = staged_df.groupBy(
        payload_field_names(F.col("payload")).alias("shape"), "run_id"
    ).agg(
        F.count("*").alias("payloads"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
    )
    key_set_cols = [
        F.array_join("shape", "\n").alias("key_names"),
        F.size("shape").alias("key_count"),
    ]
    return per_run_df.groupBy(*key_set_cols).agg(
        F.sum("payloads").alias("payloads"),
        F.count("*").alias("runs"),
        F.min("first").alias("first_staged_at"),
        F.max("last").alias("last_staged_at"),
    )


def summarize_payload_sizes(staged_df: DataFrame) -> DataFrame:
    """Return the exact total, maximum and approximate percentiles of payload size in bytes per staging month."""
    payload_bytes = F.octet_length("payload").cast("long")
    monthly_df = staged_df.groupBy(
        local_month(F.col("created_at")).alias("staged_month")
    ).agg(
        F.count("*").alias("staged_rows"),
        F.sum(payload_bytes).alias("total_bytes"),
        F.max(payload_bytes).alias("max_bytes"),
        F.percentile_approx(payload_bytes, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    percentile_cols = {
        name: F.col("quantiles")[i]
        for i, name in enumerate(["p50_bytes", "p90_bytes", "p99_bytes"])
    }
    return monthly_df.withColumns(percentile_cols).drop("quantiles")
