"""Dispose of uploaded archives whose records are all past the archive retention period."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from coldshelf.functions.cells import parse_cell, parse_key
from coldshelf.functions.dates import timestamp_literal
from coldshelf.operators.archive_store import cell, explode_records, is_valid_file
from coldshelf.operators.holds import ACCOUNT_COLUMN, with_holds
from coldshelf.sources.scratch import materialize, temporary
from coldshelf.sources.table import StoredTable, expect_row_count


def dispose_expired_files(
    store: StoredTable,
    disposal_log: StoredTable,
    time_cols: Sequence[str],
    cutoff: datetime,
    holds_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Delete expired files from an archive store, and return the ``action`` for every file it contained.

    A record's timestamp comes from the first of ``time_cols`` present in its file. A file is deleted when all its
    records are known to be older than ``cutoff`` and none is on hold; unreadable files have unknown age and are kept.
    Files are appended to ``disposal_log`` before they are deleted, so none goes unrecorded after a restart.
    """
    base_version = store.current()
    files_df = store.read(base_version)
    record_time = parse_cell(F.coalesce(*map(cell, time_cols)), TimestampType()).alias(
        "time"
    )
    account_stats_df = (
        explode_records(files_df)
        .select(
            "file_id",
            "verdict",
            "record_no",
            record_time,
            parse_key(cell(ACCOUNT_COLUMN)).alias(ACCOUNT_COLUMN),
        )
        .groupBy("file_id", "verdict", ACCOUNT_COLUMN)
        .agg(
            F.count("record_no").alias("records"),
            F.count("time").alias("dated"),
            F.max("time").alias("newest"),
        )
    )
    with temporary(account_stats_df, "file-accounts") as accounts_df:
        actions_df = materialize(
            _decide_file_actions(
                with_holds(accounts_df, holds_df, as_of, F.col("file_id")), cutoff
            ),
            "disposal",
        )

    expired_df = actions_df.filter(F.col("action") == "disposed").select(
        "file_id", "records", "newest"
    )
    if expired_count := expired_df.count():
        log_df = (
            files_df.drop("csv_text")
            .join(expired_df, "file_id")
            .withColumn("disposed_at", timestamp_literal(as_of))
        )
        disposal_log.append(
            log_df.join(disposal_log.read(), "file_id", "left_anti")
            if disposal_log.exists()
            else log_df
        )
        store.rewrite(
            lambda df: df.join(expired_df, "file_id", "left_anti").select(*df.columns),
            touching=log_df,
            by_month_of="uploaded_at",
            base=base_version,
            check=expect_row_count(files_df.count() - expired_count),
        )
    return actions_df


def _decide_file_actions(accounts_df: DataFrame, cutoff: datetime) -> DataFrame:
    file_stats_df = accounts_df.groupBy("file_id", "verdict").agg(
        F.when(is_valid_file(), F.sum("records")).alias("records"),
        F.when(
            is_valid_file(),
            F.sum(F.when(F.col("holds") > 0, F.col("records")).otherwise(0)),
        ).alias("held_records"),
        F.sum("dated").alias("dated"),
        F.max("newest").alias("newest"),
    )
    action = (
        F.when(
            F.col("newest").isNull() | (F.col("dated") < F.col("records")),
            "unknown_age",
        )
        .when(F.col("newest") >= timestamp_literal(cutoff), "not_due")
        .when(F.col("held_records") > 0, "held")
        .otherwise("disposed")
    )
    return file_stats_df.select(
        "file_id", action.alias("action"), "records", "held_records", "newest"
    )
