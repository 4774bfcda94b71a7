"""Audits of an archive store's contents and data loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from coldshelf.functions.cells import parse_cell
from coldshelf.functions.columns import column, sum_money, evaluate_once
from coldshelf.functions.dates import local_month, month_label
from coldshelf.functions.names import archive_name_pieces
from coldshelf.operators.archive_store import (
    cell,
    explode_records,
    is_valid_file,
    with_file_status,
    keyed_records,
    get_latest_typed_rows,
)
from coldshelf.operators.reconcile import with_membership
from coldshelf.operators.staged import SOURCE_KEY
from coldshelf.operators.windows import with_group_aggregate
from coldshelf.sources.scratch import materialize

# The placeholder that an exporter without nested value support wrote for objects, and 2^53, above which
# doubles cannot represent every integer.
FLATTENED_OBJECT = "[object Object]"
_DOUBLE_PRECISION_LIMIT = str(2**53)


def build_file_catalogue(files: DataFrame) -> DataFrame:
    """Return each file's parsed name components, its size and the number of files with that name in its folder."""
    file_sizes = files.select(
        "file_id",
        "folder",
        "file_name",
        F.octet_length("csv_text").cast("long").alias("size_bytes"),
    )
    with_counts = with_group_aggregate(
        file_sizes,
        "same_name_files",
        F.lit(1),
        F.sum,
        ["folder", "file_name"],
        "file_id",
    )
    parsed = with_counts.withColumn("pieces", archive_name_pieces(F.col("file_name")))
    has_valid_name = F.col("pieces").isNotNull().alias("named_ok")
    return parsed.select(
        "file_id", has_valid_name, "pieces.*", "size_bytes", "same_name_files"
    )


def find_duplicate_rows(
    files: DataFrame, live_keys: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Find keys archived more than once, or archived and still live, and count their versions of ``compare_cols``."""
    version = F.struct(
        *(F.coalesce(cell(name), F.lit("")) for name in compare_cols)
    ).alias("version")
    per_key = (
        keyed_records(files)
        .select(SOURCE_KEY, "file_id", "uploaded_at", version)
        .groupBy(SOURCE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("file_id").alias("files"),
            F.count_distinct("version").alias("versions"),
            F.min("uploaded_at").alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )
    return with_membership(per_key, "still_live", live_keys).filter(
        (F.col("copies") > 1) | F.col("still_live")
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Label columns as ``added``, ``kept`` or ``removed`` per folder and upload month.

    Each month is compared with the folder's previous month that has valid files.
    """
    header_columns = F.posexplode(F.when(is_valid_file(), F.col("header"))).alias(
        "position", "column_name"
    )
    counts = (
        with_file_status(files)
        .select(
            "folder",
            local_month(F.col("uploaded_at")).alias("upload_month"),
            header_columns,
        )
        .groupBy("folder", "upload_month", "column_name")
        .agg(
            F.count("*").alias("files_with"),
            F.count_if(F.col("position") == 0).alias("files_led"),
        )
    )
    # Every header has exactly one first column, so summing those counts gives the month's file count.
    monthly_schemas = counts.groupBy("folder", "upload_month").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "files_with"))).alias(
            "now"
        ),
        F.sum("files_led").alias("files_total"),
    )
    previous_columns = F.lag(F.map_keys("now")).over(
        Window.partitionBy("folder").orderBy("upload_month")
    )
    all_columns = monthly_schemas.withColumn(
        "before", F.coalesce(previous_columns, F.array())
    ).withColumn("column_name", F.explode(F.array_union(F.map_keys("now"), "before")))
    file_count = F.coalesce(F.try_element_at("now", "column_name"), F.lit(0))
    in_previous_schema = F.array_contains("before", F.col("column_name"))
    drift = (
        F.when(file_count == 0, "removed")
        .when(in_previous_schema, "kept")
        .otherwise("added")
    )
    return all_columns.select(
        "folder",
        "upload_month",
        "column_name",
        drift.alias("drift"),
        file_count.alias("files_with"),
        "files_total",
    )


def detect_content_loss(files: DataFrame) -> DataFrame:
    """Count cells with a flattened object or a possibly rounded number, per folder and column."""
    named_cells = F.inline(
        F.arrays_zip("header", F.coalesce("cells", F.array()))
    ).alias("column_name", "cell")
    text = F.col("cell")
    checks = {
        "cells": text.isNotNull(),
        "empty_cells": text == "",
        "flattened_cells": text.contains(FLATTENED_OBJECT),
        "rounded_cells": _exceeds_double_precision(text),
    }
    per_file = (
        explode_records(files)
        .filter(is_valid_file())
        .select("folder", "file_id", named_cells)
        .groupBy("folder", "column_name", "file_id")
        .agg(*(F.count_if(condition).alias(name) for name, condition in checks.items()))
    )
    affected_files = F.count_if(
        F.col("flattened_cells") + F.col("rounded_cells") > 0
    ).alias("affected_files")
    return per_file.groupBy("folder", "column_name").agg(
        *(F.sum(name).alias(name) for name in checks), affected_files
    )


def build_owner_index(
    files: DataFrame, owner_col: str, time_columns: Sequence[str]
) -> DataFrame:
    """Index the time range that each file covers for each owner. ``owner_col`` must be an integer column.

    A record's timestamp comes from the first of ``time_columns`` present in its file's header.
    """
    time = parse_cell(F.coalesce(*map(cell, time_columns)), TimestampType())
    time_ranges = (
        explode_records(files)
        .select(
            evaluate_once(parse_cell(cell(owner_col), LongType())).alias(owner_col),
            "file_id",
            "folder",
            time.alias("time"),
        )
        .filter(column(owner_col).isNotNull())
        .groupBy(column(owner_col), "file_id", "folder")
        .agg(
            F.count("*").alias("records"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    materialized = materialize(time_ranges, "owner-stretches")
    return with_group_aggregate(
        materialized, "owner_records", F.col("records"), F.sum, [owner_col], "file_id"
    )


def monthly_history_totals(
    files: DataFrame, live: DataFrame, key: str, time_col: str, amount_col: str
) -> DataFrame:
    """Compute monthly totals across live and archived rows. Each key counts once, and live rows take precedence."""
    current = live.select(
        column(key).alias(SOURCE_KEY), column(time_col), column(amount_col)
    )
    archived = get_latest_typed_rows(
        files, [live.schema[time_col], live.schema[amount_col]]
    ).join(current, SOURCE_KEY, "left_anti")
    combined = current.withColumn("is_live", F.lit(True)).union(
        archived.withColumn("is_live", F.lit(False))
    )
    return combined.groupBy(month_label(column(time_col)).alias("data_month")).agg(
        F.count_if("is_live").alias("live_rows"),
        F.count_if(~F.col("is_live")).alias("archived_rows"),
        sum_money(column(amount_col)).alias("total_amount"),
    )


def _exceeds_double_precision(text: Column) -> Column:
    """Return whether a string is a plain number of magnitude 2^53 or more, compared as text to support any length."""
    width = len(_DOUBLE_PRECISION_LIMIT)
    digits = F.regexp_extract(text, r"\A-?0*+(\d++)(?:\.\d++)?\z", 1)
    is_large = (F.length(digits) > width) | (
        (F.length(digits) == width) & (digits >= _DOUBLE_PRECISION_LIMIT)
    )
    return (F.octet_length(text) >= width) & is_large
