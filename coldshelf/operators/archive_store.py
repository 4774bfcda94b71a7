"""Read a store of uploaded CSV archives in which each file has its own header.

A store is a table of ``file_id, folder, file_name, uploaded_at, csv_text``. Files are parsed in the task that
reads them, before any grouping, and no records are read from invalid files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from coldshelf.functions.cells import parse_cell, parse_key
from coldshelf.functions.columns import evaluate_once
from coldshelf.functions.csv_text import (
    STATUS_VALID,
    classify_csv,
    parse_header,
    split_records,
    split_cells,
)
from coldshelf.functions.payloads import KEY_FIELD
from coldshelf.operators.staged import SOURCE_KEY
from coldshelf.operators.windows import latest_per_key

# Sort order for deduplication: when records share a key, the last one in this order is kept.
RECORD_ORDER_COLUMNS = ("uploaded_at", "file_id", "record_no")


def is_valid_file() -> Column:
    """Return whether a row from :func:`with_file_status` belongs to a valid file."""
    return F.col("verdict") == STATUS_VALID


def with_file_status(files: DataFrame) -> DataFrame:
    """Add each file's parsed ``header`` and validation status (``verdict``)."""
    text = F.col("csv_text")
    with_header = files.withColumn("header", evaluate_once(parse_header(text)))
    return with_header.withColumn(
        "verdict", evaluate_once(classify_csv(text, F.col("header")))
    )


def explode_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with ``record_no`` and ``cells``. Empty or invalid files get one row with both null."""
    lines = F.posexplode_outer(
        F.when(is_valid_file(), split_records(F.col("csv_text")))
    ).alias("position", "line")
    metadata_cols = [name for name in files.columns if name != "csv_text"] + [
        "header",
        "verdict",
    ]
    return (
        with_file_status(files)
        .select(*metadata_cols, lines)
        .select(
            *metadata_cols,
            (F.col("position") + 1).cast("long").alias("record_no"),
            evaluate_once(split_cells(F.col("line"))).alias("cells"),
        )
    )


def cell(name: str | Column) -> Column:
    """Look up a record's cell by exact header name. The result is null if its file has no such column."""
    return F.get("cells", F.array_position("header", name).cast("int") - 1)


def cast_cells(fields: Sequence[StructField]) -> list[Column]:
    """Cast a record's cells to the given fields. Missing, empty and unparseable cells become null."""
    return [
        parse_cell(cell(field.name), field.dataType).alias(field.name)
        for field in fields
    ]


def record_key(key: str = KEY_FIELD) -> Column:
    """Return a record's source key, or null if its ``key`` cell is not an integer."""
    return parse_key(cell(key))


def keyed_records(files: DataFrame, key: str = KEY_FIELD) -> DataFrame:
    """Return the records with a valid key, adding it as ``SOURCE_KEY``."""
    return (
        explode_records(files)
        .withColumn(SOURCE_KEY, evaluate_once(record_key(key)))
        .filter(F.col(SOURCE_KEY).isNotNull())
    )


def get_latest_records(files: DataFrame) -> DataFrame:
    """Return the latest record for each key, with its ``file_id``, ``header`` and ``cells``."""
    records = keyed_records(files).select(
        SOURCE_KEY, *RECORD_ORDER_COLUMNS, "header", "cells"
    )
    return latest_per_key(records, [SOURCE_KEY], RECORD_ORDER_COLUMNS)


def get_typed_records(
    files: DataFrame, fields: Sequence[StructField], key: str = KEY_FIELD
) -> DataFrame:
    """Return each record that has a valid key, with its ordering columns and a typed ``row`` struct."""
    return keyed_records(files, key).select(
        SOURCE_KEY, *RECORD_ORDER_COLUMNS, F.struct(*cast_cells(fields)).alias("row")
    )


def get_latest_typed_rows(
    files: DataFrame, fields: Sequence[StructField], key: str = KEY_FIELD
) -> DataFrame:
    """Return the latest record for each key as typed columns. Other cells are dropped before the shuffle."""
    return latest_per_key(
        get_typed_records(files, fields, key), [SOURCE_KEY], RECORD_ORDER_COLUMNS
    ).select(SOURCE_KEY, "row.*")


def find_rejects(files: DataFrame, key: str = KEY_FIELD) -> DataFrame:
    """Return the data that readers skip: invalid files with their status, and ``keyless`` records in full."""
    is_missing_key = F.col("record_no").isNotNull() & record_key(key).isNull()
    reject_reason = (
        F.when(is_valid_file(), "keyless").otherwise(F.col("verdict")).alias("problem")
    )
    header = F.when(is_valid_file(), F.col("header")).alias("header")
    rejected = explode_records(files).filter(~is_valid_file() | is_missing_key)
    return rejected.select(
        "file_id", "folder", "file_name", reject_reason, "record_no", header, "cells"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's validation status and, for valid files, counts of columns, records and keyless records."""
    column_count = F.when(is_valid_file(), F.size("header")).alias("column_count")
    return (
        explode_records(files)
        .groupBy("file_id", "verdict", column_count)
        .agg(
            F.when(is_valid_file(), F.count("record_no")).alias("records"),
            F.when(is_valid_file(), F.count("record_no") - F.count(record_key())).alias(
                "keyless_records"
            ),
        )
    )


def count_records(files: DataFrame) -> DataFrame:
    """Count ``records`` across all parts of each ``file_id`` without parsing cells; null if any part is invalid."""
    record_count = F.sum(
        F.when(is_valid_file(), F.size(split_records(F.col("csv_text"))))
    )
    return (
        with_file_status(files)
        .groupBy("file_id")
        .agg(F.when(F.bool_and(is_valid_file()), record_count).alias("records"))
    )
