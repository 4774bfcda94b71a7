"""Convert rows and payloads to archive records: string cells with a sorted header."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldshelf.functions.cells import NESTED_TYPES, to_cell_text
from coldshelf.functions.columns import column, evaluate_once
from coldshelf.functions.csv_text import join_cells
from coldshelf.functions.fingerprints import hash_cells
from coldshelf.functions.payloads import (
    export_schema,
    json_type,
    parse_payload_cells,
    payload_field_names,
    parse_payload,
    parse_payload_variants,
    variant_to_text,
)
from coldshelf.operators.windows import RANGE_BUCKET, with_row_number, with_range_bucket
from coldshelf.session import parallelism

RECORDS_PER_FILE = 250_000

# Spark's default column limit for CSV.
MAX_COLUMNS = 20_480

# Spark numbers part files with five digits, so file names only sort in record order up to this limit.
_MAX_PARTS = 99_999
_MIN_RECORDS_PER_PART = 5_000


@dataclass(frozen=True)
class Records:
    """A header and a DataFrame with one string column per header name.

    Columns are named by position because header names may differ only in case. The DataFrame may have extra
    columns, which are not part of the record.
    """

    header: Sequence[str]
    rows: DataFrame

    @staticmethod
    def positions(header: Sequence[str]) -> list[str]:
        """Return the positional column names for the cells."""
        return [f"_cell_{position}" for position in range(len(header))]

    @classmethod
    def of(
        cls, df: DataFrame, cells: dict[str, Column], keep: Sequence[str] = ()
    ) -> "Records":
        """Build records from a mapping of header names to cell expressions, with the header sorted by code point."""
        header = sorted(cells)
        return cls(
            header,
            df.select(*(cells[name] for name in header), *keep).toDF(
                *cls.positions(header), *keep
            ),
        )

    def cells(self) -> list[Column]:
        """Return the cell columns in header order."""
        return [F.col(name) for name in self.positions(self.header)]

    def hashes(self) -> DataFrame:
        """Return the hash of each record, used to verify the archive."""
        return self.rows.select(hash_cells(self.cells()))

    def cell(self, name: str) -> Column:
        """Return the cell column for a case-sensitive header name, or null if the name is not in the header."""
        cell_col = dict(zip(self.header, self.positions(self.header), strict=True)).get(
            name
        )
        return F.col(cell_col) if cell_col else F.lit(None).cast("string")


def sort_for_export(
    df: DataFrame,
    key: str,
    row_count: int,
    records_per_file: int | None = RECORDS_PER_FILE,
) -> DataFrame:
    """Range-partition and sort by key so that output file names follow key order. ``row_count`` may be an estimate.

    Uses roughly one task per file, because Spark's per-task file counter has only three digits. Without
    ``records_per_file``, a single task writes a single file.
    """
    min_partitions = min(
        row_count // _MIN_RECORDS_PER_PART + 1, parallelism(df.sparkSession)
    )
    num_partitions = (
        min(max(math.ceil(row_count / records_per_file), min_partitions), _MAX_PARTS)
        if records_per_file
        else 1
    )
    return df.repartitionByRange(num_partitions, key).sortWithinPartitions(key)


def rows_to_records(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> Records:
    """Convert the typed columns listed in ``schema`` to records."""
    return Records.of(
        df,
        {
            field.name: to_cell_text(column(field.name), field.dataType)
            for field in schema
        },
        keep,
    )


def typed_payloads_to_records(staged_df: DataFrame, schema: StructType) -> Records:
    """Convert payloads to records using the source table's schema, avoiding an extra pass to infer the header."""
    payload_schema = export_schema(schema)
    parsed_df = staged_df.select(
        parse_payload(F.col("payload"), payload_schema).alias("row")
    )
    return Records.of(
        parsed_df,
        {
            field.name: to_cell_text(parsed_df.row[field.name], field.dataType)
            for field in payload_schema
        },
    )


def schemaless_payloads_to_records(
    staged_df: DataFrame, header: Sequence[str]
) -> Records:
    """Convert payloads with varying keys to records. Missing keys produce empty cells."""
    parsed_df = staged_df.select(parse_payload_cells(F.col("payload")).alias("cells"))
    return Records.of(
        parsed_df, {name: F.try_element_at("cells", F.lit(name)) for name in header}
    )


def infer_payload_header(staged_df: DataFrame) -> list[str]:
    """Return the distinct top-level keys across all payloads, sorted by code point."""
    key_rows = (
        staged_df.select(F.explode(F.json_object_keys("payload")))
        .distinct()
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(key_rows) > MAX_COLUMNS:
        raise ValueError(
            f"the payloads have over {MAX_COLUMNS} distinct keys, too many for one CSV header"
        )
    return sorted(name for (name,) in key_rows)


def profile_header_columns(staged_df: DataFrame) -> DataFrame:
    """Return one row per run and header column, counting the payloads where it is present and where it is non-null."""
    fields_df = staged_df.select(
        "run_id",
        F.explode(parse_payload_cells(F.col("payload"))).alias("column_name", "cell"),
    )
    counts_df = fields_df.groupBy("run_id", "column_name").agg(
        F.count("*").alias("present"), F.count("cell").alias("filled")
    )
    column_no = F.row_number().over(Window.partitionBy("run_id").orderBy("column_name"))
    return counts_df.select(
        "run_id", column_no.alias("column_no"), "column_name", "present", "filled"
    )


def explode_payload_fields(staged_df: DataFrame) -> DataFrame:
    """Explode each payload into one row per top-level key, with the value's JSON type and cell text."""
    fields_df = staged_df.select(
        "id",
        F.explode(parse_payload_variants(F.col("payload"))).alias(
            "column_name", "value"
        ),
    )
    return fields_df.select(
        F.col("id").alias("staging_id"),
        "column_name",
        json_type(F.col("value")).alias("json_type"),
        F.coalesce(variant_to_text(F.col("value")), F.lit("")).alias("cell"),
    )


def build_csv_lines(staged_df: DataFrame) -> DataFrame:
    """Build the CSV lines for all runs. Line 0 is each run's header, followed by its rows in staging order.

    Headers are joined on both run id and range bucket, so a very large run does not cause partition skew.
    """
    bucketed_df = with_range_bucket(staged_df.select("id", "run_id", "payload"), "id")
    names_df = bucketed_df.select(
        "run_id",
        RANGE_BUCKET,
        F.explode_outer(payload_field_names(F.col("payload"))).alias("name"),
    )
    bucket_names_df = names_df.distinct()
    header = F.sort_array(F.collect_set("name").over(Window.partitionBy("run_id")))
    headers_df = bucket_names_df.select(
        "run_id", RANGE_BUCKET, header.alias("header")
    ).dropDuplicates(["run_id", RANGE_BUCKET])
    numbered_df = with_row_number(
        bucketed_df, "line_no", ["id"], within=["run_id"]
    ).join(headers_df, ["run_id", RANGE_BUCKET], "left")
    parsed_df = numbered_df.select(
        "run_id",
        "line_no",
        "header",
        evaluate_once(parse_payload_cells(F.col("payload"))).alias("cells"),
    )
    cells = F.transform("header", lambda name: F.try_element_at("cells", name))
    header_lines_df = headers_df.select(
        "run_id", F.lit(0).cast("long"), join_cells(F.col("header"))
    ).distinct()
    return parsed_df.select(
        "run_id", "line_no", join_cells(cells).alias("csv_line")
    ).union(header_lines_df)


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to the JSON strings stored in the archive."""
    nested_fields = (
        field for field in df.schema if isinstance(field.dataType, NESTED_TYPES)
    )
    return df.withColumns(
        {
            field.name: to_cell_text(column(field.name), field.dataType)
            for field in nested_fields
        }
    )
