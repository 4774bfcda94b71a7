"""Export queries that leave their input unchanged and return results read back from the exported files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldshelf.functions.cells import parse_cell, parse_key
from coldshelf.functions.columns import sum_money, total
from coldshelf.operators.records import Records
from coldshelf.operators.staged import SOURCE_KEY, find_largest_run
from coldshelf.plans.exports import export_by_month, export_payloads
from coldshelf.queries.dataset import (
    EXPIRY,
    REQUESTS_STAGING,
    RUN_ID,
    TRANSACTIONS,
    TRANSACTIONS_STAGING,
    load,
)
from coldshelf.sources.csv_archive import FILE
from coldshelf.sources.folders import RunFolder
from coldshelf.sources.scratch import create_scratch_folder

_SPLIT_RECORDS_PER_FILE = 10_000


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the largest unfinished run of transactions, and return every cell of the CSV."""
    records = _export_largest_run(spark, data_dir, TRANSACTIONS_STAGING)
    column_names = F.lit(list(records.header)).cast("array<string>")
    cells = F.posexplode(F.array(*records.cells()).cast("array<string>")).alias(
        "position", "cell"
    )
    return records.rows.select("record_no", cells).select(
        "record_no",
        (F.col("position") + 1).alias("column_no"),
        F.get(column_names, "position").alias("column_name"),
        F.coalesce("cell", F.lit("")).alias("cell"),
    )


def export_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the largest unfinished run of charge requests, and return each CSV record's position and source key."""
    records = _export_largest_run(spark, data_dir, REQUESTS_STAGING)
    return records.rows.select(
        "record_no", parse_key(records.cell("id")).alias(SOURCE_KEY)
    )


def csv_export_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export expired transactions by month, with up to 10,000 records per file, and return the manifest."""
    transactions_df = load(spark, data_dir, TRANSACTIONS)

    def control_totals(records: Records) -> Sequence[Column]:
        amount = parse_cell(
            records.cell("amount"), transactions_df.schema["amount"].dataType
        )
        memo_bytes = F.octet_length(records.cell("memo"))
        return sum_money(amount).alias("total_amount"), total(memo_bytes).alias(
            "memo_bytes"
        )

    folder = RunFolder(create_scratch_folder(spark, "exports"), TRANSACTIONS, RUN_ID)
    return export_by_month(
        transactions_df,
        EXPIRY[TRANSACTIONS],
        folder,
        _SPLIT_RECORDS_PER_FILE,
        control_totals,
    ).drop(FILE)


def _export_largest_run(
    spark: SparkSession, data_dir: str, staging_table: str
) -> Records:
    staged_df = load(spark, data_dir, staging_table)
    run_id = find_largest_run(staged_df) or RUN_ID
    folder = RunFolder(
        create_scratch_folder(spark, "exports"), f"{staging_table}_{run_id}.csv", run_id
    )
    return export_payloads(
        staged_df.filter(F.col("run_id") == run_id), folder
    ).read_numbered()
