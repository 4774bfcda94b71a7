"""Archive store maintenance: validate the uploaded files and compact them into one table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from coldshelf.functions.cells import has_precision_loss
from coldshelf.functions.columns import column
from coldshelf.functions.payloads import KEY_FIELD
from coldshelf.operators.archive_store import (
    validate_files,
    is_valid_file,
    get_latest_records,
    find_rejects,
    cast_cells,
)
from coldshelf.operators.staged import SOURCE_KEY
from coldshelf.sources.table import StoredTable


def validate_archive_files(
    files_df: DataFrame, results_table: StoredTable, quarantine_table: StoredTable
) -> None:
    """Write each file's validation result to ``results_table``, and list invalid files in ``quarantine_table``."""
    results_table.replace(validate_files(files_df))
    quarantine_table.replace(
        results_table.read().filter(~is_valid_file()).select("file_id", "verdict")
    )


def compact_archives(
    files_df: DataFrame,
    fields: Sequence[StructField],
    time_col: str,
    history_table: StoredTable,
    rejects_table: StoredTable,
) -> None:
    """Compact one table's archives into a history table partitioned by month, keeping the latest record per key.

    ``fields`` become typed columns. All other cells, and any cell that cannot be cast exactly to its column's
    type, are preserved as strings in ``other_cells``, so no data from the selected records is lost.
    """
    rejects_table.replace(find_rejects(files_df))
    cell_map = F.map_from_arrays("header", "cells").alias("other_cells")
    latest_df = get_latest_records(files_df).select(
        F.col(SOURCE_KEY).alias(KEY_FIELD), *cast_cells(fields), "file_id", cell_map
    )
    typed_names = [KEY_FIELD, *(field.name for field in fields)]

    def get_name_if_lossy(field: StructField) -> Column:
        text = F.try_element_at("other_cells", F.lit(field.name))
        value = column(field.name)
        return F.when(
            value.isNull() | has_precision_loss(text, value, field.dataType), field.name
        )

    lossy_names = F.array_compact(F.array(*map(get_name_if_lossy, fields)))
    other_cells = F.map_filter(
        "other_cells",
        lambda name, text: ~name.isin(typed_names)
        | ((text != "") & F.array_contains("inexact", name)),
    )
    compacted_df = (
        latest_df.withColumn("inexact", lossy_names)
        .withColumn("other_cells", other_cells)
        .drop("inexact")
    )
    history_table.replace(compacted_df, by_month_of=time_col)
