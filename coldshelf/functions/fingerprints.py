"""Row hashes that let checks read and shuffle eight bytes per row instead of the full row."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldshelf.functions.cells import NESTED_TYPES, to_cell_text
from coldshelf.functions.columns import column


def hash_row(schema: StructType) -> Column:
    """Hash all columns of a row for change detection.

    Spark's hash skips nulls, so null flags are included to detect a value moving to an adjacent column.
    """
    hash_inputs = []
    for field in schema:
        value = column(field.name)
        is_nested = isinstance(field.dataType, NESTED_TYPES)
        hash_inputs += [
            value.isNull(),
            to_cell_text(value, field.dataType) if is_nested else value,
        ]
    return F.xxhash64(*hash_inputs)


def hash_cells(cells: Iterable[Column]) -> Column:
    """Hash the cells of a CSV record, treating null and the empty string as equal."""
    empty = F.lit("")
    return F.xxhash64(*(F.coalesce(cell, empty) for cell in cells))


def hash_as_csv_record(schema: StructType) -> Column:
    """Compute the expected :func:`hash_cells` value of a row's archive record."""
    return hash_cells(
        to_cell_text(column(name), schema[name].dataType)
        for name in sorted(schema.names)
    )
