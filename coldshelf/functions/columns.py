"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

MONEY_TYPE = "decimal(38,2)"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Render a key value as a SQL literal, so it can be reused in a plan without conversion to a Python type."""
    type_name = data_type.simpleString()
    if isinstance(data_type, StructType):
        fields = F.concat_ws(
            ", ",
            *(sql_literal(value[field.name], field.dataType) for field in data_type),
        )
        type_name = f"STRUCT<{data_type.toNullable().toDDL()}>"
        text = F.format_string("struct(%s)", fields)
    elif isinstance(data_type, TimestampType):
        text = F.format_string("timestamp_micros(%s)", F.unix_micros(value))
    else:
        text = F.format_string("CAST(X'%s' AS STRING)", F.hex(value.cast("string")))
    return F.concat(
        F.lit("CAST("),
        F.when(value.isNull(), "NULL").otherwise(text),
        F.lit(f" AS {type_name})"),
    )


def evaluate_once(value: Column) -> Column:
    """Force ``value`` to be evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse the same
    document several times. It does not inline the output of a generator such as ``explode``.
    """
    return F.explode(F.array(value))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def is_non_empty(text: Column) -> Column:
    """Return whether a string is neither null nor empty."""
    return is_true(text != "")


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. Unlike ``$``, this does not ignore a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``."""
    return text.rlike(anchor_pattern(pattern))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column) -> Column:
    """Sum amounts exactly with two decimal places, returning 0 if there are no non-null values."""
    return total(amount.cast(MONEY_TYPE))


def chunk_number(position: Column, size: int) -> Column:
    """Return the 1-based chunk number of a position. Given a count, return the number of chunks needed."""
    return F.call_function("div", position + (size - 1), F.lit(size))
