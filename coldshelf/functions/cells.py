"""Lossless conversion between typed values and the text stored in archive CSV cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from coldshelf.functions.columns import anchor_pattern

# Spark's defaults would drop null fields, truncate timestamps to milliseconds and use the session time zone.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_TIME_TYPES = (TimestampType, TimestampNTZType)

# Formats accepted when parsing a cell. A cast alone would also accept "12.5" as 12 or "2024" as a timestamp.
INTEGER = r"[+-]?\d++"
NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"\d{4}-\d\d-\d\d"
_WALL_TIME = _DATE + r"T\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_TYPE_PATTERNS = (
    (IntegralType, INTEGER),
    (DecimalType, NUMBER),
    (FractionalType, NUMBER + "|NaN|-?Infinity"),
    (BooleanType, "true|false"),
    (DateType, _DATE),
    (TimestampNTZType, _WALL_TIME),
    (TimestampType, _WALL_TIME + r"(?:Z|[+-]\d\d(?::?\d\d)?)"),
)


def float_text(value: Column) -> Column:
    """Format a float without an exponent or trailing fractional zeros, e.g. 2.5E-4 becomes 0.00025."""
    text = value.cast("string")
    sign = F.when(value < 0, "-").otherwise("")
    digits = F.rtrim(F.translate(F.substring_index(text, "E", 1), "-.", ""), F.lit("0"))
    integer_digits = F.substring_index(text, "E", -1).try_cast("int") + 1
    expanded = (
        F.when(
            integer_digits <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -integer_digits), digits),
        )
        .when(integer_digits >= F.length(digits), F.rpad(digits, integer_digits, "0"))
        .otherwise(F.overlay(digits, F.lit("."), integer_digits + 1, 0))
    )
    return F.when(text.contains("E"), F.concat(sign, expanded)).otherwise(
        F.regexp_replace(text, r"\.0$", "")
    )


def to_cell_text(value: Column, data_type: DataType) -> Column:
    """Serialize a typed value to archive cell text, preserving nulls."""
    if isinstance(data_type, (StringType, IntegralType, BooleanType, DateType)):
        return value.cast("string")
    if isinstance(data_type, DecimalType):
        # Casting through variant avoids scientific notation and strips the zeros that pad the scale.
        return value.cast("variant").cast("string")
    if isinstance(data_type, FractionalType):
        return float_text(value)
    if isinstance(data_type, VariantType):
        return F.nullif(F.to_json(value, JSON_OPTIONS), F.lit("null"))
    if isinstance(data_type, NESTED_TYPES):
        return F.to_json(value, JSON_OPTIONS)
    # Timestamps, binary values and intervals use the same format as in a JSON payload.
    return F.when(
        value.isNotNull(),
        F.btrim(F.to_json(F.array(value), JSON_OPTIONS), F.lit('["]')),
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is invalid. String types preserve empty strings."""
    if isinstance(data_type, VariantType):
        return F.try_parse_json(text)
    if isinstance(data_type, NESTED_TYPES):
        return F.when(
            F.try_parse_json(text).isNotNull(),
            F.from_json(text, data_type, JSON_OPTIONS),
        )
    if isinstance(data_type, BinaryType):
        return F.try_to_binary(text, F.lit("base64"))
    if isinstance(data_type, _TIME_TYPES):
        # Spark's cast only accepts a UTC offset when seconds are present.
        text = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return F.regexp_substr(text, F.lit(anchor_pattern(pattern))).try_cast(
                data_type
            )
    return text.try_cast(data_type)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a CSV cell as ``data_type``. Empty cells become null, since CSV cannot distinguish the two."""
    if isinstance(data_type, StringType):
        return F.nullif(cell, F.lit(""))
    return parse_value(cell, data_type)


def has_precision_loss(text: Column, value: Column, data_type: DataType) -> Column:
    """Return whether parsing ``text`` into ``value`` lost significant digits."""
    if isinstance(data_type, FractionalType):
        text_digits, value_digits = (
            F.regexp_replace(number, r"[eE].*|\D", "")
            for number in (text, value.cast("string"))
        )
        return F.btrim(text_digits, F.lit("0")) != F.btrim(value_digits, F.lit("0"))
    return (
        text.rlike(r"\.\d{6}0*[1-9]")
        if isinstance(data_type, _TIME_TYPES)
        else F.lit(False)
    )


def parse_key(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a BIGINT key. Return null if invalid or out of range."""
    return F.regexp_extract(text, anchor_pattern(INTEGER), 0).try_cast("long")
