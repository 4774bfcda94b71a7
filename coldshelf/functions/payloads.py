"""Serialize and parse payloads, the JSON objects that store full source rows in staging."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    FractionalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from coldshelf.functions.cells import JSON_OPTIONS, NESTED_TYPES, float_text, parse_key
from coldshelf.functions.columns import column

KEY_FIELD = "id"

# The largest scale at which Spark writes a decimal to JSON without an exponent.
_MAX_PLAIN_SCALE = 6

# A variant stores a number as a decimal unless it has an exponent or more than 38 digits.
_DOUBLE_RISK_PATTERN = r"\d(?:[eE]|[\d.]{38})"


def serialize_row(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` to a JSON object, including null fields."""

    def to_json_field(field: StructField) -> Column:
        value = column(field.name)
        if (
            isinstance(field.dataType, DecimalType)
            and field.dataType.scale > _MAX_PLAIN_SCALE
        ):
            # A reader without the schema would parse 1.7E-8 as a double and lose precision.
            value = value.cast("variant")
        return value.alias(field.name)

    return F.to_json(F.struct(*map(to_json_field, schema)), JSON_OPTIONS)


def parse_payload(payload: Column, schema: StructType) -> Column:
    """Parse all or a subset of a payload's columns. Inverse of :func:`serialize_row`."""
    return F.from_json(payload, schema, JSON_OPTIONS)


def export_schema(schema: StructType) -> StructType:
    """Return the schema for parsing payloads on export. Fields already in cell format are read as strings."""
    reformatted_types = (FractionalType, *NESTED_TYPES)
    types = (
        (
            _with_string_keys(f.dataType)
            if isinstance(f.dataType, reformatted_types)
            else StringType()
        )
        for f in schema
    )
    return StructType(list(map(StructField, schema.names, types)))


def payload_key(payload: Column, field: str = KEY_FIELD) -> Column:
    """Extract the source key from a payload's top-level ``field`` if it is a quoted or unquoted integer."""
    return parse_key(_extract_key_text(payload, field))


def payload_key_state(payload: Column, field: str = KEY_FIELD) -> Column:
    """Classify the key as ``ok``, ``missing`` (absent, null or non-object payload) or ``invalid`` (non-integer)."""
    text = _extract_key_text(payload, field)
    return (
        F.when(text.isNull(), "missing")
        .when(parse_key(text).isNull(), "invalid")
        .otherwise("ok")
    )


def payload_field_names(payload: Column) -> Column:
    """Return a payload's top-level keys in code point order, or an empty array if it is not an object."""
    return F.sort_array(F.coalesce(F.json_object_keys(payload), F.array()))


def parse_payload_cells(payload: Column) -> Column:
    """Parse a payload of unknown schema into a map of key to cell text. Return null if it is not an object.

    Parsing as a variant preserves up to 38 digits of a number, whereas ``from_json`` only has double precision.
    """
    reformatted_cells = F.transform_values(
        parse_payload_variants(payload), lambda _, value: variant_to_text(value)
    )
    cast_cells = F.try_parse_json(payload).try_cast("map<string,string>")
    return F.when(payload.rlike(_DOUBLE_RISK_PATTERN), reformatted_cells).otherwise(
        cast_cells
    )


def variant_to_text(value: Column) -> Column:
    """Convert a variant to cell text. Numbers over 38 digits are stored as doubles but still get no exponent."""
    text = value.cast("string")
    has_exponent = text.contains("E") & (F.schema_of_variant(value) == "DOUBLE")
    return F.when(has_exponent, float_text(value.try_cast("double"))).otherwise(text)


def parse_payload_variants(payload: Column) -> Column:
    """Parse a payload like :func:`parse_payload_cells`, but leave the values as variants."""
    return F.try_parse_json(payload).try_cast("map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, string, boolean, number, array or object."""
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    case_expr = F.when(F.coalesce(variant_type, F.lit("VOID")) == "VOID", "null")
    for name in ("string", "boolean", "array", "object"):
        case_expr = case_expr.when(variant_type == name.upper(), name)
    return case_expr.otherwise("number")


def _with_string_keys(data_type: DataType) -> DataType:
    """Recursively replace map key types with strings, the only key type that JSON supports."""
    if isinstance(data_type, MapType):
        return MapType(StringType(), _with_string_keys(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_keys(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_keys(field.dataType))
                for field in data_type
            ]
        )
    return data_type


def _extract_key_text(payload: Column, field: str) -> Column:
    return F.get_json_object(payload, f"$['{field}']")
