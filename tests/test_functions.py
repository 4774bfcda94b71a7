"""Tests for column expressions, checked against known values and equivalent Python calculations."""

import json
import random
import struct
from datetime import timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from coldshelf.functions.cells import to_cell_text, float_text, parse_value
from coldshelf.functions.dates import iso_string, iso_text, local_date
from coldshelf.functions.fingerprints import hash_row
from coldshelf.functions.names import (
    archive_name_column,
    format_archive_name,
    archive_name_pieces,
)
from coldshelf.functions.payloads import (
    parse_payload_cells,
    payload_key,
    payload_key_state,
    serialize_row,
)
from coldshelf.functions.periods import (
    DEFAULT_CALENDAR,
    CutoffBoundary,
    Calendar,
    effective_period,
    is_forced,
    parse_period,
)
from coldshelf.queries.dataset import REQUESTS, TRANSACTIONS, load
from coldshelf.sources.scratch import create_local_dataframe
from tests.support import at, collect_tuples


def evaluate_expressions(spark, data_type, inputs, *expr_builders):
    """Evaluate each expression on each input and return the results in input order."""
    df = create_local_dataframe(
        spark, list(enumerate(inputs)), f"n INT, value {data_type}"
    ).repartition(1)
    results = collect_tuples(
        df.select(
            "n",
            *(
                build_expr(F.col("value")).alias(f"c{n}")
                for n, build_expr in enumerate(expr_builders)
            ),
        )
    )
    return [row[1] if len(expr_builders) == 1 else row[1:] for row in results]


def test_month_start_check_and_retention_cutoffs(spark):
    cases = {
        "2025-09-30T17:29:59.999999": (False, "2025-03-01", "2025-09-27"),
        "2025-09-30T17:30:00": (True, "2025-04-01", "2025-09-28"),
        "2025-10-01T17:30:00": (False, "2025-04-01", "2025-09-29"),
        "2023-12-31T17:35:00": (True, "2023-07-01", "2023-12-29"),
        "2024-02-29T17:35:00": (True, "2023-09-01", "2024-02-27"),
    }
    actual = evaluate_expressions(
        spark,
        "TIMESTAMP",
        map(at, cases),
        DEFAULT_CALENDAR.is_month_start,
        lambda as_of: DEFAULT_CALENDAR.months_cutoff(as_of, F.lit(6)),
        lambda as_of: DEFAULT_CALENDAR.days_cutoff(as_of, F.lit(3)),
    )
    assert actual == [
        (is_month_start, at(f"{months_cutoff}T17:30"), at(f"{days_cutoff}T17:30"))
        for is_month_start, months_cutoff, days_cutoff in cases.values()
    ]


@pytest.mark.parametrize(("in_days", "longest"), [(False, 24_297), (True, 739_524)])
def test_cutoff_is_null_only_before_year_one(spark, in_days, longest):
    def build_cutoff(period):
        return DEFAULT_CALENDAR.cutoff(
            F.lit(at("2025-09-30T17:35:00")), F.lit(in_days), period
        )

    actual = evaluate_expressions(
        spark, "BIGINT", [longest, longest + 1, 2**63 - 1, None], build_cutoff
    )
    assert actual == [at("0001-01-01T17:30:00"), None, None, None]


def test_calendar_handles_daylight_saving_time(spark):
    berlin_calendar = Calendar("Europe/Berlin", CutoffBoundary.START_OF_DAY)
    timestamps = [
        at("2024-03-30T00:00:00") + timedelta(minutes=30 * step) for step in range(150)
    ]
    local_dates = evaluate_expressions(
        spark, "TIMESTAMP", timestamps, lambda ts: local_date(ts, berlin_calendar.zone)
    )
    assert local_dates == [
        ts.astimezone(ZoneInfo(berlin_calendar.zone)).date() for ts in timestamps
    ]
    cutoffs = evaluate_expressions(
        spark,
        "INT",
        [1, 6],
        lambda months: berlin_calendar.months_cutoff(
            F.lit(at("2024-07-15T00:00")), months
        ),
    )
    assert cutoffs == [at("2024-05-31T22:00:00"), at("2023-12-31T23:00:00")]


def test_parses_retention_periods_and_uses_default_for_invalid_input(spark):
    valid = {
        "2.9": 2,
        " 4 ": 4,
        "1e1": 10,
        "+5": 5,
        "07": 7,
        "8.": 8,
        ".1e1": 1,
        "1e19": None,
    }
    invalid = [
        None,
        "",
        " ",
        "0",
        "-1",
        ".5",
        "abc",
        "3d",
        "0x10",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "６",
        "4\n",
    ]
    actual = evaluate_expressions(
        spark,
        "STRING",
        [*valid, *invalid],
        lambda text: effective_period(parse_period(text), F.lit(False)),
    )
    assert actual == [*valid.values(), *[6] * len(invalid)]


def test_parses_force_flag(spark):
    cases = {
        "1": True,
        "true": True,
        "TRUE": True,
        "0": False,
        "yes": False,
        "true ": False,
        "": False,
        None: False,
    }
    assert evaluate_expressions(spark, "STRING", cases, is_forced) == list(
        cases.values()
    )


def test_archive_name_matches_in_python_and_spark_and_can_be_parsed(spark):
    cutoff = at("2025-04-01T17:30")
    as_of = at("2025-09-30T17:35:00.000999")
    run_id = "00000000-0000-4000-8000-00000000000a"
    name = format_archive_name("my_table", cutoff, as_of, run_id)
    assert name == f"my_table_archive_until_2025-04_1759253700000_{run_id}.csv"

    def build_archive_name(timestamp):
        return archive_name_column(
            F.lit("my_table"), F.lit(cutoff), timestamp, F.lit(run_id)
        )

    assert evaluate_expressions(
        spark, "TIMESTAMP", [as_of], build_archive_name, iso_text
    ) == [(name, iso_string(as_of))]
    parsed, parsed_uppercase = evaluate_expressions(
        spark, "STRING", [name, name.upper()], archive_name_pieces
    )
    assert list(parsed.values()) == [
        "my_table",
        "2025-04",
        at("2025-09-30T17:35:00"),
        run_id,
    ]
    assert parsed_uppercase is None


def test_doubles_round_trip_without_scientific_notation(spark):
    rng = random.Random(1)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(2_000))
    finite_doubles = [number for number in random_doubles if abs(number) < float("inf")]
    texts = evaluate_expressions(spark, "DOUBLE", finite_doubles, float_text)
    assert [float(text) for text in texts] == finite_doubles
    assert not any("E" in text for text in texts)
    cases = {
        10.0: "10",
        0.00025: "0.00025",
        -12345678.5: "-12345678.5",
        1e10: "10000000000",
        0.0: "0",
    }
    assert evaluate_expressions(spark, "DOUBLE", cases, float_text) == list(
        cases.values()
    )


def test_decimal_cells_preserve_precision_without_trailing_zeros(spark):
    texts = ["0.000000012345678901234567890123", "100", "10.5", "0", "-0.01"]
    data_type = DataType.fromDDL("DECIMAL(38,30)")
    assert (
        evaluate_expressions(
            spark,
            "DECIMAL(38,30)",
            map(Decimal, texts),
            lambda value: to_cell_text(value, data_type),
        )
        == texts
    )


@pytest.mark.parametrize(
    ("data_type", "texts"),
    [
        ("BIGINT", ["", "1.0", " 1", "1e3", "9223372036854775808", "１"]),
        ("DECIMAL(4,2)", ["n/a", "100", "1,5", "1 "]),
        ("BOOLEAN", ["TRUE", "t", "1", "yes"]),
        ("DATE", ["2024", "2024-5-2", "2024-02-30", "2024-01-01T00:00:00Z"]),
        (
            "TIMESTAMP",
            [
                "2024-01-01",
                "2024-01-01T00:00:00",
                "1/2/2024 10:00",
                "2024-01-01T25:00:00Z",
                "now",
            ],
        ),
    ],
)
def test_strict_parsing_returns_null_instead_of_coercing(spark, data_type, texts):
    assert set(
        evaluate_expressions(
            spark,
            "STRING",
            texts,
            lambda text: parse_value(text, DataType.fromDDL(data_type)),
        )
    ) == {None}


def test_extracts_and_validates_payload_keys(spark):
    cases = {
        '{"id": 9007199254740993}': ("ok", 9007199254740993),
        '{"x": {"id": 1}, "id": "-007"}': ("ok", -7),
        '{"id": null}': ("missing", None),
        '{"ID": 1}': ("missing", None),
        '[{"id": 1}]': ("missing", None),
        '{"id": 1.0}': ("invalid", None),
        '{"id": "null"}': ("invalid", None),
        '{"id": 9223372036854775808}': ("invalid", None),
    }
    assert evaluate_expressions(
        spark, "STRING", cases, payload_key_state, payload_key
    ) == list(cases.values())


def test_parses_payload_cells(spark):
    cases = {
        "10.50": "10.5",
        "100.00": "100",
        "1234567890123456789.12": "1234567890123456789.12",
        '"007"': "007",
        "true": "true",
        "null": None,
        '{"z": null, "a": [1, "é"]}': '{"a":[1,"é"],"z":null}',
    }
    payloads = [f'{{"v": {value}}}' for value in cases]
    assert evaluate_expressions(
        spark, "STRING", payloads, lambda payload: parse_payload_cells(payload)["v"]
    ) == list(cases.values())


@pytest.mark.parametrize("table", [TRANSACTIONS, REQUESTS])
def test_serialize_row_preserves_all_column_values(spark, awkward_dir, table):
    def to_json_value(value):
        if hasattr(value, "astimezone"):
            return value.astimezone(ZoneInfo("UTC")).isoformat(timespec="microseconds")
        if isinstance(value, float):
            return Decimal(repr(value))
        return value.isoformat() if hasattr(value, "isoformat") else value

    df = load(spark, awkward_dir, table)
    for row in df.withColumn("payload", serialize_row(df.schema)).toArrow().to_pylist():
        payload = json.loads(row.pop("payload"), parse_float=Decimal)
        assert payload == {name: to_json_value(value) for name, value in row.items()}


def test_row_hash_distinguishes_null_positions(spark):
    rows = [
        ("a", None, None),
        (None, "a", None),
        ("a", "", None),
        ("a", None, []),
        ("a", None, [None]),
    ]
    rows += [(None, None, ["a", None]), (None, None, [None, "a"])]
    df = create_local_dataframe(spark, rows, "x STRING, y STRING, z ARRAY<STRING>")
    assert df.select(hash_row(df.schema)).distinct().count() == len(rows)
