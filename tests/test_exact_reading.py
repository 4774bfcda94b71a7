"""Numbers, times and result documents at the edges of their formats. The broken bodies are made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from coldshelf.functions.cells import parse_cell
from coldshelf.operators.outcomes import get_run_statuses
from coldshelf.operators.records import explode_payload_fields, build_csv_lines
from coldshelf.operators.staged import STAGING_SCHEMA
from coldshelf.plans.store_upkeep import compact_archives
from coldshelf.queries.dataset import ARCHIVE_FILES, RUN_RESULTS, SCHEMAS
from coldshelf.sources.scratch import create_local_dataframe
from tests.small_table import OLD
from tests.support import at, collect_tuples


def test_numbers_over_38_digits_avoid_scientific_notation(spark):
    payload = f'{{"a": 1{"0" * 39}, "b": 12345678.5{"0" * 31}, "c": "1.0E39", "d": -0.{"0" * 39}25}}'
    expected_cells = ["1" + "0" * 39, "12345678.5", "1.0E39", "-0." + "0" * 39 + "25"]
    staged_df = create_local_dataframe(
        spark, [(1, "run", payload, OLD)], STAGING_SCHEMA
    )
    assert collect_tuples(
        explode_payload_fields(staged_df).select("column_name", "cell")
    ) == list(zip("abcd", expected_cells, strict=True))
    assert collect_tuples(build_csv_lines(staged_df))[1] == (
        "run",
        1,
        ",".join(expected_cells),
    )


def test_json_injection_in_result_body_is_marked_unreadable(spark):
    valid_body = '{"executed":true}'
    bodies = [
        valid_body + suffix
        for suffix in (
            "",
            '],"x":[1',
            "]",
            ",{}",
            ',{"reason":"x"}]',
            '],"complete":true}',
        )
    ]
    results_df = create_local_dataframe(
        spark,
        [(str(n), 0, OLD, body) for n, body in enumerate(bodies)],
        SCHEMAS[RUN_RESULTS],
    )
    statuses = [
        status
        for _, status in collect_tuples(
            get_run_statuses(results_df).select("invocation", "status")
        )
    ]
    assert statuses == ["SUCCESS", *["UNREADABLE"] * 5]


def test_parses_timestamps_with_minute_precision(spark):
    cases = {
        "2024-01-01T10:00": None,
        "2024-01-01T10:00+06:30": at("2024-01-01T03:30:00"),
        "2024-01-01T10:00.5Z": None,
        "2025-04-01T17:30Z": at("2025-04-01T17:30:00"),
    }
    df = create_local_dataframe(spark, [(text,) for text in cases], "text STRING")
    assert (
        dict(
            collect_tuples(
                df.withColumn("time", parse_cell(F.col("text"), TimestampType()))
            )
        )
        == cases
    )


def test_compaction_preserves_raw_text_when_precision_is_lost(spark, warehouse):
    csv_text = "id,amount,at\n1,10.555,2024-01-01T00:00:00.1234567Z\n2,1.05500e1,2024-01-01T00:00:00.1234560Z\n"
    files_df = create_local_dataframe(
        spark, [("f", "cold", "f", OLD, csv_text)], SCHEMAS[ARCHIVE_FILES]
    )
    history_table = warehouse.table("history")
    schema = StructType.fromDDL("at TIMESTAMP, amount DECIMAL(9,2)")
    compact_archives(files_df, schema, "at", history_table, warehouse.table("rejects"))
    assert collect_tuples(
        history_table.read().select("id", "amount", "other_cells")
    ) == [
        (
            1,
            Decimal("10.56"),
            [("amount", "10.555"), ("at", "2024-01-01T00:00:00.1234567Z")],
        ),
        (2, Decimal("10.55"), []),
    ]
