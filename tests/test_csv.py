"""Tests for the CSV dialect and exports, checked against a reference parser and Python's csv module."""

import json
from itertools import product

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coldshelf.functions.csv_text import join_cells, split_cells
from coldshelf.operators.archive_store import validate_files, explode_records
from coldshelf.plans.exports import export_by_month, export_payloads
from coldshelf.sources.folders import RunFolder
from coldshelf.sources.scratch import create_local_dataframe
from tests.awkward_tables import TEXTS
from tests.small_table import EXPIRY, create_df
from tests.support import at, list_csv_parts, read_csv_rows, collect_tuples

EDGE_CASE_TEXT = st.text(
    alphabet=list("\",\n\r\\ \t#'`.aA\x00\ufeff\u2028é🍜"), max_size=5
)


def parse_csv_reference(text):
    """Parse CSV text into records. Return None if the quoting is invalid or the trailing LF is missing."""
    records, cells, cell, state = [], [], "", "start"
    for character in text:
        if state == "quoted":
            state, cell = (
                ("closed", cell) if character == '"' else ("quoted", cell + character)
            )
        elif character in ",\n":
            cells, cell, state = [*cells, cell], "", "start"
            if character == "\n":
                records, cells = [*records, cells], []
        elif character == '"' and state != "bare":
            state, cell = "quoted", cell + ('"' if state == "closed" else "")
        elif character == '"' or state == "closed":
            return None
        else:
            state, cell = "bare", cell + character
    return records if state == "start" and not cells else None


def staged(spark, payloads):
    return create_local_dataframe(
        spark, list(enumerate(map(json.dumps, payloads))), "id BIGINT, payload STRING"
    )


def test_validation_and_parsing_match_reference_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a",\n', repeat=length)
    ]
    files_df = create_local_dataframe(
        spark, [(text, text) for text in texts], "file_id STRING, csv_text STRING"
    )
    actual = {}
    for row in explode_records(files_df).orderBy("record_no").collect():
        _, records = actual.setdefault(
            row.file_id, (row.verdict, [row.header] if row.verdict == "sound" else None)
        )
        if row.record_no:
            records.append(row.cells)

    for text in texts:
        records = parse_csv_reference(text)
        field_counts_match = records and all(
            len(record) == len(set(records[0])) for record in records
        )
        assert actual[text] == (
            ("sound", records)
            if field_counts_match
            else ("uneven" if records else "malformed", None)
        ), text


def test_large_files_and_cells_do_not_cause_stack_overflow(spark):
    text = 'id,memo\n1,"' + 'x""\n' * 500_000 + '"\n' + "2,y\n" * 300_000
    files_df = create_local_dataframe(
        spark, [(0, text)], "file_id INT, csv_text STRING"
    )
    assert collect_tuples(validate_files(files_df)) == [(0, "sound", 2, 300_001, 0)]


def test_join_and_split_cells_round_trip(spark):
    records = [[left or "", right or ""] for left, right in product(TEXTS, repeat=2)]
    df = create_local_dataframe(
        spark, [(record,) for record in records], "cells ARRAY<STRING>"
    )
    assert df.filter(
        split_cells(join_cells(F.col("cells"))) != F.col("cells")
    ).isEmpty()


def test_header_is_union_of_payload_fields(spark, folder):
    payloads = [
        {"id": 1, "b": "x"},
        {"id": 2, "B": True, "n": None},
        [3],
        {"id": 3, "a.b": "p,q", "b": "a\rb"},
    ]
    archive = export_payloads(
        staged(spark, payloads), RunFolder(folder, "out", "run"), single_file=True
    )
    (part,) = list_csv_parts(archive.path)
    assert (
        part.read_bytes()
        == b'B,a.b,b,id,n\n,,x,1,\ntrue,,,2,\n,,,,\n,"p,q","a\rb",3,\n'
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@settings(
    max_examples=20,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(
            EDGE_CASE_TEXT, st.none() | EDGE_CASE_TEXT, min_size=1, max_size=3
        ),
        min_size=1,
        max_size=6,
    )
)
@example([{"only": None}, {"only": ""}, {"only": " "}, {"only": "#"}])
@example([{text or "": text for text in TEXTS[:-1]}])
def test_arbitrary_strings_round_trip_through_export(spark, folder, payloads):
    archive = export_payloads(
        staged(spark, payloads), RunFolder(folder, "out", "run"), single_file=True
    )
    header = sorted({name for payload in payloads for name in payload})
    records = [[payload.get(name) or "" for name in header] for payload in payloads]
    (part,) = list_csv_parts(archive.path)
    assert parse_csv_reference(part.read_bytes().decode()) == [header, *records]

    parsed_csv = archive.read_numbered()
    assert [
        [cell or "" for cell in row[1:]]
        for row in collect_tuples(
            parsed_csv.rows.select("record_no", *parsed_csv.cells())
        )
    ] == records


def test_all_short_strings_round_trip_through_export(spark, folder):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a",\n\r\x00\\ #', repeat=length)
    ]
    payloads = [{"a": text, "b": text} for text in texts]
    archive = export_payloads(staged(spark, payloads), RunFolder(folder, "out", "run"))
    assert collect_tuples(archive.read("a STRING, b STRING")) == sorted(
        (text, text) for text in texts
    )


def test_part_file_names_preserve_record_order_and_retry_overwrites_files(
    spark, folder
):
    staged_df = staged(spark, [{"n": n} for n in range(50)]).repartition(5)
    for _ in range(2):
        archive = export_payloads(
            staged_df, RunFolder(folder, "out", "run"), records_per_file=7
        )
    parts = [read_csv_rows(part) for part in list_csv_parts(archive.path)]
    assert len(parts) >= 8
    assert all(part[0] == ["n"] for part in parts)
    assert [int(n) for part in parts for (n,) in part[1:]] == list(range(50))

    parsed_csv = archive.read_numbered()
    assert collect_tuples(
        parsed_csv.rows.select("record_no", parsed_csv.cell("n"))
    ) == [(n + 1, str(n)) for n in range(50)]
    assert archive.is_intact()
    list_csv_parts(archive.path)[3].unlink()
    assert not archive.is_intact()


def test_part_file_names_preserve_record_order_beyond_1000_files(spark, folder):
    staged_df = staged(spark, [{"n": n} for n in range(1_010)])
    archive = export_payloads(
        staged_df, RunFolder(folder, "out", "run"), records_per_file=1
    )
    assert [
        int(n)
        for part in list_csv_parts(archive.path)
        for (n,) in read_csv_rows(part)[1:]
    ] == list(range(1_010))


def test_empty_run_writes_no_file(spark, folder):
    archive = export_payloads(staged(spark, []), RunFolder(folder, "out", "run"))
    assert folder.names() == []
    assert archive.read("id BIGINT").isEmpty()


@pytest.mark.parametrize("per_file", [4, 5])
def test_monthly_export_fills_all_but_last_file_per_partition(spark, folder, per_file):
    keys_by_month = {
        "2025-01-01": list(range(0, 60, 3)),
        "2025-02-01": list(range(1, 10, 3)),
    }
    source_df = create_df(
        spark,
        [
            (key, at(f"{month}T00:00:00"), "a\nb")
            for month, keys in keys_by_month.items()
            for key in keys
        ],
    )
    for _ in range(2):
        manifest_df = export_by_month(
            source_df.repartition(3), EXPIRY, RunFolder(folder, "out", "run"), per_file
        )

    expected_files = {
        month: [keys[n : n + per_file] for n in range(0, len(keys), per_file)]
        for month, keys in keys_by_month.items()
    }
    for month, expected in expected_files.items():
        parts = [
            read_csv_rows(part)
            for part in list_csv_parts(f"{folder.path}/out/files/data_month={month}")
        ]
        assert all(part[0] == ["created_at", "id", "memo"] for part in parts)
        assert (
            sorted([int(record[1]) for record in part[1:]] for part in parts)
            == expected
        )
    assert collect_tuples(
        manifest_df.select(
            F.col("data_month").cast("string"),
            "file_no",
            "records",
            "first_id",
            "last_id",
        )
    ) == [
        (month, file_no, len(keys), keys[0], keys[-1])
        for month, expected in expected_files.items()
        for file_no, keys in enumerate(expected, start=1)
    ]
