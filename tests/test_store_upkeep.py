"""What validation and compaction leave stored. The broken files are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from coldshelf.plans.store_upkeep import compact_archives, validate_archive_files
from coldshelf.queries.dataset import ARCHIVE_FILES, SCHEMAS
from coldshelf.sources.scratch import create_local_dataframe
from tests.small_table import OLD, RUN_TIME
from tests.support import at, collect_tuples


@pytest.fixture
def files(spark):
    rows = [
        ("old", "cold", "a", OLD, "id,amount\n1,1\n2,n/a\nx,3\n"),
        (
            "new",
            "cold",
            "b",
            RUN_TIME,
            "Amount,amount,at,id\n9,2.5,2024-01-31T17:30:00Z,1\n",
        ),
        ("cut", "cold", "c", RUN_TIME, 'id,amount\n1,"4'),
        ("none", "cold", "d", RUN_TIME, None),
    ]
    return create_local_dataframe(spark, rows, SCHEMAS[ARCHIVE_FILES])


def test_invalid_files_are_quarantined_with_validation_status(warehouse, files):
    validate_archive_files(
        files, warehouse.table("checks"), warehouse.table("quarantine")
    )
    assert collect_tuples(warehouse.table("quarantine").read()) == [
        ("cut", "malformed"),
        ("none", "empty"),
    ]


def test_compaction_preserves_all_cells_and_is_idempotent(warehouse, files):
    history_table = warehouse.table("history")
    rejects_table = warehouse.table("rejects")
    for _ in range(2):
        compact_archives(
            files,
            StructType.fromDDL("at TIMESTAMP, amount DECIMAL(9,2)"),
            "at",
            history_table,
            rejects_table,
        )
        assert collect_tuples(history_table.read_with_month()) == [
            (
                1,
                at("2024-01-31T17:30:00"),
                Decimal("2.5"),
                "new",
                [("Amount", "9")],
                "2024-02",
            ),
            (2, None, None, "old", [("amount", "n/a")], "undated"),
        ]
    assert collect_tuples(
        rejects_table.read().select("file_id", "problem", "record_no", "cells")
    ) == [
        ("cut", "malformed", None, None),
        ("none", "empty", None, None),
        ("old", "keyless", 3, ["x", "3"]),
    ]
