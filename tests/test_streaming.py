"""Tests for the streaming jobs with late data, duplicate records and replayed micro-batches."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coldshelf.operators.staged import STAGING_SCHEMA
from coldshelf.queries.dataset import ARCHIVE_FILES, RUN_RESULTS, SCHEMAS
from coldshelf.sources.scratch import create_local_dataframe
from coldshelf.sources.staging import StagingTable
from coldshelf.streaming.alerts import FailureAlerts
from coldshelf.streaming.archive_index import ArchiveIndexer
from coldshelf.streaming.base import UpsertTable, read_inbox_stream
from coldshelf.streaming.changes import ChangeTracker
from coldshelf.streaming.staging import ContinuousStaging, RunawayRunMonitor
from tests.small_table import EXPIRED_KEYS, EXPIRY, OLD, ROWS, RUN_TIME, SCHEMA
from tests.support import at, collect_tuples, values


def ingest_rows(job, schema, rows):
    """Append rows to the job's inbox and run the job until all available input is processed."""
    inbox = job.root / "inbox"
    create_local_dataframe(inbox.spark, rows, schema).coalesce(1).write.mode(
        "append"
    ).parquet(inbox.path)
    job.drain(read_inbox_stream(inbox, schema))


def ingest_rows_with_restart(job, schema, rows, monkeypatch, sink, method_name):
    """Ingest rows, fail the job right after a write to the sink, then restart it to replay the micro-batch."""
    original_write = getattr(sink, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(sink, method_name, write_then_fail)
        ingest_rows(job, schema, rows)
    job.drain(read_inbox_stream(job.root / "inbox", schema))


def test_expired_rows_are_staged_exactly_once(folder, monkeypatch):
    staging = StagingTable(folder / "staging")
    job = ContinuousStaging(folder, staging, EXPIRY, "run", RUN_TIME)
    ingest_rows_with_restart(job, SCHEMA, ROWS[1:], monkeypatch, staging, "append")
    ingest_rows(job, SCHEMA, ROWS[:2])
    assert values(staging.read(), "source_id") == EXPIRED_KEYS


def test_staging_deduplicates_rows_within_micro_batch(folder):
    staging = StagingTable(folder / "staging")
    null_key_rows = [(None, OLD, "one"), (None, OLD, "another")]
    ingest_rows(
        ContinuousStaging(folder, staging, EXPIRY, "run", RUN_TIME),
        SCHEMA,
        [*ROWS, *null_key_rows] * 2 + [(4, OLD, "")],
    )
    assert values(staging.read(), "source_id") == [None, None, *EXPIRED_KEYS]


def test_late_change_does_not_override_newer_update_or_delete(folder, monkeypatch):
    schema = f"change_id BIGINT, changed_at TIMESTAMP, op STRING, {SCHEMA}"
    job = ChangeTracker(folder, EXPIRY)
    ingest_rows(
        job,
        schema,
        [(5, OLD, "delete", 1, OLD, "ignored"), (6, OLD, "update", 2, OLD, None)],
    )
    late_changes = [
        (3, RUN_TIME, "update", 1, OLD, "older"),
        (4, RUN_TIME, "update", 2, RUN_TIME, "older"),
    ]
    ingest_rows_with_restart(
        job, schema, late_changes * 2, monkeypatch, job.state, "upsert"
    )
    assert collect_tuples(job.state.read()) == [
        (1, 5, True, False, None, None),
        (2, 6, False, True, OLD, None),
    ]


def test_late_row_reassigns_key_to_earlier_window(folder, monkeypatch):
    first_window = at("2025-01-01T00:00:00")
    second_window = at("2025-01-01T00:05:00")
    job = RunawayRunMonitor(folder)
    ingest_rows(
        job,
        STAGING_SCHEMA,
        [
            (3, "a", '{"id": 1}', second_window),
            (4, "a", '{"id": 2}', second_window),
            (5, "a", "{}", second_window),
        ],
    )
    assert collect_tuples(job.read()) == [("a", second_window, 3, 2, False)]

    late_rows = [(1, "a", '{"id": 1}', at("2025-01-01T00:04:59.999999"))]
    ingest_rows_with_restart(
        job, STAGING_SCHEMA, late_rows, monkeypatch, job.counts, "upsert"
    )
    ingest_rows(job, STAGING_SCHEMA, [(2, "a", '{"id": 1}', first_window)])
    assert collect_tuples(job.read()) == [
        ("a", first_window, 2, 1, False),
        ("a", second_window, 3, 1, True),
    ]


def test_indexer_counts_replayed_file_once_and_quarantines_malformed_files(
    folder, monkeypatch
):
    job = ArchiveIndexer(folder)
    schema = SCHEMAS[ARCHIVE_FILES]
    ingest_rows(
        job,
        schema,
        [
            ("new", "cold", "n", RUN_TIME, "id\nx\n1\n1\n"),
            ("cut", "cold", "c", RUN_TIME, "id\n1"),
        ],
    )
    ingest_rows_with_restart(
        job,
        schema,
        [("old", "cold", "o", OLD, "id\n1\n")],
        monkeypatch,
        job.index,
        "upsert",
    )
    assert collect_tuples(job.index.read()) == [("cold", 1, RUN_TIME, "new", 3, 3)]
    assert collect_tuples(job.quarantine.read()) == [("cut", "cold", "c", "malformed")]


def test_duplicate_document_alerts_once(folder):
    failure_json = json.dumps(
        {
            "executed": True,
            "results": [{"ok": True}, {"table": "t", "error": "no room"}],
        }
    )
    job = FailureAlerts(folder)
    first_batch = [
        ("a", 1, RUN_TIME, failure_json),
        ("b", 1, RUN_TIME, failure_json[:-1]),
    ]
    ingest_rows(job, SCHEMAS[RUN_RESULTS], first_batch)
    ingest_rows(job, SCHEMAS[RUN_RESULTS], [*first_batch, ("c", 2, OLD, failure_json)])
    assert collect_tuples(job.alerts()) == [
        ("a", 2, 1, RUN_TIME, "t", "no room"),
        ("c", 2, 2, OLD, "t", "no room"),
    ]
    assert values(job.unreadable(), "invocation") == ["b"]
    assert "RocksDB" in Path(folder.path, "checkpoint", "offsets", "0").read_text()


def test_upserts_are_compacted_at_max_unmerged_threshold(spark, folder):
    state = UpsertTable(
        folder, lambda df: df.groupBy("id").sum("n").toDF("id", "n"), max_unmerged=2
    )
    for batch_id in (0, 1, 1, 2, 3, 4):
        state.upsert(spark.range(batch_id + 1).selectExpr("id", "1 AS n"), batch_id)
        assert collect_tuples(state.read()) == [
            (key, batch_id + 1 - key) for key in range(batch_id + 1)
        ]
        assert len(state.table.current().folders) <= 2
    assert len((folder / "data").names()) == 3


def test_follow_keeps_query_active_after_processing_available_input(folder):
    job = ChangeTracker(folder, EXPIRY)
    schema = f"change_id BIGINT, op STRING, {SCHEMA}"
    inbox = folder / "inbox"
    create_local_dataframe(
        folder.spark, [(1, "insert", 1, None, "a")], schema
    ).write.parquet(inbox.path)
    query = job.follow(
        read_inbox_stream(inbox, schema, files_per_batch=1), every="1 second"
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert values(job.state.read()) == [1]
