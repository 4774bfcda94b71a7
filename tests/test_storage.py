"""Tests for folders, tables and scratch space: writes are atomic and cleanup only removes owned data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coldshelf.errors import ConflictError, PolicyError, VerificationError
from coldshelf.sources.folders import RunFolder
from coldshelf.sources.ledger import Ledger
from coldshelf.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    create_local_dataframe,
    temporary,
)
from coldshelf.sources.store_files import read_archive_store
from coldshelf.sources.table import StoredTable, expect_row_count
from tests.small_table import create_df
from tests.support import collect_tuples, values


def test_write_note_does_not_overwrite(folder):
    folder.write_note("note", {"名": 1})
    with pytest.raises(ConflictError):
        folder.write_note("note", 2)
    assert folder.read_note("note") == {"名": 1}
    assert folder.names() == ["note"]


@pytest.mark.parametrize("action", [RunFolder.claim, RunFolder.reset, RunFolder.remove])
@pytest.mark.parametrize("name", ["unclaimed", "of_another_run", "file", ".", ".."])
def test_run_folder_does_not_modify_unowned_paths(folder, action, name):
    parent = folder / "parent"
    RunFolder(parent, "of_another_run", "other").claim()
    (parent / "unclaimed").write_note("precious", 1)
    parent.write_note("file", 1)
    paths_before = sorted(Path(folder.path).rglob("*"))
    with pytest.raises(ConflictError):
        action(RunFolder(parent, name, "mine"))
    assert sorted(Path(folder.path).rglob("*")) == paths_before


def test_remove_completes_interrupted_removal(folder):
    (folder / "out").write_note("leftover", 1)
    folder.write_note("_removing-out", "mine")
    RunFolder(folder, "out", "mine").remove()
    assert folder.names() == []


def test_reading_missing_table_raises_policy_error(folder):
    table = StoredTable(folder / "table", seed=(folder / "absent").path)
    assert not table.exists()
    with pytest.raises(PolicyError):
        table.read()


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, folder):
    table = StoredTable(folder)
    table.replace(spark.range(3))
    with pytest.raises(VerificationError):
        table.replace(spark.range(2), check=expect_row_count(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(2).filter(F.assert_true(F.col("id") == 0).isNull()))
    assert values(StoredTable(folder).read()) == [0, 1, 2]
    assert len((folder / "data").names()) == 1


def test_concurrent_write_raises_conflict_error(spark, folder):
    table = StoredTable(folder)
    table.replace(spark.range(1))
    base_version = table.current()
    StoredTable(folder).append(spark.range(1, 2))
    with pytest.raises(ConflictError):
        table.replace(spark.range(9), base=base_version)
    assert values(table.read()) == [0, 1]


def test_prune_preserves_seed_previous_version_and_data_from_other_writers(
    spark, folder
):
    seed_path = (folder / "seed").path
    spark.range(1).write.parquet(seed_path)
    StoredTable(folder / "table", seed_path).replace(spark.range(2))
    table = StoredTable(folder / "table", seed_path)
    for size in (3, 4, 5, 6):
        table.replace(spark.range(size))
    table.prune()

    history = list(StoredTable(folder / "table", seed_path).history())
    assert [version.number for version in history] == [5, 4, 3, 2, 1]
    assert table.superseded() == [
        f"file:{seed_path}",
        *history[4].folders,
        *history[1].folders,
    ]
    assert table.read(history[1]).count() == 5


def test_reclaim_deletes_only_owned_superseded_partitions(spark, folder):
    seed_path = (folder / "seed").path
    unowned_folder = folder / "table" / "data" / "notes"
    create_df(spark).write.parquet(seed_path)
    unowned_folder.write_note("precious", 1)
    StoredTable(folder / "table", seed_path).replace(create_df(spark))
    table = StoredTable(folder / "table", seed_path)
    table.replace(create_df(spark), by_month_of="created_at")
    table.rewrite(
        lambda df: df.filter("id NOT IN (1, 4)"),
        touching=table.read().filter("id IN (1, 4)"),
    )
    (previous_session_path,) = list(table.history())[-1].folders

    assert [path.rsplit("=", 1)[1] for path in table.reclaim()] == [
        "2025-03",
        "2025-04",
    ]
    assert table.reclaim() == []
    assert (table.read().count(), table.stored_rows()) == (4, 4 + 6)
    assert table.superseded() == [f"file:{seed_path}", previous_session_path]
    assert unowned_folder.read_note("precious") == 1


def test_uncommitted_write_is_superseded_only_after_another_commit(spark, folder):
    table = StoredTable(folder)
    uncommitted_folder = folder.qualified() / "data" / "00000001-killed"
    spark.range(1).write.parquet(uncommitted_folder.path)
    assert table.superseded() == []
    table.replace(create_df(spark), by_month_of="created_at")
    assert table.superseded() == [uncommitted_folder.path]


def test_partitioned_seed_with_schema_evolution_preserves_all_data(spark, folder):
    seed_path = (folder / "seed").path
    spark.sql("SELECT 1L AS id").write.parquet(f"{seed_path}/site=1")
    spark.sql("SELECT 2L AS id, 'x' AS added").write.parquet(f"{seed_path}/site=2")
    table = StoredTable(folder / "table", seed_path)
    table.append(spark.sql("SELECT 3L AS id, 'y' AS added, 3 AS site"))
    assert StoredTable(folder / "table", f"{folder.path}//seed/").superseded() == []
    table.rewrite(lambda df: df.filter("id > 1"))
    assert collect_tuples(table.read()) == [(2, "x", 2), (3, "y", 3)]


def test_writes_that_would_drop_a_column_are_rejected(spark, folder):
    table = StoredTable(folder)
    table.replace(create_df(spark))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(create_df(spark).drop("memo"))
    with pytest.raises(ValueError, match="by month"):
        table.replace(
            create_df(spark).withColumnRenamed("memo", "data_month"),
            by_month_of="created_at",
        )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary(spark.range(2), "short-lived") as df:
        assert values(df) == [0, 1]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*short-lived*"))


def test_materialized_tables_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        assert values(materialize(spark.range(2), "scoped")) == [0, 1]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*scoped*"))


def test_view_is_pinned_to_last_registered_version(spark, folder):
    table = StoredTable(folder)
    table.replace(create_df(spark), by_month_of="created_at")
    table.expose_as("things_now")
    table.replace(create_df(spark, []))
    assert collect_tuples(spark.table("things_now")) == collect_tuples(create_df(spark))
    table.expose_as("things_now")
    assert spark.table("things_now").isEmpty()


def test_scratch_data_is_written_under_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_ledger_appends_documents_and_omits_null_fields(spark, folder):
    ledger = Ledger(folder / "ledger")
    assert ledger.read().isEmpty()
    for invocation in ("a", "b"):
        ledger.append(
            create_local_dataframe(
                spark, [(invocation, None)], "invocation STRING, reason STRING"
            )
        )
    ledger.record("c", {"reason": None, "results": [{"ok": True, "error": None}]})
    assert values(ledger.read(), "body") == [
        '{"invocation":"a"}',
        '{"invocation":"b"}',
        '{"invocation":"c-1","results":[{"ok":true}]}',
    ]


def test_read_archive_store_handles_single_files_and_part_file_folders(folder):
    for name in (
        "top.csv",
        "cold/t/old rows.CSV",
        "cold/t/run.csv/part-00000-x.csv",
        "cold/t/notes.txt",
    ):
        Path(folder.path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder.path, name).write_bytes("id\né\r\n".encode())
    assert collect_tuples(read_archive_store(folder).drop("uploaded_at")) == [
        ("cold/t/old rows.CSV", "cold/t", "old rows.CSV", "id\né\r\n"),
        ("run.csv", "cold/t", "run.csv", "id\né\r\n"),
        ("top.csv", "", "top.csv", "id\né\r\n"),
    ]
