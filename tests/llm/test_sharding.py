"""Tests that shards are complete, have contiguous slots and are balanced by size."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from coldshelf.llm.queries import document_shards
from coldshelf.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpus import (
    create_documents_df,
    fail_first_task_attempt,
    read_table_rows,
)
from tests.support import get_physical_plan, collect_tuples, values


def validate_and_get_shard_sizes(sharded_df):
    """Assert that each shard's slots are contiguous from zero and return the total bytes per shard."""
    row_sizes_by_shard = defaultdict(list)
    for shard, slot, size in collect_tuples(sharded_df.select("shard", "slot", "size")):
        assert slot == len(row_sizes_by_shard[shard])
        row_sizes_by_shard[shard].append(size)
    return {shard: sum(row_sizes) for shard, row_sizes in row_sizes_by_shard.items()}


def test_shards_are_balanced_with_skewed_input_and_task_retries(spark):
    rng = random.Random(0)
    rows = [
        (n, "the same text again" if n % 3 == 0 else f"{n}" + "é" * rng.randint(0, 15))
        for n in range(20_000)
    ]
    shard_sizes = validate_and_get_shard_sizes(
        shard_by_bytes(
            fail_first_task_attempt(
                create_documents_df(spark, rows).select("doc_id", "text")
            ),
            5,
            0.001,
        )
    )
    target_size = sum(len(text.encode()) + 8 for _, text in rows) / 5
    assert sorted(shard_sizes) == [0, 1, 2, 3, 4]
    assert all(
        abs(size - target_size) <= 0.002 * target_size for size in shard_sizes.values()
    )


def test_shard_spans_multiple_partitions_with_loose_tolerance(spark):
    sharded_df = shard_by_bytes(
        create_documents_df(spark, [(n, f"{n:05d}") for n in range(8_000)]),
        shards=1,
        tolerance=0.5,
    )
    assert (
        max(values(sharded_df.groupBy(F.spark_partition_id()).count(), "count"))
        <= 1_500
    )


def test_sharding_handles_edge_cases(spark):
    rows = [(1, None), (2, ""), (None, "a"), (3, "é"), (3, "é"), (4, "x" * 500_000)]
    sharded_df = shard_by_bytes(create_documents_df(spark, rows), 24)
    assert set(validate_and_get_shard_sizes(sharded_df)) <= set(range(24))
    assert collect_tuples(sharded_df.select("doc_id", "size", "key")) == [
        (None, 9, "mine"),
        (1, 8, "mine"),
        (2, 8, "mine"),
        (3, 10, "mine"),
        (3, 10, "mine"),
        (4, 500_008, "mine"),
    ]


def test_part_files_sorted_by_name_preserve_slot_order(spark, tmp_path):
    write_shards(
        shard_by_bytes(
            create_documents_df(spark, [(n, str(n)) for n in range(500)]), 2
        ),
        str(tmp_path / "out"),
    )
    for shard in (0, 1):
        part_files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("part-*"))
        slots = [
            slot
            for part_file in part_files
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ]
        assert len(part_files) > 1 and slots == list(range(len(slots)))


def test_sample_report_uses_single_exchange(spark, sample_dir):
    report_df = document_shards(spark, sample_dir)
    assert get_physical_plan(report_df).count("Exchange") == 1
    encoded_docs = sorted(
        (doc_id, text.encode())
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_tuples(report_df.drop("shard", "slot")) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    ]
    shard_sizes = validate_and_get_shard_sizes(report_df)
    max_row_size = max(len(text) + 8 for _, text in encoded_docs)
    assert all(
        abs(shard_sizes[shard] - sum(shard_sizes.values()) / 24) <= max_row_size
        for shard in range(24)
    )


def test_empty_input(spark):
    assert shard_by_bytes(create_documents_df(spark, []), 24).isEmpty()
