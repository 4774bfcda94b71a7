"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from coldshelf.sources.scratch import create_local_dataframe

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "rank",
    "size",
    "key",
    "range",
    "Shard",
    "slot",
    "cell",
    "tokens",
    "probability",
    "selected",
    "draw",
    "keep_id",
    "group_size",
    "kept",
    "quality_score",
    "secrets",
    "component_id",
    "n_shingles",
    "repeat",
    "owner",
    "start",
    "partition",
    "ids",
    "block",
    "score",
    "part",
    "formatted",
    "count",
    "a.b`c",
)

_SYLLABLES = "ka lo min ter sha ven ou ris tal é ber no qui dom ße ant el ix".split()
_FUNCTION_WORDS = "the of and to in a is it on as".split()


def create_documents_df(spark, rows, num_partitions: int = 3):
    """Create a DataFrame of ``(doc_id, text)`` rows, plus columns whose names conflict with the operators' own."""
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id BIGINT, text STRING").coalesce(
            num_partitions
        )
    )


def add_conflicting_columns(df):
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, about a third of which are common function words."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    """Generate random sentences grouped into paragraphs."""
    sentences = (
        " ".join(generate_words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def fail_first_task_attempt(df):
    """Return the same rows, but make each task fail its first attempt after emitting its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a task failure made up for the test")

    return df.mapInArrow(fail_once, df.schema)
