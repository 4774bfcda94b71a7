"""Shared scratch storage for working copies and reused intermediate results."""

import functools
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldshelf.sources.folders import Folder, RunFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path under the session's checkpoint directory, accessible to all executors."""
    return _get_scratch_root(spark) / f"{purpose}-{uuid.uuid4().hex}"


def write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing it to a Parquet table, which survives executor loss.

    The table is deleted when the enclosing :func:`scratch_scope` exits, or kept indefinitely if there is none.
    """
    if stack := _scope.get():
        return stack.enter_context(temporary(rows, purpose))
    return write_and_reload(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in a ``with`` block on exit. Results must be written inside the block."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


@contextmanager
def temporary(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the ``with`` block exits."""
    owner_id = uuid.uuid4().hex
    folder = RunFolder(
        _get_scratch_root(rows.sparkSession), f"{purpose}-{owner_id}", owner_id
    )
    folder.claim()
    try:
        yield write_and_reload(rows, folder / "rows")
    finally:
        folder.remove()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small driver-local DataFrame, such as one row per table or trigger, that needs no Spark task to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _get_scratch_root(spark: SparkSession) -> Folder:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _get_local_temp_dir().name
    return Folder(spark, root)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="coldshelf-", ignore_cleanup_errors=True)
