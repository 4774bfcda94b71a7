"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldshelf.functions.columns import bind_once, total
from coldshelf.operators.windows import salted_join
from coldshelf.session import scoped_setting
from coldshelf.sources.scratch import temporary

Batches = Iterator[pa.RecordBatch]
MaterializeFn = Callable[[DataFrame], DataFrame]

MAX_LOOKUP_BYTES = 16 * 2**20

_ROW_OVERHEAD_BYTES = 64
_WORKING_SETTINGS = {
    # A materialized table survives executor loss, so its upstream shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A task allocates several times its batch size in off-heap intermediate arrays.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty(name: str = "text") -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan. Appending one sum at a time would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, index: value
            + F.coalesce(F.get(acc, index - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        strides = F.filter(
            F.lit([2**power for power in range(31)]),
            lambda stride: stride < F.size(values),
        )
        return F.aggregate(strides, values, scan_step)

    return bind_once(numbers, scan)


def wrap_rows(df: DataFrame, *derived: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct so that their names cannot collide with the ``derived`` columns."""
    return df.select(F.struct("*").alias("row"), *derived)


def unwrap_rows(df: DataFrame, *added: str) -> DataFrame:
    """Flatten the ``row`` struct and append the ``added`` columns, which replace any fields of the same name."""
    replaced_names = {name.lower() for name in added}
    original_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_names), *added
    )


def join_lookup(
    df: DataFrame, table: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left join ``df``, whose join key may be skewed, to a materialized lookup ``table`` with one row per key.

    Use a broadcast join if the table's estimated size is at most ``MAX_LOOKUP_BYTES``, and a salted join otherwise.
    """
    (size_bytes,) = table.agg(
        total(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    ).first()
    if size_bytes <= MAX_LOOKUP_BYTES:
        return df.join(F.broadcast(table), key, "left")
    return salted_join(df, table, [key], salt_by, "left")


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[Iterable]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each output batch as its columns, in lists or arrays."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in map(list, transform(batches)):
            if columns:
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def values_of(array: pa.Array) -> Iterator:
    """Iterate lazily over an Arrow array's values to avoid holding a second copy of the batch in memory."""
    return (value.as_py() for value in array)


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames in shared scratch storage, which is cleaned up on exit."""
    with ExitStack() as stack:
        for name, value in _WORKING_SETTINGS.items():
            stack.enter_context(scoped_setting(spark, name, value))
        yield lambda df: stack.enter_context(temporary(df, purpose))
