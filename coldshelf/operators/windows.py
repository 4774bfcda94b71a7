"""Skew-resistant row numbers, running totals and group aggregates.

A plain window sends a whole group to one task. Here each group is split into buckets, the buckets are
pre-aggregated, and only those small partial aggregates pass through a window over the group. The input is read
twice, once for the aggregates, which need few columns. Grouping columns must not be null.
"""

import bisect
import functools
import itertools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldshelf.functions.columns import column, sql_literal
from coldshelf.session import parallelism

RANGE_BUCKET = "_slab"
SALT = "_salt"

_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 65_536
_SAMPLES_PER_BUCKET = 32


def get_bucket_count(df: DataFrame) -> int:
    """Return the number of buckets needed to give every task a few."""
    return min(_BUCKETS_PER_TASK * parallelism(df.sparkSession), _MAX_BUCKETS)


def assign_range_bucket(df: DataFrame, value: Column) -> Column:
    """Return a bucket id that is non-decreasing in ``value`` and splits ``df`` into evenly sized ranges.

    The boundaries are sample quantiles in the value's own type, so gaps and outliers do not matter and strings and
    structs work like numbers. They are fixed before the shuffle, so a retried task assigns every row to the same
    bucket.
    """
    values_df = df.select(value.alias("value"))
    value_col = F.col("value")
    fraction = min(
        1.0, get_bucket_count(df) * _SAMPLES_PER_BUCKET / max(1, values_df.count())
    )
    entry = F.struct(
        value_col,
        sql_literal(value_col, values_df.schema["value"].dataType).alias("literal"),
    )
    (sorted_sample,) = (
        values_df.sample(fraction, seed=0)
        .agg(F.sort_array(F.collect_list(entry))["literal"])
        .first()
    )
    return search_boundaries(
        value,
        list(dict.fromkeys(sorted_sample[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET])),
    )


def search_boundaries(value: Column, boundaries: Sequence[str]) -> Column:
    """Count the ``boundaries`` (ascending SQL literals) that are at most ``value``, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.expr(f"array({', '.join(boundaries)})")
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, index + stride) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), search_step)


def build_range_filter(df: DataFrame, *col_names: str) -> Column:
    """Build a predicate that bounds each column by its min and max in ``df``, as literals to allow file skipping."""
    types = [df.schema[name].dataType for name in col_names]
    min_max = (
        sql_literal(fn(name), dtype)
        for name, dtype in zip(col_names, types, strict=True)
        for fn in (F.min, F.max)
    )
    ranges = zip(
        col_names,
        itertools.batched(map(F.expr, df.agg(*min_max).first()), 2),
        strict=True,
    )
    return functools.reduce(
        operator.and_, (F.col(name).between(*bounds) for name, bounds in ranges)
    )


def bigint_array_literal(values: Sequence[int]) -> Column:
    """Build a BIGINT array literal in a single call, regardless of its length."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


class Ranking:
    """A global ordering of ``df`` by a ``key`` of any type. Construction reads only the keys."""

    def __init__(self, df: DataFrame, key: Column):
        self._rows = df.withColumn(RANGE_BUCKET, assign_range_bucket(df, key))
        self._key = key
        bucket_sizes = dict(self._rows.groupBy(RANGE_BUCKET).count().collect())
        ordered_sizes = (
            bucket_sizes.get(bucket, 0)
            for bucket in range(max(bucket_sizes, default=0) + 1)
        )
        *self._rows_before, self.size = itertools.accumulate(ordered_sizes, initial=0)

    def numbered(self, output_col: str, limit: int | None = None) -> DataFrame:
        """Return all rows, or the first ``limit``, with a 1-based row number. Later buckets are not shuffled."""
        bucket_row_number = F.row_number().over(
            Window.partitionBy(RANGE_BUCKET).orderBy(self._key)
        )
        row_number = (
            bigint_array_literal(self._rows_before)[F.col(RANGE_BUCKET)]
            + bucket_row_number
        )
        if limit is None:
            return self._rows.withColumn(output_col, row_number).drop(RANGE_BUCKET)
        pruned_df = self._rows.filter(
            F.col(RANGE_BUCKET) < bisect.bisect_left(self._rows_before, limit)
        )
        return (
            pruned_df.withColumn(output_col, row_number)
            .filter(F.col(output_col) <= limit)
            .drop(RANGE_BUCKET)
        )


def with_range_bucket(df: DataFrame, value: Column | str) -> DataFrame:
    """Add the ``RANGE_BUCKET`` column for an ordering whose leading sort key is ``value``."""
    return df.withColumn(
        RANGE_BUCKET,
        assign_range_bucket(df, F.col(value) if isinstance(value, str) else value),
    )


def with_running_total(
    bucketed_df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``amount`` within each group. Requires the ``RANGE_BUCKET`` column."""
    bucket_keys = [*within, RANGE_BUCKET]
    offset_window = (
        Window.partitionBy(*within)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum(amount).alias("_offset"))
        .withColumn(
            "_offset", F.coalesce(F.sum("_offset").over(offset_window), F.lit(0))
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.join(offsets_df, bucket_keys, "left")
        .withColumn(output_col, F.col("_offset") + F.sum(amount).over(running_window))
        .drop("_offset")
    )


def with_row_number(
    bucketed_df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based BIGINT row number within each group. Requires the ``RANGE_BUCKET`` column."""
    return with_running_total(bucketed_df, output_col, F.lit(1), order_by, within)


def numbered(
    df: DataFrame, output_col: str, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``key``."""
    return with_row_number(with_range_bucket(df, key), output_col, [key], within).drop(
        RANGE_BUCKET
    )


def with_salt(df: DataFrame, salt_by: Column) -> DataFrame:
    """Add the ``SALT`` column, which spreads a large group across all tasks and is deterministic across retries."""
    return df.withColumn(
        SALT, F.pmod(F.xxhash64(salt_by), F.lit(parallelism(df.sparkSession)))
    )


def with_group_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    agg_func: Callable[[Column], Column],
    within: Sequence[str],
    salt_by: str,
) -> DataFrame:
    """Add ``agg_func(value)`` computed over each row's whole group, where ``agg_func`` is sum, min or max.

    Large groups are salted with the hash of ``salt_by``, a column that varies within the group.
    """
    salted_df = with_salt(df, F.col(salt_by))
    salted_keys = [*within, SALT]
    aggregates_df = (
        salted_df.groupBy(*salted_keys)
        .agg(agg_func(value).alias(output_col))
        .withColumn(
            output_col, agg_func(F.col(output_col)).over(Window.partitionBy(*within))
        )
    )
    return salted_df.join(aggregates_df, salted_keys, "left").drop(SALT)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``skewed_df``, which may have a hot key, to ``lookup_df``, which has few rows per key.

    Each lookup row is replicated only to the salts that occur for its key, so rare keys incur no replication.
    """
    salted_df = with_salt(skewed_df, salt_by)
    salted_keys = [*join_keys, SALT]
    salted_lookup_df = (
        salted_df.select(*salted_keys).distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, salted_keys, how).drop(SALT)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row by ``order_by`` for each key, plus any extra aggregates over that key's rows.

    Partial aggregation runs before the shuffle, so even a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*map(column, value_cols)), F.struct(*order_by)).alias(
        "_latest"
    )
    return (
        df.groupBy(*map(column, keys))
        .agg(latest, *extra_aggs)
        .select("*", "_latest.*")
        .drop("_latest")
    )
