"""Select a table's expired rows, split them into batches and check that deleting them by key is safe."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from coldshelf.functions.columns import chunk_number, column, is_true, total
from coldshelf.functions.dates import as_instant, timestamp_literal
from coldshelf.operators.staged import SOURCE_KEY
from coldshelf.operators.windows import Ranking, numbered

BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Expiry:
    """A table's key, retention timestamp column and cutoff. Rows strictly older than the cutoff expire.

    Rows with a null timestamp never expire, and nothing expires without a cutoff. Timestamps without a time
    zone are treated as UTC.
    """

    key: str | tuple[str, ...]
    time_col: str
    cutoff: datetime | None

    def key_value(self) -> Column:
        """Return the key as a single column. A composite key becomes a struct that is null if any part is null."""
        if isinstance(self.key, str):
            return column(self.key)
        key_cols = [column(name) for name in self.key]
        return F.when(
            reduce(and_, (key_col.isNotNull() for key_col in key_cols)),
            F.struct(*key_cols),
        )

    def key_field(self, df: DataFrame) -> StructField:
        """Return the name and type of :meth:`key_value`."""
        name = self.key if isinstance(self.key, str) else "_".join(self.key)
        return StructField(name, self.keys(df).schema[0].dataType)

    def time(self, df: DataFrame) -> Column:
        """Return the retention timestamp as an instant."""
        return as_instant(column(self.time_col), df.schema[self.time_col].dataType)

    def is_expired(self, df: DataFrame) -> Column:
        """Return whether a row is expired. The predicate is never null, and it and its negation support pushdown."""
        if self.cutoff is None:
            return F.lit(False)
        time = column(self.time_col)
        return time.isNotNull() & (
            time
            < timestamp_literal(self.cutoff, like=df.schema[self.time_col].dataType)
        )

    def expired(self, df: DataFrame) -> DataFrame:
        """Return the expired rows."""
        return df.filter(self.is_expired(df))

    def kept(self, df: DataFrame) -> DataFrame:
        """Return the unexpired rows."""
        return df.filter(~self.is_expired(df))

    def keys(self, df: DataFrame) -> DataFrame:
        """Select the key of each row as ``SOURCE_KEY``."""
        return df.select(self.key_value().alias(SOURCE_KEY))

    def with_keys_in(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the rows whose key matches a ``SOURCE_KEY`` in ``keys``. Duplicate keys do not duplicate rows."""
        return self._match(df, keys, "left_semi")

    def with_keys_not_in(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the rows that :meth:`with_keys_in` excludes."""
        return self._match(df, keys, "left_anti")

    def _match(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        # A runaway run lists the same keys many times, so deduplicate them before the shuffle.
        distinct_keys = keys.select(F.col(SOURCE_KEY).alias("_listed_key")).distinct()
        return df.join(distinct_keys, self.key_value() == F.col("_listed_key"), how)


def validate_batch_size(batch_size: int) -> None:
    """Reject batch sizes below 1, which would never produce the partial batch that signals the end."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")


def first_batch_keys(
    df: DataFrame, expiry: Expiry, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the ``batch_size`` lowest keys among the expired rows. Only the key and time columns are read."""
    validate_batch_size(batch_size)
    keys = expiry.keys(expiry.expired(df))
    return (
        Ranking(keys, F.col(SOURCE_KEY))
        .numbered("position", batch_size)
        .drop("position")
    )


def first_batch_rows(
    df: DataFrame, expiry: Expiry, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the expired rows with the lowest keys, including all columns."""
    return expiry.with_keys_in(
        expiry.expired(df), first_batch_keys(df, expiry, batch_size)
    )


def with_batches(df: DataFrame, key: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add 1-based ``row_no`` and ``batch_no`` columns in key order. Only the last batch can be partial."""
    validate_batch_size(batch_size)
    return numbered(df, "row_no", key).withColumn(
        "batch_no", chunk_number(F.col("row_no"), batch_size)
    )


def check_key_safety(df: DataFrame, expiry: Expiry) -> DataFrame:
    """Return a one-row summary of whether deleting by key would remove exactly the expired rows.

    It counts expired rows with a null key, keys duplicated among expired rows, and unexpired rows that
    share a key with an expired row.
    """
    per_key = df.groupBy(expiry.key_value().alias("key")).agg(
        F.count_if(expiry.is_expired(df)).alias("expired"), F.count("*").alias("rows")
    )
    has_key = F.col("key").isNotNull()
    expired_count = F.col("expired")
    counts = per_key.agg(
        total(expired_count).alias("expired_rows"),
        total(F.when(~has_key, expired_count)).alias("null_key_rows"),
        F.count_if(has_key & (expired_count > 1)).alias("repeated_keys"),
        total(
            F.when(has_key & (expired_count > 0), F.col("rows") - expired_count)
        ).alias("collateral_rows"),
    )
    violation_count = (
        F.col("null_key_rows") + F.col("repeated_keys") + F.col("collateral_rows")
    )
    return counts.withColumn("safe", is_true(violation_count == 0))


def find_unstaged_keys(df: DataFrame, expiry: Expiry, staged: DataFrame) -> DataFrame:
    """Return the distinct keys of expired rows that are missing from ``staged``.

    This uses an aggregation because Spark repeats an anti join for each branch of a union, such as a table and its
    appended rows. A small branch gets few tasks, which then have to hold all the staged keys.
    """
    sources = {
        "staged": staged.select(SOURCE_KEY),
        "expired": expiry.keys(expiry.expired(df)),
    }
    per_key = (
        union_with_label(sources, "side")
        .groupBy(SOURCE_KEY)
        .agg(F.every(F.col("side") == "expired").alias("late"))
    )
    return per_key.filter("late").select(SOURCE_KEY)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, prepending a ``label_col`` column with each row's source table name.

    Duplicates are preserved, and missing columns are filled with nulls.
    """
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
