"""Change data capture (CDC) logs: full rows with an ``op`` and a ``change_id`` in commit order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.columns import column, is_true
from coldshelf.operators.sieve import split_by_bloom_filter
from coldshelf.operators.windows import latest_per_key

LAST_CHANGE = "last_change_id"


def is_delete() -> Column:
    """Return whether a change is a delete. Every other op is a full-row upsert."""
    return is_true(F.col("op") == "delete")


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest ``change_id`` for each key, regardless of arrival order."""
    return latest_per_key(changes, [key], ["change_id"])


def merge_changes(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    track: bool = False,
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply upserts and deletes to ``rows``. ``track`` adds a ``LAST_CHANGE`` column, which later merges maintain.

    A Bloom filter lets nearly all unchanged rows skip the shuffle. The rest are shuffled and passed to ``arrange``.
    """
    if track and LAST_CHANGE not in rows.columns:
        rows = rows.withColumn(LAST_CHANGE, F.lit(None).cast("long"))
    columns = [column(name) for name in rows.columns]
    upserts = (
        get_latest_changes(changes, key)
        .filter(~is_delete())
        .withColumn(LAST_CHANGE, F.col("change_id"))
    )
    changed_keys = changes.select(column(key))
    non_candidates, candidates = split_by_bloom_filter(rows, column(key), changed_keys)
    false_positives = candidates.join(changed_keys.distinct(), key, "left_anti")
    return non_candidates.union(
        arrange(false_positives.select(*columns).union(upserts.select(*columns)))
    )


def find_changed_rows(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the existing rows that the changes update or delete."""
    changed_keys = changes.select(column(key))
    return split_by_bloom_filter(rows, column(key), changed_keys).candidates.join(
        changed_keys.distinct(), key, "left_semi"
    )
