"""Legal holds: rows of ``hold_id, account_id, held_from, held_until`` that keep an account's data from expiring."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.dates import timestamp_literal
from coldshelf.operators.expiry import Expiry
from coldshelf.operators.sieve import split_by_bloom_filter
from coldshelf.operators.staged import SOURCE_KEY
from coldshelf.operators.windows import salted_join

ACCOUNT_COLUMN = "account_id"


def get_held_accounts(holds: DataFrame, as_of: datetime) -> DataFrame:
    """Return each account on hold at ``as_of``, with its count of active ``holds`` and their smallest ``hold_id``.

    A hold is active from ``held_from`` (inclusive) to ``held_until`` (exclusive), or indefinitely if that is null.
    """
    held_until = F.col("held_until")
    as_of_ts = timestamp_literal(as_of)
    active_holds = holds.filter(
        F.col(ACCOUNT_COLUMN).isNotNull()
        & (F.col("held_from") <= as_of_ts)
        & (held_until.isNull() | (held_until > as_of_ts))
    )
    return active_holds.groupBy(ACCOUNT_COLUMN).agg(
        F.count("*").alias("holds"), F.min("hold_id").alias("hold_id")
    )


def with_holds(
    df: DataFrame, holds: DataFrame, as_of: datetime, salt_by: Column
) -> DataFrame:
    """Add the ``holds`` count (0 if none) and ``hold_id`` for each row's account. The join is salted to handle skew.

    Only held rows and Bloom filter false positives are shuffled, but ``df`` is read three times, so materialize
    it first if it is expensive to compute.
    """
    held_accounts = get_held_accounts(holds, as_of)
    non_candidates, candidates = split_by_bloom_filter(
        df, F.col(ACCOUNT_COLUMN), held_accounts.select(ACCOUNT_COLUMN)
    )
    joined = salted_join(candidates, held_accounts, [ACCOUNT_COLUMN], salt_by, "left")
    return joined.unionByName(non_candidates, allowMissingColumns=True).fillna(
        {"holds": 0}
    )


def get_held_keys(
    df: DataFrame, expiry: Expiry, holds: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the keys of expired rows that are under an active hold."""
    expired = expiry.expired(df).select(
        expiry.key_value().alias(SOURCE_KEY), ACCOUNT_COLUMN
    )
    held_accounts = get_held_accounts(holds, as_of)
    candidates = split_by_bloom_filter(
        expired, F.col(ACCOUNT_COLUMN), held_accounts.select(ACCOUNT_COLUMN)
    ).candidates
    return salted_join(
        candidates, held_accounts, [ACCOUNT_COLUMN], F.col(SOURCE_KEY)
    ).select(SOURCE_KEY)
