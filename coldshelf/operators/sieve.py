"""Pre-filter rows with a Bloom filter so that only candidate matches are shuffled for a join."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_MAX_WORDS = 2**20


class BloomFilterSplit(NamedTuple):
    """Two disjoint DataFrames that cover all input rows. Rows with equal keys are always in the same DataFrame."""

    ruled_out: DataFrame
    candidates: DataFrame


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> BloomFilterSplit:
    """Split rows into those whose ``key`` is definitely not in the single-column ``keys_df`` and possible matches.

    ``df`` is not shuffled: the keys are added to a broadcast Bloom filter, capped at ``_MAX_WORDS`` words. The false
    positive rate is about 1% for up to four million keys and rises beyond that, so candidates still need an exact
    join. Null is treated as a regular key.
    """
    lookup_df = keys_df.toDF("key")
    key_type, lookup_type = (
        side_df.schema[0].dataType.simpleString()
        for side_df in (df.select(key), lookup_df)
    )
    if key_type != lookup_type or "collate" in key_type:
        # Skip the filter: keys with different types or a collation can compare equal but hash differently.
        return BloomFilterSplit(df.limit(0), df)
    if not (key_count := lookup_df.count()):
        return BloomFilterSplit(df, df.limit(0))
    num_words = min(key_count // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index, bitmask = _place(F.col("key"), num_words)
    bloom_filter_df = F.broadcast(
        lookup_df.groupBy(word_index.alias("_sieve_word")).agg(
            F.bit_or(bitmask).alias("_sieve_bits")
        )
    )
    word_index, bitmask = _place(key, num_words)
    might_contain = (word_index == F.col("_sieve_word")) & (
        F.col("_sieve_bits").bitwiseAND(bitmask) == bitmask
    )
    return BloomFilterSplit(
        df.join(bloom_filter_df, might_contain, "left_anti"),
        df.join(bloom_filter_df, might_contain, "left_semi"),
    )


def _place(key: Column, num_words: int) -> tuple[Column, Column]:
    """Hash a key to the index of a 64-bit filter word and a mask of the three bits it sets in that word."""
    key_hash = F.xxhash64(key)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask1, mask2, mask3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return F.pmod(F.shiftright(key_hash, 18), F.lit(num_words)), mask1.bitwiseOR(
        mask2
    ).bitwiseOR(mask3)
