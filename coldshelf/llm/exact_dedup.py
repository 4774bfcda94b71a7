"""Exact deduplication that avoids shuffle skew by handling heavy hitters separately.

Each task builds a Misra-Gries summary of its digests. The merged summary contains every frequent digest; an exact
count confirms these and selects the id to keep for each. The result is broadcast, so their duplicates are resolved
map-side. The remaining rows are shuffled by digest, and no such group holds more than ``1 / counters`` of the rows.

Texts are duplicates if they are identical after ASCII lowercasing. The row with the largest ``doc_id`` is kept.
"""

import hashlib
import heapq
from collections import Counter
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldshelf.functions.columns import is_true
from coldshelf.llm.frames import (
    Batches,
    wrap_rows,
    map_batches,
    text_bytes,
    unwrap_rows,
    values_of,
)
from coldshelf.sources.scratch import materialize, create_local_dataframe, temporary

DEFAULT_COUNTERS = 8_192


def find_duplicate_groups(
    docs_df: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 text ``digest`` for every row.

    ``counters`` limits the size of the summaries and the broadcast; keep it above the number of shuffle partitions.

    A null text is treated as empty, and null ids rank last. Fully duplicated rows all count towards ``group_size``,
    and exactly one row per group is ``kept``. Other columns are ignored. Empty input returns no rows.
    """
    digests_df = materialize(
        docs_df.select(
            "doc_id", _text_digest(), F.monotonically_increasing_id().alias("row")
        ),
        "digests",
    )
    joined_df = digests_df.join(
        F.broadcast(find_heavy_hitters(digests_df, counters)), "digest", "left"
    )
    frequent_df = joined_df.filter(F.isnotnull("group_size"))
    rare_df = joined_df.filter(F.isnull("group_size"))

    # The row to keep may itself be duplicated any number of times, so break the tie with an aggregate.
    kept_rows_df = (
        frequent_df.filter(~_is_heavy_hitter_duplicate())
        .groupBy("digest")
        .agg(F.min("row").alias("kept_row"))
    )
    frequent_groups_df = frequent_df.join(
        F.broadcast(kept_rows_df), "digest"
    ).withColumn("kept", F.col("row") == F.col("kept_row"))
    window = Window.partitionBy("digest")
    rare_groups_df = rare_df.withColumns(
        {
            "keep_id": F.max("doc_id").over(window),
            "group_size": F.count("*").over(window),
            "kept": _rank_within_digest() == 1,
        }
    )
    columns = "doc_id", "keep_id", "group_size", "kept", "digest"
    return frequent_groups_df.select(*columns).union(rare_groups_df.select(*columns))


def drop_exact_duplicates(
    docs_df: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` keeps, preserving all columns regardless of their names."""
    with temporary(docs_df.select("doc_id", _text_digest()), "digests") as digests_df:
        heavy_hitters_df = find_heavy_hitters(digests_df, counters)
    joined_df = wrap_rows(docs_df, "doc_id", _text_digest()).join(
        F.broadcast(heavy_hitters_df), "digest", "left"
    )
    return unwrap_rows(
        joined_df.filter(~_is_heavy_hitter_duplicate())
        .withColumn("rank", _rank_within_digest())
        .filter(F.col("rank") == 1)
    )


def find_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Find duplicated digests that account for more than ``1 / (counters + 1)`` of the rows.

    Return at most ``counters`` rows of ``digest``, ``keep_id`` and ``group_size``.
    """

    def summarize_partition(batches: Batches):
        summary = misra_gries(
            (batch["digest"].to_pylist() for batch in batches), counters
        )
        yield list(summary), list(summary.values())

    merged_df = (
        map_batches(
            digests_df.select("digest"),
            summarize_partition,
            "digest BINARY, weight BIGINT",
        )
        .groupBy("digest")
        .sum()
    )
    candidates_df = (
        merged_df.orderBy(F.desc("sum(weight)"), "digest")
        .limit(counters)
        .select("digest")
    )
    verified_df = (
        digests_df.join(F.broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, digests_df.count() // (counters + 1)))
    )
    return create_local_dataframe(
        digests_df.sparkSession,
        verified_df.collect(),
        "digest BINARY, keep_id BIGINT, group_size BIGINT",
    )


def misra_gries(chunks: Iterable[Iterable[Hashable]], counters: int) -> Counter:
    """Build a summary of at most ``counters`` items, each undercounted by at most ``1 / (counters + 1)`` of the total."""
    summary = Counter()
    for chunk in chunks:
        summary.update(chunk)
        if len(summary) > counters:
            decrement = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    item: count - decrement
                    for item, count in summary.items()
                    if count > decrement
                }
            )
    return summary


def _text_digest() -> Column:
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.lower()).digest() for text in values_of(texts)],
            pa.binary(),
        )

    return F.arrow_udf(hash_texts, "binary")(text_bytes()).alias("digest")


def _is_heavy_hitter_duplicate() -> Column:
    return is_true(F.col("group_size") > 1) & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )


def _rank_within_digest() -> Column:
    return F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    )
