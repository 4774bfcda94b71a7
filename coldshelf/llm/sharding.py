"""Split documents into shards of nearly equal byte size using histogram sort (Kale and Krishnan, ICPP 1993).

Documents are ordered by a hash of their text, which interleaves sources and makes identical texts adjacent. Each pass
scans a narrow table of keys and sizes to count the exact bytes below a set of candidate keys, and the next pass refines
only the intervals with an unresolved splitter. The full documents are shuffled once, after all splitters are known.
"""

import bisect
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldshelf.llm.frames import wrap_rows, text_or_empty, unwrap_rows
from coldshelf.operators.windows import bigint_array_literal, search_boundaries
from coldshelf.session import parallelism
from coldshelf.sources.scratch import temporary

RECORD_OVERHEAD_BYTES = 8

_KEY_BITS = 62
_ID_BITS = 22
_PROBE_BITS = 6
_RANGE_BYTES = 256 * 2**20
# A large shard's tolerance can span many ranges, so splitter error is also capped at this fraction of one range.
_RANGE_TOLERANCE = 0.25


@dataclass(frozen=True, order=True)
class SplitCandidate:
    """A candidate split key, with the exact byte and row counts of all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


def shard_by_bytes(
    docs_df: DataFrame, shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add each document's ``size`` in bytes, zero-based ``shard``, and contiguous zero-based ``slot`` in that shard.

    A boundary deviates from its ideal offset by at most ``tolerance`` of a shard, or by half the document that
    straddles it. Identical texts are separated only when a boundary cannot be met otherwise. Each shard is sorted as
    several range partitions, so no task processes a whole shard.

    Null texts are treated as empty and null ids as ordinary ids. Rows with the same id and text share a shard but get
    distinct slots. Small inputs may leave some shards empty. Existing columns with the new names are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    keyed_df = wrap_rows(
        docs_df, "doc_id", _sort_key().alias("key"), size.alias("size")
    )
    with temporary(keyed_df.select("key", "size"), "shard-keys") as sizes_df:
        end = SplitCandidate(
            2**_KEY_BITS,
            *sizes_df.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first(),
        )
        ranges_per_shard = math.ceil(
            max(parallelism(docs_df.sparkSession), end.bytes_below / _RANGE_BYTES)
            / shards
        )
        tolerance_bytes = (
            min(tolerance, _RANGE_TOLERANCE / ranges_per_shard)
            * end.bytes_below
            / shards
        )
        splitters = find_splitters(
            sizes_df, end, shards * ranges_per_shard, tolerance_bytes
        )

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[index - index % ranges_per_shard]
        for index, offset in enumerate(row_offsets)
    ]
    range_window = Window.partitionBy("range").orderBy("key", "doc_id")
    sharded_df = (
        keyed_df.withColumn(
            "range", _range_index([splitter.key for splitter in splitters])
        )
        .repartitionById(len(row_offsets), "range")
        .withColumn("shard", F.floor(F.col("range") / ranges_per_shard).cast("int"))
        .withColumn(
            "slot",
            bigint_array_literal(slot_offsets)[F.col("range")]
            + F.row_number().over(range_window)
            - 1,
        )
    )
    return unwrap_rows(sharded_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`shard_by_bytes` to a new path as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes_df: DataFrame, end: SplitCandidate, num_ranges: int, tolerance_bytes: float
) -> list[SplitCandidate]:
    """Find the ``num_ranges - 1`` splitters that divide rows of ``key`` and ``size`` evenly by bytes.

    Each splitter is within ``tolerance_bytes`` of its target whenever such a split exists.
    """
    if not end.rows_below:
        return [end] * (num_ranges - 1)
    targets = [Fraction(end.bytes_below * i, num_ranges) for i in range(1, num_ranges)]
    candidates = [SplitCandidate(0, 0, 0), end]
    while True:
        splitters, unresolved = [], set()
        for target in targets:
            high_index = bisect.bisect_right(
                candidates, target, key=lambda candidate: candidate.bytes_below
            )
            low = candidates[high_index - 1]
            high = candidates[high_index]
            error_bytes, nearest = min(
                (target - low.bytes_below, low), (high.bytes_below - target, high)
            )
            splitters.append(nearest)
            if error_bytes > tolerance_bytes and high.key - low.key > 1:
                unresolved.add((low, high))
        if not unresolved:
            return splitters
        candidates = sorted(
            {*candidates, *_refine_candidates(sizes_df, sorted(unresolved))}
        )


def _refine_candidates(
    sizes_df: DataFrame, intervals: Sequence[tuple[SplitCandidate, SplitCandidate]]
) -> list[SplitCandidate]:
    """Split each interval into histogram bins and return a candidate at both ends of each bin's observed keys."""
    interval_id, key = F.col("stretch"), F.col("key")
    shifts = bigint_array_literal(
        [_bin_bits(low.key, high.key - 1) for low, high in intervals]
    )
    bins_df = (
        sizes_df.withColumn(
            "stretch", _range_index([low.key for low, _ in intervals]) - 1
        )
        .filter(
            key
            < F.get(
                bigint_array_literal([high.key for _, high in intervals]), interval_id
            )
        )
        .groupBy(
            "stretch",
            F.call_function("shiftright", key, shifts[interval_id].cast("int")),
        )
        .agg(F.min(key), F.max(key), F.sum("size"), F.count("*"))
    )
    cursors = [low for low, _ in intervals]
    candidates = []
    for index, _, min_key, max_key, bin_bytes, bin_rows in sorted(bins_df.collect()):
        start = SplitCandidate(
            min_key, cursors[index].bytes_below, cursors[index].rows_below
        )
        cursors[index] = SplitCandidate(
            max_key + 1, start.bytes_below + bin_bytes, start.rows_below + bin_rows
        )
        candidates += [start, cursors[index]]
    return candidates


def _bin_bits(min_key: int, max_key: int) -> int:
    """Return how many low key bits to drop when binning.

    Identical texts are split across bins only when the interval contains no other text.
    """
    is_single_text = min_key >> _ID_BITS == max_key >> _ID_BITS
    return max(
        (max_key - min_key).bit_length() - _PROBE_BITS,
        0 if is_single_text else _ID_BITS,
    )


def _sort_key() -> Column:
    text_hash = F.shiftrightunsigned(
        F.xxhash64(text_or_empty()), 64 - _KEY_BITS + _ID_BITS
    )
    return F.shiftleft(text_hash, _ID_BITS) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 64 - _ID_BITS
    )


def _range_index(keys: Sequence[int]) -> Column:
    return search_boundaries(F.col("key"), [f"{key}L" for key in keys])
