"""Find duplicate fingerprints in a large, mostly unique collection.

An occurrence records that a ``fingerprint`` appears in an ``owner`` at a ``position``. Occurrences are shuffled as
packed arrays, which is much cheaper than one row each, and only the duplicates are expanded into rows.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coldshelf.llm.frames import Batches, map_batches
from coldshelf.llm.hashing import mix64
from coldshelf.session import parallelism

FingerprintArrays = tuple[np.ndarray, np.ndarray, np.ndarray]

_FINGERPRINTS_PER_TASK = 1_000_000
_BUCKET_SCHEMA = "bucket INT, fingerprints ARRAY<BIGINT>, owners ARRAY<BIGINT>, positions ARRAY<INT>, known ARRAY<BOOLEAN>"


def find_repeated_fingerprints(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], FingerprintArrays],
    expected_count: int,
) -> DataFrame:
    """Return the ``fingerprint``, ``owner`` and ``position`` of every occurrence of a duplicated fingerprint.

    ``fingerprint_fn`` returns those three arrays for a batch of ``df``, and ``expected_count`` estimates the total
    number of occurrences. When a fingerprint repeats within a batch, only one occurrence is sent to that
    fingerprint's partition, which avoids hot keys.
    """
    num_buckets = max(
        parallelism(df.sparkSession), math.ceil(expected_count / _FINGERPRINTS_PER_TASK)
    )
    bucketed_df = map_batches(
        df,
        lambda batches: (
            _bucket_fingerprints(fingerprint_fn(batch), num_buckets)
            for batch in batches
        ),
        _BUCKET_SCHEMA,
    )
    partitioned_df = bucketed_df.repartitionById(num_buckets, "bucket").drop("bucket")
    return map_batches(
        partitioned_df,
        _filter_repeated,
        "fingerprint BIGINT, owner BIGINT, position INT",
    )


def _bucket_fingerprints(occurrences: FingerprintArrays, num_buckets: int) -> list:
    fingerprints, owners, positions = occurrences
    is_known_duplicate, is_extra_copy = _duplicate_masks(fingerprints)
    partition_keys = np.where(is_extra_copy, owners + positions, fingerprints).view(
        np.uint64
    )
    bucket_ids = (mix64(partition_keys) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return [
        used_buckets,
        *(
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (*occurrences, is_known_duplicate)
        ),
    ]


def _filter_repeated(batches: Batches):
    if all_batches := list(batches):
        *occurrences, is_known_duplicate = (
            pc.list_flatten(column).to_numpy()
            for column in pa.Table.from_batches(all_batches).columns
        )
        is_duplicate = is_known_duplicate | _duplicate_masks(occurrences[0])[0]
        yield [values[is_duplicate] for values in occurrences]


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one occurrence of each."""
    order = np.argsort(values)
    tie_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_extra_copy = np.zeros(len(values), bool)
    is_extra_copy[order[tie_indices + 1]] = True
    is_duplicate = is_extra_copy.copy()
    is_duplicate[order[tie_indices]] = True
    return is_duplicate, is_extra_copy
