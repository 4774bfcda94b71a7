"""Minimizer-based anchors: a sparse sample of text positions, chosen so that identical windows share an anchor.

A window's anchor is its minimizer (Roberts et al., Bioinformatics 2004): among its first ``reach + 1`` positions,
the leftmost one whose byte n-gram has the lowest hash. An anchor's core is the ``window - reach`` bytes starting at
the anchor, which every window with that anchor contains. A window can only be a duplicate if its anchor's core is.

Texts are processed in blocks so that memory usage does not grow with text length.
"""

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.columns import total
from coldshelf.llm.frames import values_of
from coldshelf.llm.hashing import mix64
from coldshelf.llm.repeats import FingerprintArrays, find_repeated_fingerprints

_BLOCK_BITS = 16


def find_shared_anchors(texts_df: DataFrame, window: int, reach: int) -> DataFrame:
    """For each ``owner`` of a binary ``text``, return the ``anchors`` whose core occurs more than once.

    Periodic text has an anchor in every period, so a highly repetitive block emits only its distinct cores and is
    encoded as one entry: the bitwise complement of its start offset. Decode the result with :func:`expand_anchors`.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> FingerprintArrays:
        block_results = []
        for owner, text in zip(*map(values_of, batch.columns), strict=True):
            for block_start in range(0, len(text) - window + 1, 2**_BLOCK_BITS):
                core_hashes, positions = _find_block_anchors(
                    text, block_start, window, reach
                )
                if 2 * len(
                    distinct := _drop_consecutive_duplicates(np.sort(core_hashes))
                ) < len(core_hashes):
                    core_hashes = np.append(distinct, distinct[0])
                    positions = np.full(len(distinct) + 1, ~block_start)
                block_results.append(
                    (
                        core_hashes.view(np.int64),
                        np.full(len(core_hashes), owner),
                        positions.astype(np.int32),
                    )
                )
        return tuple(map(np.concatenate, zip(*block_results, strict=True)))

    eligible_df = texts_df.filter(F.length("text") >= window).select("owner", "text")
    estimated_anchors = (
        2 * eligible_df.agg(total(F.length("text"))).first()[0] // (reach + 2)
    )
    shared_df = find_repeated_fingerprints(
        eligible_df, fingerprint_batch, estimated_anchors
    )
    return shared_df.groupBy("owner").agg(
        F.sort_array(F.collect_set("position")).alias("anchors")
    )


def expand_anchors(
    text: bytes, anchors: np.ndarray, window: int, reach: int
) -> Iterator[int]:
    """Decode a text's ``anchors`` from :func:`find_shared_anchors` into distinct positions in ascending order."""
    blocks = (
        _find_block_anchors(text, ~entry, window, reach)[1].tolist()
        for entry in reversed(anchors[anchors < 0].tolist())
    )
    positions = heapq.merge(
        itertools.chain.from_iterable(blocks), anchors[anchors >= 0].tolist()
    )
    return (position for position, _ in itertools.groupby(positions))


def _find_block_anchors(
    text: bytes, block_start: int, window: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core fingerprints and anchor positions of the windows that start in one block."""
    core_size = window - reach
    block = text[block_start : block_start + 2**_BLOCK_BITS + window - 1]
    ngram_size = min(8, core_size)
    position_bits = _BLOCK_BITS + reach.bit_length()
    ngrams = np.ndarray(len(block), "<u8", block + bytes(7), strides=(1,)) << (
        64 - 8 * ngram_size
    )
    hashes = mix64(ngrams[: len(block) - core_size + 1])
    minimizers = hashes << position_bits | np.arange(len(hashes), dtype=np.uint64)
    for power in range(reach.bit_length()):
        minimizers = np.minimum(minimizers[: -(2**power)], minimizers[2**power :])
    positions = (_drop_consecutive_duplicates(minimizers) % 2**position_bits).astype(
        np.intp
    )
    offsets = np.array(
        [*range(0, core_size - ngram_size, ngram_size), core_size - ngram_size]
    )
    return (
        mix64(ngrams[positions[:, None] + offsets] + offsets.astype(np.uint64)).sum(
            axis=1
        ),
        block_start + positions,
    )


def _drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
