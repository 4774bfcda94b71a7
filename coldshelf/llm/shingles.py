"""Word shingles, their global orderings, and the per-document profiles used by the Jaccard join's filters.

Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle width yields a
single shingle of all its words, and a text with no words yields none.

Prefix filtering is correct under any shingle ordering, but prunes best when rare shingles come first. Frequencies are
estimated from two fixed-size sketches of hashed counts over the whole corpus. The three orderings are:

1. boilerplate last, then by the frequency of the shingle's rarest word;
2. boilerplate last, then random;
3. fully random.
"""

import functools
import hashlib
import itertools
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from coldshelf.llm.frames import Batches, map_batches, values_of
from coldshelf.llm.hashing import mix64, hash_words

PARITY_WORDS = 8

_SKETCH_SIZE = 2**20
_SKETCH_SLICES = 512
_LEVEL_BITS = 6
_PROFILES_PER_BATCH = 2_048
_PROFILE_SCHEMA = (
    "doc_id BIGINT, size BIGINT, digest BINARY, parity ARRAY<BIGINT>, fine_parity ARRAY<BIGINT>, "
    "prefix ARRAY<BIGINT>, other_prefixes ARRAY<ARRAY<INT>>"
)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of a text as tuples of unhashed words."""
    words = _split_words(text)
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def build_shingle_profiles(
    texts_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build the shingle-set profile used by the Jaccard join for each row of ``doc_id`` and binary ``text``.

    A profile holds the set's ``size``, a ``digest``, its ``prefix`` under the first ordering, its ``other_prefixes``
    and a ``parity`` bitmap. Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound
    on the size of the sets' symmetric difference. ``fine_parity`` is the same bitmap with a power-of-two length that
    grows with the set, which long texts need. Shingles are identified by 64-bit hashes here.
    """
    levels_bc = texts_df.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(texts_df, width)
    )

    def build_profiles(batches: Batches):
        for batch in batches:
            rows = zip(
                values_of(batch["doc_id"]), values_of(batch["text"]), strict=True
            )
            profiles = (
                (doc_id, *_build_profile(text, width, threshold, *levels_bc.value))
                for doc_id, text in rows
            )
            for chunk in itertools.batched(profiles, _PROFILES_PER_BATCH):
                yield zip(*chunk, strict=True)

    return map_batches(texts_df, build_profiles, _PROFILE_SCHEMA)


def _build_profile(
    text: bytes,
    width: int,
    threshold: Fraction,
    word_levels: np.ndarray,
    shingle_levels: np.ndarray,
) -> tuple:
    word_hashes = hash_words(_split_words(text))
    shingles, positions = np.unique(
        _hash_shingles(word_hashes, width), return_index=True
    )
    min_word_level = functools.reduce(
        np.minimum, _shifted_views(word_levels[_sketch_index(word_hashes)], width)
    )[positions].astype(np.uint64)
    boilerplate_bits = shingle_levels[_sketch_index(shingles)].astype(np.uint64) << (
        64 - _LEVEL_BITS
    )
    rehashed = mix64(shingles)
    orderings = (
        boilerplate_bits
        | min_word_level << (64 - 2 * _LEVEL_BITS)
        | shingles >> 2 * _LEVEL_BITS,
        boilerplate_bits | rehashed >> _LEVEL_BITS,
        mix64(rehashed),
    )
    prefix_length = len(shingles) - math.ceil(threshold * len(shingles)) + 1
    prefix, *other_prefixes = (
        np.sort(ranks)[:prefix_length].copy() for ranks in orderings
    )
    num_bits = max(64 * PARITY_WORDS, 2 << len(shingles).bit_length())
    fine_parity = np.packbits(
        np.bincount(rehashed.view(np.int64) & (num_bits - 1), minlength=num_bits) & 1
    ).view(np.int64)
    return (
        len(shingles),
        hashlib.sha256(shingles).digest()[:16],
        np.bitwise_xor.reduce(fine_parity.reshape(-1, PARITY_WORDS)),
        fine_parity,
        prefix.view(np.int64),
        [ranks.astype(np.int32) for ranks in other_prefixes],
    )


def _estimate_frequency_levels(
    texts_df: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two log-scale levels per sketch bucket: the word count, and the shingle count above the noise floor."""

    def build_partial_sketch(batches: Batches):
        counts = np.zeros((2, _SKETCH_SIZE), np.float32)
        for batch in batches:
            for text in values_of(batch["text"]):
                word_hashes = hash_words(_split_words(text))
                counts[0][_sketch_index(word_hashes)] += 1
                counts[1][_sketch_index(_hash_shingles(word_hashes, width))] += 1
        yield np.arange(_SKETCH_SLICES), [
            part.tobytes() for part in counts.reshape(_SKETCH_SLICES, -1)
        ]

    def merge_sketches(batches: Batches):
        totals = defaultdict(float)
        for batch in batches:
            for index, counts in zip(*map(values_of, batch.columns), strict=True):
                totals[index] += np.frombuffer(counts, np.float32).astype(np.float64)
        yield list(totals), [
            counts.astype(np.float32).tobytes() for counts in totals.values()
        ]

    schema = "slice BIGINT, counts BINARY"
    sketch = np.zeros((_SKETCH_SLICES, 2 * _SKETCH_SIZE // _SKETCH_SLICES))
    partial_sketches_df = map_batches(
        texts_df.select("text"), build_partial_sketch, schema
    )
    for index, counts in map_batches(
        partial_sketches_df.repartition("slice"), merge_sketches, schema
    ).collect():
        sketch[index] = np.frombuffer(counts, np.float32)
    word_counts, shingle_counts = sketch.reshape(2, _SKETCH_SIZE)
    noise_floor = np.median(shingle_counts)
    excess = np.maximum(shingle_counts - noise_floor, 0) // (
        5 * math.sqrt(noise_floor + 1)
    )
    return np.frexp(word_counts)[1].astype(np.uint8), np.frexp(excess)[1].astype(
        np.uint8
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    return functools.reduce(
        lambda acc, x: mix64(acc) + x, _shifted_views(word_hashes, width)
    )


def _shifted_views(word_values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return one view per shingle position, where view ``i`` holds the value of every shingle's ``i``-th word."""
    width = max(1, min(width, len(word_values)))
    return [
        word_values[shift : len(word_values) - width + 1 + shift]
        for shift in range(width)
    ]


def _sketch_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_SKETCH_SIZE - 1)
