"""Find near-duplicate document pairs and groups with an exact Jaccard self-join on word shingles.

The join uses prefix filtering: under any global ordering, two similar sets share a shingle in their prefixes.
Candidate pairs come from buckets of documents that share a prefix shingle under the first ordering. They must also
share one under every other ordering (Rong et al., TKDE 2013), and are then verified against the original text. None
of the filters produces false negatives.

To avoid generating every pair in a large group of duplicates, groups are found in three steps:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare each bucket's members with a single pivot. This takes linear work and connects most groups.
3. In buckets that still span several groups, compare the remaining cross-group pairs in tiles of bounded size.

When the pairs themselves are requested, step 2 is skipped so that the tiled comparison finds all of them.
"""

import functools
import operator
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldshelf.functions.columns import chunk_number, is_true, evaluate_once, total
from coldshelf.llm.frames import (
    MaterializeFn,
    wrap_rows,
    text_bytes,
    unwrap_rows,
    values_of,
    working_tables,
)
from coldshelf.llm.repeats import FingerprintArrays, find_repeated_fingerprints
from coldshelf.llm.shingles import PARITY_WORDS, build_shingle_profiles, shingle_set
from coldshelf.operators.components import connected_components
from coldshelf.operators.windows import salted_join, with_group_aggregate
from coldshelf.sources.scratch import materialize

TILE_SIDE = 512

_FILTER_WORDS = 2**20
_LOOK_BACK = 4


class SimilarPairs(NamedTuple):
    """The full result of a self-join, with exact duplicates collapsed into equivalence classes.

    ``members`` holds each row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same shingle
    set. ``pairs`` holds the ``similarity`` of each pair of matching classes, ``low`` and ``high``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows in the same class or a matching class."""
        class_sizes = self.members.groupBy("class_id").agg(
            F.count("class_id").alias("rows")
        )
        symmetric_pairs = self.pairs.select(
            F.stack(F.lit(2), "low", "high", "high", "low").alias("class_id", "partner")
        )
        neighbour_sizes = salted_join(
            symmetric_pairs, class_sizes, ["class_id"], F.col("partner")
        ).select("partner", "rows")
        counts = (
            class_sizes.union(neighbour_sizes)
            .groupBy("class_id")
            .agg((F.sum("rows") - 1).alias("n_links"))
        )
        with_counts = salted_join(
            self.members, counts, ["class_id"], F.col("doc_id"), "left"
        )
        return with_counts.select(
            *self.members.columns, F.coalesce("n_links", F.lit(0)).alias("n_links")
        )


def find_similar_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents match when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``, compared using integer arithmetic. Texts are never truncated.

    A null text or one without words has no shingles and matches nothing. A row with a null id also matches nothing,
    and its component is null. Rows with a duplicate id are all returned and share the matches of all their texts.
    Other columns are ignored. Empty input produces empty output.
    """
    with _self_join(docs, width, threshold, tile_side) as (profiles, join):
        sizes = profiles.select("doc_id", F.col("size").alias("n_shingles"))
        groups = _with_component(sizes, join.roots()).withColumnRenamed(
            "component", "component_id"
        )
        return materialize(groups, "groups")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, tile_side: int = TILE_SIDE
) -> SimilarPairs:
    """Return all matching pairs of distinct shingle sets, and each row's equivalence class of identical sets.

    Matches are defined as in :func:`find_similar_groups`. The number of pairs is quadratic in the size of a
    near-duplicate group, so prefer that function when only group membership is needed.

    A row with no shingles or a null id has a null class and no matches. Texts that share an id are compared
    separately and reported under that id with their highest similarity. Other columns are ignored. Empty input
    produces empty output.
    """
    with _self_join(docs, width, threshold, tile_side) as (profiles, join):
        with_canonical_ids = profiles.join(
            join.copies.distinct(), ["doc_id", "digest"], "left"
        )
        class_id = F.when(F.col("size") > 0, F.coalesce("first", "doc_id"))
        members = with_canonical_ids.select(
            "doc_id", F.col("size").alias("n_shingles"), class_id.alias("class_id")
        )
        return SimilarPairs(
            materialize(members, "members"), materialize(join.links(), "pairs")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_similar_groups` group, with all its columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    doc_id = F.col("doc_id")
    duplicates = find_similar_groups(docs, width, threshold).filter(
        doc_id != F.col("component_id")
    )
    # Partition rows with a null id by their text hash, so that they do not all land in one task.
    partition_key = F.coalesce(doc_id.cast("long"), F.xxhash64("digest"))
    keyed = wrap_rows(
        docs, "doc_id", F.sha2(text_bytes(), 256).alias("digest")
    ).withColumn("place", partition_key)
    is_duplicate = (F.col("place") == F.col("dropped_id")) & doc_id.isNotNull()
    retained = keyed.join(
        duplicates.select(doc_id.alias("dropped_id")), is_duplicate, "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("place", "doc_id", "digest").orderBy("doc_id")
    )
    return unwrap_rows(
        retained.withColumn("repeat", row_number).filter(F.col("repeat") == 1)
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """The stages of one self-join. Candidate and verified pairs are rows of two ids, ``low`` and ``high``."""

    texts: DataFrame
    profiles: DataFrame
    width: int
    threshold: Fraction
    tile_side: int
    keep: MaterializeFn

    @functools.cached_property
    def copies(self) -> DataFrame:
        """The ``doc_id`` and ``digest`` of each duplicate shingle set, with the set's smallest id as ``first``."""
        digests = self.profiles.select("doc_id", "digest")
        with_canonical_ids = with_group_aggregate(
            digests, "first", F.col("doc_id"), F.min, ["digest"], "doc_id"
        )
        return self.keep(with_canonical_ids.filter(F.col("doc_id") != F.col("first")))

    def roots(self) -> DataFrame:
        """Return the ``root`` of each ``node`` that is not the smallest id in its component."""
        postings = self.keep(self._postings())
        roots = connected_components(
            self._verified(self._pivot_pairs(postings)).drop("similarity"), self.keep
        )
        cross_edges = self._verified(
            self._crossing_pairs(_with_component(postings, roots))
        ).drop("similarity")
        return connected_components(
            roots.union(cross_edges).union(self.copies.select("doc_id", "first")),
            self.keep,
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct shingle sets, with their ``similarity``."""
        ungrouped = self.keep(self._postings()).withColumn("component", F.col("doc_id"))
        verified = self._verified(self._crossing_pairs(ungrouped))
        return verified.groupBy("low", "high").agg(
            F.max("similarity").alias("similarity")
        )

    def _postings(self) -> DataFrame:
        """Return ``token``, ``doc_id`` and ``position`` for shingles in the first prefix of more than one set."""
        maybe_duplicates, non_duplicates = (
            _bloom_filter_join(self.profiles, self.copies, how)
            for how in ("left_semi", "left_anti")
        )
        deduplicated = non_duplicates.unionByName(
            maybe_duplicates.join(self.copies, ["doc_id", "digest"], "left_anti")
        )
        estimated_count = self.profiles.agg(
            total(F.col("size") * float(1 - self.threshold) + 1)
        ).first()[0]
        postings = find_repeated_fingerprints(
            deduplicated.select("doc_id", "prefix"),
            _prefix_fingerprints,
            int(estimated_count),
        )
        return postings.toDF("token", "doc_id", "position")

    def _pivot_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each bucket member with the bucket's pivot.

        The pivot is the member with the fewest shingles rarer than the bucket's own, so it is the most representative.
        As in the tiled comparison, pairs whose sizes or parity bits differ too much are filtered out.
        """
        with_pivots = with_group_aggregate(
            postings,
            "pivot",
            F.struct("position", "doc_id"),
            F.min,
            ["token"],
            "doc_id",
        )
        pairs = self.keep(
            _distinct_pairs(with_pivots, F.col("doc_id"), F.col("pivot.doc_id"))
        )
        return self._passing(
            pairs,
            F.struct("size", F.lit(0).alias("position"), "parity"),
            self._within_reach(),
        )

    def _crossing_pairs(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs that share a bucket but are in different components.

        At least one document of each pair is outside the bucket's largest component, so only those form the tile rows.
        A document is pruned if it has too few shingles from this position on to match even the bucket's smallest set.
        A pair is only needed at its first common shingle, so it is skipped if the look-back finds an earlier one.
        """
        largest_component = F.max(F.struct("count", "component"))
        member_count = F.sum("count")
        buckets = (
            postings.join(
                self.profiles.groupBy("doc_id").agg(F.min("size").alias("size")),
                "doc_id",
            )
            .groupBy("token", "component")
            .agg(F.count("*").alias("count"), F.min("size").alias("size"))
            .groupBy("token")
            .agg(
                largest_component["component"].alias("main"),
                F.min("size").alias("smallest"),
                chunk_number(
                    member_count - largest_component["count"], self.tile_side
                ).alias("rows"),
                chunk_number(member_count, self.tile_side).alias("columns"),
            )
        )
        multi_component_postings = salted_join(
            postings, buckets.filter(F.col("rows") > 0), ["token"], F.col("doc_id")
        )
        can_match = self._is_enough(
            F.col("size") - F.col("position"), F.col("size") + F.col("smallest")
        )
        candidates = multi_component_postings.join(
            self.profiles.select("doc_id", "size", "parity"), "doc_id"
        ).filter(can_match)
        prefix_window = Window.partitionBy("doc_id").orderBy("position", "token")
        previous_tokens = F.array(
            *(
                F.lag("token", offset).over(prefix_window)
                for offset in range(1, _LOOK_BACK + 1)
            )
        )
        entries = self.keep(
            candidates.withColumn(
                "earlier", F.array_remove(previous_tokens, F.col("token"))
            )
        )

        def assign_tiles(
            rows: DataFrame, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            hashed = rows.withColumn(
                hash_axis, F.pmod(F.xxhash64("doc_id"), F.col(hash_axis))
            )
            return hashed.withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(replicate_axis) - 1)),
            )

        non_main_entries = assign_tiles(
            entries.filter(F.col("component") != F.col("main")), "rows", "columns"
        ).alias("one")
        pairs = non_main_entries.join(
            assign_tiles(entries, "columns", "rows").alias("other"),
            ["token", "rows", "columns"],
        )
        is_new = ~is_true(F.arrays_overlap("one.earlier", "other.earlier"))
        cross_pairs = pairs.filter(
            (F.col("one.component") != F.col("other.component"))
            & self._within_reach()
            & is_new
        )
        return self.keep(
            _distinct_pairs(cross_pairs, F.col("one.doc_id"), F.col("other.doc_id"))
        )

    def _within_reach(self) -> Column:
        """Check whether ``one`` and ``other`` can meet the threshold if their first common shingle is at ``position``."""
        total_size = F.col("one.size") + F.col("other.size")
        max_overlap = F.least(
            F.col("one.size") - F.col("one.position"),
            F.col("other.size") - F.col("other.position"),
        )
        word_indices = range(PARITY_WORDS)
        bit_diffs = (
            F.bit_count(F.col("one.parity")[i].bitwiseXOR(F.col("other.parity")[i]))
            for i in word_indices
        )
        return self._is_enough(max_overlap, total_size) & self._is_close(
            functools.reduce(operator.add, bit_diffs), total_size
        )

    def _pass_other_orders(self) -> Column:
        """Check that ``one`` and ``other`` pass the remaining orderings' prefix filters and the fine parity filter."""
        prefix_overlaps = F.zip_with(
            "one.other_prefixes", "other.other_prefixes", F.arrays_overlap
        )
        distance = _hamming_distance(
            F.col("one.fine_parity"), F.col("other.fine_parity")
        )
        return F.array_min(prefix_overlaps) & self._is_close(
            distance, F.col("one.size") + F.col("other.size")
        )

    def _is_close(self, distance: Column, total_size: Column) -> Column:
        return self._is_enough(F.floor((total_size - distance) / 2), total_size)

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets whose sizes sum to ``total_size`` meet the threshold with the given ``overlap``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (denominator + numerator) >= total_size * numerator

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Apply the remaining filters to materialized ``pairs`` and return verified matches with their ``similarity``."""
        pairs = self._passing(
            pairs,
            F.struct("size", "other_prefixes", "fine_parity"),
            self._pass_other_orders(),
        )
        if pairs.isEmpty():
            return pairs.withColumn("similarity", F.lit(None).cast("double"))
        similarity = F.arrow_udf(
            _make_jaccard_verifier(self.width, self.threshold), "double"
        )("one", "other")
        with_texts = _attach_pair_values(pairs, self.texts.toDF("doc_id", "value"))
        return with_texts.select(
            "low", "high", evaluate_once(similarity).alias("similarity")
        ).filter(F.isnotnull("similarity"))

    def _passing(self, pairs: DataFrame, value: Column, predicate: Column) -> DataFrame:
        """Filter materialized ``pairs`` by a ``predicate`` on both profiles' ``value``, and materialize the result."""
        if pairs.isEmpty():
            return pairs
        values = self.profiles.select("doc_id", value.alias("value"))
        return self.keep(
            _attach_pair_values(pairs, values).filter(predicate).select("low", "high")
        )


@contextmanager
def _self_join(
    docs: DataFrame, width: int, threshold: float, tile_side: int
) -> Iterator[tuple[DataFrame, _SimilarityJoin]]:
    """Yield the profiles of all rows and a join over those that can match. Working tables are dropped on exit."""
    if width < 1 or tile_side < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and tile_side must be at least 1, and the threshold above 0 and at most 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    with working_tables(docs.sparkSession, "jaccard") as materialize_fn:
        profiles = materialize_fn(build_shingle_profiles(texts, width, threshold_ratio))
        valid_profiles = profiles.filter(
            F.col("doc_id").isNotNull() & (F.col("size") > 0)
        )
        yield profiles, _SimilarityJoin(
            texts, valid_profiles, width, threshold_ratio, tile_side, materialize_fn
        )


def _attach_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add each document's ``value`` to its pairs as ``one`` and ``other``, shuffling ``values`` only once."""
    endpoints = pairs.withColumn("doc_id", F.explode(F.array("low", "high")))
    joined = salted_join(
        endpoints,
        _bloom_filter_join(values, endpoints, "left_semi"),
        ["doc_id"],
        F.struct("low", "high"),
    )
    one, other = (
        F.collect_set(F.when(F.col("doc_id") == F.col(side), F.col("value")))
        for side in ("low", "high")
    )
    pair_values = joined.groupBy("low", "high").agg(
        one.alias("one"), other.alias("other")
    )
    return pair_values.withColumn("one", F.explode("one")).withColumn(
        "other", F.explode("other")
    )


def _hamming_distance(one: Column, other: Column) -> Column:
    """Return the Hamming distance between two bitmaps, after XOR-folding the longer to the length of the shorter."""
    length = F.least(F.size(one), F.size(other))

    def xor_fold(words: Column, start: Column) -> Column:
        indices = F.sequence(start, F.size(words) - 1, length)
        return F.aggregate(
            indices,
            F.lit(0).cast("long"),
            lambda acc, index: acc.bitwiseXOR(words[index]),
        )

    def add_word_distance(acc: Column, index: Column) -> Column:
        return acc + F.bit_count(
            xor_fold(one, index).bitwiseXOR(xor_fold(other, index))
        )

    return F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0), add_word_distance)


def _bloom_filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id`` against a Bloom filter of ``keys``, without shuffling ``rows``.

    False positives are possible. The broadcast never exceeds ``_FILTER_WORDS`` rows, so with hundreds of millions
    of ids the filter saturates and matches every row.
    """
    id_hash = F.xxhash64("doc_id")
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, F.lit(64)).cast("int")
    )
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("word")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        how,
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = rows.join(roots.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _distinct_pairs(rows: DataFrame, one: Column, other: Column) -> DataFrame:
    ordered = rows.filter(one != other).select(
        F.least(one, other).alias("low"), F.greatest(one, other).alias("high")
    )
    return ordered.distinct()


def _prefix_fingerprints(batch: pa.RecordBatch) -> FingerprintArrays:
    lengths = batch["prefix"].value_lengths().to_numpy()
    positions = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)
    return batch["prefix"].flatten().to_numpy(), doc_ids, positions.astype(np.int32)


def _make_jaccard_verifier(width: int, threshold: Fraction):
    """Build a function that returns the Jaccard similarities of two text arrays, with nulls below the threshold."""

    def compute_similarity(one: bytes, other: bytes) -> float | None:
        left_shingles = shingle_set(one, width)
        right_shingles = shingle_set(other, width)
        overlap = len(left_shingles & right_shingles)
        union_size = len(left_shingles) + len(right_shingles) - overlap
        return (
            overlap / union_size
            if overlap > 0 and overlap >= threshold * union_size
            else None
        )

    def verify_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_similarity, values_of(left_texts), values_of(right_texts)),
            pa.float64(),
        )

    return verify_batch
