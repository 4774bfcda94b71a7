"""Exact substring deduplication using a sparse suffix array.

A window is a run of ``min_bytes`` bytes in one text. It is removed if the same bytes also occur earlier, either in a
document with a smaller id or at a lower offset in the same document. Sorting every suffix would shuffle many times the
size of the corpus, so only suffixes at anchor positions are sorted, which still finds every duplicate:

1. Identical windows have their anchor at the same offset. An anchor's core is the bytes that follow it in all of its
   windows. Only anchors whose core occurs more than once are retained.
2. Each anchor yields a segment: the bytes of the windows that start up to ``reach`` bytes before it. Segments are
   partitioned by core.
3. Hot cores (those with too many segments) are split. Duplicate segments are resolved by an aggregation, and the rest
   are bisected into segments with half the reach, whose longer cores distinguish them.
4. Each task sorts the suffixes at its anchors, and the reversed prefixes before them, by hash comparison. Two windows
   are identical when their segments share a long enough common prefix in both sort orders.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.llm.anchors import expand_anchors, find_shared_anchors
from coldshelf.llm.frames import (
    Batches,
    MaterializeFn,
    map_batches,
    text_bytes,
    values_of,
    working_tables,
)
from coldshelf.llm.suffix_sort import sort_suffixes
from coldshelf.operators.windows import with_group_aggregate
from coldshelf.session import parallelism
from coldshelf.sources.scratch import materialize, create_local_dataframe

SEGMENTS_PER_TASK = 100_000

_MIN_HOT_GROUP_SIZE = 1_000
_SEGMENTS_PER_BATCH = 50_000
_TEXTS_PER_BATCH = 1_024
_MAX_ID = 2**63 - 1
_SPAN_SCHEMA = "rank BIGINT, owner BIGINT, start INT, end INT"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, lead INT, bytes BINARY"


def remove_repeated_spans(
    docs_df: DataFrame, min_bytes: int = 100, segments_per_task: int = SEGMENTS_PER_TASK
) -> DataFrame:
    """Remove repeated spans, returning each row's ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    Spans are maximal runs of removed bytes, given as ``start`` and exclusive ``end``. Windows are matched against the
    original input and may overlap. A span boundary can fall inside a multi-byte character, so ``kept`` is binary. Each
    task sorts at most about ``segments_per_task`` suffixes at a time.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Null ids sort last. Different
    texts with the same id are ordered by hash; duplicate rows count as one document and get the same result. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    if min_bytes < 2 or segments_per_task < 1:
        raise ValueError("min_bytes must be at least 2 and pieces_per_task at least 1")
    doc_id = F.col("doc_id").cast("long")
    texts_df = docs_df.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("rank"),
        F.xxhash64(doc_id, text_bytes()).alias("owner"),
        text_bytes().alias("text"),
    )
    with working_tables(docs_df.sparkSession, "suffixes") as materialize_fn:
        spans_df = _find_repeated_spans(
            texts_df.drop("doc_id"), min_bytes, segments_per_task, materialize_fn
        )
        doc_spans_df = spans_df.groupBy("rank", "owner").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        doc_spans_df = materialize(doc_spans_df, "repeated-spans")
    schema = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
    return map_batches(
        texts_df.join(doc_spans_df, ["rank", "owner"], "left").select(
            "doc_id", "text", "spans"
        ),
        _strip_spans,
        schema,
    )


def _find_repeated_spans(
    texts_df: DataFrame,
    window: int,
    segments_per_task: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows."""
    reach = 2 ** ((2 * window // 3).bit_length() - 1) - 1
    anchored_df = texts_df.join(
        find_shared_anchors(texts_df, window, reach), "owner"
    ).select("rank", "owner", "text", "anchors")
    segments_df = materialize_fn(
        map_batches(
            anchored_df,
            functools.partial(_extract_segments, window=window, reach=reach),
            _SEGMENT_SCHEMA,
        )
    )
    sortable_dfs, duplicate_dfs = _split_hot_groups(
        segments_df.filter(F.col("lead").isNotNull()),
        window,
        reach,
        segments_per_task,
        materialize_fn,
    )
    partitioned_df = (
        functools.reduce(DataFrame.unionByName, sortable_dfs)
        .repartition("core")
        .sortWithinPartitions("core")
    )
    duplicate_windows_df = map_batches(
        partitioned_df,
        functools.partial(_find_duplicate_windows, window=window, reach=reach),
        _SPAN_SCHEMA,
    )
    span_dfs = [
        segments_df.filter(F.col("lead").isNull()),
        *duplicate_dfs,
        duplicate_windows_df,
    ]
    return functools.reduce(
        DataFrame.union, (df.select("rank", "owner", "start", "end") for df in span_dfs)
    )


def _split_hot_groups(
    segments_df: DataFrame,
    window: int,
    reach: int,
    segments_per_task: int,
    materialize_fn: MaterializeFn,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split skewed ``core`` groups, returning segments whose group fits in one task and exact-duplicate segments."""
    num_segments = segments_df.count()
    num_tasks = max(
        parallelism(segments_df.sparkSession),
        math.ceil(num_segments / segments_per_task),
    )
    max_group_size = min(
        segments_per_task, max(_MIN_HOT_GROUP_SIZE, num_segments // num_tasks)
    )
    sortable_dfs = []
    duplicate_dfs = []
    position = F.struct("rank", "owner", "start")
    while True:
        keyed_df = segments_df.withColumn(
            "core",
            F.xxhash64(F.col("bytes").substr(F.col("lead") + 1, F.lit(window - reach))),
        )
        # Safe to collect: each hot core holds a task's worth of segments, so there are at most about num_tasks of them.
        hot_cores = (
            keyed_df.groupBy("core")
            .count()
            .filter(F.col("count") > max_group_size)
            .select("core")
            .collect()
        )
        hot_cores_df = F.broadcast(
            create_local_dataframe(segments_df.sparkSession, hot_cores, "core BIGINT")
        )
        sortable_dfs.append(keyed_df.join(hot_cores_df, "core", "left_anti"))
        if not hot_cores:
            return sortable_dfs, duplicate_dfs
        first_seen_df = with_group_aggregate(
            keyed_df.join(hot_cores_df, "core"),
            "first",
            position,
            F.min,
            ["lead", "bytes"],
            "owner",
        )
        flagged_df = materialize_fn(
            first_seen_df.withColumn("is_copy", position != F.col("first")).drop(
                "first", "core"
            )
        )
        duplicate_dfs.append(flagged_df.filter("is_copy"))
        if not reach:
            return sortable_dfs, duplicate_dfs
        reach //= 2
        segments_df = _bisect_segments(
            flagged_df.filter(~F.col("is_copy")), window, reach
        )


def _bisect_segments(segments_df: DataFrame, window: int, reach: int) -> DataFrame:
    """Split each segment into two of the given ``reach``: one for windows near the anchor and one for the rest."""
    lead, size = F.col("lead"), F.length("bytes")

    def slice_segment(offset: Column, length: Column, new_lead: Column) -> Column:
        start = F.col("start") + offset
        content = F.col("bytes").substr(offset + 1, length)
        fields = {
            "start": start,
            "end": start + length,
            "lead": new_lead,
            "bytes": content,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    near_offset = F.greatest(lead - reach, F.lit(0))
    far_lead = lead - reach - 1
    near = slice_segment(near_offset, size - near_offset, lead - near_offset)
    far = slice_segment(F.lit(0), F.least(far_lead + window, size), far_lead)
    return segments_df.select("rank", "owner", F.inline(F.array(near, far))).filter(
        (lead >= 0) & (size >= window)
    )


def _extract_segments(batches: Batches, window: int, reach: int):
    """Yield each anchor's segment. Duplicates of recent segments are emitted directly as spans with a null ``lead``."""

    def extract_from_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        recent_segments = set()
        row_by_key = {
            doc_key: row
            for row, doc_key in enumerate(
                zip(values_of(batch["rank"]), values_of(batch["owner"]))
            )
        }
        for doc_key, row in sorted(row_by_key.items()):
            text, duplicate_spans = batch["text"][row].as_py(), []
            for anchor in expand_anchors(
                text, batch["anchors"][row].values.to_numpy(), window, reach
            ):
                start = max(0, anchor - reach)
                segment = anchor - start, text[start : anchor + window]
                end = start + len(segment[1])
                if segment not in recent_segments:
                    if len(recent_segments) >= _SEGMENTS_PER_BATCH:
                        recent_segments.clear()
                    recent_segments.add(segment)
                    yield *doc_key, start, end, *segment
                else:
                    _merge_span(duplicate_spans, start, end)
            yield from (
                (*doc_key, start, end, None, None) for start, end in duplicate_spans
            )

    for batch in batches:
        for chunk in itertools.batched(extract_from_batch(batch), _SEGMENTS_PER_BATCH):
            yield zip(*chunk, strict=True)


def _find_duplicate_windows(batches: Batches, window: int, reach: int):
    """Yield the span of each segment's windows that also occur in an earlier segment at the same anchor offset.

    The input must be sorted by ``core``.
    """
    for segments in _rebatch_by_core(batches):
        core, rank, owner, start, end, lead = (
            segments[name].to_numpy()
            for name in ("core", "rank", "owner", "start", "end", "lead")
        )
        anchor = start + lead
        offsets = np.arange(-reach - 1, window + 1)
        symbols = np.zeros((len(anchor), len(offsets)), np.uint16)
        content = np.frombuffer(b"".join(segments["bytes"].to_numpy()), np.uint8)
        symbols[(offsets >= -lead[:, None]) & (offsets < (end - anchor)[:, None])] = (
            content + np.uint16(1)
        )
        forward_sort = sort_suffixes(symbols[:, reach + 1 :].copy(), core)
        backward_sort = sort_suffixes(symbols[:, reach::-1].copy(), core)

        corpus_order = _argsort_distinct(core, rank, owner, anchor)
        min_offset = np.full(len(anchor), reach)
        max_offset = np.full(len(anchor), -1)
        for offset in range(reach + 1):
            full_window_rows = corpus_order[
                ((lead >= offset) & (end - anchor >= window - offset))[corpus_order]
            ]
            window_ids = _prefix_group_ids(*forward_sort, window - offset) * (
                len(anchor) + 1
            ) + _prefix_group_ids(*backward_sort, offset)
            duplicate_rows = np.delete(
                full_window_rows,
                np.unique(window_ids[full_window_rows], return_index=True)[1],
            )
            min_offset[duplicate_rows], max_offset[duplicate_rows] = (
                np.minimum(min_offset[duplicate_rows], offset),
                offset,
            )
        matched = max_offset >= 0
        yield rank[matched], owner[matched], (anchor - max_offset)[matched], (
            anchor - min_offset + window
        )[matched]


def _argsort_distinct(*columns: np.ndarray) -> np.ndarray:
    """Return row indices sorted by ``columns``, keeping one row per distinct combination of values."""
    order = np.lexsort(columns[::-1])
    return order[
        np.append(
            True, np.any([np.diff(values[order]) != 0 for values in columns], axis=0)
        )
    ]


def _prefix_group_ids(
    order: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return an id per suffix, shared by suffixes in the same group whose first ``prefix_length`` symbols match."""
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(lcp < prefix_length)
    return group_ids


def _rebatch_by_core(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``core`` so that no core is split across output tables."""
    pending = []
    for batch in batches:
        cores = batch["core"].to_numpy()
        last_group_start = np.searchsorted(cores, cores[-1])
        if last_group_start or (pending and pending[-1]["core"][0].as_py() != cores[0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _strip_spans(batches: Batches):
    for batch in batches:
        for offset in range(0, len(batch), _TEXTS_PER_BATCH):
            doc_ids, texts, spans = batch.slice(offset, _TEXTS_PER_BATCH).columns
            sizes, removed_spans, kept_texts = [], [], []
            for text, doc_spans in zip(values_of(texts), spans, strict=True):
                bounds = (
                    (field.to_numpy().tolist() for field in doc_spans.values.flatten())
                    if doc_spans.is_valid
                    else ()
                )
                merged_spans = []
                for start, end in sorted(zip(*bounds, strict=True)):
                    _merge_span(merged_spans, start, end)
                kept_spans = itertools.batched(
                    [0, *itertools.chain.from_iterable(merged_spans), len(text)], 2
                )
                sizes.append(len(text))
                removed_spans.append(merged_spans)
                kept_texts.append(
                    b"".join(text[start:end] for start, end in kept_spans)
                )
            yield doc_ids, sizes, removed_spans, kept_texts


def _merge_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span, merging it into the last one if they overlap or touch. Spans must be added in ``start`` order."""
    if not spans or start > spans[-1][1]:
        spans.append((start, end))
    elif end > spans[-1][1]:
        spans[-1] = spans[-1][0], end
