"""Exact nearest neighbour search by inner product, implemented as a block matrix join over int8 codes.

Both sides are packed into blocks, and each pair of blocks forms a tile. Each tile multiplies the quantised codes and
bounds the error of every product using the norms of the quantisation residuals. Only pairs whose upper bound reaches
the current k-th best score are rescored from the original vectors and pushed onto their query's top-k heap.

Each task buffers a band of query blocks in memory and streams a stripe of candidate blocks against it. A block is
therefore shuffled once per task rather than once per tile, and results from earlier tiles prune later ones. Each
query's per-stripe heaps are merged at the end.

The bounds never exclude a true neighbour, so recall is 1. The cost is proportional to queries times candidates.
"""

import heapq
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.llm.frames import Batches, map_batches
from coldshelf.session import parallelism

BLOCK_ROWS = 4_096
TASK_BYTES = 128 * 2**20

_MAX_QUANTISED_VALUE = 127
_SLICE_ROWS = 128
# Task memory per vector component (including its code) and per heap entry.
_COMPONENT_BYTES, _ENTRY_BYTES = 9, 128
# Added to every residual, relative to the vector's norm, to cover floating-point error in the bounds themselves.
_ROUNDING_MARGIN = 1e-9

# Min-heap of a query's best candidates as (score, negated id), so the next entry to evict is at the top.
Heap = list[tuple[float, int]]


class QuantisedBlock(NamedTuple):
    """Vectors and their int8 codes. ``vectors[i]`` lies within ``residuals[i]`` of ``scales[i] * codes[i]``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    residuals: np.ndarray
    lengths: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Scores are summed in
    double precision in component order. A candidate with the query's own id is skipped, ties go to the smaller id,
    and a query with fewer than ``k`` candidates gets all of them. Each task holds about ``task_bytes`` of queries
    and heaps, and reads at most about the same amount of candidate data.

    Rows are excluded if their id is null or their vector is null, empty, all zeros, or has a null or non-finite
    component. The shorter of two vectors is treated as zero-padded. Rows that share an id are deduplicated to the
    lexicographically greatest vector. If either input is empty, the result is empty.
    """
    if min(k, block_rows, task_bytes) < 1:
        raise ValueError("k, block_rows and task_bytes must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_query_blocks, num_bands = _plan_blocks(
        queries, block_rows, task_bytes, k * _ENTRY_BYTES
    )
    num_candidate_blocks, num_stripes = _plan_blocks(candidates, block_rows, task_bytes)
    num_stripes = max(
        num_stripes,
        min(
            num_candidate_blocks,
            math.ceil(parallelism(queries.sparkSession) / num_bands),
        ),
    )

    # Among identical candidates only the k smallest ids can be selected, plus one if the query is among them.
    query_blocks = _build_blocks(queries, num_query_blocks)
    candidate_blocks = _build_blocks(
        candidates, num_candidate_blocks, useful_copies=k + 1
    )
    buffered = query_blocks.withColumns(
        {"band": F.col("block") % num_bands, "streams": F.lit(False)}
    )
    streamed = candidate_blocks.withColumns(
        {"stripe": F.col("block") % num_stripes, "streams": F.lit(True)}
    )
    partitioned = (
        buffered.withColumn("stripe", _explode_range(num_stripes))
        .unionByName(streamed.withColumn("band", _explode_range(num_bands)))
        .repartitionById(
            num_bands * num_stripes,
            (F.col("band") * num_stripes + F.col("stripe")).cast("int"),
        )
        .sortWithinPartitions("streams")
        .select("streams", F.struct(*QuantisedBlock._fields).alias("block"))
    )

    def search(batches: Batches):
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for chunk in itertools.batched(_search_partition(rows, k), block_rows):
            yield zip(*chunk, strict=True)

    def merge(batches: Batches):
        partial_results = (result for batch in batches for result in batch.to_pylist())
        for chunk in itertools.batched(_merge_top_k(partial_results, k), block_rows):
            yield zip(*chunk, strict=True)

    top_k_per_stripe = map_batches(
        partitioned, search, "query_id BIGINT, ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
    )
    by_query = top_k_per_stripe.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(
        by_query, merge, "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
    )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedBlock:
    """Quantise non-zero vectors to int8, scaling each so that its largest absolute component gets the maximum code."""
    scales = np.abs(vectors).max(axis=1) / _MAX_QUANTISED_VALUE
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    norms = np.linalg.norm(vectors, axis=1)
    residuals = (
        np.linalg.norm(vectors - codes * scales[:, None], axis=1)
        + _ROUNDING_MARGIN * norms
    )
    return QuantisedBlock(ids, vectors, codes, scales, residuals, norms)


def inner_product_bounds(
    queries: QuantisedBlock, candidates: QuantisedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on every inner product, using the codes and the Cauchy-Schwarz inequality."""
    dim = min(queries.codes.shape[1], candidates.codes.shape[1])
    # BLAS has no integer matrix multiplication, but float64 represents these sums exactly.
    products = (
        queries.codes[:, :dim].astype(np.float64)
        @ candidates.codes[:, :dim].astype(np.float64).T
    )
    estimates = products * np.outer(queries.scales, candidates.scales)
    errors = np.outer(queries.residuals, candidates.lengths) + np.outer(
        queries.lengths + queries.residuals, candidates.residuals
    )
    return estimates - errors, estimates + errors


def search_tile(
    queries: QuantisedBlock, candidates: QuantisedBlock, heaps: Sequence[Heap], k: int
) -> int:
    """Update the queries' top-k ``heaps`` with a tile's candidates. Return the number of pairs that were rescored."""
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    lower, upper = inner_product_bounds(queries, candidates)
    is_self_match = queries.ids[:, None] == candidates.ids
    if np.isneginf(thresholds).any() and len(candidates.ids) >= k:
        lower[is_self_match] = -np.inf
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    rows, columns = np.nonzero(~(is_self_match | (upper < thresholds[:, None])))
    scores = np.zeros(len(rows))
    for query_components, candidate_components in zip(
        queries.vectors.T, candidates.vectors.T, strict=False
    ):
        scores += query_components[rows] * candidate_components[columns]
    meets_threshold = ~(scores < thresholds[rows])
    matches = (
        values[meets_threshold].tolist()
        for values in (rows, scores, candidates.ids[columns])
    )
    for row, score, vec_id in zip(*matches, strict=True):
        push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
        push(heaps[row], (score, -vec_id))
    return len(rows)


def _search_partition(
    rows: Iterable[tuple[pa.Scalar, pa.StructScalar]], k: int
) -> Iterator[tuple[int, list, list]]:
    """Yield each query's id with its top-k ids and scores. Query blocks must precede candidate blocks in ``rows``."""
    band: list[tuple[QuantisedBlock, list[Heap]]] = []
    for is_candidate, serialized in rows:
        block = _deserialize_block(serialized)
        if is_candidate.as_py():
            for query_slice, heaps in band:
                search_tile(query_slice, block, heaps, k)
        else:
            band += [
                (query_slice, [[] for _ in query_slice.ids])
                for query_slice in _slice_block(block)
            ]
    for query_slice, heaps in band:
        for query_id, heap in zip(query_slice.ids, heaps, strict=True):
            yield query_id, [-negated_id for _, negated_id in heap], [
                score for score, _ in heap
            ]


def _slice_block(block: QuantisedBlock) -> Iterator[QuantisedBlock]:
    """Split a block into slices to limit the memory used by a tile's bound matrices."""
    for start in range(0, len(block.ids), _SLICE_ROWS):
        yield QuantisedBlock(*(values[start : start + _SLICE_ROWS] for values in block))


def _merge_top_k(
    partial_results: Iterator[dict], k: int
) -> Iterator[tuple[int, int, int, float]]:
    for query_id, query_results in itertools.groupby(
        partial_results, itemgetter("query_id")
    ):
        matches = (
            (-score, vec_id)
            for result in query_results
            for score, vec_id in zip(result["scores"], result["ids"])
        )
        for rank, (negated_score, vec_id) in enumerate(
            heapq.nsmallest(k, matches), start=1
        ):
            yield query_id, rank, vec_id, -negated_score


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda component: F.abs(component) < math.inf)
        & F.exists("embedding", lambda component: component != 0)
    )


def _plan_blocks(
    vectors: DataFrame, block_rows: int, task_bytes: int, heap_bytes: int = 0
) -> tuple[int, int]:
    """Return the number of blocks and the number of equal-sized block groups, such that each group fits in a task."""
    num_rows, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not num_rows:
        return 1, 1
    num_groups = math.ceil(
        num_rows * (dim * _COMPONENT_BYTES + heap_bytes) / task_bytes
    )
    return num_groups * math.ceil(num_rows / (num_groups * block_rows)), num_groups


def _build_blocks(
    vectors: DataFrame, num_blocks: int, useful_copies: int | None = None
) -> DataFrame:
    """Deduplicate vectors by id and hash-partition them into ``num_blocks`` blocks, each serialized as one row."""
    deduplicated = vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    blocks = deduplicated.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    ).groupBy("block")
    schema = ", ".join(
        ["block BIGINT", *(f"{name} BINARY" for name in QuantisedBlock._fields)]
    )
    return blocks.applyInArrow(
        lambda table: _serialize_block(table, useful_copies), schema
    )


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return the row indices of the ``max_copies`` smallest ids for each distinct vector."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    return order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < max_copies
    ]


def _serialize_block(table: pa.Table, useful_copies: int | None) -> pa.Table:
    """Quantise a block and serialize it as one row. Vectors are stored as float32 when the cast is lossless."""
    ids = table["vec_id"].to_numpy()
    embeddings = table["embedding"].combine_chunks()
    dims = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(dims), dims.max()))
    vectors[np.arange(dims.max()) < dims[:, None]] = embeddings.flatten().to_numpy()
    if useful_copies:
        retained_indices = _limit_duplicate_vectors(ids, vectors, useful_copies)
        ids = ids[retained_indices]
        vectors = vectors[retained_indices]
    block = quantise(ids, vectors)
    if np.array_equal(vectors, vectors_f32 := vectors.astype(np.float32)):
        block = block._replace(vectors=vectors_f32)
    return pa.table(
        {
            "block": table["block"][:1],
            **{name: [values.tobytes()] for name, values in block._asdict().items()},
        }
    )


def _deserialize_block(serialized: pa.StructScalar) -> QuantisedBlock:
    buffers = serialized.as_py()
    dtypes = {
        "ids": np.int64,
        "codes": np.int8,
        "vectors": f"f{len(buffers['vectors']) // len(buffers['codes'])}",
    }
    flat = QuantisedBlock(
        *(
            np.frombuffer(buffers[name], dtypes.get(name, np.float64))
            for name in QuantisedBlock._fields
        )
    )
    shape = len(flat.ids), -1
    return flat._replace(
        vectors=flat.vectors.astype(np.float64).reshape(shape),
        codes=flat.codes.reshape(shape),
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
