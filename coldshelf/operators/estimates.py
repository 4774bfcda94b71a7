"""Fast approximate statistics for planning a run. Only fixed-size sketches are shuffled, never rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.columns import column, total
from coldshelf.functions.dates import month_label

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# A frequent-items sketch overcounts by at most 3.5 / (items tracked) of the rows, so tracking this many items
# per possible heavy hitter keeps the error below a tenth of the threshold.
_TRACKED_PER_HEAVY_VALUE = 40

# Per-partition sketches are first merged into this many groups, so that no single task receives all of them.
_MERGE_GROUPS = 1_024


def approx_distinct_per_month(
    df: DataFrame, time_col: str, value_col: str
) -> DataFrame:
    """Return exact ``rows`` and approximate ``distinct_values`` counts per month, plus an ``all`` total row."""
    monthly = df.groupBy(month_label(column(time_col)).alias("data_month")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(column(value_col), _HLL_BITS).alias("sketch"),
    )
    overall = monthly.agg(F.lit("all"), total("rows"), F.hll_union_agg("sketch"))
    return monthly.union(overall).select(
        "data_month", "rows", F.hll_sketch_estimate("sketch").alias("distinct_values")
    )


def find_frequent_values(
    df: DataFrame, value_col: str, share: float = 0.01
) -> DataFrame:
    """Find all values that make up at least ``share`` of the non-null rows, and none below half that threshold."""
    max_items_tracked = int(_TRACKED_PER_HEAVY_VALUE / share)
    sketch = F.call_function(
        "approx_top_k_accumulate", column(value_col), F.lit(max_items_tracked)
    )
    grouped = df.filter(column(value_col).isNotNull()).groupBy(
        F.spark_partition_id() % _MERGE_GROUPS
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_k = grouped.agg(sketch.alias("sketch"), F.count("*").alias("rows")).agg(
        F.call_function(
            "approx_top_k_estimate", merged_sketch, F.lit(int(2 / share))
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    candidates = top_k.select(
        F.inline("top").alias(value_col, "approx_rows"), "total_rows"
    )
    return candidates.filter(F.col("approx_rows") >= 0.75 * share * F.col("total_rows"))


def sample_by_key(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Sample deterministically by key hash, so the same rows can be sampled again from their archive."""
    normalized_hash = F.xxhash64(column(key)) / 2.0**64 + 0.5
    return df.filter(normalized_hash < fraction)
