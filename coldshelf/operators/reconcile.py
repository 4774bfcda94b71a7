"""Reconcile staged rows against the live rows that would be deleted."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldshelf.functions.cells import to_cell_text
from coldshelf.functions.columns import column, is_true, evaluate_once, total
from coldshelf.functions.fingerprints import hash_row
from coldshelf.functions.payloads import (
    export_schema,
    parse_payload_cells,
    parse_payload,
)
from coldshelf.operators.expiry import Expiry, union_with_label
from coldshelf.operators.sieve import split_by_bloom_filter
from coldshelf.operators.staged import ROW_HASH, SOURCE_KEY, count_copies_per_key
from coldshelf.operators.windows import latest_per_key
from coldshelf.sources.scratch import materialize


def with_membership(df: DataFrame, flag_col: str, members_df: DataFrame) -> DataFrame:
    """Flag the rows that have a match in ``members_df``, which must be distinct and contain only the join keys."""
    flagged_df = df.join(
        members_df.withColumn(flag_col, F.lit(True)), members_df.columns, "left"
    )
    return flagged_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def compute_delete_counts(
    staged_df: DataFrame, live_df: DataFrame, expiry: Expiry
) -> DataFrame:
    """Return one row of counts that must reconcile before a run's rows are deleted.

    ``unchanged`` counts the keys whose live row still matches the staged row. ``late_rows`` counts the expired
    rows that the run has not staged.
    """
    is_staged = (F.col("staged") > 0) & F.col(SOURCE_KEY).isNotNull()
    return _fingerprints_by_key(staged_df, live_df, expiry).agg(
        total("staged").alias("staged_rows"),
        F.count_if(is_staged).alias("distinct_keys"),
        total(F.when(is_staged, F.col("live"))).alias("to_delete"),
        F.count_if(F.col("staged_hash") == F.col("live_hash")).alias("unchanged"),
        total(F.when(~is_staged, F.col("expired"))).alias("late_rows"),
        total("live").alias("live_rows"),
    )


def conflicts(staged_df: DataFrame, live_df: DataFrame, expiry: Expiry) -> DataFrame:
    """Return the rows ``deleted`` or ``changed`` in the live table since staging, with the columns that differ.

    Row hashes are compared first, so only rows with a hash mismatch are parsed and compared column by column.
    """
    is_mismatch = (F.col("staged") > 0) & ~is_true(
        F.col("staged_hash") == F.col("live_hash")
    )
    mismatched_keys_df = materialize(
        _fingerprints_by_key(staged_df, live_df, expiry)
        .filter(is_mismatch)
        .select(SOURCE_KEY),
        "suspects",
    )
    payload_schema = export_schema(live_df.schema)
    parsed_row = evaluate_once(parse_payload(F.col("payload"), payload_schema))
    parsed_df = staged_df.join(mismatched_keys_df, SOURCE_KEY, "left_semi").withColumn(
        "row", parsed_row
    )
    staged_cells_df = parsed_df.select(
        SOURCE_KEY,
        _cell_array(payload_schema, lambda name: F.col("row")[name]).alias("then"),
    )
    live_cells_df = expiry.with_keys_in(live_df, mismatched_keys_df).select(
        expiry.key_value().alias(SOURCE_KEY),
        _cell_array(live_df.schema, column).alias("now"),
    )
    staged_cells = F.col("then")
    live_cells = F.col("now")
    changed_columns = F.filter(
        F.lit(sorted(live_df.columns)),
        lambda _, i: ~staged_cells[i].eqNullSafe(live_cells[i]),
    )
    return (
        staged_cells_df.join(live_cells_df, SOURCE_KEY, "left")
        .filter(~staged_cells.eqNullSafe(live_cells))
        .select(
            SOURCE_KEY,
            F.when(live_cells.isNull(), "deleted")
            .otherwise("changed")
            .alias("conflict"),
            F.when(live_cells.isNotNull(), F.array_join(changed_columns, ",")).alias(
                "changed_columns"
            ),
        )
    )


def compute_run_counts(staged_df: DataFrame, live_keys_df: DataFrame) -> DataFrame:
    """Count each run's staged rows, its distinct keys and the live rows that finalizing only that run would delete."""
    has_key = F.col(SOURCE_KEY).isNotNull()
    counts_df = (
        with_membership(count_copies_per_key(staged_df), "live", live_keys_df)
        .groupBy("run_id")
        .agg(
            F.sum("copies").alias("staged_rows"),
            total(F.when(~has_key, F.col("copies"))).alias("keyless_rows"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if("live").alias("deletable"),
        )
    )
    return counts_df.withColumn(
        "consistent", F.col("staged_rows") == F.col("deletable")
    )


def detect_field_drift(
    staged_df: DataFrame, live_df: DataFrame, key: str, field_names: Sequence[str]
) -> DataFrame:
    """Return the fields that differ between each run's latest staged row and the live row, compared as cell text.

    Fields missing from the payload are skipped, since the column may have been added after staging.
    """
    latest_df = latest_per_key(
        staged_df.select("run_id", SOURCE_KEY, "id", "payload"),
        ["run_id", SOURCE_KEY],
        ["id"],
    )
    current_df = live_df.select(
        column(key).alias(SOURCE_KEY), F.struct(*map(column, field_names)).alias("now")
    )
    live_cells = F.array(
        *(
            to_cell_text(F.col("now")[name], live_df.schema[name].dataType)
            for name in field_names
        )
    )
    joined_df = latest_df.join(current_df, SOURCE_KEY).withColumn(
        "cells", evaluate_once(parse_payload_cells(F.col("payload")))
    )
    live_fields = F.explode(
        F.map_from_arrays(F.lit(list(field_names)), live_cells)
    ).alias("column_name", "live_value")
    fields_df = joined_df.select("run_id", SOURCE_KEY, "cells", live_fields)
    staged_value = F.try_element_at("cells", "column_name")
    return fields_df.filter(
        F.map_contains_key("cells", F.col("column_name"))
        & ~staged_value.eqNullSafe(F.col("live_value"))
    ).select(
        "run_id",
        SOURCE_KEY,
        "column_name",
        staged_value.alias("staged_value"),
        "live_value",
    )


def count_column_differences(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    """Count differing rows per column between two snapshots. A row missing from either differs in every column.

    Row hashes identify the mismatched keys. Only their rows, plus Bloom filter false positives, are shuffled
    and compared column by column.
    """
    mismatched_keys_df = materialize(
        _find_mismatched_keys(before_df, after_df, key), "suspects"
    )
    key_value = column(key).cast(mismatched_keys_df.schema[0].dataType)
    before_split, after_split = (
        split_by_bloom_filter(df, key_value, mismatched_keys_df)
        for df in (before_df, after_df)
    )
    unchanged_count = before_split.ruled_out.count()
    row_struct = F.struct(*map(column, before_df.columns))
    before_row = F.col("then")
    after_row = F.col("now")
    joined_df = before_split.candidates.select(
        column(key), row_struct.alias("then")
    ).join(
        after_split.candidates.select(column(key), row_struct.alias("now")), key, "full"
    )

    def count_differences(name: str) -> Column:
        differs = (
            before_row.isNull()
            | after_row.isNull()
            | ~before_row[name].eqNullSafe(after_row[name])
        )
        return F.struct(
            F.lit(name), F.count("*") + unchanged_count, F.count_if(differs)
        )

    counts_df = joined_df.agg(
        F.array(*map(count_differences, before_df.columns)).alias("tallies")
    )
    return counts_df.select(
        F.inline("tallies").alias("column_name", "compared_rows", "differing_rows")
    )


def _find_mismatched_keys(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    """Return all keys except those found exactly once per snapshot with equal row hashes. Null keys never match."""
    key_and_hash = (
        column(key).alias(SOURCE_KEY),
        hash_row(before_df.schema).alias(ROW_HASH),
    )
    combined_df = before_df.select(*key_and_hash, F.lit(True).alias("earlier")).union(
        after_df.select(*key_and_hash, F.lit(False))
    )
    is_one_to_one = (F.count("*") == 2) & (F.count_if("earlier") == 1)
    per_key_df = combined_df.groupBy(SOURCE_KEY).agg(
        (is_one_to_one & (F.min(ROW_HASH) == F.max(ROW_HASH))).alias("matched")
    )
    return per_key_df.filter(~F.col("matched") | F.col(SOURCE_KEY).isNull()).select(
        SOURCE_KEY
    )


def _cell_array(schema: StructType, get_column: Callable[[str], Column]) -> Column:
    return F.array(
        *(
            to_cell_text(get_column(name), schema[name].dataType)
            for name in sorted(schema.names)
        )
    )


def _fingerprints_by_key(
    staged_df: DataFrame, live_df: DataFrame, expiry: Expiry
) -> DataFrame:
    """Aggregate staged and live rows into counts and hashes per key. Only the key is read for unexpired rows."""
    key = expiry.key_value().alias(SOURCE_KEY)
    dfs_by_side = {
        "staged": staged_df.select(SOURCE_KEY, F.col(ROW_HASH).alias("staged_hash")),
        "expired": expiry.expired(live_df).select(
            key, hash_row(live_df.schema).alias("live_hash")
        ),
        "kept": expiry.kept(live_df).select(key),
    }
    counts = (F.count_if(F.col("side") == side).alias(side) for side in dfs_by_side)
    hashes = (F.max(name).alias(name) for name in ("staged_hash", "live_hash"))
    per_key_df = (
        union_with_label(dfs_by_side, "side").groupBy(SOURCE_KEY).agg(*counts, *hashes)
    )
    return per_key_df.withColumn("live", F.col("expired") + F.col("kept"))
