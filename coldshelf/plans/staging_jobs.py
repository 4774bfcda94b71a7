"""Stage expired rows and delete them from the source, either as two archive phases or as a single move."""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coldshelf.errors import ConflictError, UnsafeKeyError, VerificationError
from coldshelf.functions.payloads import KEY_FIELD, payload_key_state
from coldshelf.operators.expiry import (
    BATCH_SIZE,
    Expiry,
    validate_batch_size,
    first_batch_keys,
    first_batch_rows,
    check_key_safety,
    union_with_label,
    find_unstaged_keys,
    with_batches,
)
from coldshelf.operators.reconcile import compute_delete_counts
from coldshelf.operators.sieve import split_by_bloom_filter
from coldshelf.operators.staged import (
    SOURCE_KEY,
    with_source_key,
    deduplicate_staged_rows,
)
from coldshelf.operators.windows import build_range_filter
from coldshelf.sources.scratch import materialize, create_local_dataframe, temporary
from coldshelf.sources.staging import StagingTable
from coldshelf.sources.table import StoredTable, TableVersion, expect_row_count

# Every delete records its run ID under this key in the metadata (``note``) of the table version it commits.
DELETED_BY = "deleted_by"

_BATCH_SUMMARY_SCHEMA = (
    "call_no BIGINT, moved BIGINT, first_id BIGINT, last_id BIGINT, remaining BIGINT"
)


def require_safe_key(df: DataFrame, expiry: Expiry) -> int:
    """Return the expired row count, or raise ``UnsafeKeyError`` if the key does not uniquely identify those rows."""
    key_stats = check_key_safety(df, expiry).first()
    if not key_stats.safe:
        raise UnsafeKeyError(
            f"key {expiry.key!r} is null in {key_stats.null_key_rows} expired rows, has {key_stats.repeated_keys} "
            f"values repeated among them, and is shared with {key_stats.collateral_rows} unexpired rows"
        )
    return key_stats.expired_rows


def stage_expired(
    df: DataFrame,
    staging: StagingTable,
    expiry: Expiry,
    run_id: str,
    staged_at: datetime,
    batch_size: int | None = None,
) -> DataFrame:
    """Append the expired rows that the run has not yet staged, and return the new staging rows.

    All pending rows are staged in one pass, unless ``batch_size`` limits them to that many, lowest keys first.
    """
    pending_df = expiry.expired(df)
    if staging.may_hold(run_id):
        # Join on keys alone first, so that full rows are only joined if some are already staged.
        range_filter = build_range_filter(expiry.keys(pending_df), SOURCE_KEY)
        staged_keys = (
            staging.read_run(run_id).filter(range_filter).select(SOURCE_KEY).distinct()
        )
        matched_keys = staged_keys.join(
            expiry.keys(pending_df), SOURCE_KEY, "left_semi"
        )
        if not matched_keys.isEmpty():
            pending_df = expiry.with_keys_not_in(
                pending_df, materialize(matched_keys, "staged-keys")
            )
    if batch_size is not None:
        pending_df = first_batch_rows(pending_df, expiry, batch_size)
    return staging.append(pending_df, expiry, run_id, staged_at)


def require_unchanged(staged_df: DataFrame, live_df: DataFrame, expiry: Expiry) -> Row:
    """Return the delete counts, or raise ``ConflictError`` if a row to delete has changed since it was staged."""
    counts = compute_delete_counts(staged_df, live_df, expiry).first()
    if counts.to_delete != counts.unchanged:
        raise ConflictError(
            f"{counts.to_delete - counts.unchanged} rows have changed since they were staged"
        )
    return counts


def delete_verified_rows(
    source: StoredTable,
    base_version: TableVersion,
    staged_df: DataFrame,
    expiry: Expiry,
    counts: Row,
    commit_metadata: dict,
    by_month: bool = True,
) -> None:
    """Delete the staged keys from a source version that has passed :func:`require_unchanged`.

    That check guarantees that no unexpired row has a staged key, so unexpired rows bypass the join. If some expired
    rows are not staged, their keys are computed first, and a Bloom filter limits the shuffle to roughly those rows.
    Usually there are none, and the delete reduces to a filter on the expired monthly partitions.
    """

    def drop_staged_rows(df: DataFrame) -> DataFrame:
        if late_keys is None:
            return expiry.kept(df)
        candidates_df = split_by_bloom_filter(
            expiry.expired(df), key, late_keys
        ).candidates
        late_df = candidates_df.join(
            late_keys.toDF("_late_key"), key == F.col("_late_key")
        ).drop("_late_key")
        return df.filter(~expiry.is_expired(df) | key.isNull()).union(late_df)

    live_df = source.read(base_version)
    key = expiry.key_value()
    late_keys_ctx = (
        temporary(find_unstaged_keys(live_df, expiry, staged_df), "late-keys")
        if counts.late_rows
        else nullcontext()
    )
    with late_keys_ctx as late_keys:
        source.rewrite(
            drop_staged_rows,
            touching=expiry.expired(live_df),
            by_month_of=expiry.time_col if by_month else None,
            base=base_version,
            check=expect_row_count(live_df.count() - counts.to_delete),
            note=commit_metadata,
        )


def delete_staged_from_source(
    source: StoredTable, staging: StagingTable, expiry: Expiry, run_id: str
) -> DataFrame:
    """Delete and return every source row whose key the run has staged, regardless of its timestamp or content.

    Raises ``UnsafeKeyError`` before deleting anything if a payload has a non-integer key. Staging is not modified.
    The source is written partitioned by month; if it already was, only the affected partitions are rewritten.
    """
    is_invalid = F.col(SOURCE_KEY).isNull() & (
        payload_key_state(F.col("payload"), staging.key.name) == "invalid"
    )
    keys = materialize(
        staging.read_run(run_id)
        .select(SOURCE_KEY, is_invalid.alias("invalid"))
        .distinct(),
        "keys",
    )
    if not keys.filter("invalid").isEmpty():
        raise UnsafeKeyError(
            f"run {run_id} has staged a payload whose {staging.key.name} is not an integer"
        )
    base_version = source.current()
    deleted_df = materialize(
        expiry.with_keys_in(source.read(base_version), keys), "deleted"
    )
    if delete_count := deleted_df.count():
        _delete_rows(source, base_version, deleted_df, delete_count, expiry, run_id)
    return deleted_df


def move_batch(
    source: StoredTable,
    staging: StagingTable,
    expiry: Expiry,
    run_id: str,
    staged_at: datetime,
    batch_size: int = BATCH_SIZE,
) -> int:
    """Move the expired rows with the lowest keys from the source into staging, and return the number moved.

    The batch is staged first. If the job is interrupted between the two writes, the next call finds the batch
    already staged and only deletes it. If the table is partitioned by month, only affected partitions are rewritten.
    """
    base_version = source.current()
    live_df = source.read(base_version)
    matched_df = expiry.with_keys_in(
        live_df, first_batch_keys(live_df, expiry, batch_size)
    )
    null_key_df = expiry.expired(live_df).filter(expiry.key_value().isNull())
    with temporary(matched_df.union(null_key_df), "batch") as batch_df:
        if not require_safe_key(batch_df, expiry):
            return 0
        stage_expired(batch_df, staging, expiry, run_id, staged_at)
        moved_count = require_unchanged(
            staging.read_run(run_id), batch_df, expiry
        ).to_delete
        _delete_rows(source, base_version, batch_df, moved_count, expiry, run_id)
    return moved_count


def move_all(
    source: StoredTable,
    staging: StagingTable,
    expiry: Expiry,
    run_id: str,
    staged_at: datetime,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Move all expired rows into staging, and return one summary row per batch.

    Equivalent to calling :func:`move_batch` until it moves fewer than ``batch_size`` rows. Batches depend only on
    key order, so they are all staged in one pass and deleted in another. Separate calls would rewrite the same
    partitions repeatedly.
    """
    validate_batch_size(batch_size)
    base_version = source.current()
    live_df = source.read(base_version)
    if require_safe_key(live_df, expiry):
        stage_expired(live_df, staging, expiry, run_id, staged_at)
    staged_df = staging.read_run(run_id)
    counts = require_unchanged(staged_df, live_df, expiry)
    if counts.to_delete:
        delete_verified_rows(
            source, base_version, staged_df, expiry, counts, {DELETED_BY: run_id}
        )

    remaining_count = counts.live_rows - counts.to_delete
    batches_df = with_batches(staged_df.select(SOURCE_KEY), SOURCE_KEY, batch_size)
    summary_df = batches_df.groupBy(F.col("batch_no").alias("call_no")).agg(
        F.count("*").alias("moved"),
        F.min(SOURCE_KEY).alias("first_id"),
        F.max(SOURCE_KEY).alias("last_id"),
        (remaining_count + counts.staged_rows - F.max("row_no")).alias("remaining"),
    )
    full_batches, remainder = divmod(counts.staged_rows, batch_size)
    if remainder:
        return summary_df
    return summary_df.union(
        create_local_dataframe(
            source.spark,
            [(full_batches + 1, 0, None, None, remaining_count)],
            _BATCH_SUMMARY_SCHEMA,
        )
    )


def deduplicate_staging(staging: StoredTable, key_field: str = KEY_FIELD) -> None:
    """Deduplicate staging by run ID and source key, verifying before the commit that no run loses a key."""
    base_version = staging.current()
    before_df = with_source_key(
        staging.read(base_version).select("id", "run_id", "payload", "created_at"),
        key_field,
    )

    def verify_keys_preserved(after_df: DataFrame) -> None:
        combined_df = union_with_label(
            {"before": before_df, "after": with_source_key(after_df, key_field)}, "side"
        )
        before_count, after_count = (
            F.count_if(F.col("side") == side) for side in ("before", "after")
        )
        expected_count = F.when(F.col(SOURCE_KEY).isNull(), before_count).otherwise(
            F.least(before_count, F.lit(1))
        )
        per_key_df = combined_df.groupBy("run_id", SOURCE_KEY).agg(
            (after_count != expected_count).alias("differs")
        )
        if not per_key_df.filter("differs").isEmpty():
            raise VerificationError(
                "the reduced staging table does not hold each key of each run once"
            )

    staging.replace(
        deduplicate_staged_rows(before_df),
        base=base_version,
        check=verify_keys_preserved,
    )


def _delete_rows(
    source: StoredTable,
    base_version: TableVersion,
    delete_df: DataFrame,
    delete_count: int,
    expiry: Expiry,
    run_id: str,
) -> None:
    source.rewrite(
        lambda affected_df: expiry.with_keys_not_in(
            affected_df, expiry.keys(delete_df)
        ),
        touching=delete_df,
        by_month_of=expiry.time_col,
        base=base_version,
        check=expect_row_count(source.read(base_version).count() - delete_count),
        note={DELETED_BY: run_id},
    )
