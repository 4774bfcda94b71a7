"""Incrementally merge a change log (CDC) into a stored table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.dates import from_micros, timestamp_literal, to_micros
from coldshelf.operators.changes import LAST_CHANGE, find_changed_rows, merge_changes
from coldshelf.sources.table import StoredTable


def merge_into(
    table: StoredTable,
    changes: DataFrame,
    key: str,
    track: bool = False,
    by_month_of: str | None = None,
    note: dict | None = None,
) -> None:
    """Merge changes into a table. The merge is idempotent.

    For a table partitioned by month, only partitions containing a changed row are rewritten. An unpartitioned table,
    or one that gains the tracking column, is fully rewritten, and then partitioned by the month of the ``by_month_of``
    column if given. With no changes and no new column, no rows are rewritten and only ``note`` is committed.
    """
    base_version = table.current()
    target_df = table.read(base_version)
    merge = partial(merge_changes, changes=changes, key=key, track=track)
    adds_tracking_col = track and LAST_CHANGE not in target_df.columns
    if not adds_tracking_col and changes.isEmpty():
        table.append(target_df.limit(0), base=base_version, note=note)
    elif adds_tracking_col or not base_version.folder_of(target_df):
        table.rewrite(merge, by_month_of=by_month_of, base=base_version, note=note)
    else:
        changed_df = find_changed_rows(target_df, changes, key)
        table.rewrite(
            partial(merge, arrange=base_version.gather),
            touching=changed_df,
            gathered=True,
            base=base_version,
            note=note,
        )


def merge_pending_changes(
    table: StoredTable,
    changes: DataFrame,
    key: str,
    until: datetime,
    by_month_of: str | None = None,
) -> None:
    """Merge the changes committed after the table's watermark, up to and including ``until``.

    The watermark is committed together with the rows, so a change is never applied twice. Replaying one would
    reinsert a row that had been archived in the meantime.
    """
    metadata_history = (version.note for version in table.history())
    watermark = next(
        (
            metadata["changes_until"]
            for metadata in metadata_history
            if "changes_until" in metadata
        ),
        None,
    )
    pending_df = changes.filter(F.col("changed_at") <= timestamp_literal(until))
    if watermark is not None:
        if watermark >= to_micros(until):
            return
        pending_df = pending_df.filter(
            F.col("changed_at") > timestamp_literal(from_micros(watermark))
        )
    merge_into(
        table,
        pending_df,
        key,
        by_month_of=by_month_of,
        note={"changes_until": to_micros(until)},
    )
    table.prune()
