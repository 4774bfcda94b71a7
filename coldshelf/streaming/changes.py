"""Track the latest state of each row from a CDC stream that may contain duplicate and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coldshelf.functions.columns import column
from coldshelf.operators.changes import LAST_CHANGE, is_delete
from coldshelf.operators.expiry import Expiry
from coldshelf.operators.windows import latest_per_key
from coldshelf.sources.folders import Folder
from coldshelf.streaming.base import StreamJob, UpsertTable

_LOG_COLUMNS = ("change_id", "changed_at", "op")


class ChangeTracker(StreamJob):
    """Tracks the latest change per key and whether the row is now deleted or expired.

    A deleted row is kept as a tombstone with null values, so a late-arriving older change cannot restore it.
    """

    def __init__(self, root: Folder, expiry: Expiry):
        super().__init__(root)
        self.expiry = expiry
        self.state = UpsertTable(
            root / "state", lambda df: latest_per_key(df, [expiry.key], [LAST_CHANGE])
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        value_columns = [
            name
            for name in stream.columns
            if name not in (self.expiry.key, *_LOG_COLUMNS)
        ]
        updates_df = stream.select(
            column(self.expiry.key),
            F.col("change_id").alias(LAST_CHANGE),
            is_delete().alias("deleted"),
            (~is_delete() & self.expiry.is_expired(stream)).alias("expired"),
            *(F.when(~is_delete(), column(name)).alias(name) for name in value_columns),
        )
        return updates_df.writeStream.foreachBatch(self.state.upsert)
