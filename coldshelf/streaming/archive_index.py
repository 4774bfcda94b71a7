"""An index from source key to archive file, updated incrementally as files arrive in the archive store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coldshelf.operators.archive_store import (
    RECORD_ORDER_COLUMNS,
    is_valid_file,
    with_file_status,
    keyed_records,
)
from coldshelf.operators.staged import SOURCE_KEY
from coldshelf.sources.folders import Folder
from coldshelf.streaming.base import StreamJob, UpsertTable


class ArchiveIndexer(StreamJob):
    """Tracks the latest record and the copy count per folder and key. Invalid files are quarantined."""

    def __init__(self, root: Folder):
        super().__init__(root)
        self.index = UpsertTable(root / "index", _get_latest_with_copy_count)
        self.quarantine = UpsertTable(root / "quarantine", DataFrame.distinct)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, files_df: DataFrame, batch_id: int) -> None:
        """Index one micro-batch of files."""
        invalid_df = with_file_status(files_df).filter(~is_valid_file())
        self.quarantine.upsert(
            invalid_df.select("file_id", "folder", "file_name", "verdict"), batch_id
        )
        entries = keyed_records(files_df).select(
            "folder", SOURCE_KEY, *RECORD_ORDER_COLUMNS, F.lit(1).alias("copies")
        )
        self.index.upsert(entries, batch_id)


def _get_latest_with_copy_count(entries: DataFrame) -> DataFrame:
    merged_df = entries.groupBy("folder", SOURCE_KEY).agg(
        F.max(F.struct(*RECORD_ORDER_COLUMNS)).alias("newest"),
        F.sum("copies").alias("copies"),
    )
    return merged_df.select("folder", SOURCE_KEY, "newest.*", "copies")
