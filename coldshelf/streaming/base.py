"""Shared building blocks for the streaming jobs: the file source, query startup and persistent state."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from coldshelf.session import scoped_setting
from coldshelf.sources.folders import Folder
from coldshelf.sources.table import StoredTable

MAX_UNCOMPACTED_BATCHES = 16

# Use RocksDB because the default state store lives on the executor heap, and some state is never evicted.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_inbox_stream(
    inbox: Folder, schema: StructType | str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox`` or its subfolders, using an explicit schema."""
    reader = inbox.spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox.path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and state under ``root`` and resume from them."""

    def __init__(self, root: Folder):
        self.root = root

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the checkpoint location and trigger unset."""

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self._start(stream, availableNow=True).awaitTermination()

    def follow(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Process micro-batches at a fixed interval until the returned query is stopped."""
        return self._start(stream, processingTime=every)

    def _start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        checkpoint = self.root / "checkpoint"
        with scoped_setting(
            stream.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ):
            return (
                self.writer(stream)
                .option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )


class UpsertTable:
    """A merge-on-read state table with one row per key, upserted exactly once per micro-batch.

    ``merge`` reduces its input to one row per key and must be commutative and associative. This lets an upsert
    append only the affected keys, which are merged with their earlier rows on read. The full table is compacted
    only after ``max_unmerged`` upserts have accumulated, and is then sorted by the ``sorted_by`` columns to enable
    data skipping on lookups.
    """

    def __init__(
        self,
        root: Folder,
        merge: Callable[[DataFrame], DataFrame],
        max_unmerged: int = MAX_UNCOMPACTED_BATCHES,
        sorted_by: Sequence[str] = (),
    ):
        self.table = StoredTable(root)
        self.merge = merge
        self.max_unmerged = max_unmerged
        self.sorted_by = sorted_by

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, which can happen when Spark replays it on restart."""
        return self.table.current().note.get("batch_id", -1) >= batch_id

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, committing its batch ID atomically with its rows."""
        if self.has_applied(batch_id):
            return
        base = self.table.current()
        metadata = {"batch_id": batch_id}
        if len(base.folders) < self.max_unmerged:
            self.table.append(self.merge(batch_df), base=base, note=metadata)
        else:
            merged = self.merge(batch_df.unionByName(self.table.read(base)))
            self.table.replace(
                merged.orderBy(*self.sorted_by) if self.sorted_by else merged,
                base=base,
                note=metadata,
            )
            self.table.prune()

    def read(self) -> DataFrame:
        """Return the current state, with one row per key."""
        version = self.table.current()
        df = self.table.read(version)
        return self.merge(df) if len(version.folders) > 1 else df
