"""The staging table: source rows serialized as JSON, partitioned by the ID of the run that is archiving them."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from coldshelf.functions.payloads import KEY_FIELD, payload_key
from coldshelf.operators.expiry import Expiry
from coldshelf.operators.staged import (
    RECORD_HASH,
    ROW_HASH,
    SOURCE_KEY,
    STAGING_SCHEMA,
    build_staging_rows,
    rank_by_key,
)
from coldshelf.sources.folders import Folder, MetadataLog, RunFolder
from coldshelf.sources.table import StoredTable

_SEALED_MARKER = "_SEALED"
_SOURCE_VERSION = "_SOURCE_VERSION"
# JSON payloads compress much better with zstd than with Spark's default, Snappy.
_COMPRESSION = "zstd"


class StagingTable:
    """The staging table for one source table, created on first use.

    Each run writes to its own partition, so reading or clearing one run never affects another.

    ``backlog`` is the path of a Parquet table of rows staged elsewhere, for example by runs that never
    finished. It is read in place without copying, and its keys are extracted from the payloads' ``key`` field.
    """

    def __init__(
        self, root: Folder, backlog: str | None = None, key: StructField | None = None
    ):
        self.spark = root.spark
        self.backlog = StoredTable(root / "backlog", backlog)
        self.key = key or StructField(KEY_FIELD, LongType())
        self._runs = root / "runs"
        self._last_ids = MetadataLog(root / "last_ids")
        base_schema = StructType.fromDDL(
            f"{STAGING_SCHEMA}, {ROW_HASH} BIGINT, {RECORD_HASH} BIGINT"
        )
        self._schema = base_schema.add(SOURCE_KEY, self.key.dataType)

    def read(self) -> DataFrame:
        """Read the staged rows of all runs."""
        return self._with_backlog(self._scan(self._runs))

    def read_run(self, run_id: str) -> DataFrame:
        """Read the staged rows of one run. The result is empty for an unknown run."""
        return self._with_backlog(self._scan(self._folder(run_id))).filter(
            F.col("run_id") == run_id
        )

    def may_hold(self, run_id: str) -> bool:
        """Return False if the run is known to have no rows, without scanning any data."""
        return self._folder(run_id).exists() or self.backlog.exists()

    def last_id(self) -> int:
        """Return the highest allocated staging ID, or 0. Only backlog rows need a scan, and only until an ID is logged."""
        if (logged_id := next(self._last_ids.newest_first(), None)) is not None:
            return logged_id
        if not (self._runs.names() or self.backlog.exists()):
            return 0
        return self.read().agg(F.max("id")).first()[0] or 0

    def append(
        self, source_df: DataFrame, expiry: Expiry, run_id: str, staged_at: datetime
    ) -> DataFrame:
        """Stage source rows for a run, assigning the next staging IDs in key order, and return the stored rows."""
        ranked = rank_by_key(source_df, expiry.key_value())
        log_number = self._last_ids.newest_number()
        last_id = self.last_id()
        self._last_ids.write(log_number + 1, last_id + ranked.size)
        folder = self._folder(run_id)
        folder.claim()
        staging_df = build_staging_rows(ranked, run_id, staged_at, last_id + 1)
        # In a shared directory, this write would also commit the completed tasks of an earlier write that was killed.
        target = folder / f"write=w{uuid.uuid4().hex}"
        staging_df.drop("run_id").write.parquet(target.path, compression=_COMPRESSION)
        return self._scan(target)

    def seal(
        self, run_id: str, row_count: int, source_version: int | None = None
    ) -> None:
        """Mark a run's staging as complete. Rows that expire later are left for the next run."""
        self._folder(run_id).write_note(_SEALED_MARKER, row_count)
        self._folder(run_id).write_note(_SOURCE_VERSION, source_version)

    def sealed_rows(self, run_id: str) -> int | None:
        """Return the row count recorded when the run was sealed, or None if it is unsealed or has been cleared."""
        return self._folder(run_id).read_note(_SEALED_MARKER)

    def sealed_version(self, run_id: str) -> int | None:
        """Return the source table version whose key had passed validation when the run was sealed, if known."""
        return self._folder(run_id).read_note(_SOURCE_VERSION)

    def clear(self, run_id: str) -> None:
        """Delete one run's rows. This is idempotent, and a no-op for an unknown run.

        The first delete from the backlog buckets it by run ID, so later deletes rewrite a single partition.
        """
        run_filter = F.col("run_id") == run_id
        if (
            self.backlog.exists()
            and not (backlog_df := self.backlog.read().filter(run_filter)).isEmpty()
        ):
            metadata = {"cleared_run": run_id}
            self.backlog.rewrite(
                lambda df: df.filter(~run_filter),
                touching=backlog_df,
                by_hash_of="run_id",
                note=metadata,
            )
        self.withdraw(run_id)

    def withdraw(self, run_id: str) -> None:
        """Delete a run's staging partition, keeping any rows that it has in the backlog."""
        self._folder(run_id).remove()

    def _folder(self, run_id: str) -> RunFolder:
        return RunFolder(self._runs, f"run_id={run_id}", run_id)

    def _scan(self, folder: Folder) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        if not folder.exists():
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", self._runs.path)
            .parquet(folder.path)
            .select(*self._schema.names)
        )

    def _with_backlog(self, df: DataFrame) -> DataFrame:
        if not self.backlog.exists():
            return df
        key = payload_key(F.col("payload"), self.key.name).alias(SOURCE_KEY)
        backlog_df = self.backlog.read().select(
            "id", "run_id", "payload", "created_at", key
        )
        return df.unionByName(backlog_df, allowMissingColumns=True)
