"""Streaming jobs that load and monitor staging tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coldshelf.functions.dates import interval_start
from coldshelf.functions.fingerprints import hash_row
from coldshelf.operators.expiry import Expiry
from coldshelf.operators.staged import SOURCE_KEY, with_source_key
from coldshelf.operators.windows import build_range_filter, latest_per_key
from coldshelf.plans.staging_jobs import stage_expired
from coldshelf.sources.folders import Folder
from coldshelf.sources.scratch import temporary
from coldshelf.sources.staging import StagingTable
from coldshelf.streaming.base import StreamJob, UpsertTable

INTERVAL_SECONDS = 300

_RUN_KEY = ["run_id", SOURCE_KEY]
_RUN_INTERVAL_KEY = ["run_id", "interval_start"]


class ContinuousStaging(StreamJob):
    """Stages expired source rows as they arrive, skipping keys that the run has already staged."""

    def __init__(
        self,
        root: Folder,
        staging: StagingTable,
        expiry: Expiry,
        run_id: str,
        staged_at: datetime,
    ):
        super().__init__(root)
        self.staging = staging
        self.expiry = expiry
        self.run_id = run_id
        self.staged_at = staged_at

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.expiry.expired(stream).writeStream.foreachBatch(self.process)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Stage one micro-batch. A replay skips keys that are already staged, so ``batch_id`` is not tracked.

        Rows are deduplicated by key. Rows with a null key count as duplicates only if all their columns match.
        """
        key = self.expiry.key_value()
        row_hash = hash_row(rows.schema)
        hashed_df = rows.withColumns(
            {
                "_key": key,
                "_content": row_hash,
                "_keyless": F.when(key.isNull(), row_hash),
            }
        )
        with temporary(
            latest_per_key(hashed_df, ["_key", "_keyless"], ["_content"]), "delivery"
        ) as deduplicated_df:
            source_df = deduplicated_df.drop("_key", "_content", "_keyless")
            stage_expired(
                source_df, self.staging, self.expiry, self.run_id, self.staged_at
            )


class RunawayRunMonitor(StreamJob):
    """Monitors staging for runs that keep writing rows without adding new keys."""

    def __init__(self, root: Folder, interval_seconds: int = INTERVAL_SECONDS):
        super().__init__(root)
        self.interval_seconds = interval_seconds
        self.first_seen = UpsertTable(
            root / "first_seen", _get_earliest_interval, sorted_by=_RUN_KEY
        )
        self.counts = UpsertTable(root / "counts", _sum_interval_counts)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, staged_df: DataFrame, batch_id: int) -> None:
        """Update the counts with one micro-batch.

        A late-arriving row can move a key's first occurrence to an earlier interval. The counts are upserted
        first because they depend on the previous ``first_seen`` state, including when the batch is replayed.
        """
        interval = interval_start(F.col("created_at"), self.interval_seconds).alias(
            "interval_start"
        )
        key_counts = (
            with_source_key(staged_df).groupBy(*_RUN_KEY, interval).count().persist()
        )
        try:
            key_intervals = key_counts.filter(F.col(SOURCE_KEY).isNotNull()).drop(
                "count"
            )
            row_counts = key_counts.select(
                *_RUN_INTERVAL_KEY,
                F.col("count").alias("staged_rows"),
                F.lit(0).alias("new_keys")
            )
            key_deltas = self._key_moves(
                _get_earliest_interval(key_intervals)
            ).withColumn("staged_rows", F.lit(0))
            self.counts.upsert(row_counts.unionByName(key_deltas), batch_id)
            self.first_seen.upsert(key_intervals, batch_id)
        finally:
            key_counts.unpersist()

    def read(self) -> DataFrame:
        """Return row and new-key counts per run and interval, flagging those where under half the rows add a key."""
        return self.counts.read().withColumn(
            "runaway", 2 * F.col("new_keys") < F.col("staged_rows")
        )

    def _key_moves(self, earliest_df: DataFrame) -> DataFrame:
        """Return ``new_keys`` deltas: +1 for a key's new earliest interval and -1 for its previous one, if any."""
        if not self.first_seen.table.exists():
            return earliest_df.select(*_RUN_INTERVAL_KEY, F.lit(1).alias("new_keys"))
        candidates_df = self.first_seen.table.read().filter(
            build_range_filter(earliest_df, *_RUN_KEY)
        )
        known_df = _get_earliest_interval(
            candidates_df.join(earliest_df, _RUN_KEY, "left_semi")
        )
        known_start = F.col("known_start")
        updates_df = earliest_df.join(
            known_df.withColumnRenamed("interval_start", "known_start"),
            _RUN_KEY,
            "left",
        ).filter(known_start.isNull() | (F.col("interval_start") < known_start))
        deltas = F.stack(
            F.lit(2), "interval_start", F.lit(1), known_start, F.lit(-1)
        ).alias("interval_start", "new_keys")
        return updates_df.select("run_id", deltas).filter(
            F.col("interval_start").isNotNull()
        )


def _get_earliest_interval(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_RUN_KEY).agg(F.min("interval_start").alias("interval_start"))


def _sum_interval_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_RUN_INTERVAL_KEY).agg(
        *(F.sum(name).alias(name) for name in ("staged_rows", "new_keys"))
    )
