"""The archive run for a single table: stage, export, verify, delete, clean up.

No transaction spans the source, staging and the archive. Safety relies on the order of the phases, and on each
phase persisting a completion marker: a run recreated with the same id and timestamp resumes where the previous
attempt stopped.
"""

import logging
import uuid
from dataclasses import dataclass, field
from datetime import datetime
from enum import IntEnum

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coldshelf.errors import (
    ConflictError,
    PolicyError,
    RetentionError,
    VerificationError,
)
from coldshelf.functions.dates import iso_string
from coldshelf.functions.names import format_archive_name
from coldshelf.operators import reconcile
from coldshelf.operators.expiry import Expiry
from coldshelf.operators.records import (
    RECORDS_PER_FILE,
    sort_for_export,
    typed_payloads_to_records,
)
from coldshelf.operators.sieve import split_by_bloom_filter
from coldshelf.operators.staged import RECORD_HASH, SOURCE_KEY
from coldshelf.plans.staging_jobs import (
    DELETED_BY,
    delete_verified_rows,
    require_safe_key,
    require_unchanged,
    stage_expired,
)
from coldshelf.sources.csv_archive import CsvArchive
from coldshelf.sources.folders import Folder, RunFolder
from coldshelf.sources.policies import POLICY_ERROR_MESSAGES
from coldshelf.sources.scratch import materialize, temporary
from coldshelf.sources.staging import StagingTable
from coldshelf.sources.table import StoredTable
from coldshelf.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Phase(IntEnum):
    """The phases of a run, in execution order."""

    STAGE = 1
    EXPORT = 2
    DELETE = 3
    CLEAN_UP = 4


@dataclass(frozen=True)
class Outcome:
    """The result of one run for one table."""

    table: str
    moved: int | None = None
    cutoff: datetime | None = None
    archive: str | None = None
    folder: str | None = None
    error: str | None = None

    @classmethod
    def failure(cls, table: str, error: Exception) -> "Outcome":
        """Build the outcome for a run that raised ``error``. Unexpected errors are logged with their traceback."""
        summary = " ".join(line.strip() for line in str(error).splitlines()[:2])
        log.error(
            "%s failed: %s",
            table,
            summary,
            exc_info=None if isinstance(error, RetentionError) else error,
        )
        return cls(table, error=f"{type(error).__name__}: {summary}")

    @property
    def ok(self) -> bool:
        """Whether the table's retention policy was applied without error."""
        return self.error is None

    @property
    def kind(self) -> str:
        """The run status: ``failed``, ``skipped`` (no expired rows) or ``archived``."""
        if not self.ok:
            return "failed"
        return "archived" if self.moved else "skipped"

    def document(self) -> dict:
        """Serialize the outcome for the ledger. Fields that do not apply are None."""
        return {
            "ok": self.ok,
            "table": self.table,
            "moved": self.moved,
            "skipped": self.kind == "skipped" or None,
            "cutoff": iso_string(self.cutoff),
            "fileUrl": self.archive,
            "folderUrl": self.folder,
            "error": self.error,
        }


@dataclass
class ArchiveRun:
    """A job that archives one table's expired rows as of a given time.

    ``single_file`` writes the archive in a single task, so it only suits small runs. ``by_month`` partitions the
    remaining rows by month, so that later runs rewrite only the partition containing their cutoff. ``held_keys`` is a
    single-column DataFrame of keys on hold; those rows are retained regardless of age, even if staged before the hold.
    """

    table_name: str
    source: StoredTable
    staging: StagingTable
    destination: Folder | None
    expiry: Expiry
    as_of: datetime
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    single_file: bool = False
    by_month: bool = True
    held_keys: DataFrame | None = None

    @classmethod
    def in_warehouse(
        cls,
        warehouse: Warehouse,
        table_name: str,
        expiry: Expiry,
        as_of: datetime,
        destination: str | None,
        staging_name: str | None = None,
        **options,
    ) -> "ArchiveRun":
        """Create a run, resolving the source table, staging table and destination by name in ``warehouse``."""
        source = warehouse.table(table_name)
        staging = warehouse.staging(
            staging_name or f"{table_name}_staging", expiry.key_field(source.read())
        )
        return cls(
            table_name,
            source,
            staging,
            warehouse.destination(destination),
            expiry,
            as_of,
            **options,
        )

    @property
    def archive(self) -> CsvArchive:
        """The run's archive, named from the table, cutoff month, run time and run id."""
        name = format_archive_name(
            self.table_name, self.expiry.cutoff or self.as_of, self.as_of, self.run_id
        )
        return CsvArchive(RunFolder(self._required_destination(), name, self.run_id))

    def execute(self) -> Outcome:
        """Run all remaining phases. A failure is returned as the outcome, not raised."""
        try:
            self.advance()
            moved_count = self.moved()
        except Exception as error:
            return Outcome.failure(self.table_name, error)
        if not moved_count:
            return Outcome(self.table_name, 0, self.expiry.cutoff)
        return Outcome(
            self.table_name,
            moved_count,
            self.expiry.cutoff,
            self.archive.path,
            self.destination.path,
        )

    def advance(self, until: Phase = Phase.CLEAN_UP) -> None:
        """Run the remaining phases up to and including ``until``, raising on failure."""
        self._required_destination()
        if self.moved() is None:
            if not self.stage():
                return
            if until >= Phase.EXPORT:
                self.export()
                self.verify()
            if until >= Phase.DELETE:
                self.delete()
        if until >= Phase.CLEAN_UP:
            self.staging.clear(self.run_id)

    def stage(self) -> bool:
        """Copy the expired rows into staging, returning False if there are none. The source is not modified.

        On restart, if any staged rows have since been put on hold, staging is redone without them.
        """
        if self.staging.sealed_rows(self.run_id):
            if not self._has_staged_held_rows():
                return True
            self.abandon()
        version = self._source_version()
        source_df = self.source.read()
        if self.held_keys is not None:
            held_keys_df = materialize(
                self.held_keys.toDF(SOURCE_KEY).distinct(), "holds"
            )
            not_held_df, candidates_df = split_by_bloom_filter(
                source_df, self.expiry.key_value(), held_keys_df
            )
            source_df = not_held_df.union(
                self.expiry.with_keys_not_in(candidates_df, held_keys_df)
            )
        expired_count = require_safe_key(source_df, self.expiry)
        if expired_count:
            stage_expired(source_df, self.staging, self.expiry, self.run_id, self.as_of)
            self.staging.seal(self.run_id, expired_count, version)
        log.info(
            "%s: run %s has %d rows to archive",
            self.table_name,
            self.run_id,
            expired_count,
        )
        return expired_count > 0

    def export(self) -> None:
        """Write the staged rows as CSV in key order, unless a previous attempt already did."""
        row_count = self._pending_rows()
        if not self.archive.is_written():
            max_records = None if self.single_file else RECORDS_PER_FILE
            sorted_df = sort_for_export(
                self.staged(), SOURCE_KEY, row_count, max_records
            )
            self.archive.write(
                typed_payloads_to_records(sorted_df, self.source.read().schema),
                max_records,
            )

    def verify(self) -> None:
        """Read the archive back and compare it with staging. On failure, discard it so a restart rewrites it."""
        self._pending_rows()
        try:
            record_count = self.archive.verify(
                sorted(self.source.read().columns), self.staged().select(RECORD_HASH)
            )
        except VerificationError:
            self.archive.discard()
            raise
        log.info(
            "%s: verified %d records in %s",
            self.table_name,
            record_count,
            self.archive.path,
        )

    def delete(self) -> None:
        """Delete the staged rows from the source. Rows that arrived after staging are kept, regardless of age."""
        base_version = self.source.current()
        source_df = self.source.read(base_version)
        # Staging already checked that, in the staged version, no unexpired row shares a key with an expired one.
        is_staged_version = base_version.number == self.staging.sealed_version(
            self.run_id
        )
        counts = self.agreed_counts(
            self.expiry.expired(source_df) if is_staged_version else source_df
        )
        metadata = {DELETED_BY: self.run_id, "archived": counts.to_delete}
        delete_verified_rows(
            self.source,
            base_version,
            self.staged(),
            self.expiry,
            counts,
            metadata,
            self.by_month,
        )
        log.info("%s: deleted %d rows", self.table_name, counts.to_delete)

    def abandon(self) -> None:
        """Roll back a run that has not deleted anything, so that a later run does not archive its rows twice."""
        if self._deletion():
            raise ConflictError(
                f"run {self.run_id} has deleted rows, so it holds their only copy"
            )
        self.archive.discard()
        self.staging.withdraw(self.run_id)

    def staged(self) -> DataFrame:
        """Read this run's rows from staging."""
        return self.staging.read_run(self.run_id)

    def moved(self) -> int | None:
        """Return the number of rows archived and deleted, or None if the delete phase has not completed."""
        return self._deletion().get("archived")

    def conflicts(self) -> DataFrame:
        """Return the staged rows that have since been updated or removed in the source, which block the delete."""
        return reconcile.conflicts(self.staged(), self.source.read(), self.expiry)

    def agreed_counts(self, source_df: DataFrame) -> Row:
        """Return the row counts, raising unless the staged, distinct, exported and to-delete counts all match."""
        exported_count = self.archive.verified_records()
        if exported_count is None:
            raise VerificationError(f"{self.archive.path} has not been verified")
        if self._has_staged_held_rows():
            raise ConflictError(
                "rows have been put on hold since they were staged; restart the run to leave them out"
            )
        counts = require_unchanged(self.staged(), source_df, self.expiry)
        if (
            not counts.staged_rows
            == counts.distinct_keys
            == exported_count
            == counts.to_delete
        ):
            raise ConflictError(
                f"counts disagree: {counts.staged_rows} staged, {counts.distinct_keys} distinct keys, "
                f"{exported_count} exported, {counts.to_delete} to delete"
            )
        return counts

    def _pending_rows(self) -> int:
        """Return the staged row count. The archive may only be written or discarded before those rows are deleted."""
        row_count = self.staging.sealed_rows(self.run_id)
        if row_count is None or self._deletion():
            raise ConflictError(
                f"run {self.run_id} is not between its staging and its delete"
            )
        return row_count

    def _has_staged_held_rows(self) -> bool:
        if self.held_keys is None:
            return False
        with temporary(
            self.held_keys.toDF(SOURCE_KEY).distinct(), "holds"
        ) as held_keys_df:
            candidates_df = split_by_bloom_filter(
                self.staged(), F.col(SOURCE_KEY), held_keys_df
            ).candidates
            return not candidates_df.join(
                held_keys_df, SOURCE_KEY, "left_semi"
            ).isEmpty()

    def _source_version(self) -> int | None:
        return self.source.current().number

    def _deletion(self) -> dict:
        """Return the commit metadata of this run id's latest delete, whether by this job, a move or a finalize."""
        metadata_history = (version.note for version in self.source.history())
        return next(
            (
                metadata
                for metadata in metadata_history
                if metadata.get(DELETED_BY) == self.run_id
            ),
            {},
        )

    def _required_destination(self) -> Folder:
        if self.destination is None:
            raise PolicyError(POLICY_ERROR_MESSAGES["no_destination"])
        return self.destination
