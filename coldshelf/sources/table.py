"""Versioned, copy-on-write Parquet tables with atomic commits.

Parquet has no DELETE, and overwriting a directory while reading it destroys the data. Each change is therefore
written to a new directory, validated, and only then committed as a numbered log entry listing the table's
directories. A failure at any point leaves the previous version readable. A single writer per table is assumed;
a concurrent writer fails at commit time.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import islice

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldshelf.errors import ConflictError, PolicyError, VerificationError
from coldshelf.functions.columns import column
from coldshelf.functions.dates import as_instant, month_label
from coldshelf.sources.folders import Folder, MetadataLog, RunFolder

MONTH = "data_month"
BUCKET = "data_bucket"
BUCKETS = 32

TableValidator = Callable[[DataFrame], None]


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. ``note`` holds any commit metadata that the writer needs after a restart.

    Rows may be partitioned by the month of a time column or by the hash of any column.
    """

    number: int = 0
    seed: str | None = None
    folders: Sequence[str] = ()
    schema: dict | None = None
    by_month_of: str | None = None
    note: dict = field(default_factory=dict)
    by_hash_of: str | None = None

    @property
    def locations(self) -> list[str]:
        """All data paths of this version, including the seed."""
        return [self.seed, *self.folders] if self.seed else list(self.folders)

    def folder_of(self, rows: DataFrame) -> tuple[str, Column] | None:
        """Return the name and expression of the partition column, or None if the table is unpartitioned."""
        if self.by_month_of:
            return MONTH, month_label(
                as_instant(
                    column(self.by_month_of), rows.schema[self.by_month_of].dataType
                )
            )
        return self.by_hash_of and (
            BUCKET,
            F.pmod(F.xxhash64(column(self.by_hash_of)), F.lit(BUCKETS)),
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column to avoid small files while splitting large partitions across tasks."""
        partition_col, partition_expr = self.folder_of(rows)
        return (
            rows.withColumn(partition_col, partition_expr)
            .hint("rebalance", partition_col)
            .drop(partition_col)
        )


class StoredTable:
    """A versioned Parquet table stored under ``root``.

    If ``seed`` is given, that Parquet file or directory is the initial version and is never modified. A working
    copy is therefore a zero-copy clone, regardless of table size.
    """

    def __init__(self, root: Folder, seed: str | None = None):
        self.spark = root.spark
        self.root = root
        self._seed = seed
        self._versions = MetadataLog(root / "versions")
        self._last_read: tuple[TableVersion, DataFrame] | None = None
        self._writer_id = uuid.uuid4().hex
        self._written: dict[RunFolder, set[str]] = {}

    def history(self) -> Iterator[TableVersion]:
        """Iterate over the committed versions, newest first."""
        return (TableVersion(**entry) for entry in self._versions.newest_first())

    def current(self) -> TableVersion:
        """Return the latest version. Pass it as ``base`` to make a write fail if the table has changed since."""
        return next(self.history(), None) or self._initial

    def exists(self) -> bool:
        """Return whether the table has a seed or a committed version."""
        return self.current().schema is not None

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version of the table, by default the latest."""
        version = version or self.current()
        if version.schema is None:
            raise PolicyError(f"there is no table at {self.root.path}")
        # Reuse the DataFrame: listing a large table's files is slow, and a run reads the same version in every phase.
        if self._last_read is None or self._last_read[0] != version:
            self._last_read = (version, self._scan(version))
        return self._last_read[1]

    def read_with_month(self) -> DataFrame:
        """Read a month-partitioned table, adding each row's partition month from its file path."""
        return self.read().withColumn(
            MONTH, parse_partition_month(F.col("_metadata.file_path"))
        )

    def expose_as(self, view_name: str) -> None:
        """Create or replace a catalog view over the latest version, for plain SQL readers."""
        queries = [
            f"SELECT * FROM parquet.`{path.replace('`', '``')}`"
            for path in self.current().locations
        ]
        empty_query = f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{self.read().schema.toDDL()}>>))"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {' UNION ALL '.join(queries) or empty_query}"
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        by_month_of: str | None = None,
        by_hash_of: str | None = None,
        base: TableVersion | None = None,
        check: TableValidator | None = None,
        note: dict | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. If given, ``by_month_of`` or ``by_hash_of`` sets the new partitioning."""
        base = base or self.current()
        if not (by_month_of or by_hash_of):
            by_month_of = base.by_month_of
            by_hash_of = base.by_hash_of
        self._publish(
            rows,
            TableVersion(base.number, by_month_of=by_month_of, by_hash_of=by_hash_of),
            check,
            note,
        )

    def append(
        self,
        rows: DataFrame,
        *,
        base: TableVersion | None = None,
        note: dict | None = None,
    ) -> DataFrame:
        """Append rows without rewriting existing data, and return the appended rows as stored."""
        return self._scan(self._publish(rows, base or self.current(), None, note))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        *,
        touching: DataFrame | None = None,
        gathered: bool = False,
        by_month_of: str | None = None,
        by_hash_of: str | None = None,
        base: TableVersion | None = None,
        check: TableValidator | None = None,
        note: dict | None = None,
    ) -> None:
        """Apply a transform that updates or deletes only the rows in ``touching``.

        Partitions without such rows are neither rewritten nor moved. An unpartitioned table is rewritten in full,
        and is partitioned according to ``by_month_of`` or ``by_hash_of`` at that point, if possible.

        Set ``gathered`` if the transform does not shuffle the rows it reads, or rebalances them with
        :meth:`TableVersion.gather`. The affected partitions are then written without another shuffle.
        """
        base = base or self.current()
        partition_spec = touching is not None and base.folder_of(touching)
        if not partition_spec:
            rows = transform(self.read(base))
            by_month_of = None if MONTH in map(str.lower, rows.columns) else by_month_of
            self.replace(
                rows,
                by_month_of=by_month_of,
                by_hash_of=by_hash_of,
                base=base,
                check=check,
                note=note,
            )
            return
        partition_col, partition_expr = partition_spec
        suffixes = tuple(
            f"/{partition_col}={value}"
            for (value,) in touching.select(partition_expr).distinct().collect()
        )
        affected = replace(
            base,
            folders=[folder for folder in base.folders if folder.endswith(suffixes)],
        )
        unaffected = replace(
            base,
            folders=[
                folder for folder in base.folders if not folder.endswith(suffixes)
            ],
        )
        self._publish(
            transform(self._scan(affected)), unaffected, check, note, gathered
        )

    def superseded(self) -> list[str]:
        """List the obsolete paths that the table's owner can delete: old versions and orphaned writes."""
        current = self.current()
        data_dir = self.root.qualified() / "data"
        versions = (
            version
            for version in (self._initial, *self.history())
            if version.number <= current.number
        )
        committed = {path for version in versions for path in version.locations}
        # A write whose version number is already taken can never commit, so no viable in-progress write is included.
        write_paths = (
            (data_dir / name).path
            for name in data_dir.names()
            if name[:8] <= f"{current.number:08d}"
        )
        orphaned = {
            write_path
            for write_path in write_paths
            if not any(path.startswith(write_path) for path in committed)
        }
        return sorted(
            path
            for path in (committed | orphaned) - set(current.locations)
            if Folder(self.spark, path).exists()
        )

    def prune(self) -> None:
        """Delete data written by this instance that the latest two versions do not reference.

        This stops copies from accumulating over many commits, while letting readers of the previous version
        finish. Pre-existing data is never deleted.
        """
        self._remove_own_writes(versions_kept=2)

    def reclaim(self) -> list[str]:
        """Delete data written by this instance that the current version does not reference, and return the paths.

        Readers of earlier versions will fail, so this only runs on request. An interruption leaves the table intact.
        The seed and other sessions' writes are never deleted: :meth:`superseded` lists those for their owner.
        """
        return self._remove_own_writes(versions_kept=1)

    def data_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of every data file, referenced or not, excluding the seed."""
        return self._read_all_files(self.spark.read.format("binaryFile")).select(
            "path", "length"
        )

    def stored_rows(self) -> int:
        """Count the rows in all :meth:`data_files`."""
        return self._read_all_files(
            self.spark.read.format("parquet").schema(self.read().schema)
        ).count()

    def _read_all_files(self, reader: DataFrameReader) -> DataFrame:
        data_dir = self.root / "data"
        return reader.load(
            [data_dir.path] if data_dir.exists() else [],
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )

    def _remove_own_writes(self, versions_kept: int) -> list[str]:
        referenced = {
            path
            for version in islice(self.history(), versions_kept)
            for path in version.folders
        }
        removed = []
        for write_dir, folders in list(self._written.items()):
            removed += folders - referenced
            if folders.isdisjoint(referenced):
                write_dir.remove()
                del self._written[write_dir]
                continue
            for path in folders - referenced:
                write_dir.remove_entry(path.rpartition("/")[2])
                folders.remove(path)
        return sorted(removed)

    @cached_property
    def _initial(self) -> TableVersion:
        seed = self._seed and Folder(self.spark, self._seed).qualified()
        if not (seed and seed.exists()):
            return TableVersion()
        # Merge schemas: a single file may lack a column that was added later, and a rewrite would then drop it.
        return TableVersion(
            seed=seed.path,
            schema=self.spark.read.parquet(
                seed.path, mergeSchema=True
            ).schema.jsonValue(),
        )

    def _scan(self, version: TableVersion) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        if version.seed and version.folders:
            # The seed may have its own partition layout, so it must be scanned separately.
            return reader.parquet(version.seed).unionByName(
                reader.parquet(*version.folders)
            )
        return reader.parquet(*version.locations)

    def _publish(
        self,
        rows: DataFrame,
        kept: TableVersion,
        check: TableValidator | None,
        note: dict | None,
        gathered: bool = False,
    ) -> TableVersion:
        """Commit the paths of ``kept`` plus ``rows`` as the next version, and return a snapshot of only the new data."""
        if (
            kept.schema
            and rows.schema.simpleString()
            != StructType.fromJson(kept.schema).simpleString()
        ):
            raise ValueError(
                f"rows of {rows.schema.simpleString()} do not fit the table at {self.root.path}"
            )
        version_number = kept.number + 1
        target = RunFolder(
            self.root.qualified() / "data",
            f"{version_number:08d}-{uuid.uuid4().hex}",
            self._writer_id,
        )
        target.claim()
        try:
            folders = _write(rows, target, kept, gathered)
            schema = rows.schema.jsonValue()
            added = replace(
                kept,
                number=version_number,
                seed=None,
                folders=folders,
                schema=schema,
                note=note or {},
            )
            version = replace(added, seed=kept.seed, folders=[*kept.folders, *folders])
            if check:
                check(self.read(version))
        except Exception:
            target.remove()
            raise
        try:
            self._versions.write(version_number, asdict(version))
        except ConflictError:
            target.remove()
            raise
        self._written[target] = set(folders)
        return added


def parse_partition_month(file_path: Column) -> Column:
    """Extract the month partition value from a file path."""
    return F.regexp_extract(file_path, f"/{MONTH}=([^/]+)/[^/]+$", 1)


def expect_row_count(expected: int) -> TableValidator:
    """Return a validator that checks that the updated table has exactly ``expected`` rows."""

    def validate_row_count(df: DataFrame) -> None:
        actual = df.count()
        if actual != expected:
            raise VerificationError(
                f"the changed table holds {actual} rows instead of {expected}"
            )

    return validate_row_count


def _write(
    rows: DataFrame, target: Folder, version: TableVersion, gathered: bool
) -> list[str]:
    if not (partition_spec := version.folder_of(rows)):
        rows.write.mode("append").parquet(target.path)
        return [target.path]
    partition_col, partition_expr = partition_spec
    if partition_col in map(str.lower, rows.columns):
        raise ValueError(
            f"a table with a column {partition_col} of its own cannot be stored by {partition_col.removeprefix('data_')}"
        )
    rebalanced_df = rows if gathered else version.gather(rows)
    rebalanced_df.withColumn(partition_col, partition_expr).write.mode(
        "append"
    ).partitionBy(partition_col).parquet(target.path)
    return [
        (target / entry).path
        for entry in target.names()
        if entry.startswith(f"{partition_col}=")
    ]
