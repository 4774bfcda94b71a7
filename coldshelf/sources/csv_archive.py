"""CSV archives: directories of UTF-8 part files, each with a header, whose file name order preserves record order."""

import functools
import re
from collections import defaultdict
from collections.abc import Sequence
from contextlib import nullcontext
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from coldshelf.errors import VerificationError
from coldshelf.functions.cells import parse_cell
from coldshelf.functions.columns import column, total
from coldshelf.functions.fingerprints import hash_cells
from coldshelf.operators.records import RECORDS_PER_FILE, Records
from coldshelf.operators.windows import RANGE_BUCKET, with_row_number
from coldshelf.session import scoped_setting
from coldshelf.sources.folders import Folder, RunFolder
from coldshelf.sources.scratch import create_local_dataframe

FILE = "file_path"
ARCHIVE = "file_id"

# Spark's defaults would escape with a backslash, trim whitespace, write "" for empty strings and drop quoted NULs.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MULTILINE_READ_OPTIONS = {"multiLine": "true", "recursiveFileLookup": "true"}
_VERIFIED_MARKER = "_VERIFIED"
_PART_NAME = re.compile(r"part-(\d+)-.*c(\d+)\.csv")


class Checksum(NamedTuple):
    """An order-independent checksum: the record count and the sum of the record hashes."""

    records: int
    digest: int

    @classmethod
    def of(cls, hashes: DataFrame) -> "Checksum":
        """Compute the checksum of a single-column DataFrame with one hash per record."""
        record_count, digest = (
            hashes.toDF("hash")
            .agg(F.count("*"), total(F.col("hash").cast("decimal(28,0)")))
            .first()
        )
        return cls(record_count, int(digest))


class CsvArchive:
    """The CSV archive of one run. Part files are not splittable on read, so their size is bounded."""

    def __init__(self, folder: RunFolder):
        self.folder = folder
        self.path = folder.path
        self.name = folder.path.rpartition("/")[2]

    def write(
        self,
        records: Records,
        records_per_file: int | None = RECORDS_PER_FILE,
        folders_by: str | None = None,
    ) -> None:
        """Write records with their current partitioning and order, overwriting the run's previous attempt."""
        self.folder.reset()
        header = records.header
        cells = records.cells()
        options = dict(_CSV_OPTIONS)
        if len(header) == 1:
            # A single empty cell would produce a blank line, which CSV readers skip.
            cells, options["emptyValue"] = [F.coalesce(cells[0], F.lit(""))], '""'
        if header[0].startswith("\ufeff"):
            # Without quoting, the file's first character would be interpreted as a byte order mark.
            options["quoteAll"] = "true"
        partition_cols = [folders_by] if folders_by else []
        case_sensitive = scoped_setting(
            self.folder.spark, "spark.sql.caseSensitive", "true"
        )
        with case_sensitive if _has_case_collision(header) else nullcontext():
            df = records.rows.select(*cells, *partition_cols).toDF(
                *map(_quote_header_name, header), *partition_cols
            )
            writer = (
                df.write.mode("append").partitionBy(*partition_cols).options(**options)
            )
            writer.option("maxRecordsPerFile", records_per_file or 0).csv(
                self.path, header=True
            )
        self._require_name_order()

    def is_written(self) -> bool:
        """Return whether a write has completed."""
        return (
            self.folder / "_SUCCESS"
        ).exists() or self.verified_records() is not None

    def verify(self, header: Sequence[str], record_hashes: DataFrame) -> int:
        """Read back every file, validate it against the expected record hashes and return the record count.

        Both sides are aggregated to a count and a sum, so no records are shuffled. A new archive that fails is
        deleted, since a later reader would assume it is valid. A previously verified archive is kept, because it
        may now be the only copy.
        """
        actual = self._checksum(header)
        expected = Checksum.of(record_hashes)
        is_new = self.verified_records() is None
        if actual != expected:
            if is_new:
                self.discard()
            mismatch = (
                "altered" if actual.records == expected.records else actual.records
            )
            raise VerificationError(
                f"{self.path} reads back with {mismatch} records; {expected.records} were due"
            )
        if is_new:
            self.folder.write_note(
                _VERIFIED_MARKER, {"header": list(header), **actual._asdict()}
            )
        return actual.records

    def is_intact(self) -> bool:
        """Return whether the files still match the checksum stored at verification."""
        marker = self.folder.read_note(_VERIFIED_MARKER)
        return bool(marker) and self._checksum(marker["header"]) == (
            marker["records"],
            marker["digest"],
        )

    def verified_records(self) -> int | None:
        """Return the verified record count, or None if the archive has not passed verification."""
        marker = self.folder.read_note(_VERIFIED_MARKER)
        return marker and marker["records"]

    def discard(self) -> None:
        """Delete this run's output."""
        self.folder.remove()

    def read_records(self) -> Records:
        """Read the records with their file paths. The result is empty if there is no verified archive."""
        marker = self.folder.read_note(_VERIFIED_MARKER)
        if marker is None:
            return Records(
                [], create_local_dataframe(self.folder.spark, [], f"{FILE} STRING")
            )
        header = marker["header"]
        positional_names = Records.positions(header)
        column_names = positional_names if _has_case_collision(header) else header
        df = _build_csv_reader(self.folder.spark, column_names).csv(
            self.path, header=True
        )
        file_path = df.metadataColumn("_metadata")["file_path"]
        return Records(
            header,
            df.select(*map(column, column_names), file_path).toDF(
                *positional_names, FILE
            ),
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the archive into ``schema``, matching columns by name. Missing, empty and unparseable cells are null."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = self.read_records()
        return records.rows.select(
            *(
                parse_cell(records.cell(field.name), field.dataType).alias(field.name)
                for field in schema
            )
        )

    def read_numbered(self) -> Records:
        """Like :meth:`read_records`, but add ``record_no``, the 1-based row number across files in name order."""
        records = self.read_records()
        # Each file is read by a single task, so these IDs increase in record order within a file.
        df = records.rows.withColumns(
            {RANGE_BUCKET: F.col(FILE), "read_order": F.monotonically_increasing_id()}
        )
        return Records(
            records.header,
            with_row_number(df, "record_no", ["read_order"]).drop(
                "read_order", RANGE_BUCKET
            ),
        )

    def _require_name_order(self) -> None:
        """Check that part names sort by task and file number, which can fail if a number exceeds its zero padding."""
        matches = filter(None, map(_PART_NAME.fullmatch, self.folder.names()))
        part_numbers = [tuple(map(int, match.groups())) for match in matches]
        if part_numbers != sorted(part_numbers):
            self.discard()
            raise VerificationError(
                f"the parts of {self.path} do not keep record order by name"
            )

    def _checksum(self, header: Sequence[str]) -> Checksum:
        """Compute the checksum. Headers are read as records and then subtracted, so a wrong one causes a mismatch."""
        raw_df = _build_csv_reader(self.folder.spark, Records.positions(header)).csv(
            self.path
        )
        file_count = len(raw_df.inputFiles())
        raw_checksum = Checksum.of(Records(header, raw_df).hashes())
        (header_hash,) = (
            self.folder.spark.sql("VALUES (1)")
            .select(hash_cells(map(F.lit, header)))
            .first()
        )
        return Checksum(
            raw_checksum.records - file_count,
            raw_checksum.digest - file_count * header_hash,
        )


def list_archives(destination: Folder) -> list[CsvArchive]:
    """List the archive directories in a destination, verified or not, for read-only use."""
    folders = (
        RunFolder(destination, unquote(name), run_id="") for name in destination.names()
    )
    return [
        CsvArchive(folder)
        for folder in folders
        if folder.path.endswith(".csv") and folder.is_folder()
    ]


def compute_checksums(spark: SparkSession, archives: Sequence[CsvArchive]) -> DataFrame:
    """Return the ``stored`` and ``actual`` checksums and ``records`` count per archive name, all null if unverified.

    All archives are scanned record by record in one job. The records of an unreadable file count as missing.
    """
    markers = {
        archive: archive.folder.read_note(_VERIFIED_MARKER) for archive in archives
    }
    stored = [
        (archive.name, marker and f"{marker['records']}:{marker['digest']}")
        for archive, marker in markers.items()
    ]
    hash_dfs = [
        create_local_dataframe(
            spark, [], f"{ARCHIVE} STRING, weight BIGINT, hash BIGINT"
        )
    ]
    for header, group in _group_by_header(archives).items():
        reader = _build_csv_reader(spark, Records.positions(header)).options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        records = Records(header, reader.csv([archive.path for archive in group]))
        files_df = create_local_dataframe(
            spark, [(path,) for path in records.rows.inputFiles()], f"{FILE} STRING"
        )
        hash_dfs += [
            records.rows.select(
                _extract_archive_name(F.col(f"_metadata.{FILE}")),
                F.lit(1),
                hash_cells(records.cells()),
            ),
            files_df.select(
                _extract_archive_name(F.col(FILE)),
                F.lit(-1),
                hash_cells(map(F.lit, header)),
            ),
        ]
    digest = F.sum(
        F.col("weight").cast("decimal(1,0)") * F.col("hash").cast("decimal(19,0)")
    )
    actual = F.concat_ws(":", F.sum("weight"), digest).alias("actual")
    actual_df = (
        functools.reduce(DataFrame.union, hash_dfs)
        .groupBy(ARCHIVE)
        .agg(actual, F.sum("weight").alias("records"))
    )
    return create_local_dataframe(
        spark, stored, f"{ARCHIVE} STRING, stored STRING"
    ).join(actual_df, ARCHIVE, "left")


def read_archives(
    spark: SparkSession, archives: Sequence[CsvArchive], schema: StructType
) -> DataFrame:
    """Read each record of the verified archives as its archive name and a typed ``row`` struct. Headers may differ."""
    dfs = [
        spark.range(0).select(
            F.lit("").alias(ARCHIVE), F.lit(None).cast(schema.toNullable()).alias("row")
        )
    ]
    for header, group in _group_by_header(archives).items():
        raw_df = _build_csv_reader(spark, Records.positions(header)).csv(
            [archive.path for archive in group], header=True
        )
        cells = (
            parse_cell(Records(header, raw_df).cell(field.name), field.dataType)
            for field in schema
        )
        row = F.struct(
            *(cell.alias(name) for cell, name in zip(cells, schema.names, strict=True))
        )
        dfs.append(
            raw_df.select(_extract_archive_name(F.col(f"_metadata.{FILE}")), row)
        )
    return functools.reduce(DataFrame.union, dfs)


def read_destination(destination: Folder, schema: StructType) -> DataFrame:
    """Read every CSV file under a destination into ``schema``. All of its archives must have the same header."""
    if not destination.names():
        return destination.spark.read.schema(schema).csv([])
    reader = destination.spark.read.options(
        **_CSV_OPTIONS, **_MULTILINE_READ_OPTIONS, enforceSchema=False
    )
    raw_df = reader.csv(destination.path, header=True)
    return raw_df.select(
        *(
            parse_cell(column(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def _group_by_header(
    archives: Sequence[CsvArchive],
) -> dict[tuple[str, ...], list[CsvArchive]]:
    groups = defaultdict(list)
    for archive in archives:
        if marker := archive.folder.read_note(_VERIFIED_MARKER):
            groups[tuple(marker["header"])].append(archive)
    return groups


def _extract_archive_name(file_uri: Column) -> Column:
    """Extract the name of the innermost ``.csv`` directory from a file URI."""
    return F.url_decode(
        F.replace(
            F.regexp_extract(file_uri, r".*/([^/]+\.csv)/", 1), F.lit("+"), F.lit("%2B")
        )
    )


def _build_csv_reader(
    spark: SparkSession, column_names: Sequence[str]
) -> DataFrameReader:
    reader = spark.read.options(
        **_CSV_OPTIONS,
        **_MULTILINE_READ_OPTIONS,
        maxColumns=max(2 * len(column_names), 512),
    )
    return reader.schema(
        StructType([StructField(name, StringType()) for name in column_names])
    )


def _quote_header_name(name: str) -> str:
    """Quote a header name if needed. Spark's CSV writer strips enclosing single quotes and keeps the rest verbatim."""
    return f"'{name}'" if re.fullmatch(r"'.+'|[\x00- ]+", name, re.DOTALL) else name


def _has_case_collision(header: Sequence[str]) -> bool:
    return len({name.lower() for name in header}) < len(header)
