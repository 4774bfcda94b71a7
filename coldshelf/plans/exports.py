"""Non-destructive exports: a staged run with any schema, or a table's backlog in files of bounded size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldshelf.functions.cells import parse_key
from coldshelf.functions.columns import chunk_number
from coldshelf.functions.dates import local_month
from coldshelf.functions.fingerprints import hash_as_csv_record
from coldshelf.operators.expiry import Expiry, validate_batch_size
from coldshelf.operators.records import (
    RECORDS_PER_FILE,
    Records,
    sort_for_export,
    infer_payload_header,
    schemaless_payloads_to_records,
    rows_to_records,
)
from coldshelf.operators.windows import search_boundaries, numbered, get_bucket_count
from coldshelf.sources.csv_archive import FILE, CsvArchive
from coldshelf.sources.folders import RunFolder
from coldshelf.sources.scratch import write_and_reload
from coldshelf.sources.table import MONTH, parse_partition_month


def export_payloads(
    staged_df: DataFrame,
    folder: RunFolder,
    single_file: bool = False,
    records_per_file: int = RECORDS_PER_FILE,
) -> CsvArchive:
    """Write staged rows to a verified archive in staging order, using the union of their payload keys as the header.

    No file is written if no payload has any keys, which includes empty input.
    """
    archive = CsvArchive(folder)
    header = infer_payload_header(staged_df)
    if header:
        max_records = None if single_file else records_per_file
        archive.write(
            schemaless_payloads_to_records(
                sort_for_export(staged_df, "id", staged_df.count(), max_records), header
            ),
            max_records,
        )
        archive.verify(
            header, schemaless_payloads_to_records(staged_df, header).hashes()
        )
    return archive


def export_by_month(
    df: DataFrame,
    expiry: Expiry,
    folder: RunFolder,
    records_per_file: int = RECORDS_PER_FILE,
    control_totals: Callable[[Records], Sequence[Column]] = lambda records: (),
) -> DataFrame:
    """Export the expired rows of an integer-keyed table as full files partitioned by month, and return the manifest.

    Files are written under ``files``, one folder per month. The manifest is stored alongside them and is computed
    by reading each file back. It includes any ``control_totals`` the caller requests over the file's records.
    """
    validate_batch_size(records_per_file)
    folder.reset()
    archive = CsvArchive(RunFolder(folder, "files", folder.run_id))
    expired_df = expiry.expired(df)
    if row_count := expired_df.count():
        keyed_df = expired_df.withColumns(
            {
                MONTH: local_month(expiry.time(df)),
                "_key": expiry.key_value().cast("long"),
            }
        )
        partitioned_df = _repartition_by_output_file(
            keyed_df, row_count, records_per_file
        )
        archive.write(
            rows_to_records(partitioned_df, df.schema, keep=[MONTH]),
            records_per_file,
            folders_by=MONTH,
        )
        archive.verify(
            sorted(df.columns), expired_df.select(hash_as_csv_record(df.schema))
        )

    records = archive.read_records()
    key = parse_key(records.cell(expiry.key))
    file_aggs = (
        F.count("*").alias("records"),
        F.min(key).alias("first_id"),
        F.max(key).alias("last_id"),
    )
    file_stats_df = records.rows.groupBy(FILE).agg(*file_aggs, *control_totals(records))
    month = parse_partition_month(F.col(FILE)).cast("date")
    file_no = F.row_number().over(Window.partitionBy(month).orderBy("first_id"))
    return write_and_reload(
        file_stats_df.select(month.alias(MONTH), file_no.alias("file_no"), "*"),
        folder / "manifest",
    )


def _repartition_by_output_file(
    df: DataFrame, row_count: int, records_per_file: int
) -> DataFrame:
    """Repartition rows into chunks that each hold a whole number of files, sorted by month and key.

    Only a month's last chunk can be short, so the writer's own splits align with file boundaries. Chunk boundaries
    are computed from the keys alone and their number is bounded, so full rows are shuffled only once.
    """
    chunk_size = records_per_file * math.ceil(
        row_count / records_per_file / get_bucket_count(df)
    )
    keys_df = numbered(df.select(MONTH, "_key"), "position", "_key", within=[MONTH])
    chunk_starts = (
        keys_df.groupBy(MONTH, chunk_number(F.col("position"), chunk_size))
        .agg(F.min("_key"))
        .collect()
    )
    boundaries = [
        f"named_struct('{MONTH}', DATE '{month}', '_key', {key}L)"
        for month, _, key in sorted(chunk_starts)
    ]
    return df.repartition(
        search_boundaries(F.struct(MONTH, "_key"), boundaries)
    ).sortWithinPartitions(MONTH, "_key")
