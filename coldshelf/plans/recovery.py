"""Recover rows from staging into an archive or the source table, and from archives into the source table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from coldshelf.errors import VerificationError
from coldshelf.functions.cells import parse_value
from coldshelf.functions.columns import column, is_true
from coldshelf.functions.dates import timestamp_literal, iso_string
from coldshelf.functions.names import archive_name_pieces, parse_table_name
from coldshelf.functions.payloads import KEY_FIELD, parse_payload_cells
from coldshelf.operators.archive_store import (
    RECORD_ORDER_COLUMNS,
    keyed_records,
    find_rejects,
    get_typed_records,
)
from coldshelf.operators.expiry import union_with_label
from coldshelf.operators.ledger_audits import get_reported_files
from coldshelf.operators.leftovers import get_latest_unmatched_rows
from coldshelf.operators.sieve import split_by_bloom_filter
from coldshelf.operators.staged import SOURCE_KEY
from coldshelf.operators.windows import latest_per_key
from coldshelf.plans.exports import export_payloads
from coldshelf.sources.csv_archive import (
    CsvArchive,
    list_archives,
    compute_checksums,
    read_archives,
)
from coldshelf.sources.folders import Folder, RunFolder
from coldshelf.sources.policies import Policy
from coldshelf.sources.scratch import materialize, temporary
from coldshelf.sources.store_files import read_archive_store
from coldshelf.sources.table import StoredTable
from coldshelf.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RecoveryResult:
    """The staged rows selected for recovery, and the archive that now contains them."""

    chosen: DataFrame
    archive: CsvArchive


def archive_orphaned_rows(
    staged_df: DataFrame,
    live_keys_df: DataFrame,
    files_df: DataFrame,
    folder: RunFolder,
    set_aside: StoredTable,
) -> RecoveryResult:
    """Archive staged rows that are in neither the source nor a valid archive, so that staging can be cleared safely.

    Payloads without a key cannot be matched, so they are quarantined in ``set_aside``. A completed recovery archive
    is never overwritten, because staging may have been cleared since; additional rows need a new run id.
    """
    keyless_df = staged_df.filter(F.col(SOURCE_KEY).isNull()).select(
        "id", "run_id", "payload", "created_at"
    )
    set_aside.append(
        keyless_df.join(set_aside.read(), ["id", "run_id"], "left_anti")
        if set_aside.exists()
        else keyless_df
    )
    existing_keys_df = live_keys_df.union(keyed_records(files_df).select(SOURCE_KEY))
    orphaned_df = materialize(
        get_latest_unmatched_rows(staged_df, existing_keys_df), "stranded"
    )
    archive = CsvArchive(folder)
    if archive.verified_records() is None:
        export_payloads(orphaned_df, folder)
    archived_keys_df = archive.read(f"{KEY_FIELD} BIGINT").toDF(SOURCE_KEY)
    if not orphaned_df.join(archived_keys_df, SOURCE_KEY, "left_anti").isEmpty():
        raise VerificationError(f"{archive.path} lacks some of the stranded keys")
    return RecoveryResult(orphaned_df, archive)


def restore_from_staging(
    source: StoredTable, staged_df: DataFrame, key: str
) -> DataFrame:
    """Insert the staged rows that are missing from the source, and return them. Staging is not modified."""
    base_version = source.current()
    source_df = source.read(base_version)
    missing_df = get_latest_unmatched_rows(
        staged_df, source_df.select(column(key).alias(SOURCE_KEY))
    )
    parsed_df = missing_df.select(
        SOURCE_KEY, parse_payload_cells(F.col("payload")).alias("cells")
    )

    def parse_field(field: StructField) -> Column:
        return parse_value(F.try_element_at("cells", F.lit(field.name)), field.dataType)

    return source.append(
        _project_to_source_schema(parsed_df, source_df.schema, key, parse_field),
        base=base_version,
    )


def restore_from_archives(
    source: StoredTable,
    files_df: DataFrame,
    key: str,
    time_col: str,
    since: datetime | None,
    set_aside: StoredTable,
    archives: Sequence[CsvArchive] = (),
) -> DataFrame:
    """Insert and return the archived rows missing from the source, optionally only those dated ``since`` or later.

    Rows come from the uploaded files in ``files_df`` and the job's own ``archives``, deduplicated to the latest copy
    per key. If any of ``archives`` does not match its stored checksum, nothing is inserted. Keys are matched first,
    so rows that have a single copy and are absent from the source can skip the deduplication shuffle.
    """
    checksums_df = compute_checksums(source.spark, archives)
    if archives and (
        failures := checksums_df.filter(
            ~is_true(F.col("stored") == F.col("actual"))
        ).collect()
    ):
        messages = (
            f"{row.file_id} is {'damaged' if row.stored else 'unverified'}"
            for row in failures
        )
        raise VerificationError("; ".join(sorted(messages)))
    set_aside.replace(find_rejects(files_df, key))
    base_version = source.current()
    source_df = source.read(base_version)
    run_time = archive_name_pieces(F.col("file_id"))["named_at"]
    archived_df = read_archives(source.spark, archives, source_df.schema).withColumn(
        "uploaded_at", run_time
    )
    records_df = get_typed_records(files_df, source_df.schema, key).unionByName(
        archived_df, allowMissingColumns=True
    )
    keyed_df = records_df.withColumn(SOURCE_KEY, F.col("row")[key]).filter(
        F.col(SOURCE_KEY).isNotNull()
    )
    with temporary(
        _find_conflicting_keys(
            keyed_df, source_df.select(column(key).alias(SOURCE_KEY))
        ),
        "contested",
    ) as conflicts_df:
        unique_df, candidates_df = split_by_bloom_filter(
            keyed_df, F.col(SOURCE_KEY), conflicts_df.select(SOURCE_KEY)
        )
        latest_df = latest_per_key(candidates_df, [SOURCE_KEY], RECORD_ORDER_COLUMNS)
        missing_df = unique_df.select("row").union(
            latest_df.join(conflicts_df.filter("live"), SOURCE_KEY, "left_anti").select(
                "row"
            )
        )
        if since:
            missing_df = missing_df.filter(
                F.col("row")[time_col]
                >= timestamp_literal(since, like=source_df.schema[time_col].dataType)
            )
        return source.append(missing_df.select("row.*"), base=base_version)


def restore_table(
    warehouse: Warehouse,
    policy: Policy,
    since: datetime | None = None,
    destination: Folder | None = None,
) -> DataFrame:
    """Run :func:`restore_from_archives` on the archives named for a table, in its destination or a copy of it.

    The restore also fails if the ledger reports an archive that is missing and could contain rows dated ``since`` or
    later. Unreadable data from uploaded files is quarantined in the table ``<name>_rejects``.
    """
    table_name = policy.table_name
    policy_destination = warehouse.destination(policy.destination)
    destination = destination or policy_destination
    archives = [
        archive
        for archive in list_archives(destination)
        if parse_table_name(unquote(archive.name)) == table_name
    ]
    name_parts = archive_name_pieces(F.try_url_decode("file_id"))
    is_required = (name_parts["table_name"] == table_name) & (
        name_parts["cutoff_month"] >= (iso_string(since) or "")[:7]
    )
    reported_df = get_reported_files(warehouse.ledger.read()).filter(
        (F.col("folder") == policy_destination.path) & is_required
    )
    if missing_file := reported_df.filter(
        ~F.col("file_id").isin([archive.name for archive in archives])
    ).first():
        raise VerificationError(f"{missing_file.file_id} is missing")
    uploads_df = read_archive_store(destination, with_parts=False)
    uploads_df = uploads_df.filter(
        archive_name_pieces(uploads_df.file_name)["table_name"] == table_name
    )
    rejects_table = warehouse.table(f"{table_name}_rejects")
    return restore_from_archives(
        warehouse.table(table_name),
        uploads_df,
        policy.key_col,
        policy.time_col,
        since,
        rejects_table,
        archives,
    )


def _find_conflicting_keys(records_df: DataFrame, live_keys_df: DataFrame) -> DataFrame:
    """Return the keys in ``records_df`` that are duplicated or already exist in the source (flagged as ``live``)."""
    all_keys_df = union_with_label(
        {"copy": records_df.select(SOURCE_KEY), "live": live_keys_df}, "side"
    )
    is_copy = F.col("side") == "copy"
    key_stats_df = all_keys_df.groupBy(SOURCE_KEY).agg(
        F.count_if(is_copy).alias("copies"), F.bool_or(~is_copy).alias("live")
    )
    return key_stats_df.filter(F.col("copies") + F.col("live").cast("int") > 1).select(
        SOURCE_KEY, "live"
    )


def _project_to_source_schema(
    df: DataFrame,
    schema: StructType,
    key: str,
    get_value: Callable[[StructField], Column],
) -> DataFrame:
    key_value = F.col(SOURCE_KEY).cast(schema[key].dataType)
    return df.select(
        *(
            (key_value if field.name == key else get_value(field)).alias(field.name)
            for field in schema
        )
    )
