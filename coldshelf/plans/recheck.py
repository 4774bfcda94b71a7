"""Re-read completed archives to detect any that have been corrupted or lost since they were written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.operators.integrity import verify_checksums
from coldshelf.operators.ledger_audits import (
    get_reported_files,
    reconcile_record_counts,
)
from coldshelf.sources.csv_archive import list_archives, compute_checksums
from coldshelf.sources.folders import Folder
from coldshelf.sources.scratch import materialize
from coldshelf.sources.warehouse import Warehouse


def verify_archives(
    warehouse: Warehouse, destinations: Sequence[Folder] = ()
) -> DataFrame:
    """Return the integrity status of every archive reported in the ledger or found in a destination. Read-only.

    If ``destinations`` is empty, every destination in the ledger is checked, which is roughly one per policy.
    """
    reported_df, checksums_df = _load_claims_and_checksums(warehouse, destinations)
    return verify_checksums(reported_df, checksums_df, checksums_df)


def audit_ledger(
    warehouse: Warehouse, destinations: Sequence[Folder] = ()
) -> DataFrame:
    """Reconcile the record count of each archive covered by :func:`verify_archives` with the count its runs reported.

    Archives are read record by record, so files may be of any size. Unverified archives are marked ``unreadable``.
    """
    return reconcile_record_counts(*_load_claims_and_checksums(warehouse, destinations))


def _load_claims_and_checksums(
    warehouse: Warehouse, destinations: Sequence[Folder]
) -> tuple[DataFrame, DataFrame]:
    reported_df = get_reported_files(warehouse.ledger.read())
    ledger_folders = [
        Folder(warehouse.spark, path)
        for (path,) in reported_df.select("folder").dropna().distinct().collect()
    ]
    folders_by_path = {
        folder.qualified().path: folder for folder in destinations or ledger_folders
    }
    reported_df = reported_df.filter(
        F.col("folder").isin(
            [
                folder.path
                for folder in ledger_folders
                if folder.qualified().path in folders_by_path
            ]
        )
    )
    archives = [
        archive
        for folder in folders_by_path.values()
        for archive in list_archives(folder)
    ]
    return reported_df, materialize(
        compute_checksums(warehouse.spark, archives), "checksums"
    )
