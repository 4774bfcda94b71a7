"""A six-row source table covering timestamps before, at and after the expiry cutoff, plus a null timestamp."""

from coldshelf.operators.expiry import Expiry
from coldshelf.plans.archive_run import ArchiveRun
from coldshelf.sources.scratch import create_local_dataframe
from tests.support import at

SCHEMA = "id BIGINT, created_at TIMESTAMP, memo STRING"
RUN_TIME = at("2025-09-30T17:35:00")
EXPIRY = Expiry("id", "created_at", at("2025-04-01T17:30:00"))
LARGE_KEY = 2**53 + 1
OLD = at("2021-01-01T00:00:00")

ROWS = [
    (LARGE_KEY, at("2020-01-01T00:00:00"), "oldest, last by key"),
    (1, at("2025-04-01T17:29:59.999999"), 'one microsecond "inside"'),
    (2, at("2025-04-01T17:30:00"), "on the cutoff"),
    (3, None, "no time"),
    (4, at("2025-03-01T00:00:00"), None),
    (5, at("2025-09-01T00:00:00"), "recent"),
]
ALL_KEYS = [1, 2, 3, 4, 5, LARGE_KEY]
EXPIRED_KEYS = [1, 4, LARGE_KEY]
RETAINED_KEYS = [2, 3, 5]


def create_df(spark, rows=ROWS):
    """Create a DataFrame with this table's schema."""
    return create_local_dataframe(spark, rows, SCHEMA)


def create_archive_run(
    warehouse, run_id="run-1", expiry=EXPIRY, **options
) -> ArchiveRun:
    """Create an archive run for the ``things`` table from persisted state only, simulating a new process."""
    return ArchiveRun.in_warehouse(
        warehouse.reopened(),
        "things",
        expiry,
        RUN_TIME,
        "cold",
        run_id=run_id,
        **options
    )
