"""Format and parse archive file names: ``<table>_archive_until_<cutoff month>_<run time in ms>_<run id>.csv``."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldshelf.functions.dates import iso_string, month_label, to_micros

# The file name template and the regex groups for its four components.
_NAME_FORMAT = "%s_archive_until_%s_%s_%s.csv"
UUID_PATTERN = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_NAME_GROUPS = ("(.+)", r"(\d{4}-(?:0[1-9]|1[0-2]))", r"(\d{13})", f"({UUID_PATTERN})")
_STRICT_NAME_PATTERN = (
    r"(?s)\A" + _NAME_FORMAT.replace(".", r"\.") % _NAME_GROUPS + r"\z"
)
_LENIENT_NAME_PATTERN = _NAME_FORMAT.replace(".", r"\.") % (*_NAME_GROUPS[:-1], ".+")


def format_archive_name(
    table: str, cutoff: datetime, as_of: datetime, run_id: str
) -> str:
    """Return the archive file name for a run."""
    return _NAME_FORMAT % (
        table,
        iso_string(cutoff)[:7],
        to_micros(as_of) // 1000,
        run_id,
    )


def parse_table_name(name: str) -> str | None:
    """Extract the table name from an archive file name. Return None if it does not match the format."""
    match = re.fullmatch(_LENIENT_NAME_PATTERN, name, re.DOTALL | re.ASCII)
    return match and match[1]


def archive_name_column(
    table: Column, cutoff: Column, as_of: Column, run_id: Column
) -> Column:
    """Build the archive file name for each run. Column equivalent of :func:`format_archive_name`."""
    return F.format_string(
        _NAME_FORMAT, table, month_label(cutoff, "UTC"), F.unix_millis(as_of), run_id
    )


def archive_name_pieces(name: Column) -> Column:
    """Parse an archive file name into a struct of its components. Return null if it does not match the format."""
    table, month, millis, run_id = (
        F.regexp_extract(name, _STRICT_NAME_PATTERN, group) for group in (1, 2, 3, 4)
    )
    components = F.struct(
        table.alias("table_name"),
        month.alias("cutoff_month"),
        F.timestamp_millis(millis.try_cast("long")).alias("named_at"),
        run_id.alias("run_id"),
    )
    return F.when(name.rlike(_STRICT_NAME_PATTERN), components)
