"""Build human-readable reports from the stored results alone. Delivery is left to a mailer."""

from pyspark.sql import DataFrame

from coldshelf.operators.reports import run_reports
from coldshelf.sources.table import StoredTable


def publish_reports(results_df: DataFrame, outbox: StoredTable) -> DataFrame:
    """Append a report to ``outbox`` for each executed run that has none yet, and return the new reports."""
    base_version = outbox.current()
    if outbox.exists():
        results_df = results_df.join(
            outbox.read(base_version), "invocation", "left_anti"
        )
    return outbox.append(run_reports(results_df), base=base_version)
