"""A synthetic table with rows much larger than their keys, so that full-row shuffles are easy to detect."""

from pyspark.sql import functions as F

from tests.small_table import OLD
from tests.support import generate_incompressible_text

ROW_COUNT = 4_000
TABLE_BYTES = ROW_COUNT * 1_024


def generate_large_rows(spark, start_id=0, count=ROW_COUNT):
    """Generate expired rows with consecutive keys, distributed round-robin across 100 accounts."""
    columns = {
        "created_at": F.lit(OLD),
        "account_id": F.col("id") % 100,
        "memo": generate_incompressible_text(F.col("id")),
    }
    return spark.range(start_id, start_id + count, numPartitions=2).withColumns(columns)
