"""Verify completed archives against their recorded checksums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.columns import matches_fully
from coldshelf.operators.expiry import union_with_label


def verify_checksums(
    claims: DataFrame, expected: DataFrame, actual: DataFrame
) -> DataFrame:
    """Classify each ``file_id`` in any of the inputs as ``missing``, ``unverified``, ``intact`` or ``damaged``.

    ``expected`` holds the ``stored`` checksums, and ``actual`` has a row with the computed checksum of each existing file.
    """
    sources = {
        "claimed": claims.select("file_id"),
        "noted": expected.select("file_id", "stored"),
        "found": actual.select("file_id", "actual"),
    }
    per_file = (
        union_with_label(sources, "side")
        .groupBy("file_id")
        .agg(
            *(
                F.bool_or(F.col("side") == source).alias(source)
                for source in ("claimed", "found")
            ),
            *(F.max(checksum).alias(checksum) for checksum in ("stored", "actual")),
        )
    )
    status = (
        F.when(~F.col("found"), "missing")
        .when(F.col("stored").isNull(), "unverified")
        .when(F.col("stored") == F.col("actual"), "intact")
        .otherwise("damaged")
    )
    return per_file.select(
        "file_id", status.alias("verdict"), "claimed", "stored", "actual"
    )


def verify_uploads(
    claims: DataFrame, checksums: DataFrame, files: DataFrame
) -> DataFrame:
    """Run :func:`verify_checksums` on uploaded files, using the latest well-formed SHA-256 recorded for each."""
    order_key = F.when(
        matches_fully(F.col("sha256"), "[0-9a-fA-F]{64}"),
        F.struct("recorded_at", "checksum_id"),
    )
    expected = checksums.groupBy("file_id").agg(
        F.lower(F.max_by("sha256", order_key)).alias("stored")
    )
    return verify_checksums(
        claims, expected, files.withColumn("actual", F.sha2("csv_text", 256))
    )


def is_lost() -> Column:
    """Return whether a file's verification status indicates possible data loss."""
    return F.col("verdict").isin("missing", "damaged")
