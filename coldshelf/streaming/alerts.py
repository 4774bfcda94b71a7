"""Emit one alert per failed table from a stream of result documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coldshelf.operators.outcomes import (
    has_failed,
    was_executed,
    with_document,
    explode_outcomes,
)
from coldshelf.streaming.base import StreamJob

_ALERT_SCHEMA = (
    "invocation STRING, outcome_no INT, site_id BIGINT, recorded_at TIMESTAMP, table_name STRING, error STRING, "
    "body STRING, notice STRING"
)


class FailureAlerts(StreamJob):
    """Appends alerts and unparseable bodies to separate partitions of an exactly-once file sink.

    Duplicate documents can arrive arbitrarily far apart, so the deduplication state is kept indefinitely in
    RocksDB. Only failures enter that state; the far more numerous successes are filtered out first.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        outcome = F.col("outcome")
        is_unparseable = F.col("document").isNull()
        is_failure = was_executed() & (F.col("outcome_no") > 0) & has_failed(outcome)
        notices_df = (
            explode_outcomes(with_document(stream), keep_empty=True)
            .filter(is_failure | is_unparseable)
            .select(
                "invocation",
                "outcome_no",
                "site_id",
                "recorded_at",
                outcome["table"].alias("table_name"),
                outcome["error"].alias("error"),
                F.when(is_unparseable, F.col("body")).alias("body"),
                F.when(is_unparseable, "unreadable").otherwise("alert").alias("notice"),
            )
            .dropDuplicates(["invocation", "outcome_no"])
        )
        return (
            notices_df.writeStream.format("parquet")
            .partitionBy("notice")
            .option("path", self._sink_path())
        )

    def alerts(self) -> DataFrame:
        """Return the alerts emitted so far."""
        return self._notices("alert").drop("body")

    def unreadable(self) -> DataFrame:
        """Return the invocations whose body could not be parsed."""
        return self._notices("unreadable").select(
            "invocation", "site_id", "recorded_at", "body"
        )

    def _notices(self, notice_type: str) -> DataFrame:
        notices_df = self.root.spark.read.schema(_ALERT_SCHEMA).parquet(
            self._sink_path()
        )
        return notices_df.filter(F.col("notice") == notice_type).drop("notice")

    def _sink_path(self) -> str:
        return (self.root / "notices").path
