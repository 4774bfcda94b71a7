"""Spark session configuration.

These settings only affect performance. Results do not depend on them or on the session or system time zone,
so the library also works with an externally created session.
"""

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 type has no statistics, so cutoff filters could not prune row groups in rewritten tables.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A table partitioned by month has about 100 directories; listing them on the driver is faster than starting a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SETTING_LOCKS = defaultdict(threading.RLock)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Under spark-submit, leave ``master`` unset."""
    builder = SparkSession.builder.appName("coldshelf")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks for a shuffle in this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def scoped_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block, holding a per-setting thread lock."""
    with _SETTING_LOCKS[name]:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)
