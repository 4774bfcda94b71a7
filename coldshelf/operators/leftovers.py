"""Triage incomplete runs, group overlapping runs and find rows that exist only in staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.operators.archive_store import keyed_records
from coldshelf.operators.components import connected_components
from coldshelf.operators.reconcile import with_membership
from coldshelf.operators.staged import SOURCE_KEY, count_copies_per_key
from coldshelf.operators.windows import (
    latest_per_key,
    salted_join,
    with_group_aggregate,
)
from coldshelf.sources.scratch import materialize


def match_files_to_runs(staged_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``file_id`` pairs where the file name contains the run id, including renamed files.

    Testing every name against every run would be quadratic. Instead, each name is exploded into all substrings
    with the length of a run id, which are then matched with an equi-join.
    """
    runs_df = staged_df.select("run_id").distinct()
    run_id_lengths = staged_df.agg(F.collect_set(F.length("run_id"))).first()[0]
    file_name = F.col("file_name")
    length = F.col("length")
    substrings_df = (
        files_df.select(
            "file_id",
            file_name,
            F.explode(F.lit(run_id_lengths).cast("array<int>")).alias("length"),
        )
        .filter(F.length(file_name) >= length)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.length(file_name) - length + 1))
        )
        .select(file_name.substr(F.col("start"), length).alias("run_id"), "file_id")
    )
    # Salt the join to avoid skew: substrings such as the table name appear in every file name.
    return salted_join(substrings_df, runs_df, ["run_id"], F.col("file_id")).distinct()


def triage_runs(
    staged_df: DataFrame, live_keys_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Count each run's keys that are exported, live or neither, and determine the next safe recovery step."""
    run_files_df = files_df.join(
        materialize(match_files_to_runs(staged_df, files_df), "run-files"), "file_id"
    )
    exported_keys_df = (
        keyed_records(run_files_df).select("run_id", SOURCE_KEY).distinct()
    )
    keys_df = with_membership(
        with_membership(count_copies_per_key(staged_df), "exported", exported_keys_df),
        "live",
        live_keys_df,
    )
    is_staging_only = (
        F.col(SOURCE_KEY).isNotNull() & ~F.col("exported") & ~F.col("live")
    )
    counts_df = keys_df.groupBy("run_id").agg(
        F.count(SOURCE_KEY).alias("staged_keys"),
        F.count_if("exported").alias("exported_keys"),
        F.count_if("live").alias("live_keys"),
        F.count_if(is_staging_only).alias("stranded_keys"),
    )
    next_step = (
        F.when(F.col("stranded_keys") > 0, "rescue")
        .when(F.col("exported_keys") < F.col("staged_keys"), "export")
        .when(F.col("live_keys") > 0, "finalize")
        .otherwise("cleanup")
    )
    return counts_df.withColumn("next_step", next_step)


def get_latest_unmatched_rows(
    staged_df: DataFrame, known_keys_df: DataFrame
) -> DataFrame:
    """Return the latest staged row across all runs for each key that is not in ``known_keys_df``."""
    keyed_df = staged_df.filter(F.col(SOURCE_KEY).isNotNull())
    return latest_per_key(keyed_df, [SOURCE_KEY], ["id"]).join(
        known_keys_df.distinct(), SOURCE_KEY, "left_anti"
    )


def group_overlapping_runs(staged_df: DataFrame, scope: str) -> DataFrame:
    """Group runs that share source keys, directly or transitively, within each value of the ``scope`` column.

    Each run gets an edge only to the first run of each of its keys. A key staged by every run therefore adds
    one edge per run rather than one per pair of runs.
    """
    run_keys_df = materialize(
        staged_df.select(scope, "run_id", SOURCE_KEY).distinct(), "run-keys"
    )
    keyed_df = run_keys_df.filter(F.col(SOURCE_KEY).isNotNull())
    first_run_df = with_group_aggregate(
        keyed_df, "first_run", F.col("run_id"), F.min, [scope, SOURCE_KEY], "run_id"
    )
    null_key_df = run_keys_df.filter(F.col(SOURCE_KEY).isNull()).withColumn(
        "first_run", F.col("run_id")
    )
    node, first_node = (
        F.struct(scope, F.col(run_col).alias("run_id"))
        for run_col in ("run_id", "first_run")
    )
    edges = first_run_df.unionByName(null_key_df).groupBy(
        node.alias("node"), first_node.alias("first")
    )
    edges = materialize(edges.agg(F.count(SOURCE_KEY).alias("keys")), "run-links")

    # Count each key only for its first run, so the counts sum to the group's distinct key count.
    own_keys = F.sum(
        F.when(F.col("node") == F.col("first"), F.col("keys")).otherwise(0)
    ).alias("own_keys")
    runs_df = (
        edges.groupBy("node")
        .agg(own_keys)
        .join(connected_components(edges.select("node", "first")), "node", "left")
    )
    grouped_df = runs_df.select(
        "node.*", F.coalesce("root.run_id", "node.run_id").alias("group_id"), "own_keys"
    )
    totals = {"group_runs": F.lit(1), "group_keys": F.col("own_keys")}
    for name, value in totals.items():
        grouped_df = with_group_aggregate(
            grouped_df, name, value, F.sum, [scope, "group_id"], "run_id"
        )
    return grouped_df.select(scope, "run_id", "group_id", *totals)
