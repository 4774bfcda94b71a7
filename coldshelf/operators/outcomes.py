"""Parse run results: rows of ``invocation, site_id, recorded_at, body``, where the body is a JSON document.

Results may be delivered more than once, so they are deduplicated by invocation.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.columns import is_true, evaluate_once

OUTCOME_SCHEMA = (
    "ok BOOLEAN, table STRING, moved BIGINT, skipped BOOLEAN, cutoff STRING, fileUrl STRING, folderUrl STRING, "
    "error STRING"
)
DOCUMENT_SCHEMA = (
    "executed BOOLEAN, reason STRING, cutoff STRING, cutoffMonths DOUBLE, cutoffDays DOUBLE, forcedRun BOOLEAN, "
    f"results ARRAY<STRUCT<{OUTCOME_SCHEMA}>>"
)
OUTCOME_KINDS = ("archived", "skipped", "failed")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_document(results_df: DataFrame) -> DataFrame:
    """Parse the body into a ``document`` column, which is null unless the body is one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content, so the body is parsed as the
    first element of an array. The second element is a random sentinel, which the parser only reaches if
    everything before it is well-formed.
    """
    sentinel = uuid.uuid4().hex
    wrapped_json = F.concat(
        F.lit("["), F.col("body"), F.lit(f',{{"reason":"{sentinel}"}}]')
    )
    schema = f"ARRAY<STRUCT<{DOCUMENT_SCHEMA}>>"
    parsed_df = results_df.withColumn(
        "document",
        evaluate_once(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
    )
    is_single_object = F.get("document", 1)["reason"] == sentinel
    return parsed_df.withColumn(
        "document", evaluate_once(F.when(is_single_object, F.get("document", 0)))
    )


def was_executed() -> Column:
    """Return whether a row from :func:`with_document` is an executed run."""
    return is_true(F.col("document.executed"))


def parse_documents(results_df: DataFrame) -> DataFrame:
    """Parse each ``document`` and deduplicate by invocation, dropping the raw body before the shuffle."""
    return with_document(results_df).drop("body").dropDuplicates(["invocation"])


def get_executed_documents(results_df: DataFrame) -> DataFrame:
    """Return the output of :func:`parse_documents` filtered to executed runs."""
    return parse_documents(results_df).filter(was_executed())


def find_unreadable_results(results_df: DataFrame) -> DataFrame:
    """Return the invocations whose body is not one complete JSON object."""
    return (
        with_document(results_df)
        .filter(F.col("document").isNull())
        .drop("document")
        .distinct()
    )


def explode_outcomes(documents_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each document into one row per ``outcome``, with a one-based ``outcome_no``.

    With ``keep_empty``, a document without outcomes produces one row with ``outcome_no`` 0.
    """
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    exploded_df = documents_df.select(
        "*", explode_fn("document.results").alias("outcome_no", "outcome")
    )
    return exploded_df.withColumn(
        "outcome_no", F.coalesce(F.col("outcome_no") + 1, F.lit(0))
    )


def has_failed(outcome: Column) -> Column:
    """Return whether an outcome failed, meaning its ``ok`` field is false or null."""
    return ~is_true(outcome["ok"])


def outcome_kind(outcome: Column) -> Column:
    """Classify an outcome as ``failed``, ``skipped`` (no expired rows) or ``archived``."""
    return (
        F.when(has_failed(outcome), "failed")
        .when(outcome["skipped"], "skipped")
        .otherwise("archived")
    )


def rows_moved(outcome: Column) -> Column:
    """Return the archived row count, or 0 if the outcome is not ``archived`` or has no count."""
    return F.coalesce(
        F.when(outcome_kind(outcome) == "archived", outcome["moved"]), F.lit(0)
    )


def document_status(document: Column) -> Column:
    """Classify a document as ``UNREADABLE``, ``NOT_RUN``, ``FAILED`` (any table failed) or ``SUCCESS``."""
    return (
        F.when(document.isNull(), "UNREADABLE")
        .when(~is_true(document["executed"]), "NOT_RUN")
        .when(F.exists(document["results"], has_failed), "FAILED")
        .otherwise("SUCCESS")
    )


def get_table_outcomes(results_df: DataFrame) -> DataFrame:
    """Return one row per table outcome of each executed run."""
    outcome = F.col("outcome")
    return explode_outcomes(get_executed_documents(results_df)).select(
        "invocation",
        "outcome_no",
        "site_id",
        "recorded_at",
        is_true(F.col("document.forcedRun")).alias("forced"),
        outcome["table"].alias("table_name"),
        has_failed(outcome).alias("failed"),
        outcome_kind(outcome).alias("kind"),
        rows_moved(outcome).alias("moved"),
        outcome["error"].alias("error"),
    )


def flatten_results(results_df: DataFrame) -> DataFrame:
    """Flatten each valid document into one row per outcome, without filling in defaults."""
    valid_df = parse_documents(results_df).filter(F.col("document").isNotNull())
    column_mapping = {
        "cutoffMonths": "cutoff_months",
        "cutoffDays": "cutoff_days",
        "forcedRun": "forced_run",
        "table": "table_name",
        "fileUrl": "file_url",
        "folderUrl": "folder_url",
    }
    run_fields = (
        "executed",
        "reason",
        "cutoff",
        "cutoffMonths",
        "cutoffDays",
        "forcedRun",
    )
    outcome_fields = (
        "table",
        "ok",
        "moved",
        "skipped",
        "fileUrl",
        "folderUrl",
        "error",
    )
    fields = [
        *(f"document.{name}" for name in run_fields),
        *(f"outcome.{name}" for name in outcome_fields),
    ]
    outcomes_df = explode_outcomes(valid_df, keep_empty=True)
    return outcomes_df.select(
        "invocation", "outcome_no", "site_id", *fields
    ).withColumnsRenamed(column_mapping)


def get_run_statuses(results_df: DataFrame) -> DataFrame:
    """Return each invocation's status, table counts by outcome kind and total rows moved."""
    outcomes = F.coalesce(F.when(was_executed(), F.col("document.results")), F.array())

    def count_outcomes(kind: str) -> Column:
        return F.size(
            F.filter(outcomes, lambda outcome: outcome_kind(outcome) == kind)
        ).alias(kind)

    moved = F.aggregate(
        outcomes, F.lit(0).cast("long"), lambda acc, outcome: acc + rows_moved(outcome)
    )
    status = document_status(F.col("document")).alias("status")
    return parse_documents(results_df).select(
        "invocation",
        "site_id",
        status,
        *map(count_outcomes, OUTCOME_KINDS),
        moved.alias("moved"),
    )
