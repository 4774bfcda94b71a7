"""Scheduled retention job: check whether a run is due, archive each table by its policy, and record the result."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coldshelf.errors import PolicyError, RetentionError
from coldshelf.functions.dates import as_utc, from_micros, iso_string, to_micros
from coldshelf.functions.periods import DEFAULT_CALENDAR, Calendar
from coldshelf.operators.expiry import Expiry
from coldshelf.operators.holds import ACCOUNT_COLUMN, get_held_keys
from coldshelf.operators.triggers import with_schedule_decision, with_retention_period
from coldshelf.plans.archive_run import ArchiveRun, Outcome
from coldshelf.plans.database_run import DatabaseRun
from coldshelf.sources.database import CatalogTable
from coldshelf.sources.policies import POLICY_ERROR_MESSAGES, Policy
from coldshelf.sources.scratch import create_local_dataframe
from coldshelf.sources.table import StoredTable
from coldshelf.sources.warehouse import Warehouse

# The daily trigger fires five minutes after local midnight.
TRIGGER_TIME = time(17, 35, tzinfo=UTC)

_REQUEST_SCHEMA = "trigger_no INT, table_months STRING, as_of TIMESTAMP, default_months STRING, test_days STRING, force_run STRING"


@dataclass(frozen=True)
class Trigger:
    """A request to run the job, with its raw, unparsed settings."""

    as_of: datetime
    default_months: str | None = None
    test_days: str | None = None
    force_run: str | None = None

    @classmethod
    def scheduled(
        cls, local_date: date, default_months: str | None = None
    ) -> "Trigger":
        """Create the daily trigger that fires at the start of a local date."""
        return cls(
            datetime.combine(local_date - timedelta(days=1), TRIGGER_TIME),
            default_months,
        )

    @property
    def id(self) -> uuid.UUID:
        """Deterministic ID derived from the time and settings, so that a retry resumes the same run."""
        return uuid.uuid5(
            uuid.NAMESPACE_OID, repr((to_micros(self.as_of), *self.settings))
        )

    @property
    def settings(self) -> tuple[str | None, ...]:
        """The ``default_months``, ``test_days`` and ``force_run`` settings as strings."""
        return tuple(
            None if setting is None else str(setting) for setting in astuple(self)[1:]
        )


@dataclass(frozen=True)
class RunResult:
    """Result of one job attempt: its ledger ``document``, plus the outcome and archive run of each table.

    If an earlier attempt already completed the trigger, ``document`` comes from that attempt.
    """

    trigger: Trigger
    document: dict
    outcomes: Sequence[Outcome] = ()
    runs: Sequence[ArchiveRun] = ()

    @property
    def executed(self) -> bool:
        """Whether the trigger passed the schedule check."""
        return self.document["executed"]

    @property
    def ok(self) -> bool:
        """Whether no table failed."""
        return all(outcome.ok for outcome in self.outcomes)

    def require_ok(self) -> "RunResult":
        """Return this result, or raise ``RetentionError`` if any table failed."""
        if not self.ok:
            raise RetentionError(
                "; ".join(
                    f"{item.table}: {item.error}"
                    for item in self.outcomes
                    if not item.ok
                )
            )
        return self


@dataclass
class RetentionJob:
    """Apply retention policies to the tables of one warehouse, in the order of ``policies``.

    ``holds`` contains legal holds, which exempt their accounts' rows in every table with an ``account_id`` column.
    ``held_keys`` maps table names to additional keys to exempt from archiving.
    """

    warehouse: Warehouse
    policies: Sequence[Policy]
    calendar: Calendar = DEFAULT_CALENDAR
    site_id: int = 0
    single_file: bool = False
    by_month: bool = True
    holds: DataFrame | None = None
    held_keys: Mapping[str, DataFrame] = field(default_factory=dict)

    def run(self, trigger: Trigger) -> RunResult:
        """Run the job for one trigger. A failure in one table is recorded and does not affect the others.

        Retrying with the same trigger resumes unfinished tables and skips completed ones.
        """
        return next(self.run_each([trigger]))

    def run_each(self, triggers: Sequence[Trigger]) -> Iterator[RunResult]:
        """Process triggers lazily and in order, yielding the result of each."""
        for trigger, decisions in zip(triggers, self._decide(triggers), strict=True):
            yield self._handle(trigger, decisions)

    def _decide(self, triggers: Sequence[Trigger]) -> list[dict[str | None, Row]]:
        """Return each trigger's schedule decision and cutoff, keyed by ``table_months`` (``None`` for the default)."""
        overrides = {None, *(policy.table_months for policy in self.policies)}
        rows = [
            (trigger_no, months, as_utc(trigger.as_of), *trigger.settings)
            for trigger_no, trigger in enumerate(triggers)
            for months in overrides
        ]
        requests_df = create_local_dataframe(
            self.warehouse.spark, rows, _REQUEST_SCHEMA
        )
        decisions_df = with_retention_period(
            with_schedule_decision(requests_df, self.calendar), self.calendar
        )
        decisions = [{} for _ in triggers]
        for row in decisions_df.withColumn("cutoff", F.unix_micros("cutoff")).collect():
            decisions[row.trigger_no][row.table_months] = row
        return decisions

    def _handle(self, trigger: Trigger, decisions: dict[str | None, Row]) -> RunResult:
        ledger = self.warehouse.ledger
        default_decision = decisions[None]
        attempts = ledger.attempts(str(trigger.id))
        document = {
            "siteId": self.site_id,
            "recordedAt": iso_string(trigger.as_of),
            "executed": default_decision.executed,
        }
        if not default_decision.executed:
            skip_document = {**document, "reason": default_decision.reason}
            return RunResult(
                trigger,
                (
                    attempts[-1]
                    if attempts
                    else ledger.record(str(trigger.id), skip_document)
                ),
            )

        completed = {
            item["table"]
            for attempt in attempts
            for item in attempt.get("results", ())
            if item["ok"]
        }
        outcomes, runs = [], []
        for policy in self.policies:
            cutoff = from_micros(decisions[policy.table_months].cutoff)
            try:
                run = self._prepare(policy, trigger, cutoff)
            except Exception as error:
                outcomes.append(Outcome.failure(policy.table_name, error))
            else:
                runs.append(run)
                outcomes.append(
                    Outcome(run.table_name, 0, cutoff)
                    if run.table_name in completed
                    else run.execute()
                )

        if attempts and completed.issuperset(
            policy.table_name for policy in self.policies
        ):
            return RunResult(trigger, attempts[-1], outcomes, runs)
        document |= {
            "cutoff": iso_string(from_micros(default_decision.cutoff)),
            (
                "cutoffDays" if default_decision.unit == "days" else "cutoffMonths"
            ): default_decision.applied,
            "forcedRun": default_decision.forced_run,
            "results": [outcome.document() for outcome in outcomes],
        }
        return RunResult(
            trigger, ledger.record(str(trigger.id), document), outcomes, runs
        )

    def _prepare(
        self, policy: Policy, trigger: Trigger, cutoff: datetime | None
    ) -> ArchiveRun:
        if error_code := find_policy_error(self.warehouse, policy):
            raise PolicyError(POLICY_ERROR_MESSAGES[error_code])
        name = policy.table_name
        source = _resolve_source_table(self.warehouse, policy)
        expiry = Expiry(policy.key_col, policy.time_col, cutoff)
        source_df = source.read()
        run_factory = (
            partial(DatabaseRun, handover=self.warehouse.handover(name))
            if policy.catalog_table
            else ArchiveRun
        )
        return run_factory(
            name,
            source,
            self.warehouse.staging(
                policy.staging or f"{name}_staging", expiry.key_field(source_df)
            ),
            self.warehouse.destination(policy.destination),
            expiry,
            trigger.as_of,
            run_id=str(
                uuid.uuid5(trigger.id, repr((self.site_id, name, iso_string(cutoff))))
            ),
            single_file=self.single_file,
            by_month=self.by_month,
            held_keys=self._held(name, source_df, expiry, trigger.as_of),
        )

    def _held(
        self, table_name: str, source_df: DataFrame, expiry: Expiry, as_of: datetime
    ) -> DataFrame | None:
        explicit_keys = self.held_keys.get(table_name)
        if self.holds is None or ACCOUNT_COLUMN not in map(
            str.lower, source_df.columns
        ):
            return explicit_keys
        legal_hold_keys = get_held_keys(source_df, expiry, self.holds, as_of)
        return (
            legal_hold_keys
            if explicit_keys is None
            else legal_hold_keys.union(explicit_keys)
        )


def find_policy_error(warehouse: Warehouse, policy: Policy) -> str | None:
    """Validate a policy against its table in the warehouse, and return an error code or ``None`` if it is valid."""
    table = _resolve_source_table(warehouse, policy)
    return policy.problem(
        table.read().schema if policy.destination and table.exists() else None
    )


def list_month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from the month of ``start_date`` to that of ``end_date``, inclusive."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def _resolve_source_table(
    warehouse: Warehouse, policy: Policy
) -> StoredTable | CatalogTable:
    if policy.catalog_table:
        return CatalogTable(warehouse.spark, policy.catalog_table)
    return warehouse.table(policy.table_name)
