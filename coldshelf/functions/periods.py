"""Parse user-configured retention periods and compute their cutoffs."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldshelf.functions.cells import NUMBER
from coldshelf.functions.columns import is_true, matches_fully
from coldshelf.functions.dates import LOCAL_ZONE, day_start, local_date, local_month

# Default periods for a missing or invalid setting, and the flag values that force a run.
FALLBACK_MONTHS = 6
FALLBACK_DAYS = 3
FORCE_FLAG_VALUES = ("1", "true")

_DAYS_FROM_YEAR_ONE_TO_1970 = 719_162


class CutoffBoundary(StrEnum):
    """Whether rows dated on the cutoff day expire (``end_of_day``) or are retained (``start_of_day``)."""

    END_OF_DAY = "end_of_day"
    START_OF_DAY = "start_of_day"


@dataclass(frozen=True)
class Calendar:
    """The time zone and day boundary used to compute retention cutoffs."""

    zone: str = LOCAL_ZONE
    boundary: CutoffBoundary = CutoffBoundary.END_OF_DAY

    def is_month_start(self, as_of: Column) -> Column:
        """Return whether a timestamp falls on the first day of a month."""
        return F.dayofmonth(local_date(as_of, self.zone)) == 1

    def months_cutoff(self, as_of: Column, months: Column) -> Column:
        """Return the cutoff on the 1st of the month ``months`` before ``as_of``, or null if before year 1."""
        month = local_month(as_of, self.zone)
        in_range = months < (F.year(month) - 1) * 12 + F.month(month)
        return F.when(
            in_range, self._cutoff_on(F.add_months(month, -months.try_cast("int")))
        )

    def days_cutoff(self, as_of: Column, days: Column) -> Column:
        """Return the cutoff ``days`` before the date of ``as_of``, or null if before year 1."""
        today = local_date(as_of, self.zone)
        in_range = days <= F.unix_date(today) + _DAYS_FROM_YEAR_ONE_TO_1970
        return F.when(
            in_range, self._cutoff_on(F.date_sub(today, days.try_cast("int")))
        )

    def cutoff(self, as_of: Column, in_days: Column, period: Column) -> Column:
        """Return the cutoff for ``period``, measured in days if ``in_days`` is true and in months otherwise."""
        return F.when(in_days, self.days_cutoff(as_of, period)).otherwise(
            self.months_cutoff(as_of, period)
        )

    def due_run(self, time: Column, months: int) -> Column:
        """Return the date of the first monthly run whose cutoff is after ``time``, given ``months`` of retention."""
        day = F.date_sub(local_date(time, self.zone), self._days_included)
        return F.add_months(F.trunc(day, "month"), months + 1)

    @property
    def _days_included(self) -> int:
        return int(CutoffBoundary(self.boundary) is CutoffBoundary.END_OF_DAY)

    def _cutoff_on(self, day: Column) -> Column:
        return day_start(F.date_add(day, self._days_included), self.zone)


DEFAULT_CALENDAR = Calendar()


def parse_period(text: Column) -> Column:
    """Parse a period setting as a number. Return null unless it is finite, at least 1 and in decimal notation."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    return F.when(
        matches_fully(trimmed, NUMBER) & (number >= 1) & (number < float("inf")), number
    )


def effective_period(number: Column, in_days: Column) -> Column:
    """Return the period to apply: the floor of ``number``, the fallback if invalid, or null on BIGINT overflow."""
    fallback = F.when(in_days, FALLBACK_DAYS).otherwise(FALLBACK_MONTHS)
    return (
        F.when(number >= 2.0**63, None)
        .when(number >= 1, F.floor(number))
        .otherwise(fallback)
    )


def period_unit(in_days: Column) -> Column:
    """Return the unit of a period: ``days`` or ``months``."""
    return F.when(in_days, "days").otherwise("months")


def is_forced(setting: Column) -> Column:
    """Return whether a force flag is enabled. Matching is case-insensitive but does not trim whitespace."""
    return is_true(F.lower(setting).isin(*FORCE_FLAG_VALUES))
