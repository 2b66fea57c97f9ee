"""Reporting periods. Each ends at the cutoff hour rather than midnight and is identified by its first report day."""

from collections.abc import Callable
from dataclasses import dataclass

from vitalstream.functions.instants import HOUR, add_seconds, utc_date, utc_midnight
from vitalstream.settings import Settings


@dataclass(frozen=True)
class Period:
    """A range of consecutive report days, defined by SQL expressions.

    ``first_day`` maps any report day to the first day of its period. ``days`` (the period length) and ``keys`` (the
    report's key columns) read that day from the ``period`` column. ``label`` and ``last_day`` derive from the keys.
    """

    name: str
    cut_hour: int
    first_day: Callable[[str], str]
    days: str
    keys: dict[str, str]
    label: str
    last_day: str

    def holding(self, timestamp: str) -> str:
        """Return the period containing ``timestamp``. Times from the cutoff onward belong to the next report day."""
        return self.first_day(
            utc_date(add_seconds(timestamp, (24 - self.cut_hour) * HOUR))
        )

    def opening(self, timestamp: str) -> str:
        """Return the start time of the period containing ``timestamp``."""
        return add_seconds(
            utc_midnight(self.holding(timestamp)), (self.cut_hour - 24) * HOUR
        )

    @property
    def closes_at(self) -> str:
        """The end time of the period, derived from its key columns."""
        return add_seconds(utc_midnight(self.last_day), self.cut_hour * HOUR)


def daily(settings: Settings) -> Period:
    """Return the daily period, which covers a single report day."""
    return Period(
        "daily",
        settings.report_cut_hour,
        first_day=lambda day: day,
        days="1",
        keys={"report_day": "period"},
        label="string(report_day)",
        last_day="report_day",
    )


def weekly(settings: Settings) -> Period:
    """Return the weekly period, keyed by the ISO week of its last day."""
    cutoff_weekday = settings.report_weekday
    # 4 January is always in ISO week 1.
    first_monday = (
        "date_sub(make_date(iso_year, 1, 4), weekday(make_date(iso_year, 1, 4)))"
    )
    return Period(
        "weekly",
        settings.report_cut_hour,
        first_day=lambda day: f"date_sub({day}, pmod(weekday({day}) - {cutoff_weekday} - 1, 7))",
        days="7",
        keys={
            "iso_year": "extract(YEAROFWEEK FROM period + 6)",
            "iso_week": "weekofyear(period + 6)",
        },
        label="format_string('%d-W%02d', iso_year, iso_week)",
        last_day=f"date_add({first_monday}, 7 * (iso_week - 1) + {cutoff_weekday})",
    )


def monthly(settings: Settings) -> Period:
    """Return the monthly period, keyed by the date whose cutoff starts it and closes the previous month's report."""
    cutoff_day = settings.report_month_day
    return Period(
        "monthly",
        settings.report_cut_hour,
        first_day=lambda day: f"date_add(trunc(date_sub({day}, {cutoff_day}), 'month'), {cutoff_day})",
        days="day(last_day(period - 1))",
        keys={"month_start": "period - 1"},
        label="date_format(month_start, 'MMMM yyyy')",
        last_day="add_months(month_start, 1)",
    )
