"""Time buckets and calendar attributes.

Buckets are computed on TIMESTAMP_NTZ wall-clock values; the session time
zone must be UTC (see ``settings.prepare_session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_DAYS = 1000
CALENDAR_CAP = dt.date(2026, 12, 31)

# Company holidays flagged in the calendar.
HOLIDAYS = [dt.date(2024, 1, 1), dt.date(2024, 7, 4), dt.date(2024, 12, 25)]

# First month of the fiscal year.
FISCAL_START_MONTH = 7

NIGHTLY_BUILD_HOUR = 19


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate(unit: str, ts: Column | str) -> Column:
    """Truncate a wall-clock timestamp to ``unit``, keeping TIMESTAMP_NTZ."""
    return F.date_trunc(unit, _col(ts)).cast("timestamp_ntz")


def to_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def is_weekend(d: Column | str) -> Column:
    """Sunday (1) or Saturday (7); NULL is not a weekend."""
    return F.coalesce(F.dayofweek(_col(d)).isin(1, 7), F.lit(False))


def is_holiday(d: Column | str, holidays: list[dt.date] | None = None) -> Column:
    return F.coalesce(_col(d).isin([F.lit(h) for h in (holidays or HOLIDAYS)]), F.lit(False))


def fiscal_year(d: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.year(F.add_months(_col(d), 13 - start_month))


def fiscal_month(d: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.month(F.add_months(_col(d), 13 - start_month))


def fiscal_quarter(d: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.quarter(F.add_months(_col(d), 13 - start_month))


def nightly_build_time(d: Column | str, hour: int = NIGHTLY_BUILD_HOUR) -> Column:
    """The nightly build time on date ``d`` (a TIMESTAMP_NTZ)."""
    return F.make_timestamp_ntz(F.year(_col(d)), F.month(_col(d)), F.dayofmonth(_col(d)),
                                F.lit(hour), F.lit(0), F.lit(0))


def first_build_covering(ts: Column | str, hour: int = NIGHTLY_BUILD_HOUR) -> Column:
    """The first nightly build at or after ``ts``: today's if not yet past, else tomorrow's."""
    t = _col(ts)
    today = nightly_build_time(F.to_date(t), hour)
    return F.when(t <= today, today).otherwise(nightly_build_time(F.date_add(F.to_date(t), 1), hour))
