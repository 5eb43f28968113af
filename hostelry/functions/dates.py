"""Date parsing, formatting and arithmetic as Spark column expressions.

Registration dates arrive as text.  Day-first dates accept one or two digits
for day and month; text that does not fit, or names a day that does not
exist, becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "d/M/yyyy"
DAY_FIRST_PADDED = "dd/MM/yyyy"
ISO = "yyyy-MM-dd"
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c) -> Column:
    """Text such as ``5/3/2021`` or `` 05/03/2021 `` -> date; anything else -> null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(text, DAY_FIRST))


def parse_iso(c) -> Column:
    """Text such as ``1985-12-27`` -> date; anything else -> null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, ISO))


def format_day_first(c) -> Column:
    return F.date_format(_col(c), DAY_FIRST_PADDED)


def format_iso(c) -> Column:
    return F.date_format(_col(c), ISO)


def add_days(date_col, days_col) -> Column:
    """date + n days; null when either is null."""
    return F.date_add(_col(date_col), _col(days_col).cast("int"))


def period_key(arrival, departure) -> Column:
    """Booking period ``dd/MM/yyyy-dd/MM/yyyy``."""
    return F.concat(format_day_first(arrival), F.lit("-"), format_day_first(departure))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))
