"""Column expressions shared by the shop's queries and jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never cross into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only order status that is not a sale.
CANCELLED = "cancelled"


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c: "str | Column") -> Column:
    """Text compared without regard to case or surrounding spaces."""
    return F.lower(F.trim(_col(c)))


def is_cancelled(status: "str | Column" = "status") -> Column:
    """True for a cancelled order; null status gives false (it is a sale)."""
    return F.coalesce(normalized(status) == F.lit(CANCELLED), F.lit(False))


def is_sale(status: "str | Column" = "status") -> Column:
    """The sales rule: every order counts as a sale unless it is cancelled.

    Pending, paid, shipped, unknown spellings and null statuses all count.
    """
    return ~is_cancelled(status)


def line_revenue(quantity: "str | Column" = "quantity", price: "str | Column" = "unit_price") -> Column:
    """Exact money product quantity x price as a decimal (null when the price is)."""
    return _col(quantity) * _col(price)


def stored_revenue(quantity: "str | Column" = "quantity", price: "str | Column" = "unit_price") -> Column:
    """Line revenue as stored in the fact table, decimal(12,2); overflow raises."""
    return line_revenue(quantity, price).cast("decimal(12,2)")


def date_of(ts: "str | Column") -> Column:
    """The calendar date of a timestamp (drops the time of day)."""
    return F.to_date(_col(ts))


def date_key(d: "str | Column") -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: "str | Column") -> Column:
    """Full English month name, e.g. 'February'."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: "str | Column") -> Column:
    """Full English weekday name, e.g. 'Thursday'."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d: "str | Column") -> Column:
    """Saturday or Sunday (``weekday`` numbers Monday 0 to Sunday 6)."""
    return F.weekday(_col(d)) >= 5


def year_month(ts: "str | Column") -> Column:
    """Month label 'yyyy-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")


def full_name(first: "str | Column" = "first_name", last: "str | Column" = "last_name") -> Column:
    """First and last name joined by one space; a null part gives the other alone."""
    return F.concat_ws(" ", _col(first), _col(last))


def wall_clock(value: "str | dt.datetime") -> Column:
    """A zone-less (wall-clock) timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def in_time_range(ts: "str | Column", lo=None, hi=None, lo_inclusive: bool = False) -> Column:
    """An open or half-open wall-clock range: ts > lo (or >=) and ts < hi.

    Written as plain comparisons so that Parquet row-group statistics can
    skip data.
    """
    ts = _col(ts)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((ts >= wall_clock(lo)) if lo_inclusive else (ts > wall_clock(lo)))
    if hi is not None:
        cond = cond & (ts < wall_clock(hi))
    return cond


def in_year(ts: "str | Column", year: int) -> Column:
    """One calendar year as a sargable half-open range instead of year(ts) = y.

    ``year(ts) = y`` is not pushed into the Parquet scan; the range is.
    """
    return in_time_range(ts, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1), lo_inclusive=True)


def wall_clock_in_zone(instant: "str | Column", zone: str) -> Column:
    """The wall-clock time (no zone) in ``zone`` at an instant, daylight saving included.

    Casting an instant to a zone-less timestamp reads it in the session zone,
    so the conversion starts from the session zone and works for any setting.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _col(instant).cast("timestamp_ntz"))


def utc_wall_clock(instant: "str | Column") -> Column:
    """An instant as wall-clock UTC time."""
    return wall_clock_in_zone(instant, "UTC")


def wall_micros(c: "str | Column") -> Column:
    """Microseconds of a wall-clock time since 1970, whatever the session's time zone."""
    since = _col(c) - F.lit("1970-01-01").cast("timestamp_ntz")
    part = {name: F.extract(F.lit(name), since) for name in ("DAY", "HOUR", "MINUTE", "SECOND")}
    minutes = (part["DAY"].cast("long") * 24 + part["HOUR"]) * 60 + part["MINUTE"]
    return minutes * 60_000_000 + (part["SECOND"] * 1_000_000).cast("long")


def mean(c: "str | Column") -> Column:
    """Mean of a decimal column as a double, from the exact decimal sum.

    ``avg`` on a decimal rounds to six decimal places before any cast; the sum
    stays exact, so the only rounding is the final division.
    """
    c = _col(c)
    return F.sum(c).cast("double") / F.count(c)
