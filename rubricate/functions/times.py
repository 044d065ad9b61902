"""Arithmetic on instants that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(span: timedelta) -> int:
    """A span of time in microseconds."""
    return span // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """The microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def later_by(instant: Column | str, span: timedelta) -> Column:
    """The instant exactly ``span`` later, whatever daylight saving does to the clocks."""
    return F.timestamp_micros(F.unix_micros(instant) + micros(span))


def period_start(instant: Column | str, length: timedelta) -> Column:
    """The start of the period that holds the instant, with periods counted from the epoch."""
    time = F.unix_micros(instant)
    return F.timestamp_micros(time - F.pmod(time, F.lit(micros(length))))


def utc_date(instant: Column | str) -> Column:
    """The calendar day in UTC."""
    day = timedelta(days=1)
    days = F.unix_seconds(period_start(instant, day)) / day.total_seconds()
    return F.date_from_unix_date(days.cast("int"))
