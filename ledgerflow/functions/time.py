"""UTC calendar helpers that do not depend on the session time zone.

Spark renders and truncates timestamps in ``spark.sql.session.timeZone``. Business days in
this library are UTC days, so they are derived from the epoch offset instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _floor_div(c: Column, d: int) -> Column:
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("long")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp as DATE; NULL for NULL."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def day_text(d: Column) -> Column:
    """A DATE written as ``yyyy-MM-dd``."""
    return d.cast("string")


def utc_day_text(ts: Column) -> Column:
    return day_text(utc_day(ts))


def utc_month_text(ts: Column) -> Column:
    """UTC ``yyyy-MM`` of a timestamp."""
    return F.substring(utc_day_text(ts), 1, 7)


def utc_timestamp_text(ts: Column) -> Column:
    """A timestamp rendered in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.format_string(
        "%s %02d:%02d:%02d.%06d",
        utc_day_text(ts),
        (of_day / F.lit(MICROS_PER_HOUR)).cast("long"),
        F.pmod((of_day / F.lit(60_000_000)).cast("long"), F.lit(60)),
        F.pmod((of_day / F.lit(1_000_000)).cast("long"), F.lit(60)),
        F.pmod(of_day, F.lit(1_000_000)),
    )


def date_key(d: Column) -> Column:
    """Integer ``yyyymmdd`` of a DATE."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def strict_iso_date(text: Column) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    day = F.to_date(parsed)
    # try_to_timestamp is lenient about nothing here, but round-tripping rules out overflow
    return F.when(shaped & (day.cast("string") == text), day)


def iso_day_of_week(d: Column) -> Column:
    """ISO day of week, 1 = Monday to 7 = Sunday."""
    return (F.pmod(F.dayofweek(d) + 5, F.lit(7)) + 1).cast("int")


def instant(moment) -> Column:
    """A timezone-aware ``datetime`` as a TIMESTAMP literal, exact to the microsecond."""
    import datetime as dt
    if moment.tzinfo is None:
        raise ValueError("give the moment with a time zone, e.g. datetime.timezone.utc")
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
