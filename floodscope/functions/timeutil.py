"""Time-zone-independent conversions between wall-clock values and UTC.

Snapshot times are instants in UTC.  These helpers never consult the
session time zone, so results are the same whatever it is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    # As SQL text: a Python datetime would pass through the machine's time zone.
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def ntz_as_utc(c: str | Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant."""
    micros = F.timestamp_diff("MICROSECOND", _epoch(), _c(c))
    return F.timestamp_micros(micros)


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: str | Column) -> Column:
    """00:00 UTC of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(_c(day)).cast("long") * F.lit(_MICROS_PER_DAY))


def instant_literal(value: dt.datetime | str) -> Column:
    """A UTC instant literal; naive datetimes are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = round((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def fetch_instant(rows: DataFrame, instant: Column) -> Column | None:
    """The value of ``instant`` in the first row, as a literal; None where it is null.

    It travels as microseconds, which no machine's time zone can shift."""
    row = rows.select(F.unix_micros(instant)).first()
    return None if row is None or row[0] is None else F.timestamp_micros(F.lit(row[0]))


def as_instant(value: dt.datetime | str | Column) -> Column:
    return value if isinstance(value, Column) else instant_literal(value)


def as_date(value: dt.date | str | Column | None) -> Column | None:
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value)


def utc_wallclock(c: str | Column) -> Column:
    """An instant as its UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(c)), _epoch())


def iso_utc_text(c: str | Column) -> Column:
    """ISO 8601 text of an instant in UTC, e.g. 2024-08-14T03:47:48.000000+00:00."""
    return F.concat(F.date_format(utc_wallclock(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
