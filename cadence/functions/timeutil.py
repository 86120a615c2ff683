"""Time arithmetic that does not depend on the session time zone.

All stored times are UTC instants. Dates, weeks and boundary counts are taken
from epoch microseconds with integer arithmetic, so results are the same
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.text import ColumnOrName, _col

#: Length of common units in microseconds.
INTERVAL_MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def instant(value: str | dt.datetime) -> dt.datetime:
    """Parse an ISO-8601 instant (``Z`` or offset; naive means UTC) to an aware datetime."""
    if isinstance(value, dt.datetime):
        parsed = value
    else:
        parsed = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def epoch_bucket(ts: ColumnOrName, unit_micros: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (floor of epoch / width), as a long."""
    micros = F.unix_micros(_col(ts))
    # The numerator is an exact multiple of the width and below 2**53, so the
    # quotient is an exact integer even though ``/`` divides in doubles.
    return ((micros - F.pmod(micros, F.lit(unit_micros))) / F.lit(unit_micros)).cast("long")


def _boundaries(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    width = INTERVAL_MICROS[unit]
    return epoch_bucket(end, width) - epoch_bucket(start, width)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: truncate both to the minute, subtract.

    10:00:59 to 10:01:00 is 1. Negative when ``end`` is earlier; NULL when either is NULL.
    """
    return _boundaries(start, end, "minute")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``."""
    return _boundaries(start, end, "hour")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(epoch_bucket(ts, INTERVAL_MICROS["day"]).cast("int"))


def week_start(ts: ColumnOrName) -> Column:
    """Monday (UTC) of the week holding an instant, as a date."""
    day = utc_date(ts)
    # dayofweek: 1 = Sunday ... 7 = Saturday; Monday maps to offset 0.
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def plus_micros(ts: ColumnOrName, micros: int) -> Column:
    """``ts`` shifted by a fixed number of microseconds (exact, no calendar arithmetic)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(micros)))
