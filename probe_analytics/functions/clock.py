"""Wall-clock stamps kept as text.

Stamps are local wall clock with no zone. They stay strings throughout, because the log
only checks their shape; these helpers read them as times only where a query needs a
duration, and never through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(ts: Column, pos: int, length: int) -> Column:
    return F.substring(ts, pos, length).try_cast("int")


def wall_clock(ts: str | Column) -> Column:
    """`YYYY-MM-DD HH:MM:SS` as TIMESTAMP_NTZ, or NULL unless it is a real calendar time.

    Real means month 01-12, a day that exists in that month, hour below 24 and minutes and
    seconds below 60.
    """
    t = _col(ts)
    hour, minute, second = _part(t, 12, 2), _part(t, 15, 2), _part(t, 18, 2)
    shaped = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    made = F.try_make_timestamp_ntz(
        _part(t, 1, 4), _part(t, 6, 2), _part(t, 9, 2), hour, minute, second
    )
    return F.when(shaped & (hour < 24) & (minute < 60) & (second < 60), made)


def is_real_time(ts: str | Column) -> Column:
    """True when the stamp is a real calendar time (see `wall_clock`)."""
    return wall_clock(ts).isNotNull()


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from one stamp to another; NULL when either is not a real time."""
    return F.timestamp_diff("SECOND", wall_clock(start), wall_clock(end))
