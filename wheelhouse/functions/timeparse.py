"""Wall-clock time and date parsing.

Ride files write times as ``MM/dd/yyyy HH:mm`` with no zone.  They are held as
``timestamp_ntz`` so that the session time zone never shifts them (a time in a
spring-forward hour keeps its written value), and any text that is not exactly
that shape - unpadded fields, seconds, ``n/a``, empty - gives NULL instead of
an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout of a ride time: two-digit month, day, hour and
# minute, four-digit year.
RIDE_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"
# The layouts found across deliveries: unpadded fields, seconds or none.
LOOSE_TIME_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-5][0-9])?\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(c: Column | str) -> Column:
    """Parse ``MM/dd/yyyy HH:mm`` into ``timestamp_ntz``; NULL unless a real time."""
    s = _col(c)
    fields = [F.substring(s, pos, n).cast("int") for pos, n in ((7, 4), (1, 2), (4, 2), (12, 2), (15, 2))]
    return F.when(
        s.rlike(RIDE_TIME_PATTERN),
        F.try_make_timestamp_ntz(*fields, F.lit(0)),
    )


def iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` into a date; NULL unless a real calendar date."""
    s = _col(c)
    return F.when(
        s.rlike(ISO_DATE_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(s, 1, 4).cast("int"),
            F.substring(s, 6, 2).cast("int"),
            F.substring(s, 9, 2).cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ).cast("date"),
    )


def loose_wall_clock(c: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm`` or ``H:mm:ss``, each field but the minutes and
    seconds in one or two digits, into ``timestamp_ntz``; NULL unless a real time."""
    s = _col(c)
    part = F.split(s, "[/ :]")
    month, day, year, hour, minute = (F.get(part, i).cast("int") for i in range(5))
    second = F.coalesce(F.get(part, 5), F.lit("0")).cast("int")
    return F.when(s.rlike(LOOSE_TIME_PATTERN), F.try_make_timestamp_ntz(year, month, day, hour, minute, second))
