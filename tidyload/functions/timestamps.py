"""Strict timestamp and date parsing.

A value is a valid timestamp only when it is written ``yyyy-MM-dd HH:mm:ss``
or ``yyyy-MM-dd`` (meaning midnight) and names a real calendar time. Anything
else, such as ``2022-02-30 08:15:00``, ``14/03/2022 10:00`` or ``TBD``, becomes
null. The shape is checked with a regular expression first because a plain
cast is too lenient (it accepts ``2018`` or a trailing zone); the calendar is
then checked by ``try_cast``, which returns null for impossible dates and
times whatever the session's ANSI setting. Results are zone-less
(``timestamp_ntz``), so the session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: a date, optionally followed by a space and a time of day.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timestamp_text(c: Column | str) -> Column:
    """True when the text has one of the accepted layouts (calendar not yet checked)."""
    return _col(c).rlike(TIMESTAMP_SHAPE)


def parse_timestamp(c: Column | str, fmt: str | None = None) -> Column:
    """Parse text to ``timestamp_ntz``; bad or missing values become null.

    With ``fmt`` the text must match that datetime pattern instead.
    """
    col = _col(c)
    if fmt is not None:
        return F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(col.rlike(TIMESTAMP_SHAPE), col.try_cast("timestamp_ntz"))


def parse_date(c: Column | str, fmt: str | None = None) -> Column:
    """Parse as :func:`parse_timestamp`, then keep only the calendar date."""
    return parse_timestamp(c, fmt).cast("date")


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, read as wall time.

    Built from the calendar date and the time-of-day fields, so no session
    time zone (and no daylight-saving change) enters the arithmetic.
    """
    col = _col(c)
    day = F.unix_date(col.cast("date")).cast("bigint") * F.lit(86_400_000_000)
    clock = (F.hour(col).cast("bigint") * F.lit(3_600_000_000) + F.minute(col).cast("bigint") * F.lit(60_000_000)
             + (F.extract(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("bigint"))
    return day + clock


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` of zone-less timestamps, whatever the session time zone."""
    return ntz_micros(end) - ntz_micros(start)


def as_utc_instant(c: Column | str) -> Column:
    """A zone-less timestamp read as UTC wall time, as a zoned ``timestamp`` (for watermarks)."""
    return F.timestamp_micros(ntz_micros(c))


def month_number(c: Column | str) -> Column:
    """Months since year 0, so that months can be compared, added and counted."""
    return F.year(_col(c)) * 12 + F.month(_col(c)) - 1


def month_text(number: Column | str) -> Column:
    """A :func:`month_number` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(_col(number) / 12), _col(number) % 12 + 1)
