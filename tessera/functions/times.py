"""Time arithmetic on ``timestamp_ntz`` values that never consults the session time zone.

Spark routes ``date_format``, ``date_trunc`` and ``timestamp_diff`` on wall-clock timestamps
through the session zone, so around a daylight-saving change an hour can vanish or repeat. Here
a wall-clock time is read field by field (calendar day, hour, minute, second with its fraction),
which gives the same answer in every session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock time ``ts``."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * MICROS_PER_DAY
        + F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds."""
    return epoch_micros(end) - epoch_micros(start)


def hour_text(ts) -> Column:
    """The wall-clock time floored to its hour, as ``yyyy-MM-dd HH:00:00``; NULL for NULL."""
    return F.concat(F.substring(_col(ts).cast("string"), 1, 13), F.lit(":00:00"))


def day_text(ts) -> Column:
    """The calendar day of the wall-clock time, as ``yyyy-MM-dd``; NULL for NULL."""
    return F.substring(_col(ts).cast("string"), 1, 10)


def hour_key(ts) -> Column:
    """A sortable key for the hour of ``ts`` (its text up to the hour)."""
    return F.substring(_col(ts).cast("string"), 1, 13)


def hour_text_from_micros(micros) -> Column:
    """``yyyy-MM-dd HH:00:00`` for a count of microseconds since 1970-01-01 00:00:00."""
    m = _col(micros)
    day = F.date_from_unix_date(F.floor(m / MICROS_PER_DAY).cast("int"))
    hour = F.floor(F.pmod(m, F.lit(MICROS_PER_DAY)) / 3_600_000_000).cast("int")
    return F.concat(day.cast("string"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.lit(":00:00"))
