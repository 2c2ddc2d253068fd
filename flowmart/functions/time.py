"""Time columns.

Feed times are local wall-clock readings.  They are kept as
``timestamp_ntz`` so that no session or machine time zone ever shifts them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmart import config

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def clock_time(text) -> Column:
    """The clock reading written in a feed time text, ignoring any offset.

    ``2024-10-27T02:00:00+01:00``, ``...+02:00`` and ``2024-10-27 02:00:00``
    all give 02:00 on that day; minutes and seconds are kept.  Null or
    unparsable text gives null.
    """
    return F.expr("try_cast(left({0}, 19) AS timestamp_ntz)".format(_sql(text)))


def _sql(c) -> str:
    if isinstance(c, str):
        return "`" + c.replace("`", "``") + "`"
    raise TypeError("pass a column name")


def in_window(ts="ts", start=config.WINDOW_START, end=config.WINDOW_END) -> Column:
    """True when start <= ts < end, compared as wall-clock timestamps."""
    t = _col(ts)
    return (t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz"))


def last_sunday(year, month: int) -> Column:
    """Date of the last Sunday of a month of the given year column."""
    last = F.last_day(F.make_date(_col(year), F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(last, 7), "Sun")


def is_spring_gap_hour(ts="ts") -> Column:
    """True for 02:xx on the last Sunday of March, a clock hour that does not exist."""
    t = _col(ts)
    return (F.hour(t) == 2) & (F.to_date(t) == last_sunday(F.year(t), 3))


def is_autumn_repeat_hour(ts="ts") -> Column:
    """True for 02:00 on the last Sunday of October, the clock hour passed twice."""
    t = _col(ts)
    return (
        (F.hour(t) == 2)
        & (F.minute(t) == 0)
        & (F.second(t) == 0)
        & (F.to_date(t) == last_sunday(F.year(t), 10))
    )


def hour_start(ts="ts") -> Column:
    """The wall-clock timestamp with minutes and seconds cut off."""
    t = _col(ts)
    return t - F.make_dt_interval(mins=F.minute(t), secs=F.expr("extract(SECOND FROM {0})".format(_sql(ts))))


def epoch_hours(ts="ts") -> Column:
    """Whole hours between 1970-01-01 00:00 and a wall-clock timestamp.

    Counted from the date and the clock, since differences of timestamps would
    follow the clock changes of the session's time zone.
    """
    t = _col(ts)
    return F.unix_date(F.to_date(t)).cast("bigint") * 24 + F.hour(t)


def epoch_seconds(ts="ts") -> Column:
    """Whole seconds between 1970-01-01 00:00 and a wall-clock timestamp."""
    t = _col(ts)
    return epoch_hours(t) * 3600 + F.minute(t) * 60 + F.second(t)


def from_epoch_hours(hours) -> Column:
    """Inverse of :func:`epoch_hours` for a bigint column of hours."""
    return F.timestamp_add("HOUR", _col(hours), F.expr(_EPOCH_NTZ))


def ntz_to_instant(ts="ts") -> Column:
    """Read a wall-clock timestamp in whole seconds as a UTC instant (``timestamp``), for event-time APIs."""
    return F.timestamp_seconds(epoch_seconds(ts))


def instant_to_ntz(ts) -> Column:
    """Inverse of :func:`ntz_to_instant`: the UTC wall clock of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))
