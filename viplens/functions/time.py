"""Epoch-second and calendar-day expressions that ignore the session time zone.

Days are computed on TIMESTAMP_NTZ wall clocks, so a job gives the same dates
whatever `spark.sql.session.timeZone` the cluster runs with.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from viplens.functions.fields import strict_integer
from viplens.schemas import MAX_EVENT_TIME


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def valid_event_time(text: Column) -> Column:
    """Event time from text: strict digits with value in 0..253402214399, else null."""
    seconds = strict_integer(text, "long")
    return F.when(seconds.between(0, MAX_EVENT_TIME), seconds)


def epoch_day(seconds: Column, tz: str = "UTC") -> Column:
    """Calendar date of an epoch second in zone `tz`, whatever the session zone."""
    utc_wall = F.timestamp_add("SECOND", seconds, _epoch_ntz())
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))


def day_start_seconds(day: Column, tz: str = "UTC") -> Column:
    """Epoch seconds of the local midnight (zone `tz`) that starts `day`."""
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), day.cast("timestamp_ntz"))
    return F.timestamp_diff("SECOND", _epoch_ntz(), utc_wall)


def arrival_seconds(ts: Column) -> Column:
    """Whole epoch seconds of an instant (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def floor_to_seconds(ts: Column, step: int) -> Column:
    """An instant floored to a multiple of `step` seconds from the epoch."""
    s = arrival_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(step)))


def as_of_seconds(as_of) -> Column:
    """Epoch seconds of `as_of` (datetime, ISO text or epoch number); None = now."""
    if as_of is None:
        return F.unix_seconds(F.current_timestamp())
    if isinstance(as_of, (int, float)):
        return F.lit(int(as_of))
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(int(as_of.timestamp()))
