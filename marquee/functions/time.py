"""Time columns derived from epoch seconds.

All derivations are independent of the session time zone: calendar fields in
UTC come from whole days since the epoch (dates carry no zone), and other
zones go through an explicit conversion. Instants are produced with
``timestamp_seconds``, which is zone-free as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import SEASONS

_SECONDS_PER_DAY = 86400
# Days after which the Gregorian calendar repeats.
_CALENDAR_DAYS = 146_097
_CALENDAR_SECONDS = _CALENDAR_DAYS * _SECONDS_PER_DAY
# Timestamps count microseconds in 64 bits, so they end this many seconds from 1970.
_LAST_INSTANT = (2**63 - 1) // 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(epoch: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time (timestamp without zone) of ``epoch`` seconds in ``tz``; null if no timestamp can hold it."""
    # Zones differ from UTC by less than a day, so a day of room at both ends is enough.
    held = _col(epoch).between(_SECONDS_PER_DAY - _LAST_INSTANT, _LAST_INSTANT - _SECONDS_PER_DAY)
    epoch_ntz = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("SECOND", F.when(held, _col(epoch)), epoch_ntz)
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def _day_number(epoch: Column | str) -> Column:
    """Whole days since 1970-01-01 in UTC, exact for every bigint."""
    seconds, day = _col(epoch), F.lit(_SECONDS_PER_DAY)
    return F.call_function("div", seconds, day) - (seconds % day < 0).cast("long")


def _holds_instant(epoch: Column | str) -> Column:
    return _col(epoch).between(-_LAST_INSTANT, _LAST_INSTANT)


def utc_date(epoch: Column | str) -> Column:
    """Calendar date in UTC of ``epoch`` seconds (negative epochs included); null if no timestamp can hold it."""
    return F.when(_holds_instant(epoch), F.date_from_unix_date(_day_number(epoch).cast("int")))


def month_of(epoch: Column | str, tz: str = "UTC") -> Column:
    """Month number 1-12 of ``epoch`` seconds read in ``tz``; null stays null."""
    if tz == "UTC":
        # The calendar repeats, so months are known however far away the year is.
        return F.month(F.date_from_unix_date(F.pmod(_day_number(epoch), F.lit(_CALENDAR_DAYS)).cast("int")))
    # So do the rules of a zone, long before its first change of clocks and long after its last new rule.
    seconds, cycle = _col(epoch), F.lit(_CALENDAR_SECONDS)
    nearby = (
        F.when(seconds > 2 * cycle, F.pmod(seconds, cycle) + cycle)
        .when(seconds < -2 * cycle, F.pmod(seconds, cycle) - 2 * cycle)
        .otherwise(seconds)
    )
    return F.month(local_time(nearby, tz))


def season_of_month(month: Column) -> Column:
    """Months 3-5 are Spring, 6-8 Summer, 9-11 Autumn; all else, null included, Winter."""
    spring, summer, autumn, winter = SEASONS
    return (
        F.when(month.between(3, 5), F.lit(spring))
        .when(month.between(6, 8), F.lit(summer))
        .when(month.between(9, 11), F.lit(autumn))
        .otherwise(F.lit(winter))
    )


def season_of(epoch: Column | str, tz: str = "UTC") -> Column:
    """Season of ``epoch`` seconds in ``tz``; a null time counts as Winter."""
    return season_of_month(month_of(epoch, tz))


def check_season(season: str) -> str:
    """Return ``season`` if it is one of the four names (exact case), else raise."""
    if season not in SEASONS:
        raise ValueError(f"unknown season {season!r}; expected one of {', '.join(SEASONS)}")
    return season


def utc_instant(epoch: Column | str) -> Column:
    """The instant (timestamp) of ``epoch`` seconds; null if no timestamp can hold it."""
    return F.when(_holds_instant(epoch), F.timestamp_seconds(_col(epoch)))


def utc_midnight(day: Column | str) -> Column:
    """First instant (timestamp) of a UTC calendar date."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(_SECONDS_PER_DAY))


def utc_month_start(epoch: Column | str) -> Column:
    """First instant of the UTC calendar month holding ``epoch`` seconds."""
    return utc_midnight(F.trunc(utc_date(epoch), "MM"))
