"""Column rules for dates, times of day and sale instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import _col, matches_fully

_YMD = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
_MONTH_YEAR = r"([0-9]{1,2})/([0-9]{2})"
_HMS = r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"


def _part(c: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(c, pattern, group).try_cast("int")


def make_date(year: Column, month: Column, day: Column) -> Column:
    """The date of the given parts, or null when they name no real day."""
    return F.to_date(
        F.when(year >= 1, F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))
    )


def parse_date(c: Column | str) -> Column:
    """Text ``y-m-d`` (four-digit year, one- or two-digit month and day) naming a real day."""
    c = _col(c)
    return F.when(
        matches_fully(c, _YMD),
        make_date(_part(c, _YMD, 1), _part(c, _YMD, 2), _part(c, _YMD, 3)),
    )


def parse_month_year(c: Column | str, pivot: int = 69) -> Column:
    """Text ``MM/yy`` to the first of that month; ``yy`` from ``pivot`` on is the 1900s."""
    c = _col(c)
    month = _part(c, _MONTH_YEAR, 1)
    yy = _part(c, _MONTH_YEAR, 2)
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    return F.when(
        matches_fully(c, _MONTH_YEAR) & month.between(1, 12),
        make_date(year, month, F.lit(1)),
    )


def parse_time_of_day(c: Column | str) -> Column:
    """Text ``H:M:S`` (unpadded parts allowed) to zero-padded ``HH:MM:SS``, else null."""
    c = _col(c)
    h, m, s = (_part(c, _HMS, i) for i in (1, 2, 3))
    valid = matches_fully(c, _HMS) & h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return F.when(valid, F.format_string("%02d:%02d:%02d", h, m, s))


def sale_instant_of(year: Column, month: Column, day: Column, time_of_day: Column | str) -> Column:
    """Timestamp without zone from whole-number date parts and a zero-padded ``HH:MM:SS`` time.

    The time is read by position, as the cleaned date dimension writes it;
    any other text gives null.
    """
    t = _col(time_of_day)
    h, m, s = (F.substring(t, pos, 2).try_cast("int") for pos in (1, 4, 7))
    padded = t.rlike(r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]\z") & (h <= 23)
    return F.when(padded & (year >= 1), F.try_make_timestamp_ntz(year, month, day, h, m, s))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``; time-zone free for timestamps without zone."""
    return F.timestamp_diff("SECOND", earlier, later)
