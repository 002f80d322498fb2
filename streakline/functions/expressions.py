"""Scalar column expressions of the workflow, written with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streakline.constants import (
    EVENT_KINDS, SEASON_END_MONTH_DAY, SEASON_START_MONTH_DAY, SHORT_SEASON_START_MONTH_DAY,
    SHORT_SEASON_YEAR,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def event_code(events: str | Column) -> Column:
    """0-based position of the event kind in EVENT_KINDS; null for null or unknown kinds.

    Matching is exact (case and blanks matter).
    """
    kinds = F.array(*[F.lit(k) for k in EVENT_KINDS])
    pos = F.array_position(kinds, _col(events))
    return F.when(pos > 0, (pos - 1).cast("int"))


def event_name(code: str | Column) -> Column:
    """Kind name of an event code; codes outside the list keep their number as text."""
    kinds = F.array(*[F.lit(k) for k in EVENT_KINDS])
    c = _col(code)
    return F.coalesce(F.try_element_at(kinds, (c + 1).cast("int")), c.cast("string"))


def is_home_half(inning_topbot: str | Column) -> Column:
    """True when the home team bats: the half-inning code, trimmed and case-folded, is 'bot'."""
    return F.coalesce(F.lower(F.trim(_col(inning_topbot))) == "bot", F.lit(False))


def hand_letter(text: str | Column) -> Column:
    """First letter upper-cased when it is a lower-case l, r or s; otherwise (null too) 'R'."""
    first = F.substring(_col(text), 1, 1)
    return F.when(first.isin("l", "r", "s"), F.upper(first)).otherwise(F.lit("R"))


def utc_date(timestamp: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(timestamp)) / 86_400_000_000).cast("int"))


def month_number(day: str | Column) -> Column:
    """A month as a whole number, e.g. 202409."""
    return F.year(_col(day)) * 100 + F.month(_col(day))


def utc_midnight(day: str | Column) -> Column:
    """The timestamp at which a date begins in UTC."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * 86_400)


def season_start(year: str | Column) -> Column:
    """Opening day of a season: 23 March, or 23 July in the short season."""
    y = _col(year)
    sm, sd = SEASON_START_MONTH_DAY
    tm, td = SHORT_SEASON_START_MONTH_DAY
    return F.when(y == SHORT_SEASON_YEAR, F.make_date(y, F.lit(tm), F.lit(td))) \
        .otherwise(F.make_date(y, F.lit(sm), F.lit(sd)))


def season_end(year: str | Column) -> Column:
    """Last day of a season: 6 October."""
    em, ed = SEASON_END_MONTH_DAY
    return F.make_date(_col(year), F.lit(em), F.lit(ed))
