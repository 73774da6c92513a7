"""Date and time parsing for the source's integer dates (yyyymmdd) and digit-string times (HHMMSS)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.functions.text import col_of

# First and last year of the published period.
FIRST_YEAR = 2020
LAST_YEAR = 2026


def parse_yyyymmdd(c: Column | str) -> Column:
    """Integer yyyymmdd to a date; null when it is not a real calendar date (20210229, 20201301)."""
    c = col_of(c)
    text = F.lpad(c.cast("string"), 8, "0")
    return F.when((c >= 10000101) & (c <= 99991231), F.try_to_date(text, "yyyyMMdd"))


def is_real_date(c: Column | str) -> Column:
    return parse_yyyymmdd(c).isNotNull()


def year_of(c: Column | str) -> Column:
    """The extraction year, taken from the integer itself so impossible dates keep their year."""
    return F.floor(col_of(c) / 10000).cast("int")


def in_period(c: Column | str, as_of: dt.date | None = None, years: range | list | None = None) -> Column:
    """Year-sliced period predicate on an integer yyyymmdd.

    The value must lie in [Y0101, Y1231] for its year Y in the period, and not after ``as_of``. Impossible dates
    such as 20210229 pass; 20201301 does not. The predicate is an OR of one closed range per year, so a Parquet
    scan can prune by year, and ``years`` restricts the slices.
    """
    c = col_of(c)
    years = list(years) if years is not None else list(range(FIRST_YEAR, LAST_YEAR + 1))
    cap = int(as_of.strftime("%Y%m%d")) if as_of is not None else None
    cond = None
    for y in years:
        lo, hi = y * 10000 + 101, y * 10000 + 1231
        if cap is not None:
            hi = min(hi, cap)
        if hi < lo:
            continue
        part = c.between(lo, hi)
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def in_valid_period(c: Column | str) -> Column:
    """A real calendar date between the first day of the first year and the last day of the last year."""
    d = parse_yyyymmdd(c)
    return d.between(F.lit(dt.date(FIRST_YEAR, 1, 1)), F.lit(dt.date(LAST_YEAR, 12, 31)))


def _clock_parts(c: Column | str):
    c = col_of(c)
    ok = c.rlike("^[0-9]{1,6}\\z")
    padded = F.lpad(c, 6, "0")
    hh = F.substring(padded, 1, 2).cast("int")
    mm = F.substring(padded, 3, 2).cast("int")
    ss = F.substring(padded, 5, 2).cast("int")
    valid = ok & (hh <= 23) & (mm <= 59) & (ss <= 59)
    return valid, padded, hh, mm, ss


def parse_hhmmss(c: Column | str) -> Column:
    """One to six digits, left-padded to six, to 'HH:MM:SS'; null unless a real clock time."""
    valid, padded, _, _, _ = _clock_parts(c)
    text = F.concat_ws(":", F.substring(padded, 1, 2), F.substring(padded, 3, 2), F.substring(padded, 5, 2))
    return F.when(valid, text)


def hour_of(c: Column | str) -> Column:
    """Hour of a valid HHMMSS time, else null."""
    valid, _, hh, _, _ = _clock_parts(c)
    return F.when(valid, hh)


def seconds_of_day(c: Column | str) -> Column:
    """Seconds since midnight of a valid HHMMSS time, else null."""
    valid, _, hh, mm, ss = _clock_parts(c)
    return F.when(valid, hh * 3600 + mm * 60 + ss)


def event_timestamp(date_int: Column | str, time_text: Column | str, midnight_if_invalid: bool = False) -> Column:
    """Event time as ``timestamp_ntz``: the parsed date at the parsed time.

    With ``midnight_if_invalid`` an invalid or null time gives midnight; otherwise it gives null.
    """
    d = parse_yyyymmdd(date_int)
    secs = seconds_of_day(time_text)
    if midnight_if_invalid:
        secs = F.coalesce(secs, F.lit(0))
    return F.when(d.isNotNull() & secs.isNotNull(), F.timestamp_add("SECOND", secs, d.cast("timestamp_ntz")))
