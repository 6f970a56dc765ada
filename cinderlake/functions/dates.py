"""Date expressions of the fire mart: ordinal days and day intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderlake.functions.text import trim_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_in_year(year) -> Column:
    """365 or 366 by the Gregorian leap rule; plain arithmetic, never fails."""
    y = _col(year)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365))


def is_valid_day(year, day) -> Column:
    """True when ``day`` is a day number of ``year`` (1..365, or 366 in leap years)."""
    y, d = _col(year), _col(day)
    return F.coalesce(y.between(1, 9999) & d.between(1, days_in_year(y)), F.lit(False))


def date_from_year_day(year, day, on_error: str = "raise") -> Column:
    """The ``day``-th date of ``year`` (day 1 is 1 January).

    A NULL argument, a day outside 1 to the year's length, or 366 in a common
    year raises an error (``on_error="raise"``) or gives NULL
    (``on_error="null"``). A bare ``date_add`` would roll day 366 of a common
    year into the next January.
    """
    y, d = _col(year), _col(day)
    value = F.date_add(F.make_date(y, F.lit(1), F.lit(1)), d - 1)
    checked = F.when(is_valid_day(y, d), value)
    if on_error == "null":
        return checked
    if on_error != "raise":
        raise ValueError("on_error must be 'raise' or 'null'")
    msg = F.concat(F.lit("invalid year/day: "), F.coalesce(y.cast("string"), F.lit("NULL")), F.lit("/"),
                   F.coalesce(d.cast("string"), F.lit("NULL")))
    return checked.otherwise(F.raise_error(msg))


def date_from_julian_day(day) -> Column:
    """The date in which a Julian day number falls ('2440587.5' is 1970-01-01), NULL if it isn't one of years 1 to 9999."""
    days = trim_ws(day).try_cast("double") - 2440587.5
    first, end = -719162, 2932897  # 0001-01-01 and the day after 9999-12-31; NaN is greater than any number
    return F.when((days >= first) & (days < end), F.date_add(F.lit("1970-01-01").cast("date"), F.floor(days).cast("int")))


def parse_iso_date(c, on_error: str = "raise") -> Column:
    """Strict ``yyyy-MM-dd`` parse of text (a cast would also accept '2022')."""
    x = _col(c)
    strict = x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.when(strict, F.try_to_date(x, F.lit("yyyy-MM-dd")))
    if on_error == "null":
        return parsed
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not an ISO date: "), F.coalesce(x, F.lit("NULL")))))


def days_in_interval(start, end, on_error: str = "raise") -> Column:
    """Ascending dates from ``start`` to ``end``, both included; empty when reversed.

    Dates or ISO text are accepted. A NULL end raises (or, with
    ``on_error="null"``, gives NULL). A bare ``sequence`` would count
    backwards on a reversed interval.
    """
    s, e = _col(start), _col(end)
    days = F.when(e >= s, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    if on_error == "null":
        return F.when(s.isNotNull() & e.isNotNull(), days)
    msg = F.lit("days_in_interval needs two non-NULL dates")
    return F.when(s.isNull() | e.isNull(), F.raise_error(msg)).otherwise(days)


def days_in_text_interval(start, end, on_error: str = "raise") -> Column:
    """:func:`days_in_interval` over ISO text ends, which must parse strictly."""
    return days_in_interval(parse_iso_date(start, on_error), parse_iso_date(end, on_error), on_error)
