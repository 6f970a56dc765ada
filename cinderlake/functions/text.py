"""Text parsing expressions: lenient numbers, trimming and path segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional fractional part and white space around it, e.g. "2005", " 2005.0", "12.7".
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
# A plain decimal number: digits with an optional point, no exponent, no comma.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def work_out_once(fields: dict[str, Column], result) -> Column:
    """``result``, a function of a struct of ``fields``, as one expression that evaluates each field once a row.

    Spark puts a column's expression in place of its name wherever a later filter or column uses it,
    so text parsed once in the query would else be parsed dozens of times for each row.
    """
    values = F.struct(*[value.alias(name) for name, value in fields.items()])
    return F.transform(F.array(values), result)[0]


def collapse_spaces(c) -> Column:
    """Trim, turn inner white-space runs into one space, NULL when empty."""
    t = F.regexp_replace(trim_ws(c), r"\s+", " ")
    return F.when(t != "", t)


def lenient_int(c) -> Column:
    """Read text as an integer: trimmed, fractional part dropped, NULL if not a number.

    ``'2005.0'`` is 2005, ``'12.7'`` is 12, ``' 2005'`` is 2005, ``'unk'`` and
    ``''`` are NULL, and values beyond the int range are NULL.
    """
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("int")


def is_decimal_number(c) -> Column:
    """True when the trimmed text is a plain decimal number ('40,5' and 'n/a' are not)."""
    return F.coalesce(trim_ws(c).rlike(DECIMAL_TEXT), F.lit(False))


def lenient_cast(c, data_type: str) -> Column:
    """Cast that yields NULL instead of failing, as non-ANSI casts did.

    Integers go through :func:`lenient_int` so a fractional part is dropped
    rather than rejected.
    """
    if data_type in ("int", "integer"):
        return lenient_int(c)
    return trim_ws(c).try_cast(data_type)


def path_part(path, index: int) -> Column:
    """Segment of a '/'-separated path counted from the right; the file name is 0."""
    return F.element_at(F.split(_col(path), "/"), -(index + 1))


def path_from(path, marker: str) -> Column:
    """The part of a path from the last occurrence of ``marker`` on, NULL if absent."""
    p = _col(path)
    return F.when(p.contains(marker), F.concat(F.lit(marker), F.substring_index(p, marker, -1)))
