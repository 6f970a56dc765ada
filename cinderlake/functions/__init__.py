"""Column expressions and SQL functions used across the marts."""

from cinderlake.functions.dates import (
    date_from_year_day,
    days_in_interval,
    days_in_year,
    is_valid_day,
    parse_iso_date,
)
from cinderlake.functions.text import (
    collapse_spaces,
    is_decimal_number,
    lenient_cast,
    lenient_int,
    path_from,
    path_part,
    trim_ws,
)
from cinderlake.functions.sql import register_mart_functions

__all__ = [
    "collapse_spaces",
    "date_from_year_day",
    "days_in_interval",
    "days_in_year",
    "is_decimal_number",
    "is_valid_day",
    "lenient_cast",
    "lenient_int",
    "parse_iso_date",
    "path_from",
    "path_part",
    "register_mart_functions",
    "trim_ws",
]
