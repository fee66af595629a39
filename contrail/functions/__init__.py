"""Column expressions shared by the operators; all run JVM-side in codegen."""

from contrail.functions.scalars import (
    calendar_date,
    day_of_year,
    hhmm_hour,
    is_integer_text,
    parse_decimal,
    tidy_code,
)

__all__ = [
    "calendar_date",
    "day_of_year",
    "hhmm_hour",
    "is_integer_text",
    "parse_decimal",
    "tidy_code",
]
