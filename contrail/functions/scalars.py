"""Scalar column functions for on-time records.

The raw files hold numbers as text with ``NA`` for missing values, and dates
as three integer parts. These helpers turn such values into typed columns
without ever raising under ANSI mode: anything that is not well-formed
becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in the on-time files: optional sign, digits,
# optional fraction. 'NA', '', '?', ' 12' and '1e3' do not match.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A whole number as the files should hold it: optional minus sign, digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Text holding a decimal number → its double value; anything else → NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))


def is_integer_text(c) -> Column:
    """True when the text is an optionally negative run of digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def tidy_code(c) -> Column:
    """Airport or carrier code trimmed and upper-cased, so 'abc ' matches 'ABC'."""
    return F.upper(F.trim(_col(c)))


def calendar_date(year, month, day) -> Column:
    """The Gregorian date year-month-day, or NULL if a part is NULL or the date
    does not exist (30 February stays NULL, never rolls into March)."""
    text = F.concat(
        _col(year).cast("string"), F.lit("-"),
        _col(month).cast("string"), F.lit("-"),
        _col(day).cast("string"),
    )
    return text.try_cast("date")


def day_of_year(year, month, day) -> Column:
    """Ordinal day 1-366 of :func:`calendar_date`, NULL where that is NULL."""
    return F.dayofyear(calendar_date(year, month, day))


def hhmm_hour(c) -> Column:
    """Hour of an ``hhmm`` clock time, truncated: 59 → 0, 1959 → 19, 2400 → 24."""
    return (_col(c) / 100).cast("int")
