"""Calendar-day expressions.

A result's date is stored as free text.  It names a day only when it is exactly
``yyyy-MM-dd`` and that day exists; anything else (slashes, times, unpadded
parts, surrounding blanks, 02-30) is an unknown day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_day(text) -> Column:
    """The calendar date named by ``text``, or NULL when it is not a strict ISO day."""
    c = _c(text)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def enrollment_start(year) -> Column:
    """1 April of the enrollment year; NULL when the year is NULL or 0 (unknown)."""
    y = _c(year)
    return F.when(y.between(1, 9999), F.make_date(y, F.lit(4), F.lit(1)))


def academic_year(day) -> Column:
    """The school year a day belongs to: years start on 1 April."""
    d = _c(day)
    return F.when(F.month(d) >= 4, F.year(d)).otherwise(F.year(d) - 1)
