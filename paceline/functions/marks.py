"""Mark and result expressions: best-mark direction and result outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.functions.text import decimal_text
from paceline.functions.vocab import FIELD_EVENT_CHARS, MARK_RECORDED


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_field_event(event_name="event_name") -> Column:
    """Jumps and throws (the name contains 跳 or 投): a larger mark is better."""
    return _c(event_name).rlike(FIELD_EVENT_CHARS)


def best_of(mark, event_name="event_name") -> Column:
    """Aggregate: the best mark of a group that shares one event name.

    Field events take the largest mark, everything else the smallest; NULL
    marks are ignored and a group without marks gives NULL.
    """
    m = _c(mark)
    return F.when(is_field_event(event_name), F.max(m)).otherwise(F.min(m))


def is_valid_status(status="status") -> Column:
    """A result counts towards bests when its status is 記録あり or not given."""
    s = _c(status)
    return s.isNull() | (s == F.lit(MARK_RECORDED))


def result_outcome(status="status", mark="time_seconds") -> Column:
    """The status when it reports a non-finish, otherwise the mark as text."""
    s = _c(status)
    return F.when(s.isNotNull() & (s != F.lit(MARK_RECORDED)), s).otherwise(decimal_text(mark))


def wind_text(wind="wind", unit: str = "m") -> Column:
    """Signed wind with one decimal and a unit suffix; 'N/A' when missing."""
    w = _c(wind)
    return F.when(w.isNull(), F.lit("N/A")).otherwise(F.concat(F.format_string("%+.1f", w), F.lit(unit)))
