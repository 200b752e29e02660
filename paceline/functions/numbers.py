"""Number parsing of typed-in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


# What a list of plain decimal numbers is written with, white space of any script included.
_LIST_CHARACTERS = r"(?U)^[0-9eE+.,\s-]*$"
_BROKEN_NUMBER = r"(?U)[^,\s]\s+[^,\s]"

# Full-width digits and period, and their ASCII counterparts.
_FULL_WIDTH = "０１２３４５６７８９．"
_ASCII = "0123456789."


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def best_rep_time(times_detail="times_detail") -> Column:
    """Smallest rep time in a comma-separated list as typed.

    Splits on ASCII commas, ignores white space of any script around each
    entry, skips empty entries and reads full-width digits as ASCII.  One
    entry that is not a plain decimal number voids the whole list; a list
    without numbers gives NULL.  Entries are converted by one array cast, and
    the list counts if every entry came through.
    """
    text = F.translate(_c(times_detail), _FULL_WIDTH, _ASCII)
    entries = F.array_remove(F.split(F.regexp_replace(text, r"(?U)\s", ""), ","), "")
    values = F.array_compact(entries.try_cast("array<double>"))
    readable = text.rlike(_LIST_CHARACTERS) & ~text.rlike(_BROKEN_NUMBER) & (F.size(values) == F.size(entries))
    return F.when(readable, F.array_min(values))
