"""Helpers for documents: whole rows beside computed columns, and texts as long runs of bytes for numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYTES_AT_ONCE = 1 << 21


def quoted(name: str) -> str:
    """A column's name as an expression, dots and all."""
    return "`" + name.replace("`", "``") + "`"


def whole_rows(docs: DataFrame, without: tuple[str, ...] = (), **columns: Column) -> DataFrame:
    """``columns`` computed from ``docs``, and each document as one struct ``row``.

    ``select("row.*")`` gives the documents back, so columns that an operator
    adds for its own use never meet theirs, whatever those are called.
    ``without`` names columns to leave out.
    """
    row = F.struct(*[F.col(quoted(c)) for c in docs.columns if c not in without])
    return docs.select(row.alias("row"), *[c.alias(name) for name, c in columns.items()])


def text_runs(column: pa.Array, bytes_at_once: int = BYTES_AT_ONCE) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a text column into runs of whole texts of about ``bytes_at_once``: first row, and UTF-8 texts (null: empty).

    A longer text is a run of its own.
    """
    first, run, held = 0, [], 0
    for row, text in enumerate(column.cast(pa.binary())):
        value = text.as_py() or b""
        if run and held + len(value) > bytes_at_once:
            yield first, run
            first, run, held = row, [], 0
        run.append(value)
        held += len(value)
    if run:
        yield first, run


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can pick a slot."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))
