"""Bulk meet-sheet loading into match_results.

Each distinct (sheet_id, row_no) gets an outcome; saved rows become new
match_results rows with ids above all issued so far.  The sheet log is
published with the rows, so a re-run after a stop saves no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.positions import number_rows
from paceline.operators.sheets import SAVED, saved_results, sheet_outcomes
from paceline.schemas import MATCH_RESULTS
from paceline.sources.store import Change, TableStore, without_seen

SHEET_LOG = "sheet_log"


def pending_sheet_rows(store: TableStore, sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows whose (sheet_id, row_no) the store has not handled yet."""
    if store.has(SHEET_LOG):
        return without_seen(sheet_rows, store.read(SHEET_LOG), ["sheet_id", "row_no"])
    return sheet_rows


def sheets_change(store: TableStore, outcomes: DataFrame) -> Change:
    """The results that classified sheet rows add, with new ids, and the log of all rows."""
    # Materialized once: numbering samples it, and the log reads it again.
    outcomes = outcomes.checkpoint()
    start = store.next_id("match_results")
    numbered, issued = number_rows(outcomes, ["sheet_id", "row_no"], "id", start, numbered=F.col("outcome") == SAVED)
    log = numbered.select("sheet_id", "row_no", "outcome", "user_id", F.col("id").alias("result_id"))
    return Change(
        appends={"match_results": saved_results(numbered).select(*MATCH_RESULTS.fieldNames()), SHEET_LOG: log},
        issued={"match_results": start + issued - 1},
    )


def load_sheets(store: TableStore, sheet_rows: DataFrame, athletes: DataFrame | None = None) -> TableStore:
    """Resolve, classify and save pending sheet rows; publish rows and log together."""
    names = athletes if athletes is not None else store.read("athletes")
    return store.publish(sheets_change(store, sheet_outcomes(pending_sheet_rows(store, sheet_rows), names)))


def sheet_report(store: TableStore) -> DataFrame:
    """Outcome and resolved athlete of every handled sheet row."""
    return store.read(SHEET_LOG).select("sheet_id", "row_no", "outcome", "user_id")


__all__ = ["SAVED", "SHEET_LOG", "load_sheets", "pending_sheet_rows", "sheet_report", "sheets_change"]
