"""Performance standards kept up to date from small summaries, without rereading old results."""

from __future__ import annotations

from pyspark.sql import functions as F

from paceline.operators.team import monthly_marks
from paceline.sources.store import TableStore

# Summaries of marks per event and month; ``up_to`` is the highest result id that a summary covers.
MARK_SUMMARIES = "mark_summaries"


def summarise_new_marks(store: TableStore) -> TableStore:
    """Summarise the results added since the last run, whatever months they belong to, and publish the summaries.

    Ids grow in order of insertion, so a result with a higher id than any
    summarised one is new.  A month that gets late results has several summaries, which
    merge like those of different months.  Results deleted later stay counted.
    """
    done = store.read(MARK_SUMMARIES).agg(F.max("up_to")).first()[0] if store.has(MARK_SUMMARIES) else None
    results = store.read("match_results")
    new = results if done is None else results.filter(F.col("id") > done)
    high = new.agg(F.max("id")).first()[0]
    if high is None and done is not None:
        return store
    rows = monthly_marks(new.filter(F.col("id") <= (high or 0))).withColumn("up_to", F.lit(high).cast("long"))
    return store.commit(appends={MARK_SUMMARIES: rows})
