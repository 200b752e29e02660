"""Bulk meet sheets: per-row outcomes, and the result rows a sheet saves.

A sheet row is 'skipped' when it claims a recorded mark but has no positive
mark, 'failed' when no athlete carries exactly its name, and 'saved'
otherwise; a name shared by several athletes resolves to the highest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions import date_text
from paceline.functions.vocab import MARK_RECORDED
from paceline.operators.athletes import name_lookup

SAVED, FAILED, SKIPPED = "saved", "failed", "skipped"


def distinct_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """One row per (sheet_id, row_no); redelivered copies are equal, so any one is kept."""
    return sheet_rows.dropDuplicates(["sheet_id", "row_no"])


def recorded_without_mark() -> F.Column:
    """A row claiming a recorded mark (記録あり) without a mark above 0: the form skips it."""
    return F.col("status").eqNullSafe(MARK_RECORDED) & ~F.coalesce(F.col("mark") > 0, F.lit(False))


def admit_result_rows(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows the entry form accepts: any other status or none, or a recorded mark above 0."""
    return sheet_rows.filter(~recorded_without_mark())


def mask_marks(sheet_rows: DataFrame) -> DataFrame:
    """Keep the mark only for rows with status 記録あり; DNS, DNF and the like keep no mark."""
    return sheet_rows.withColumn("mark", F.when(F.col("status") == F.lit(MARK_RECORDED), F.col("mark")))


def sheet_outcomes(sheet_rows: DataFrame, athletes: DataFrame) -> DataFrame:
    """Every distinct sheet row with ``outcome`` and the resolved ``user_id`` (NULL unless saved)."""
    lookup = name_lookup(athletes).select(F.col("name").alias("athlete_name"), F.col("resolved_id"))
    return with_outcome(distinct_sheet_rows(sheet_rows).join(lookup, "athlete_name", "left"))


def with_outcome(rows: DataFrame) -> DataFrame:
    """Sheet rows with ``outcome`` and ``user_id``, from the athlete their name resolves to (``resolved_id``)."""
    outcome = (
        F.when(recorded_without_mark(), F.lit(SKIPPED))
        .when(F.col("resolved_id").isNull(), F.lit(FAILED))
        .otherwise(F.lit(SAVED))
    )
    return (
        rows.withColumn("outcome", outcome)
        .withColumn("user_id", F.when(F.col("outcome") == SAVED, F.col("resolved_id")))
        .drop("resolved_id")
    )


def saved_results(outcomes: DataFrame) -> DataFrame:
    """The match_results rows (without id) that the saved sheet rows become."""
    return mask_marks(outcomes).filter(F.col("outcome") == SAVED).select(
        *[c for c in ("id", "sheet_id", "row_no") if c in outcomes.columns],
        "user_id",
        date_text("meet_date").alias("date"),
        "event_name",
        "competition_name",
        F.col("mark").alias("time_seconds"),
        "wind",
        "round",
        "status",
        "attempts_detail",
        "weather",
        "temperature",
        "caffeine_mg",
        "match_memo",
    )


def meet_sheet_counts(sheet_rows: DataFrame, athletes: DataFrame) -> DataFrame:
    """Per sheet: how many distinct rows the bulk loader saves, fails and skips."""
    return sheet_outcomes(sheet_rows, athletes).groupBy("sheet_id").agg(
        F.count_if(F.col("outcome") == SAVED).alias("saved"),
        F.count_if(F.col("outcome") == FAILED).alias("failed"),
        F.count_if(F.col("outcome") == SKIPPED).alias("skipped"),
    )


SHEET_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT ON (sheet_id, row_no) * FROM meet_sheet_rows),
l AS (SELECT name, max(id) AS rid FROM athletes GROUP BY name),
o AS (
  SELECT r.sheet_id, r.row_no,
    CASE WHEN r.status = '記録あり' AND NOT coalesce(r.mark > 0, false) THEN 'skipped'
         WHEN l.rid IS NULL THEN 'failed' ELSE 'saved' END AS outcome,
    l.rid
  FROM r LEFT JOIN l ON l.name = r.athlete_name
)
"""

LOAD_MEET_SHEETS_SQL = SHEET_OUTCOMES_SQL + """
SELECT sheet_id, row_no, outcome, CASE WHEN outcome = 'saved' THEN rid END AS user_id FROM o
"""

MEET_SHEET_COUNTS_SQL = SHEET_OUTCOMES_SQL + """
SELECT sheet_id, count(*) FILTER (WHERE outcome = 'saved') AS saved,
  count(*) FILTER (WHERE outcome = 'failed') AS failed,
  count(*) FILTER (WHERE outcome = 'skipped') AS skipped
FROM o GROUP BY sheet_id
"""


def load_outcome_counts(outcomes: DataFrame) -> DataFrame:
    """One row: how many sheet rows were saved, failed and skipped in a load."""
    return outcomes.agg(
        F.count_if(F.col("outcome") == SAVED).alias("saved"),
        F.count_if(F.col("outcome") == FAILED).alias("failed"),
        F.count_if(F.col("outcome") == SKIPPED).alias("skipped"),
    )


# -- names that match nobody -----------------------------------------------------


def _squeezed(name: str) -> F.Column:
    """The name without any white space, full-width and no-break spaces included."""
    return F.regexp_replace(name, r"(?U)\s+", "")


def _forms(names: DataFrame, prefix: str) -> DataFrame:
    """Each ``squeezed`` name as it is (``cut`` 0), and without its n-th character (``cut`` n)."""
    whole = F.struct(F.lit(0).alias("cut"), F.col("squeezed").alias("form"))
    without = lambda n: F.struct(n.alias("cut"), F.concat(
        F.substr("squeezed", F.lit(1), n - 1), F.substr("squeezed", n + 1)).alias("form"))
    forms = F.concat(F.array(whole), F.transform(F.sequence(F.lit(1), F.char_length("squeezed")), without))
    return names.select(F.col("squeezed").alias(prefix), F.explode(forms).alias("f")).select(prefix, "f.cut", "f.form")


def name_suggestions(sheet_rows: DataFrame, athletes: DataFrame) -> DataFrame:
    """Athletes whose names differ by at most one character from a sheet name that matches nobody.

    White space is ignored.  Two names are one edit apart if they are equal
    without the same character of both (a replacement), or if one equals the other
    without one character (an insertion or deletion).  So names are joined on
    such forms, and every pair that meets is a suggestion: nothing is compared in vain.
    """
    unknown = sheet_rows.select("athlete_name").distinct().join(
        athletes.select(F.col("name").alias("athlete_name")), "athlete_name", "left_anti").select(
        "athlete_name", _squeezed("athlete_name").alias("squeezed")).filter("squeezed <> ''")
    known = athletes.select(F.col("id").alias("user_id"), "name", _squeezed("name").alias("squeezed")).filter("squeezed <> ''")
    written = _forms(unknown.select("squeezed").distinct(), "written").withColumnRenamed("cut", "w")
    meant = _forms(known.select("squeezed").distinct(), "meant").withColumnRenamed("cut", "m")
    # Forms cut at different places say nothing, so the place is part of the key; an uncut form meets any cut of the other side.
    same = written.join(meant, (F.col("w") == F.col("m")) & (written["form"] == meant["form"])).select("written", "meant")
    longer = written.filter("w > 0").join(meant.filter("m = 0"), "form").select("written", "meant")
    shorter = written.filter("w = 0").join(meant.filter("m > 0"), "form").select("written", "meant")
    pairs = same.unionByName(longer).unionByName(shorter).distinct()
    edits = (F.col("written") != F.col("meant")).cast("int").alias("edits")
    return (
        pairs.join(unknown.withColumnRenamed("squeezed", "written"), "written")
        .join(known.withColumnRenamed("squeezed", "meant"), "meant")
        .select("athlete_name", "user_id", "name", edits)
    )


NAME_SUGGESTIONS_SQL = r"""
WITH unknown AS (
  SELECT DISTINCT athlete_name, regexp_replace(athlete_name, '[\x09-\x0D\x{85}\p{Z}]+', '', 'g') AS w
  FROM meet_sheet_rows s WHERE athlete_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM athletes a WHERE a.name = s.athlete_name)
), known AS (
  SELECT id AS user_id, name, regexp_replace(name, '[\x09-\x0D\x{85}\p{Z}]+', '', 'g') AS k FROM athletes
), pairs AS (
  SELECT * FROM unknown, known WHERE w <> '' AND k <> '' AND abs(length(w) - length(k)) <= 1
)
SELECT athlete_name, user_id, name, CAST(w <> k AS INTEGER) AS edits FROM pairs
WHERE w = k OR list_bool_or(list_transform(range(1, greatest(length(w), length(k)) + 1), lambda i:
  substring(w, 1, i - 1) = substring(k, 1, i - 1) AND (
    (length(w) = length(k) AND substring(w, i + 1) = substring(k, i + 1))
    OR (length(w) > length(k) AND substring(w, i + 1) = substring(k, i))
    OR (length(w) < length(k) AND substring(w, i) = substring(k, i + 1)))))
"""
