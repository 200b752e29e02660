"""Reports over a folder of ``<table>.parquet`` datasets, one function per report.

Each function takes a SparkSession and the folder, reads the tables it needs
with their declared schemas and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paceline.operators import athletes as ath
from paceline.operators import forecast, goals, habits
from paceline.operators import history as hist
from paceline.operators import peaking as peak
from paceline.operators import quality as qual
from paceline.operators import results as res
from paceline.operators import sheets as sh
from paceline.operators import team
from paceline.operators import training as tr
from paceline.session import checkpoint_base
from paceline.sources import posts
from paceline.sources.tables import TableSet

# Reference date for season and countdown reports when none is given: the day
# after the stored results end.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
# Races from this day on are forecast from earlier ones when no day is given.
FORECAST_AS_OF = dt.date(2026, 1, 1)


def parse_result_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each result's stored date text and the calendar day it names (NULL when malformed)."""
    return res.parse_result_dates(TableSet(spark, root).match_results)


def valid_results(spark: SparkSession, root: str) -> DataFrame:
    """Results that can count towards a best: status 記録あり or not given."""
    return res.valid_results(TableSet(spark, root).match_results)


def season_results(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Results of any status dated in the calendar year of ``as_of``."""
    return res.season_results(TableSet(spark, root).match_results, as_of)


def university_results(spark: SparkSession, root: str) -> DataFrame:
    """Results dated on or after 1 April of their athlete's enrollment year, with that year."""
    t = TableSet(spark, root)
    return res.university_results(t.match_results, t.athletes)


def best_marks(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Personal, university and season best per athlete and event, side by side."""
    t = TableSet(spark, root)
    return res.best_marks(t.match_results, t.athletes, as_of)


def personal_best(spark: SparkSession, root: str) -> DataFrame:
    """All-time best mark per athlete and event."""
    t = TableSet(spark, root)
    return res.personal_best(t.match_results, t.athletes)


def season_best(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Best mark of ``as_of``'s calendar year per athlete and event."""
    t = TableSet(spark, root)
    return res.season_best(t.match_results, t.athletes, as_of)


def university_best(spark: SparkSession, root: str) -> DataFrame:
    """Best mark since 1 April of the enrollment year per athlete and event."""
    t = TableSet(spark, root)
    return res.university_best(t.match_results, t.athletes)


def yearly_bests(spark: SparkSession, root: str) -> DataFrame:
    """Best mark per athlete, event and calendar year."""
    t = TableSet(spark, root)
    return res.yearly_bests(t.match_results, t.athletes)


def athlete_events(spark: SparkSession, root: str) -> DataFrame:
    """Events each athlete has a valid result in, with the last day contested."""
    t = TableSet(spark, root)
    return res.athlete_events(t.match_results, t.athletes)


def competition_years(spark: SparkSession, root: str) -> DataFrame:
    """Calendar years in which each athlete has any dated result."""
    return res.competition_years(TableSet(spark, root).match_results)


def repeated_results(spark: SparkSession, root: str) -> DataFrame:
    """Results stored more than once with identical content (double submissions)."""
    return res.repeated_results(TableSet(spark, root).match_results)


def competition_history(spark: SparkSession, root: str) -> DataFrame:
    """Every dated result per athlete and year, newest first, with display texts."""
    return hist.competition_history(TableSet(spark, root).match_results)


def list_results(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's results newest first (unknown days first), with their place."""
    return hist.list_results(TableSet(spark, root).match_results)


def list_targets(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's goal races earliest first, with their place."""
    return hist.list_targets(TableSet(spark, root).target_races)


def target_countdown(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Signed days from ``as_of`` to every goal race."""
    return hist.target_countdown(TableSet(spark, root).target_races, as_of)


def race_choices(spark: SparkSession, root: str) -> DataFrame:
    """Race labels an athlete can pick for a pre-race report, and the default one."""
    return hist.race_choices(TableSet(spark, root).match_results)


def race_day_card(spark: SparkSession, root: str) -> DataFrame:
    """Mark and race-day conditions of every result of a known athlete."""
    return hist.race_day_card(TableSet(spark, root).match_results)


def page_athletes(spark: SparkSession, root: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of athletes in id order, with their place."""
    return ath.page_athletes(TableSet(spark, root).athletes, skip, limit)


def resolve_athlete_names(spark: SparkSession, root: str) -> DataFrame:
    """Each name written on meet sheets, the athlete it resolves to and how many share it."""
    t = TableSet(spark, root)
    return ath.resolve_athlete_names(t.meet_sheet_rows, t.athletes)


def ambiguous_athlete_names(spark: SparkSession, root: str) -> DataFrame:
    """Names held by several athletes, and which one a name lookup picks."""
    return ath.ambiguous_athlete_names(TableSet(spark, root).athletes)


def data_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete, which kinds of data exist."""
    t = TableSet(spark, root)
    return ath.data_coverage(t.athletes, t.match_results, t.target_races, t.practice_sessions, t.practice_menus)


def practice_fact(spark: SparkSession, root: str) -> DataFrame:
    """Diary sessions left-joined to their exercise menus."""
    t = TableSet(spark, root)
    return tr.practice_fact(t.practice_sessions, t.practice_menus)


def menu_details(spark: SparkSession, root: str) -> DataFrame:
    """Every menu of an existing session with its athlete and day."""
    t = TableSet(spark, root)
    return tr.menu_details(t.practice_sessions, t.practice_menus)


def sprint_observations(spark: SparkSession, root: str) -> DataFrame:
    """Timed sprint menus with effort and sleep, for sprint-time charts."""
    t = TableSet(spark, root)
    return tr.sprint_observations(t.practice_sessions, t.practice_menus)


def lift_observations(spark: SparkSession, root: str) -> DataFrame:
    """Weight menus with a recorded load, with athlete and day."""
    t = TableSet(spark, root)
    return tr.lift_observations(t.practice_sessions, t.practice_menus)


def lift_daily_max(spark: SparkSession, root: str) -> DataFrame:
    """Heaviest weight per athlete, day and lift label."""
    t = TableSet(spark, root)
    return tr.lift_daily_max(t.practice_sessions, t.practice_menus)


def lift_progression(spark: SparkSession, root: str) -> DataFrame:
    """Heaviest weight per athlete and day, one column per lift label."""
    t = TableSet(spark, root)
    return tr.lift_progression(t.practice_sessions, t.practice_menus)


def diary_archive(spark: SparkSession, root: str) -> DataFrame:
    """One diary entry per athlete and day: first session as header, all menus."""
    t = TableSet(spark, root)
    return tr.diary_archive(t.practice_sessions, t.practice_menus)


def best_rep_times(spark: SparkSession, root: str) -> DataFrame:
    """Best rep time read from each menu's typed list of times."""
    return tr.best_rep_times(TableSet(spark, root).practice_menus)


def daily_training_load(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete and day: sprint load, tonnage, sleep, heart rate and nutrition."""
    t = TableSet(spark, root)
    return tr.daily_training_load(t.practice_sessions, t.practice_menus)


def pre_race_window(spark: SparkSession, root: str) -> DataFrame:
    """Every race paired with each diary session of its 15-day window."""
    t = TableSet(spark, root)
    return peak.pre_race_window(t.match_results, t.practice_sessions)


def peaking_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per race and window day: training load and conditions."""
    t = TableSet(spark, root)
    return peak.peaking_daily(t.match_results, t.practice_sessions, t.practice_menus)


def peaking_series(spark: SparkSession, root: str) -> DataFrame:
    """The two pre-race chart series per race and day."""
    return peak.peaking_series(peaking_daily(spark, root))


def nutrition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per race: nutrient intake by day before the race, as text."""
    t = TableSet(spark, root)
    return peak.nutrition_matrix(t.match_results, t.practice_sessions)


def pre_race_diary(spark: SparkSession, root: str) -> DataFrame:
    """Per race and window day: the day's first session and all its menus."""
    t = TableSet(spark, root)
    return peak.pre_race_diary(t.match_results, t.practice_sessions, t.practice_menus)


def races_without_practice(spark: SparkSession, root: str) -> DataFrame:
    """Races whose 15-day window holds no diary session."""
    t = TableSet(spark, root)
    return peak.races_without_practice(t.match_results, t.practice_sessions)


def pre_race_load_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per race with practice: the mark next to window load totals."""
    t = TableSet(spark, root)
    return peak.pre_race_load_totals(t.match_results, t.practice_sessions, t.practice_menus)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose reference names no parent row."""
    t = TableSet(spark, root)
    return qual.check_references(t.athletes, t.match_results, t.target_races, t.practice_sessions, t.practice_menus)


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored values outside the entry forms' vocabularies and ranges."""
    t = TableSet(spark, root)
    return qual.domain_violations(t.match_results, t.practice_sessions, t.practice_menus, t.target_races)


def clean_session_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with 'not entered' zeros turned into NULL."""
    return qual.clean_session_sentinels(TableSet(spark, root).practice_sessions)


def clean_menu_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Menus with 'not entered' zeros and the 'not set' purpose turned into NULL."""
    return qual.clean_menu_sentinels(TableSet(spark, root).practice_menus)


def sheet_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Meet-sheet rows with empty cells filled by the form's starting values."""
    return qual.sheet_defaults(TableSet(spark, root).meet_sheet_rows)


def meet_sheet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per meet sheet: rows the bulk loader saves, fails and skips."""
    t = TableSet(spark, root)
    return sh.meet_sheet_counts(t.meet_sheet_rows, t.athletes)


def event_rankings(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All athletes ranked by their best mark of the season in every event."""
    t = TableSet(spark, root)
    return res.event_rankings(t.match_results, t.athletes, as_of)


def peaking_profile(spark: SparkSession, root: str) -> DataFrame:
    """Load, sleep and heart rate up to athletes' best races against those up to their others, per event and day."""
    t = TableSet(spark, root)
    return peak.peaking_profile(t.match_results, t.practice_sessions, t.practice_menus)


def sprint_condition_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of sprint times with effort and with sleep, per athlete and exercise."""
    t = TableSet(spark, root)
    return tr.sprint_condition_correlation(t.practice_sessions, t.practice_menus)


def admit_targets(spark: SparkSession, root: str) -> DataFrame:
    """Posted goal races that the entry form admits: valid bodies with a name."""
    return posts.admitted_targets(TableSet(spark, root).submissions)


def drop_blank_menus(spark: SparkSession, root: str) -> DataFrame:
    """Posted diaries without menus whose name is blank, with the number dropped."""
    return posts.cleaned_diaries(TableSet(spark, root).submissions)


def training_load_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Each practice day's last 7 days of load against the last 28, to spot loads that rise too fast."""
    t = TableSet(spark, root)
    return habits.training_load_ratio(t.practice_sessions, t.practice_menus)


def practice_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive training days per athlete, with the rest before each."""
    t = TableSet(spark, root)
    return habits.practice_streaks(t.practice_sessions, t.practice_menus)


def squad_summary(spark: SparkSession, root: str) -> DataFrame:
    """Results by squad, event and year, with all subtotals and the grand total."""
    t = TableSet(spark, root)
    return team.squad_summary(t.match_results, t.athletes)


def sheet_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Athletes probably meant by sheet names that match nobody."""
    t = TableSet(spark, root)
    return sh.name_suggestions(t.meet_sheet_rows, t.athletes)


def menus_trained_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of exercises that share at least 1% of all sessions, and how much more often than by chance."""
    checkpoint_base(spark)
    return habits.menus_trained_together(TableSet(spark, root).practice_menus)


def goal_progress(spark: SparkSession, root: str) -> DataFrame:
    """How close each goal race's athlete came to the target time by race day, and when it was reached."""
    t = TableSet(spark, root)
    return goals.goal_progress(t.target_races, t.match_results)


def race_forecast(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Marks of the races from ``as_of`` on, forecast from athletes' form and training before."""
    checkpoint_base(spark)
    t = TableSet(spark, root)
    return forecast.race_forecast(t.match_results, t.practice_sessions, t.practice_menus, as_of)
