"""Declared schemas of the stored tables and of the raw inputs.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

ATHLETES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("enrollment_year", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
])

TARGET_RACES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("race_name", T.StringType()),
    T.StructField("race_date", T.DateType()),
    T.StructField("target_time", T.DoubleType()),
])

MATCH_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("competition_name", T.StringType()),
    T.StructField("time_seconds", T.DoubleType()),
    T.StructField("wind", T.DoubleType()),
    T.StructField("round", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("attempts_detail", T.StringType()),
    T.StructField("weather", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("caffeine_mg", T.IntegerType()),
    T.StructField("match_memo", T.StringType()),
])

PRACTICE_SESSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("sleep_hours", T.DoubleType()),
    T.StructField("body_weight", T.DoubleType()),
    T.StructField("memo", T.StringType()),
    T.StructField("calorie", T.IntegerType()),
    T.StructField("protein", T.DoubleType()),
    T.StructField("fat", T.DoubleType()),
    T.StructField("carbo", T.DoubleType()),
    T.StructField("waking_hr", T.IntegerType()),
    T.StructField("creatine_g", T.DoubleType()),
])

PRACTICE_MENUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("menu_name", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("rpe", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("reps", T.IntegerType()),
    T.StructField("sets", T.IntegerType()),
    T.StructField("time_seconds", T.DoubleType()),
    T.StructField("times_detail", T.StringType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

MEET_SHEET_ROWS = T.StructType([
    T.StructField("sheet_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("meet_date", T.DateType()),
    T.StructField("competition_name", T.StringType()),
    T.StructField("athlete_name", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("round", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("mark", T.DoubleType()),
    T.StructField("wind", T.DoubleType()),
    T.StructField("weather", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("caffeine_mg", T.IntegerType()),
    T.StructField("attempts_detail", T.StringType()),
    T.StructField("match_memo", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

DELETION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("result_id", T.LongType()),
    T.StructField("target_race_id", T.LongType()),
])

NUTRITION_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("calorie", T.IntegerType()),
    T.StructField("protein", T.DoubleType()),
    T.StructField("fat", T.DoubleType()),
    T.StructField("carbo", T.DoubleType()),
    T.StructField("creatine_g", T.DoubleType()),
])

# The five stored tables, in the order they are created.
STORED_TABLES = {
    "athletes": ATHLETES,
    "target_races": TARGET_RACES,
    "match_results": MATCH_RESULTS,
    "practice_sessions": PRACTICE_SESSIONS,
    "practice_menus": PRACTICE_MENUS,
}

# Raw inputs that feed the stored tables.
INPUT_TABLES = {
    "submissions": SUBMISSIONS,
    "meet_sheet_rows": MEET_SHEET_ROWS,
    "deletion_requests": DELETION_REQUESTS,
    "nutrition_entries": NUTRITION_ENTRIES,
}

ALL_TABLES = {**STORED_TABLES, **INPUT_TABLES}

# Shape of one exercise entry inside a diary report's ``menus`` array.
MENU_ITEM = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("menu_name", T.StringType()),
    T.StructField("rpe", T.IntegerType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("time_seconds", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("reps", T.IntegerType()),
    T.StructField("sets", T.IntegerType()),
])
