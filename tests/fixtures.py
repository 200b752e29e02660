"""Small hand-made tables covering the edge cases of the reports.

Names, meets and marks are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from paceline.schemas import ATHLETES, MATCH_RESULTS, PRACTICE_MENUS, PRACTICE_SESSIONS, TARGET_RACES

AS_OF = dt.date(2024, 6, 15)
D = dt.date.fromisoformat


def athletes(spark):
    return spark.createDataFrame(
        [(1, "Aoi", "sprint", 2023, True), (2, "Ren", "jump", None, True), (3, "Aoi", None, 0, False),
         (4, "Kai", "throw", 2024, True)],
        ATHLETES,
    )


def _result(id, user_id, date, event, meet, mark, wind, rnd, status, **extra):
    row = dict(id=id, user_id=user_id, date=date, event_name=event, competition_name=meet, time_seconds=mark,
               wind=wind, round=rnd, status=status, attempts_detail=None, weather=None, temperature=None,
               caffeine_mg=None, match_memo=None)
    row.update(extra)
    return tuple(row[f.name] for f in MATCH_RESULTS.fields)


def results(spark):
    rows = [
        _result(1, 1, "2023-03-31", "100m", "その他", 10.70, 3.1, "決勝", "記録あり"),
        _result(2, 1, "2023-04-01", "100m", "春季記録会", 10.85, 0.0, "決勝", None),
        _result(3, 1, "2024-05-15", "100m", "四大戦", 11.02, -0.4, "予選", "記録あり"),
        _result(4, 1, "2024-05-15", "100m", "四大戦", 10.95, 1.2, "決勝", "記録あり"),
        _result(5, 1, "2024-06-01", "100m", "その他", 10.10, None, "予選", "DQ"),
        _result(6, 2, "2023-10-01", "走幅跳", "秋季記録会", 7.05, 1.0, "決勝", "記録あり",
                attempts_detail="6.10, x, 7.05"),
        _result(7, 2, "2024-04-20", "走幅跳", "春季記録会", 6.90, None, "決勝", "記録あり", attempts_detail="　"),
        _result(8, 2, "2024-04-21", "走幅跳", "春季記録会", None, None, "決勝", "記録あり"),
        _result(9, 3, "2022-09-10", "400m", "秋季記録会", 50.5, None, "タイムレース", "記録あり"),
        _result(10, 4, "2024-05-15", "やり投", "四大戦", None, None, "決勝", "NM"),
        # Malformed days: they count for the all-time best only.
        _result(11, 1, "2024/05/20", "100m", "その他", 10.60, None, None, "記録あり"),
        _result(12, 1, "2024-02-30", "100m", "その他", 10.50, None, None, None),
        # A result whose athlete was deleted.
        _result(13, None, "2024-05-15", "100m", "四大戦", 9.99, None, "決勝", "記録あり"),
    ]
    return spark.createDataFrame(rows, MATCH_RESULTS)


def sessions(spark):
    rows = [
        (1, 1, D("2024-04-30"), 8.0, None, None, None, 100.0, None, None, 50, None),
        (2, 1, D("2024-05-01"), 7.5, None, "雨", None, 120.0, None, None, 52, None),
        (3, 1, D("2024-05-10"), None, None, None, 2500, 130.0, None, None, None, None),
        (4, 1, D("2024-05-10"), 6.5, None, "", None, 110.0, None, None, 55, None),
        (5, 1, D("2024-05-15"), 8.5, None, None, None, None, None, None, 48, None),
        (6, 1, D("2024-05-16"), 7.0, None, None, None, None, None, None, 60, None),
        (7, 99, D("2024-05-10"), 7.0, None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, PRACTICE_SESSIONS)


def menus(spark):
    rows = [
        (1, 1, "スプリント", "60m", None, 9, 60.0, None, None, None, 7.2, "7.2"),
        (2, 2, "スプリント", "60m", None, 8, 60.0, None, 3, 2, 7.1, "7.15, 7.10"),
        (3, 2, "ウエイト", "clean", "最大筋力", 7, None, 80.0, 3, 5, None, None),
        (4, 2, "ウエイト", "clean", "最大筋力", 9, None, 90.0, 1, None, None, None),
        (5, 4, "スプリント", "150m", "持久力", None, 150.0, None, None, None, None, None),
        (6, 4, "ウエイト", "squat", None, 6, None, 100.0, 5, 3, None, None),
        (7, 4, "ジャンプ", "bounding", "技術", 5, 50.0, None, None, None, None, None),
        (8, 6, "ウエイト", "clean", "最大筋力", 5, None, 60.0, 5, 2, None, None),
    ]
    return spark.createDataFrame(rows, PRACTICE_MENUS)


def targets(spark):
    rows = [
        (1, 1, "Spring open", D("2024-05-20"), 10.8),
        (2, 1, "Autumn final", D("2024-09-01"), 10.7),
        (3, 2, "Club meet", D("2024-06-15"), 7.2),
        (4, None, " ", None, 0.0),
    ]
    return spark.createDataFrame(rows, TARGET_RACES)
