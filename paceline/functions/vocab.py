"""Vocabularies of the entry forms.  These are data values: predicates compare
them exactly, so they are kept verbatim."""

# Track events, then field events, as offered by the result form.
EVENTS = (
    "100m", "200m", "400m", "800m", "1500m", "3000m", "5000m", "10000m",
    "100mH", "110mH", "400mH", "3000mSC",
    "走高跳", "棒高跳", "走幅跳", "三段跳", "砲丸投", "円盤投", "ハンマー投", "やり投",
)

# Rounds of a competition.
ROUNDS = ("予選", "準決勝", "決勝", "タイムレース", "一発勝負")

# Result statuses; the first one means "mark recorded".
STATUSES = ("記録あり", "DNS", "DNF", "DQ", "NM")
MARK_RECORDED = "記録あり"

# Race-day weather choices.
WEATHERS = ("晴れ", "くもり", "雨", "雪", "屋内")

# Exercise categories of a diary menu.
CATEGORIES = ("スプリント", "ウエイト", "ジャンプ", "ドリル", "その他")
SPRINT = "スプリント"
WEIGHTS = "ウエイト"

# Training purposes of a menu; the first one means "not set" and is stored as NULL.
PURPOSES = ("設定なし", "筋肥大", "最大筋力", "スピード(神経系)", "持久力", "技術", "回復")
PURPOSE_UNSET = "設定なし"

# Label shown for a lift whose purpose is NULL.
NO_PURPOSE_LABEL = "意図なし"

# Characters that mark a field event (jump, throw) in an event name.
FIELD_EVENT_CHARS = "[跳投]"

# Starting values of the bulk meet-sheet form, by sheet column.
SHEET_DEFAULTS = {
    "event_name": "100m",
    "round": "予選",
    "status": "記録あり",
    "mark": 0.0,
    "wind": 0.0,
    "weather": "晴れ",
    "temperature": 20.0,
    "caffeine_mg": 0,
    "attempts_detail": "",
    "match_memo": "",
}
