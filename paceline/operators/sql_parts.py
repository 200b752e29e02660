"""Fragments of the DuckDB reference SQL that state the shared rules once.

The reference SQL beside each report is an independent statement of what the
report returns; tests run it in DuckDB over the same tables and compare.
"""

# A result's day: the stored text when it is exactly yyyy-MM-dd and names a real day.
RESULT_DAY_SQL = (
    "CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
)

# Valid status: 記録あり or not given.
VALID_STATUS_SQL = "({col} = '記録あり' OR {col} IS NULL)"

# A field event's name contains 跳 or 投.
FIELD_EVENT_SQL = "(contains({col}, '跳') OR contains({col}, '投'))"


def day_sql(col: str) -> str:
    return RESULT_DAY_SQL.format(col=col)


def valid_sql(col: str) -> str:
    return VALID_STATUS_SQL.format(col=col)


def field_sql(col: str) -> str:
    return FIELD_EVENT_SQL.format(col=col)


def best_sql(event_col: str, mark: str, where: str | None = None) -> str:
    flt = f" FILTER (WHERE {where})" if where else ""
    return f"CASE WHEN {field_sql(event_col)} THEN max({mark}){flt} ELSE min({mark}){flt} END"


def render(sql: str, **params) -> str:
    """Fill ``{name}`` parameters of a reference SQL text (other braces are left alone)."""
    for key, value in params.items():
        sql = sql.replace("{" + key + "}", str(value))
    return sql
