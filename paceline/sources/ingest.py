"""Validation of posted JSON bodies, entirely in Spark expressions.

Each body is parsed once into a VARIANT, which keeps the JSON type of every
field, so "5" (a string) and 5 (a number) and true (a boolean) stay distinct:

* string fields take only JSON strings;
* number fields take JSON numbers or strings holding a plain decimal number;
* integer fields take JSON integers, numbers with a zero fraction, or strings
  of decimal digits, within the 32-bit range;
* booleans are never numbers; day fields take strings yyyy-MM-dd naming a real
  day; unknown fields are ignored; absent and null optional fields are NULL.

Each request gets the first failing rule as its ``reason`` (NULL when valid)
and the typed values of its fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T




@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # string | number | integer | boolean | day | day_text
    required: bool = False


ATHLETE_FIELDS = [
    Field("name", "string", True),
    Field("block", "string"),
    Field("enrollment_year", "integer"),
    Field("is_active", "boolean"),
]

TARGET_FIELDS = [
    Field("race_name", "string", True),
    Field("race_date", "day", True),
    Field("target_time", "number", True),
]

RESULT_FIELDS = [
    Field("date", "day_text", True),
    Field("event_name", "string", True),
    Field("competition_name", "string", True),
    Field("time_seconds", "number"),
    Field("wind", "number"),
    Field("round", "string"),
    Field("status", "string"),
    Field("attempts_detail", "string"),
    Field("weather", "string"),
    Field("temperature", "number"),
    Field("caffeine_mg", "integer"),
    Field("match_memo", "string"),
]

SESSION_FIELDS = [
    Field("date", "day", True),
    Field("sleep_hours", "number"),
    Field("body_weight", "number"),
    Field("memo", "string"),
    Field("calorie", "integer"),
    Field("protein", "number"),
    Field("fat", "number"),
    Field("carbo", "number"),
    Field("waking_hr", "integer"),
    Field("creatine_g", "number"),
]

MENU_FIELDS = [
    Field("category", "string", True),
    Field("menu_name", "string", True),
    Field("purpose", "string"),
    Field("rpe", "integer"),
    Field("distance", "number"),
    Field("weight", "number"),
    Field("reps", "integer"),
    Field("sets", "integer"),
    Field("time_seconds", "number"),
    Field("times_detail", "string"),
]


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


# Patterns written without backslashes so they can sit inside SQL string literals.
_SQL_DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_SQL_DIGITS = "^[0-9]+"
_SQL_ISO_DAY = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _matches(text: str, pattern: str) -> str:
    """SQL: the pattern matches the whole text, a final line break included."""
    return f"regexp_extract({text}, '{pattern}', 0) = {text} AND {text} <> ''"


def _rules(f: Field) -> tuple[str, str]:
    """SQL (value, type_ok) of one field from its staged variant, type and text columns."""
    t, s, n = f"__t_{f.name}", f"__s_{f.name}", f.name
    numeric = f"({t} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'DOUBLE', 'FLOAT') OR startswith({t}, 'DECIMAL'))"
    if f.kind == "string":
        return s, f"{t} = 'STRING'"
    if f.kind == "boolean":
        return f"try_variant_get(__fv_{n}, '$', 'boolean')", f"{t} = 'BOOLEAN'"
    if f.kind == "number":
        value = (
            f"CASE WHEN {t} = 'STRING' THEN (CASE WHEN {_matches(s, _SQL_DECIMAL)} THEN try_cast({s} AS DOUBLE) END) "
            f"WHEN {numeric} THEN try_variant_get(__fv_{n}, '$', 'double') END"
        )
        return value, f"({value}) IS NOT NULL"
    if f.kind == "integer":
        number = f"try_variant_get(__fv_{n}, '$', 'double')"
        value = (
            f"try_cast(CASE WHEN {numeric} AND {number} = floor({number}) THEN {number} "
            f"WHEN {t} = 'STRING' AND {_matches(s, _SQL_DIGITS)} THEN try_cast({s} AS DECIMAL(38, 0)) END AS INT)"
        )
        return value, f"({value}) IS NOT NULL"
    day = f"(CASE WHEN {t} = 'STRING' AND {_matches(s, _SQL_ISO_DAY)} THEN try_to_date({s}, 'yyyy-MM-dd') END)"
    if f.kind == "day":
        return day, f"{day} IS NOT NULL"
    return f"CASE WHEN {day} IS NOT NULL THEN {s} END", f"{day} IS NOT NULL"


def _check(df: DataFrame, source: str, fields: list[Field], prefix: str) -> DataFrame:
    """Add ``<prefix>reason`` and ``<prefix><field>`` typed values for the object variant ``source``.

    The rules are written as SQL expressions over staged columns: each field's
    variant, JSON type and text are extracted once, and the checks read them.
    """
    staged = df.selectExpr("*", *[f"variant_get({source}, '$.{f.name}', 'variant') AS __fv_{f.name}" for f in fields])
    staged = staged.selectExpr(
        "*",
        *[f"schema_of_variant(__fv_{f.name}) AS __t_{f.name}" for f in fields],
        *[f"try_variant_get(__fv_{f.name}, '$', 'string') AS __s_{f.name}" for f in fields],
    )
    errors, values = [], []
    for f in fields:
        absent = f"__fv_{f.name} IS NULL"
        missing = f"({absent} OR __t_{f.name} = 'VOID')"
        value, ok = _rules(f)
        if f.required:
            errors.append(f"CASE WHEN {missing} THEN 'missing {f.name}' END")
        errors.append(f"CASE WHEN NOT {missing} AND NOT coalesce({ok}, false) THEN 'bad {f.name}' END")
        value = f"CASE WHEN NOT {missing} THEN {value} END"
        if f.name == "is_active":
            # An omitted flag means active; an explicit null stays NULL.
            value = f"CASE WHEN {absent} THEN true ELSE {value} END"
        values.append(f"{value} AS {prefix}{f.name}")
    keep = [f"`{c}`" for c in df.columns]
    return staged.selectExpr(*keep, f"coalesce({', '.join(errors)}) AS {prefix}reason", *values)


def check_menus(requests: DataFrame) -> DataFrame:
    """Per request with a ``menus`` array: the first bad menu's reason and the typed menus.

    Menus are checked as exploded rows (one per menu) and gathered back per
    request in their posted order.
    """
    items = requests.select(
        "request_id", F.posexplode(F.try_variant_get("__v", "$.menus", "array<variant>")).alias("pos", "__m")
    )
    checked = _check(items, "__m", MENU_FIELDS, "m_")
    checked = checked.withColumn(
        "m_reason", F.coalesce(F.when(~_is_object(F.col("__m")), F.lit("menu is not a JSON object")), "m_reason")
    )
    menu = F.struct(*[F.col(f"m_{f.name}").alias(f.name) for f in MENU_FIELDS])
    return checked.groupBy("request_id").agg(
        F.min_by("m_reason", F.when(F.col("m_reason").isNotNull(), F.col("pos"))).alias("menu_reason"),
        F.sort_array(F.collect_list(F.struct(F.col("pos"), menu.alias("m")))).alias("__menus"),
    ).select("request_id", "menu_reason", F.col("__menus").getField("m").alias("menus"))


def parse_bodies(requests: DataFrame, fields: list[Field], with_menus: bool = False) -> DataFrame:
    """Validate ``body`` of each request: adds ``reason`` and ``f_<field>`` typed values.

    With ``with_menus`` the body must also hold ``menus``, an array of menu
    objects; one bad menu rejects the whole body.  The typed menus are kept,
    in posted order, as an array of structs in ``menus``.
    """
    # The parser stops after the first JSON value.  In an array of the body and the
    # body's own hash, the hash comes second only if the body is one whole value.
    base = (
        requests.selectExpr("*", "sha2(body, 256) AS __hash")
        .selectExpr("*", """try_parse_json('[' || body || ',"' || __hash || '"]') AS __pair""")
        .selectExpr("*", "variant_get(__pair, '$[0]', 'variant') AS __v",
                    "coalesce(try_variant_get(__pair, '$[1]', 'string') = __hash, false) AS __single")
    )
    parsed = _check(base, "__v", fields, "f_")
    reasons = [
        F.when(~_is_object(F.col("__v")) | ~F.col("__single"), F.lit("body is not a JSON object")),
        F.col("f_reason"),
    ]
    if with_menus:
        mv = F.variant_get("__v", "$.menus", "variant")
        parsed = parsed.withColumn("__mt", F.schema_of_variant(mv))
        # Read twice, for the menus and for the rest: parse once.
        parsed = parsed.checkpoint()
        menus = check_menus(parsed.filter(F.col("__mt").startswith("ARRAY")))
        parsed = parsed.join(menus, "request_id", "left")
        reasons.append(
            F.when(F.col("__mt").isNull() | (F.col("__mt") == F.lit("VOID")), F.lit("missing menus"))
            .when(~F.col("__mt").startswith("ARRAY"), F.lit("bad menus"))
        )
        reasons.append(F.col("menu_reason"))
        empty = F.array().cast(T.ArrayType(T.StructType([T.StructField(f.name, _SPARK_TYPES[f.kind]) for f in MENU_FIELDS])))
        parsed = parsed.withColumn("menus", F.coalesce("menus", empty))
    out = parsed.withColumn("reason", F.coalesce(*reasons))
    return out.drop(*[c for c in out.columns if c.startswith("__")] + ["f_reason", "menu_reason"])


_SPARK_TYPES = {
    "string": T.StringType(), "number": T.DoubleType(), "integer": T.IntegerType(), "boolean": T.BooleanType(),
}


def distinct_requests(submissions: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per request_id (redelivered copies are equal), optionally of one kind."""
    rows = submissions if kind is None else submissions.filter(F.col("kind") == F.lit(kind))
    return rows.dropDuplicates(["request_id"])
