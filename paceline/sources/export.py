"""JSON export of nested documents: athlete profiles and practice documents.

Children are grouped per parent with partial aggregation, ordered by id inside
the array, and attached with one left join; parents without children get an
empty array.  Every field is written, NULLs as null, dates as yyyy-MM-dd.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.schemas import ATHLETES, MATCH_RESULTS, PRACTICE_MENUS, PRACTICE_SESSIONS, TARGET_RACES


def _nested(children: DataFrame, parent_key: str, name: str) -> DataFrame:
    """One row per parent key with its children as an id-ordered array of structs."""
    cols = children.columns
    return (
        children.filter(F.col(parent_key).isNotNull())
        .groupBy(F.col(parent_key).alias("__parent"))
        .agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))
    )


def _attach(parents: DataFrame, nested: DataFrame, name: str, element: T.StructType) -> DataFrame:
    empty = F.array().cast(T.ArrayType(element))
    return (
        parents.join(nested, parents["id"] == nested["__parent"], "left")
        .withColumn(name, F.coalesce(F.col(name), empty))
        .drop("__parent")
    )


def athlete_profiles(athletes: DataFrame, results: DataFrame, targets: DataFrame) -> DataFrame:
    """Each athlete with ``results`` and ``targets`` arrays (id order, empty when none)."""
    docs = _attach(athletes, _nested(results, "user_id", "results"), "results", MATCH_RESULTS)
    return _attach(docs, _nested(targets, "user_id", "targets"), "targets", TARGET_RACES)


def practice_documents(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Each session with its ``menus`` array (id order, empty when none)."""
    return _attach(sessions, _nested(menus, "session_id", "menus"), "menus", PRACTICE_MENUS)


def write_json_documents(docs: DataFrame, folder: str) -> None:
    """One JSON document per row; explicit nulls, ISO dates, text unescaped."""
    docs.write.mode("errorifexists").option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(folder)


PROFILE_SCHEMA = T.StructType([
    *ATHLETES.fields,
    T.StructField("results", T.ArrayType(MATCH_RESULTS)),
    T.StructField("targets", T.ArrayType(TARGET_RACES)),
])

PRACTICE_DOCUMENT_SCHEMA = T.StructType([
    *PRACTICE_SESSIONS.fields,
    T.StructField("menus", T.ArrayType(PRACTICE_MENUS)),
])


def read_profiles(spark, folder: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).json(folder)


def read_practice_documents(spark, folder: str) -> DataFrame:
    return spark.read.schema(PRACTICE_DOCUMENT_SCHEMA).json(folder)


def as_json(df: DataFrame) -> DataFrame:
    """Each row (nested documents included) as one JSON text: explicit nulls, ISO dates."""
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("json")
    )
