"""From raw documents to training shards.

Each stage takes the session, the documents that its predecessor left, and the
folder of tables, and returns the documents it keeps.  Between stages the
documents are written as Parquet and read again, so a run can lose executors, or
be taken up after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import decontamination, language_id, mixing, sharding, simhash
from paceline.llm.queries import SHARDS, labelled_for_training
from paceline.llm.texts import whole_rows
from paceline.plans.jobs import scratch_folder
from paceline.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters."""
    model = language_id.fit_languages(docs.filter(labelled_for_training()))
    judged = language_id.with_language(whole_rows(docs, text=F.col("text")), model, keep=["row"])
    return judged.filter(F.col("lang_pred") != language_id.UNDETERMINED).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents of sources that are too small come up to twice."""
    return mixing.mix_sources(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's size in bytes, its shard and its place there."""
    return sharding.balanced_shards(docs, sharding.document_bytes("text"), SHARDS)


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source weights", mix_by_weight),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the shards."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = scratch_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
