"""Jobs that apply the operators to a folder of tables.

Each takes the session and the folder and returns the result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import clustering, decontamination, language_id, license_scan, mixing, neighbours, sharding, simhash, token_counts, url_filter, warc
from paceline.plans.jobs import scratch_folder
from paceline.sources.tables import table_path

SHARDS = 40
# Hosts and paths decided by hand; the longest rule that fits wins.
URL_RULES = [
    url_filter.UrlRule(url_filter.BLOCK, "net", "/"),
    url_filter.UrlRule(url_filter.ALLOW, "example.net", "/en/"),
    url_filter.UrlRule(url_filter.BLOCK, "example.com", "/de/"),
    url_filter.UrlRule(url_filter.ALLOW, "org", "/fr/"),
]
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Block or allow every page by its URL."""
    pages = _table(spark, root, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.label_by_terms(pages))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document goes into a mix of sources by weight."""
    return mixing.mixing_report(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place in it; shards are of equal size in bytes."""
    docs = _table(spark, root, "documents").select(
        "doc_id", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), sharding.document_bytes("text").alias("bytes"))
    return sharding.balanced_shards(docs, F.col("bytes"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def labelled_for_training(doc_id: str = "doc_id"):
    """Whether a document's label may be learned from; the others are held out to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by filters learned from the labelled documents that are not held out."""
    docs = _table(spark, root, "documents")
    model = language_id.fit_languages(docs.filter(labelled_for_training()))
    rows = docs.select("doc_id", (~labelled_for_training()).alias("held_out"), "text")
    return language_id.with_language(rows, model, keep=["doc_id", "held_out"])


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.find_licenses(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    return decontamination.contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages in compressed web archives, then read and check them: the catalogue of what they hold."""
    path = scratch_folder(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    return warc.archive_catalogue(spark, path)


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens every document has, and which are too long for a context of 512.

    ``tokenizers`` is the folder of tokenizer files, by default the one that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.count_tokens(_table(spark, root, "documents"), path).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster among 8, its distance to the centroid, and how tight the clusters are."""
    centroid = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return clustering.cluster_vectors(_table(spark, root, "embeddings")).withColumn("centroid_sha256", centroid).drop("centroid")
