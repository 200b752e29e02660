"""Typed scans of the stored tables and raw inputs.

Every table is read with its declared schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.schemas import ALL_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` datasets."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table from a folder of Parquet datasets with its declared schema."""
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(root, name))


class TableSet:
    """Lazy access to the tables of one folder: ``TableSet(spark, root).athletes``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict,
    num_partitions: int,
    lower_id: int,
    upper_id: int,
) -> DataFrame:
    """Read a stored table from a relational database in ``num_partitions`` parallel id ranges.

    The bounds only shape the ranges; rows outside them are still read by the
    first and last partition.  Columns are cast to the declared schema.
    """
    df = spark.read.jdbc(url, name, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=num_partitions, properties=properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ALL_TABLES[name].fields])
