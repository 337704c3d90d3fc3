"""Typed access to the Parquet tables under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.sources.schemas import SCHEMAS


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` by name, cast to their types."""
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema.

    Only the declared columns are referenced, so Catalyst prunes the scan to
    the columns a job actually uses and pushes its filters into the reader.
    """
    return conform(spark.read.parquet(table_path(root, name)), name)


class Tables:
    """Lazy, typed handles on the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
