"""Writing tables without removing anything this process did not write.

A path written earlier in the same process may be replaced (so a job can
rewrite its own output); any other existing path makes the write fail
instead of being deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from duesight.session import work_path

_WRITTEN: set[str] = set()


def _key(path: str) -> str:
    return path if "://" in path else os.path.abspath(path)


def write(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` at ``path``; replace it only if this process wrote it before."""
    key = _key(path)
    mode = "overwrite" if key in _WRITTEN else "errorifexists"
    writer = df.write.mode(mode).format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    _WRITTEN.add(key)


def working_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, for jobs that go through it many times."""
    path = work_path(spark, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
