"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from duesight.session import work_path


class Stage:
    """Tables written by one job run; each cuts the lineage of what is built on it."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = work_path(spark, f"stage-{uuid.uuid4().hex}")
        self._count = 0
        self._paths: list[tuple[DataFrame, str]] = []

    def table(self, df: DataFrame, **options: int | str) -> DataFrame:
        """Write ``df`` and return it as read back; ``options`` are those of the Parquet writer."""
        path = f"{self._root}/{self._count}"
        self._count += 1
        df.write.options(**options).parquet(path)
        out = self._spark.read.schema(df.schema).parquet(path)
        self._paths.append((out, path))
        return out

    def drop(self, df: DataFrame) -> None:
        """Delete a table that this run wrote and that no later step reads."""
        for out, path in self._paths:
            if out is df:
                target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)
        self._paths = [x for x in self._paths if x[0] is not df]
