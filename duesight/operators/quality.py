"""Validation report of the contact logs, run before feature building."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.operators.stats import KEY


def log_quality(df: DataFrame, name: str, time_col: str | None) -> DataFrame:
    """One row: rows, null keys, null times and exact repeated rows of one log.

    Repeats are counted by grouping on a 128-bit hash of the whole row (nulls
    compare equal), so exact duplicates collapse during partial aggregation and
    no long texts cross the shuffle.
    """
    null_time = F.col(time_col).isNull() if time_col else F.lit(False)
    nulls = [F.col(c).isNull() for c in df.columns]
    row = [F.xxhash64(*df.columns, *nulls).alias("one"), F.xxhash64(F.lit(1), *reversed(df.columns), *nulls).alias("two")]
    per_row = df.groupBy(*row).agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.col(KEY).isNull()).alias("null_key"),
        F.first(null_time).alias("null_time"),
    )
    return per_row.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("null_key"), F.col("n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(F.col("null_time"), F.col("n")).otherwise(0)).alias("null_times"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
    ).select(F.lit(name).alias("log"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("rows", "null_keys", "null_times", "repeated_rows")])


def log_quality_report(logs: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """The quality row of every log, one job."""
    parts = [log_quality(df, name, ts) for name, (df, ts) in logs.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
