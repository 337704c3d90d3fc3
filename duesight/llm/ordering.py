"""The place of every row within its group, however large the group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesight.llm.staging import Stage


SLICE = 4096


def numbered(stage: Stage, rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with place, from 0 by ``order`` within ``group``, total, the rows of the group, and its least ``order[0]``.

    The rows are sorted over all tasks, so a large group is spread over many of them.  Only the
    number of rows of each group in each task is summed up in order.  Nulls come first; columns of
    ``group`` may not be null.
    """
    keys = [*group, *order]
    rows = stage.table(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .withColumn("_at", F.monotonically_increasing_id()))
    rows = rows.withColumn("_task", F.shiftright("_at", 33))
    runs = rows.groupBy(*group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"),
                                             F.min(order[0]).alias("_least"))
    whole = Window.partitionBy(*group)
    before = F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(*group, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(whole).alias("total"), F.min("_least").over(whole).alias("least"))
    return rows.join(runs, [*group, "_task"]).withColumn("place", F.col("_at") + F.col("_shift")).drop(
        "_at", "_task", "_shift")


def running_xor(rows: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its exclusive or over the group's rows up to this place.

    A large group is worked out slice by slice, and each slice starts with what those before it add up to.
    """
    rows = rows.withColumn("_slice", F.expr(f"place div {SLICE}"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(group, "_slice").agg(*[F.bit_xor(c).alias(f"_{c}") for c in columns])
    slices = slices.select(group, "_slice", *[F.coalesce(F.bit_xor(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy(group, "_slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[F.bit_xor(c).over(within).alias(f"_own_{c}") for c in columns]).join(slices, [group, "_slice"])
    kept = [c for c in rows.columns if c not in columns and not c.startswith("_")]
    return rows.select(*kept, *[F.col(f"_own_{c}").bitwiseXOR(F.col(f"_{c}")).alias(c) for c in columns])
