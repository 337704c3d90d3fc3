"""Probabilities from raw model scores, by the closest curve that never falls (isotonic regression).

Neighbouring scores whose outcomes run against the order are pooled, first within ranges of scores
and then across them.  Each pool is one step of the curve, and there are far fewer steps than scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.operators.selection import order_statistics
from duesight.session import ship_package
from duesight.sources.output import working_table

# Steps of the curve that a worker holds at once; a longer curve is applied piece by piece.
STEPS_AT_ONCE = 500_000

_POOL = "low double, high double, total double, rows double"


def _pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool neighbours until the mean outcome rises from each pool to the next; rows come sorted."""
    pools: list[tuple[float, float, float, float]] = []
    for batch in batches:
        for low, high, total, rows in zip(*[batch[c].tolist() for c in ("low", "high", "total", "rows")]):
            while pools and pools[-1][2] * rows >= total * pools[-1][3]:
                before = pools.pop()
                low, total, rows = before[0], before[2] + total, before[3] + rows
            pools.append((low, high, total, rows))
    yield pd.DataFrame(pools, columns=["low", "high", "total", "rows"], dtype=float)


def fit_curve(scored: DataFrame, score: str, label: str) -> DataFrame:
    """(low, high, value): the non-decreasing curve of ``score`` with the least squared distance from ``label``.

    Each row is a step: scores from low to high, both of which occur, have the same value.  Rows
    without a score or a label are left out.
    """
    ship_package(scored.sparkSession)
    at = F.col(score).cast("double")
    points = scored.where(at.isNotNull() & ~F.isnan(at) & F.col(label).isNotNull()).groupBy(at.alias("low")).agg(
        F.sum(F.col(label).cast("double")).alias("total"), F.count("*").cast("double").alias("rows"))
    points = points.select("low", F.col("low").alias("high"), "total", "rows")
    pools = points.repartitionByRange("low").sortWithinPartitions("low").mapInPandas(_pool, _POOL)
    pools = pools.repartition(1).sortWithinPartitions("low").mapInPandas(_pool, _POOL)
    return working_table(scored.sparkSession, pools.select("low", "high", (F.col("total") / F.col("rows")).alias("value")))


def _reader(held: Broadcast[tuple[np.ndarray, np.ndarray]]) -> Callable[[pd.Series], pd.Series]:
    def value(scores: pd.Series) -> pd.Series:
        return pd.Series(np.interp(scores, *held.value)).where(scores.notna().to_numpy())
    return value


def apply_curve(rows: DataFrame, curve: DataFrame, score: str, name: str = "calibrated") -> DataFrame:
    """``rows`` with the curve's value at ``score``, interpolated linearly between steps and level beyond them.

    A row without a score, and every row if the curve has no steps, gets null.
    """
    spark = rows.sparkSession
    ship_package(spark)
    cuts = sorted(order_statistics(curve, "low", lambda n: range(STEPS_AT_ONCE, n, STEPS_AT_ONCE)).values())
    at, pieces = F.col(score).cast("double"), []
    for low, high in zip([-np.inf, *cuts], [*cuts, np.inf]):
        steps = curve.where(F.col("low").between(low, high)).orderBy("low").toPandas()
        ends, values = steps[["low", "high"]].to_numpy().ravel(), np.repeat(steps["value"].to_numpy(), 2)
        held = spark.sparkContext.broadcast((ends, values))
        known = F.pandas_udf(_reader(held), "double")(at) if len(steps) else F.lit(None).cast("double")
        inside = (at >= low) & (at < high) if cuts else F.lit(True)
        pieces.append(rows.where(inside).withColumn(name, known))
    if cuts:
        pieces.append(rows.where(at.isNull() | F.isnan(at)).withColumn(name, F.lit(None).cast("double")))
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out
