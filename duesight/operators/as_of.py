"""Engagement features as they stood at a given moment, such as when an action was suggested.

A borrower's time line is cut into days.  Totals of whole earlier days are summed up from one row per
borrower and day, and only the day of the moment itself is gone through contact by contact.  So
even a borrower who holds a tenth of a log is spread over many tasks, and no contact is ever paired
with the examples that come after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesight.operators.customer360 import CUSTOMER_360_COLUMNS, feature_columns
from duesight.operators.profiles import SMS_NAMES, latest
from duesight.operators.stats import (
    KEY, STAT_MERGE, STAT_TYPES, contributions, merge_expressions, stat_columns,
)


def _running(columns: list[str], window: Window) -> list[Column]:
    return [(F.sum(c) if STAT_MERGE[c] == "sum" else F.max(c)).over(window).cast(STAT_TYPES[c]).alias(c) for c in columns]


def _merged(name: str) -> Column:
    """A statistic of the earlier days (``days.``) and of the day itself (``rows.``) together."""
    a, b = F.col(f"days.{name}"), F.col(f"rows.{name}")
    return F.coalesce(a + b, a, b) if STAT_MERGE[name] == "sum" else F.greatest(a, b)


def stats_before(moments: DataFrame, at: str, logs: dict[str, DataFrame]) -> DataFrame:
    """``moments`` with the statistics of their borrower's log rows timed strictly before ``at``.

    ``logs`` are keyed as in :func:`duesight.operators.stats.contributions`.  Log rows without a time
    never count.  A moment without a time, a borrower or an earlier row has null statistics.
    """
    events = contributions(logs)
    columns = stat_columns(events)
    time = latest(*[c for c in columns if c.endswith("_last")])
    events = events.select(KEY, time.alias("_time"), time.cast("date").alias("_day"), *columns).where(
        F.col(KEY).isNotNull() & F.col("_time").isNotNull())
    known = F.col(KEY).isNotNull() & F.col(at).isNotNull()
    asked = moments.where(known).select(
        KEY, F.col(at).alias("_time"), F.col(at).cast("date").alias("_day"), F.struct(*moments.columns).alias("_moment"))
    days_asked = asked.select(KEY, "_day").distinct()

    # At equal times the moment comes first, so that only earlier contacts count.
    same_day = Window.partitionBy(KEY, "_day").orderBy("_time", F.col("_moment").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (events.join(days_asked, [KEY, "_day"], "left_semi").unionByName(asked, allowMissingColumns=True)
            .select(KEY, "_day", "_moment", *_running(columns, same_day)).where(F.col("_moment").isNotNull()))

    earlier = Window.partitionBy(KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.drop("_time").withColumn("_asked", F.lit(False))
            .unionByName(days_asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
            .groupBy(KEY, "_day").agg(F.max("_asked").alias("_asked"), *merge_expressions(columns))
            .select(KEY, "_day", "_asked", *_running(columns, earlier)).where("_asked"))
    found = rows.alias("rows").join(days.alias("days"), [KEY, "_day"]).select(
        "_moment.*", *[_merged(c).alias(c) for c in columns])
    return found.unionByName(moments.where(~known), allowMissingColumns=True)


def features_before(moments: DataFrame, at: str, whatsapp: DataFrame, calls_placed: DataFrame,
                    callbacks: DataFrame) -> DataFrame:
    """``moments`` with the customer-360 features of their borrower as of ``at``.

    The features are those of :func:`duesight.operators.customer360.customer_360` over earlier rows,
    with every recency counted up to ``at``.  SMS have no times, so their features are left out.  All
    are null for a borrower without an earlier contact.
    """
    stats = stats_before(moments, at, {"wa": whatsapp, "cp": calls_placed, "cb": callbacks})
    stats = stats.select("*", *[F.lit(None).cast("long").alias(c) for c in ("sms_n", "sms_delivered")],
                         F.coalesce("wa_n", "cp_n", "cb_n").isNotNull().alias("_contacted"))
    own = tuple(c for c in moments.columns if c != KEY)
    features = feature_columns(stats, F.col(at), F.col(at), keep=(*own, "_contacted"))
    values = [c for c in CUSTOMER_360_COLUMNS if c != KEY and c not in SMS_NAMES]
    return features.select(*moments.columns, *[F.when(F.col("_contacted"), F.col(c)).alias(c) for c in values])
