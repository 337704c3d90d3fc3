"""Per-channel rollups: volume, recency and call measures keyed by (channel, borrower).

Logs are projected to a common narrow shape, stacked, and reduced by one
``groupBy(channel, lead_code)``.  All aggregates are algebraic (count, sum,
max), so partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.functions.expressions import (
    ANSWERED, SMS_DELIVERED, duration_value, exact_flag, funnel_flags,
)
from duesight.operators.stats import KEY


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def tagged(df: DataFrame, channel: str, *cols) -> DataFrame:
    return df.select(F.lit(channel).alias("channel"), F.col(KEY), *cols)


def rows_per_borrower(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows per channel and borrower; exact repeats count each time."""
    parts = [tagged(df, ch) for ch, df in logs.items()]
    return (_stack(parts).where(F.col(KEY).isNotNull())
            .groupBy("channel", KEY).agg(F.count(F.lit(1)).alias("rows")))


def last_time_per_borrower(logs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Latest non-null time per channel and borrower; null when all are null."""
    parts = [tagged(df, ch, F.col(ts).alias("t")) for ch, (df, ts) in logs.items()]
    return (_stack(parts).where(F.col(KEY).isNotNull())
            .groupBy("channel", KEY).agg(F.max("t").alias("last_time")))


def call_measures(logs: dict[str, DataFrame]) -> DataFrame:
    """Calls, answered calls, answer rate, mean and max duration per channel and borrower."""
    parts = [tagged(df, ch, exact_flag("disposition", ANSWERED).alias("a"),
                    duration_value("duration").alias("d"))
             for ch, df in logs.items()]
    agg = (_stack(parts).where(F.col(KEY).isNotNull())
           .groupBy("channel", KEY)
           .agg(F.count(F.lit(1)).alias("total"), F.sum("a").cast("bigint").alias("answered"),
                F.sum("d").alias("dur_sum"), F.max("d").alias("max_duration")))
    return agg.select(
        "channel", KEY, "total", "answered",
        F.when(F.col("total") > 0, F.col("answered") / F.col("total")).otherwise(F.lit(0.0))
        .alias("answer_rate"),
        (F.col("dur_sum") / F.col("total")).alias("avg_duration"),
        "max_duration",
    )


def delivered_sms(sms: DataFrame) -> DataFrame:
    """Rows with status exactly DELIVERED per borrower."""
    return (sms.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.sum(exact_flag("status", SMS_DELIVERED)).cast("bigint").alias("delivered")))


def sms_delivery_flag(sms: DataFrame) -> DataFrame:
    """1 when at least one of the borrower's SMS rows is exactly DELIVERED."""
    return (sms.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.max(exact_flag("status", SMS_DELIVERED)).cast("int").alias("sms_delivered")))


def whatsapp_flags(wa: DataFrame) -> DataFrame:
    """Each WhatsApp row with its four cumulative funnel flags."""
    return wa.select(KEY, "sent_at", "status", *funnel_flags("status"))


def answered_flags(calls: DataFrame) -> DataFrame:
    """Each call row with is_answered (disposition exactly ANSWERED)."""
    return calls.select(KEY, "start_time", "disposition",
                        exact_flag("disposition", ANSWERED).alias("is_answered"))


def event_timeline(logs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """All rows of the timed logs as (source, lead_code, event_time); nothing dropped."""
    return _stack([df.select(F.lit(src).alias("source"), F.col(KEY),
                             F.col(ts).alias("event_time"))
                   for src, (df, ts) in logs.items()])
