"""Per-borrower sufficient statistics of the contact logs.

Each log row is projected to its contribution (counts, flag sums, duration
sums, maxima and latest times).  Contributions of several logs are stacked
with ``unionByName`` and reduced by ONE ``groupBy(lead_code)``: every
statistic is a sum or a max, so Spark combines them map-side before the
shuffle and a borrower holding a large share of the rows still ships only
one partial row per map task.

The null key is kept as a group of its own.  Its rows belong to no borrower
but do count for the recency anchors (the latest time in a whole log), which
are then read off the aggregated table instead of a second scan of the raw
logs.  Because sums and maxima merge associatively, the same statistics can
be merged across batches (streaming and upserts) and still give the result
of one pass over all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.functions.expressions import (
    ANSWERED, SMS_DELIVERED, duration_value, exact_flag, funnel_flags,
)

KEY = "lead_code"

# statistic -> how partial values merge
STAT_MERGE: dict[str, str] = {
    "wa_n": "sum", "wa_sent": "sum", "wa_delivered": "sum", "wa_read": "sum",
    "wa_replied": "sum", "wa_last": "max",
    "sms_n": "sum", "sms_delivered": "sum",
    "cp_n": "sum", "cp_answered": "sum", "cp_dur_sum": "sum", "cp_dur_max": "max", "cp_last": "max",
    "cb_n": "sum", "cb_answered": "sum", "cb_dur_sum": "sum", "cb_dur_max": "max", "cb_last": "max",
    "fv_n": "sum", "fv_last": "max",
}

STAT_TYPES: dict[str, str] = {
    name: ("timestamp_ntz" if name.endswith("_last") else
           "double" if "_dur_" in name else "bigint")
    for name in STAT_MERGE
}

FOUR_LOGS = ("wa", "sms", "cp", "cb")
FIVE_LOGS = ("wa", "sms", "cp", "cb", "fv")


def whatsapp_contribution(wa: DataFrame) -> DataFrame:
    flags = funnel_flags("status")
    return wa.select(
        F.col(KEY), F.lit(1).cast("bigint").alias("wa_n"),
        *[f.cast("bigint").alias(name) for f, name in
          zip(flags, ("wa_sent", "wa_delivered", "wa_read", "wa_replied"))],
        F.col("sent_at").alias("wa_last"),
    )


def sms_contribution(sms: DataFrame) -> DataFrame:
    return sms.select(
        F.col(KEY), F.lit(1).cast("bigint").alias("sms_n"),
        exact_flag("status", SMS_DELIVERED).cast("bigint").alias("sms_delivered"),
    )


def call_contribution(calls: DataFrame, prefix: str) -> DataFrame:
    """Contribution of a call log (``prefix`` 'cp' placed calls, 'cb' callbacks)."""
    dur = duration_value("duration")
    return calls.select(
        F.col(KEY), F.lit(1).cast("bigint").alias(f"{prefix}_n"),
        exact_flag("disposition", ANSWERED).cast("bigint").alias(f"{prefix}_answered"),
        dur.alias(f"{prefix}_dur_sum"), dur.alias(f"{prefix}_dur_max"),
        F.col("start_time").alias(f"{prefix}_last"),
    )


def visit_contribution(fv: DataFrame) -> DataFrame:
    return fv.select(F.col(KEY), F.lit(1).cast("bigint").alias("fv_n"),
                     F.col("visited_at").alias("fv_last"))


def contributions(logs: dict[str, DataFrame]) -> DataFrame:
    """Stack the contributions of the given logs, keyed 'wa', 'sms', 'cp', 'cb', 'fv'."""
    makers = {
        "wa": whatsapp_contribution, "sms": sms_contribution,
        "cp": lambda d: call_contribution(d, "cp"),
        "cb": lambda d: call_contribution(d, "cb"),
        "fv": visit_contribution,
    }
    parts = [makers[k](df) for k, df in logs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def stat_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c in STAT_MERGE]


def merge_expressions(columns: list[str]) -> list[Column]:
    exprs = []
    for name in columns:
        fn = F.sum if STAT_MERGE[name] == "sum" else F.max
        exprs.append(fn(name).cast(STAT_TYPES[name]).alias(name))
    return exprs


def aggregate_stats(contrib: DataFrame) -> DataFrame:
    """Reduce contributions (or partial statistics) to one row per key, null key included.

    A statistic is null for a borrower with no row in that log, which tells
    "absent from the log" apart from "present with zero".
    """
    cols = stat_columns(contrib)
    return contrib.groupBy(KEY).agg(*merge_expressions(cols))


def log_stats(logs: dict[str, DataFrame]) -> DataFrame:
    """Per-borrower statistics of several logs in a single shuffle."""
    return aggregate_stats(contributions(logs))


def typed_empty_stats(spark, logs=FIVE_LOGS) -> DataFrame:
    cols = [c for c in STAT_MERGE if c.split("_")[0] in logs]
    schema = ", ".join([f"{KEY} string"] + [f"{c} {STAT_TYPES[c]}" for c in cols])
    return spark.createDataFrame([], schema)
