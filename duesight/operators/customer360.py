"""The customer-360 feature table: one engagement row per borrower.

The four logs are reduced to statistics in one shuffle
(:func:`duesight.operators.stats.log_stats`) and every feature is a
projection of those statistics plus three scalar recency anchors.  There is
no join between channel tables: a borrower's channels already share a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.functions.expressions import days_between
from duesight.operators.profiles import (
    SMS_NAMES, WHATSAPP_NAMES, anchor, borrowers, call_columns, global_anchors, latest,
    log_anchor, sms_columns, whatsapp_columns,
)
from duesight.operators.stats import KEY, log_stats

# The 25 numeric engagement features, in table order.
FEATURE_COLUMNS = [
    "whatsapp_total_messages", "whatsapp_sent_messages", "whatsapp_delivered_messages",
    "whatsapp_read_messages", "whatsapp_replied_messages", "whatsapp_read_rate",
    "whatsapp_reply_rate", "whatsapp_days_since_last_message",
    "ai_sms_total_activities", "ai_sms_delivered_count", "ai_sms_delivered_rate",
    "call_placed_total_calls", "call_placed_answered_calls", "call_placed_answer_rate",
    "call_placed_avg_duration", "call_placed_max_duration",
    "teleco_total_callbacks", "teleco_answered_callbacks", "teleco_callback_answer_rate",
    "teleco_avg_duration", "teleco_max_duration",
    "human_calls_days_since_last_interaction", "total_interactions",
    "number_of_active_channels", "days_since_last_interaction",
]

CUSTOMER_360_COLUMNS = [KEY, "last_interaction_time"] + FEATURE_COLUMNS


def _zero(c: Column, kind: str = "bigint") -> Column:
    return F.coalesce(c, F.lit(0.0) if kind == "double" else F.lit(0).cast(kind))


def features_from_stats(stats: DataFrame, wa_anchor: Column | None = None,
                        call_anchor: Column | None = None) -> DataFrame:
    """customer-360 columns from four-log statistics.

    Without explicit anchors they are read off ``stats``, which must then
    keep the null-key group.
    """
    if wa_anchor is None:
        wa_anchor = anchor(stats, "wa_last")
    if call_anchor is None:
        call_anchor = anchor(stats, "cp_last", "cb_last")
    return feature_columns(borrowers(stats), wa_anchor, call_anchor)


def feature_columns(stats: DataFrame, wa_anchor: Column, call_anchor: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """customer-360 columns of every row of four-log statistics, after the columns in ``keep``."""
    overall_anchor = latest(wa_anchor, call_anchor)

    wa_cols = whatsapp_columns(wa_anchor)
    wa_names = WHATSAPP_NAMES
    wa_kind = ["bigint"] * 5 + ["double", "double", None, "bigint"]
    wa_filled = [c if k is None else _zero(c, k).alias(n)
                 for c, n, k in zip(wa_cols, wa_names, wa_kind)]
    sms_cols = [_zero(c, k).alias(n) for c, n, k in zip(
        sms_columns(), SMS_NAMES, ["bigint", "bigint", "double"])]
    cp = call_columns("cp", fill_zero=True)
    cb = call_columns("cb", fill_zero=True)
    human_last = latest("cp_last", "cb_last")
    last = latest("wa_last", human_last)

    wide = stats.select(
        *keep, KEY, last.alias("last_interaction_time"),
        *[c for c, n in zip(wa_filled, wa_names) if n != "whatsapp_last_message_date"],
        *sms_cols, *cp[:5], *cb[:5],
        _zero(days_between(human_last, call_anchor)).alias("human_calls_days_since_last_interaction"),
        _zero(days_between(last, overall_anchor)).alias("days_since_last_interaction"),
    )
    human_calls = F.col("call_placed_total_calls") + F.col("teleco_total_callbacks")
    return wide.select(
        *[c for c in wide.columns if c != "days_since_last_interaction"],
        (F.col("whatsapp_total_messages") + F.col("ai_sms_total_activities")
         + human_calls).alias("total_interactions"),
        ((F.col("whatsapp_total_messages") > 0).cast("int")
         + (F.col("ai_sms_total_activities") > 0).cast("int")
         + (human_calls > 0).cast("int")).alias("number_of_active_channels"),
        "days_since_last_interaction",
    ).select(*keep, *CUSTOMER_360_COLUMNS)


def customer_360(whatsapp: DataFrame, sms: DataFrame, calls_placed: DataFrame,
                 callbacks: DataFrame) -> DataFrame:
    """One feature row per borrower seen in any of the four logs."""
    stats = log_stats({"wa": whatsapp, "sms": sms, "cp": calls_placed, "cb": callbacks})
    anchors = global_anchors(whatsapp, calls_placed, callbacks).select(
        F.struct("whatsapp_anchor", "call_anchor").alias("a")).scalar()
    return features_from_stats(stats, anchors["whatsapp_anchor"], anchors["call_anchor"])


def join_channels(stats: DataFrame, wa_anchor: Column | None = None) -> DataFrame:
    """Channel profiles side by side; a channel the borrower never used is all null."""
    if wa_anchor is None:
        wa_anchor = anchor(stats, "wa_last")
    wa_names = WHATSAPP_NAMES
    wa = [F.when(F.col("wa_n").isNotNull(), c).alias(n) for c, n in zip(whatsapp_columns(wa_anchor), wa_names)]
    sms = [F.when(F.col("sms_n").isNotNull(), c).alias(n) for c, n in zip(sms_columns(), SMS_NAMES)]
    cp, cb = call_columns("cp"), call_columns("cb")
    order = wa_names[:7] + [wa_names[8], wa_names[7]] + SMS_NAMES
    out = borrowers(stats).select(KEY, *wa, *sms, *cp[:5], *cb[:5], cp[5], cb[5])
    rest = [c for c in out.columns if c not in order and c != KEY]
    return out.select(KEY, *order, *rest)


def all_channel_summary(whatsapp: DataFrame, sms: DataFrame, calls_placed: DataFrame,
                        callbacks: DataFrame, visits: DataFrame) -> DataFrame:
    """Totals, active-channel count and recency over all five logs.

    Field visits and bot callbacks count as channels of their own.
    """
    stats = log_stats({"wa": whatsapp, "sms": sms, "cp": calls_placed, "cb": callbacks,
                       "fv": visits})
    times = ("wa_last", "cp_last", "cb_last", "fv_last")
    overall = log_anchor((whatsapp, "sent_at"), (calls_placed, "start_time"),
                         (callbacks, "start_time"), (visits, "visited_at"))
    counts = ["wa_n", "sms_n", "cp_n", "cb_n", "fv_n"]
    last = latest(*times)
    total = sum((_zero(F.col(c)) for c in counts[1:]), _zero(F.col(counts[0])))
    active = sum((_zero((F.col(c) > 0).cast("int"), "int") for c in counts[1:]),
                 _zero((F.col(counts[0]) > 0).cast("int"), "int"))
    return borrowers(stats).select(
        KEY, total.alias("total_interactions"),
        active.alias("number_of_active_channels"),
        last.alias("last_interaction_time"),
        _zero(days_between(last, overall)).alias("days_since_last_interaction"),
    )
