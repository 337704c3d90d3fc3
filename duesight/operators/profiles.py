"""Borrower profiles of each contact channel, built from the log statistics.

Every function takes the statistics table of :mod:`duesight.operators.stats`
and returns one row per non-null ``lead_code``.  Recency anchors, the latest
time over a whole log (null-key rows included), are scalar columns passed
in by the caller: batch jobs use :func:`log_anchor`, a max over the raw
log's time column that reads that one column and needs no shuffle;
incremental jobs, which keep no raw rows, use :func:`anchor`, a max over
statistics that keep the null key as a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.functions.expressions import days_between, safe_ratio
from duesight.operators.stats import KEY


def latest(*cols: str | Column) -> Column:
    """The latest of several timestamps, skipping nulls."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return cs[0] if len(cs) == 1 else F.greatest(*cs)


def anchor(stats: DataFrame, *cols: str) -> Column:
    """Scalar: the latest value of ``cols`` over every row of ``stats``."""
    return stats.agg(F.max(latest(*cols))).scalar()


def log_anchor(*logs: tuple[DataFrame, str]) -> Column:
    """Scalar: the latest non-null time over all rows of the given (log, time column) pairs."""
    return latest(*[df.agg(F.max(ts)).scalar() for df, ts in logs])


def borrowers(stats: DataFrame, present: str | None = None) -> DataFrame:
    """Rows of real borrowers, optionally only those with rows in one log."""
    out = stats.where(F.col(KEY).isNotNull())
    if present:
        out = out.where(F.col(present).isNotNull())
    return out


def _avg(total: str, n: str) -> Column:
    return F.when(F.col(n) > 0, F.col(total) / F.col(n)).otherwise(F.lit(0.0))


# ---- WhatsApp ---------------------------------------------------------------

WHATSAPP_NAMES = [
    "whatsapp_total_messages", "whatsapp_sent_messages", "whatsapp_delivered_messages",
    "whatsapp_read_messages", "whatsapp_replied_messages", "whatsapp_read_rate",
    "whatsapp_reply_rate", "whatsapp_last_message_date", "whatsapp_days_since_last_message",
]
SMS_NAMES = ["ai_sms_total_activities", "ai_sms_delivered_count", "ai_sms_delivered_rate"]

def whatsapp_columns(wa_anchor: Column) -> list[Column]:
    return [
        F.col("wa_n").alias("whatsapp_total_messages"),
        F.col("wa_sent").alias("whatsapp_sent_messages"),
        F.col("wa_delivered").alias("whatsapp_delivered_messages"),
        F.col("wa_read").alias("whatsapp_read_messages"),
        F.col("wa_replied").alias("whatsapp_replied_messages"),
        safe_ratio("wa_read", "wa_sent").alias("whatsapp_read_rate"),
        safe_ratio("wa_replied", "wa_sent").alias("whatsapp_reply_rate"),
        F.col("wa_last").alias("whatsapp_last_message_date"),
        days_between("wa_last", wa_anchor).alias("whatsapp_days_since_last_message"),
    ]


def whatsapp_profile(stats: DataFrame, wa_anchor: Column | None = None) -> DataFrame:
    """Funnel counts, read and reply rates (over sent), last message, days since it."""
    cols = whatsapp_columns(wa_anchor if wa_anchor is not None else anchor(stats, "wa_last"))
    return borrowers(stats, "wa_n").select(KEY, *cols)


# ---- SMS ----------------------------------------------------------------------

def sms_columns() -> list[Column]:
    return [
        F.col("sms_n").alias("ai_sms_total_activities"),
        F.col("sms_delivered").alias("ai_sms_delivered_count"),
        safe_ratio("sms_delivered", "sms_n").alias("ai_sms_delivered_rate"),
    ]


def sms_profile(stats: DataFrame) -> DataFrame:
    """Messages, exactly-DELIVERED messages and their ratio."""
    return borrowers(stats, "sms_n").select(KEY, *sms_columns())


# ---- calls --------------------------------------------------------------------

CALL_NAMES = {
    "cp": ("call_placed_total_calls", "call_placed_answered_calls", "call_placed_answer_rate",
           "call_placed_avg_duration", "call_placed_max_duration", "call_placed_last_call_date"),
    "cb": ("teleco_total_callbacks", "teleco_answered_callbacks", "teleco_callback_answer_rate",
           "teleco_avg_duration", "teleco_max_duration", "teleco_last_callback_date"),
}


def call_columns(prefix: str, names=None, fill_zero: bool = False) -> list[Column]:
    """The five numeric call measures and the last call time of one call log."""
    total, answered, rate, avg, mx, last = names or CALL_NAMES[prefix]
    n = F.col(f"{prefix}_n")
    values = [
        (n, total),
        (F.col(f"{prefix}_answered"), answered),
        (safe_ratio(f"{prefix}_answered", f"{prefix}_n"), rate),
        (_avg(f"{prefix}_dur_sum", f"{prefix}_n"), avg),
        (F.col(f"{prefix}_dur_max"), mx),
    ]
    cols = []
    for expr, name in values:
        if fill_zero:
            zero = F.lit(0.0) if name in (rate, avg, mx) else F.lit(0).cast("bigint")
            expr = F.coalesce(expr, zero)
        else:
            expr = F.when(n.isNotNull(), expr)
        cols.append(expr.alias(name))
    cols.append(F.col(f"{prefix}_last").alias(last))
    return cols


def placed_call_profile(stats: DataFrame) -> DataFrame:
    return borrowers(stats, "cp_n").select(KEY, *call_columns("cp"))


def callback_profile(stats: DataFrame) -> DataFrame:
    return borrowers(stats, "cb_n").select(KEY, *call_columns("cb"))


def combined_call_profile(stats: DataFrame, call_anchor: Column | None = None) -> DataFrame:
    """Both call logs side by side, a shared last call and days since it.

    Absent logs give 0 measures; days since is 0 when no call has a time.
    """
    if call_anchor is None:
        call_anchor = anchor(stats, "cp_last", "cb_last")
    last = latest("cp_last", "cb_last")
    cp, cb = call_columns("cp", fill_zero=True), call_columns("cb", fill_zero=True)
    return (borrowers(stats).where(F.col("cp_n").isNotNull() | F.col("cb_n").isNotNull())
            .select(KEY, *cp[:5], *cb[:5], cp[5], cb[5],
                    last.alias("human_calls_last_interaction_date"),
                    F.coalesce(days_between(last, call_anchor), F.lit(0).cast("bigint"))
                    .alias("human_calls_days_since_last_interaction")))


def bot_call_profile(stats: DataFrame, cb_anchor: Column | None = None) -> DataFrame:
    """Voice-bot callbacks as a channel of their own, recency against the callback log."""
    names = ("bot_total_calls", "bot_answered_calls", "bot_answer_rate", "bot_avg_duration",
             "bot_max_duration", "bot_last_call_time")
    if cb_anchor is None:
        cb_anchor = anchor(stats, "cb_last")
    return borrowers(stats, "cb_n").select(
        KEY, *call_columns("cb", names=names),
        days_between("cb_last", cb_anchor).alias("bot_days_since_last_call"))


def human_call_recency(stats: DataFrame, cp_anchor: Column | None = None) -> DataFrame:
    """Days since the last human agent call; bot callbacks play no part."""
    if cp_anchor is None:
        cp_anchor = anchor(stats, "cp_last")
    return borrowers(stats, "cp_n").select(
        KEY, F.col("cp_last").alias("human_last_call_time"),
        days_between("cp_last", cp_anchor).alias("human_days_since_last_call"))


def latest_of(stats: DataFrame) -> DataFrame:
    """Latest WhatsApp time, latest call time and the later of the two."""
    call_last = latest("cp_last", "cb_last")
    return (borrowers(stats)
            .where(F.col("wa_n").isNotNull() | F.col("cp_n").isNotNull() | F.col("cb_n").isNotNull())
            .select(KEY, F.col("wa_last").alias("whatsapp_last"), call_last.alias("call_last"),
                    latest("wa_last", call_last).alias("latest")))


def visit_recency(stats: DataFrame, fv_anchor: Column | None = None) -> DataFrame:
    """Last field visit and whole days from it to the latest visit in the log."""
    if fv_anchor is None:
        fv_anchor = anchor(stats, "fv_last")
    return borrowers(stats, "fv_n").select(
        KEY, F.col("fv_last").alias("last_visit_time"),
        days_between("fv_last", fv_anchor).alias("days_since_last_visit"))


def global_anchors(whatsapp: DataFrame, calls_placed: DataFrame,
                   callbacks: DataFrame) -> DataFrame:
    """One row: latest WhatsApp time, latest call time and the later of both.

    Each log contributes a partial max per scan task over its time column
    alone; the union of those single rows is reduced without a shuffle.
    """
    times = (whatsapp.select(F.col("sent_at").alias("wa"), F.lit(None).cast("timestamp_ntz").alias("call"))
             .unionByName(calls_placed.select(F.lit(None).cast("timestamp_ntz").alias("wa"),
                                              F.col("start_time").alias("call")))
             .unionByName(callbacks.select(F.lit(None).cast("timestamp_ntz").alias("wa"),
                                           F.col("start_time").alias("call"))))
    return (times.agg(F.max("wa").alias("whatsapp_anchor"), F.max("call").alias("call_anchor"))
            .select("whatsapp_anchor", "call_anchor",
                    latest("whatsapp_anchor", "call_anchor").alias("overall_anchor")))
