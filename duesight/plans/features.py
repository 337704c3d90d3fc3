"""Feature jobs over a folder of tables.

Each job takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.functions.expressions import ANSWERED, duration_value, log_amount
from duesight.operators import customer360, profiles, quality, rollups, spend, visit_places, visits
from duesight.operators.stats import log_stats
from duesight.session import work_path
from duesight.sources import output
from duesight.sources.schemas import TIME_COLUMNS
from duesight.sources.tables import Tables


LOG_TABLES = {"wa": "whatsapp_activity", "sms": "ai_sms_callback", "cp": "call_placed",
              "cb": "teleco_callback", "fv": "field_visits"}
LOG_TIMES = {"wa": "sent_at", "cp": "start_time", "cb": "start_time", "fv": "visited_at"}


def _stats(spark: SparkSession, root: str, *logs: str) -> DataFrame:
    t = Tables(spark, root)
    return log_stats({k: getattr(t, LOG_TABLES[k]) for k in logs})


def _anchor(spark: SparkSession, root: str, *logs: str):
    """Latest time over every row of the given logs (null keys included)."""
    t = Tables(spark, root)
    return profiles.log_anchor(*[(getattr(t, LOG_TABLES[k]), LOG_TIMES[k]) for k in logs])


# ---- per-row projections ------------------------------------------------------

def status_funnel_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each WhatsApp message with cumulative sent / delivered / read / replied flags."""
    return rollups.whatsapp_flags(Tables(spark, root).whatsapp_activity)


def answered_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each placed call marked answered (disposition exactly ANSWERED) or not."""
    return rollups.answered_flags(Tables(spark, root).call_placed)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Placed-call duration text with its numeric value (unreadable text is 0)."""
    cp = Tables(spark, root).call_placed
    return cp.select("lead_code", "duration", duration_value("duration").alias("duration_value"))


def log_amount_job(spark: SparkSession, root: str) -> DataFrame:
    """ln(1 + total_due) per borrower, null at or below -1."""
    meta = Tables(spark, root).lead_meta
    return meta.select("lead_code", "total_due", log_amount("total_due").alias("log_total_due"))


def union_event_times(spark: SparkSession, root: str) -> DataFrame:
    """One timeline of WhatsApp and call times, every row kept."""
    t = Tables(spark, root)
    return rollups.event_timeline({
        "whatsapp": (t.whatsapp_activity, "sent_at"),
        "call_placed": (t.call_placed, "start_time"),
        "teleco_callback": (t.teleco_callback, "start_time"),
    })


# ---- per-channel rollups --------------------------------------------------------

def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per borrower in each of the five logs."""
    t = Tables(spark, root)
    return rollups.rows_per_borrower({
        "whatsapp": t.whatsapp_activity, "sms": t.ai_sms_callback,
        "call_placed": t.call_placed, "teleco_callback": t.teleco_callback,
        "field_visit": t.field_visits,
    })


def group_last_time(spark: SparkSession, root: str) -> DataFrame:
    """Latest contact time per borrower in each timed log."""
    t = Tables(spark, root)
    return rollups.last_time_per_borrower({
        "whatsapp": (t.whatsapp_activity, "sent_at"),
        "call_placed": (t.call_placed, "start_time"),
        "teleco_callback": (t.teleco_callback, "start_time"),
        "field_visit": (t.field_visits, "visited_at"),
    })


def _call_measures(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rollups.call_measures({"call_placed": t.call_placed,
                                  "teleco_callback": t.teleco_callback})


def group_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean call duration per borrower in each call log (unreadable and unanswered as 0)."""
    return _call_measures(spark, root).select("channel", "lead_code", "avg_duration")


def group_max(spark: SparkSession, root: str) -> DataFrame:
    """Longest call per borrower in each call log."""
    return _call_measures(spark, root).select("channel", "lead_code", "max_duration")


def group_sum_flags(spark: SparkSession, root: str) -> DataFrame:
    """Answered calls per borrower in each call log."""
    return _call_measures(spark, root).select("channel", "lead_code", "answered")


def safe_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    """Answer rate per borrower in each call log, 0 when there are no calls."""
    return _call_measures(spark, root).select("channel", "lead_code", "total", "answered",
                                              "answer_rate")


def group_count_if(spark: SparkSession, root: str) -> DataFrame:
    """Delivered SMS per borrower."""
    return rollups.delivered_sms(Tables(spark, root).ai_sms_callback)


def sms_delivery_flag(spark: SparkSession, root: str) -> DataFrame:
    """1 for borrowers with at least one delivered SMS."""
    return rollups.sms_delivery_flag(Tables(spark, root).ai_sms_callback)


# ---- channel profiles -------------------------------------------------------------

def whatsapp_profile(spark: SparkSession, root: str) -> DataFrame:
    """WhatsApp funnel counts, rates, last message and days since it."""
    return profiles.whatsapp_profile(_stats(spark, root, "wa"), _anchor(spark, root, "wa"))


def sms_profile(spark: SparkSession, root: str) -> DataFrame:
    """SMS messages, delivered messages and delivery rate."""
    return profiles.sms_profile(_stats(spark, root, "sms"))


def placed_call_profile(spark: SparkSession, root: str) -> DataFrame:
    """Human agent calls: counts, answer rate, durations, last call."""
    return profiles.placed_call_profile(_stats(spark, root, "cp"))


def callback_profile(spark: SparkSession, root: str) -> DataFrame:
    """Callback log measured as placed calls are."""
    return profiles.callback_profile(_stats(spark, root, "cb"))


def combined_call_profile(spark: SparkSession, root: str) -> DataFrame:
    """Both call profiles side by side with a shared last call and days since it."""
    return profiles.combined_call_profile(_stats(spark, root, "cp", "cb"),
                                          _anchor(spark, root, "cp", "cb"))


def bot_call_profile(spark: SparkSession, root: str) -> DataFrame:
    """Voice-bot callbacks as their own channel, with last bot call and days since it."""
    return profiles.bot_call_profile(_stats(spark, root, "cb"), _anchor(spark, root, "cb"))


def human_call_recency(spark: SparkSession, root: str) -> DataFrame:
    """Days since each borrower's last human agent call."""
    return profiles.human_call_recency(_stats(spark, root, "cp"), _anchor(spark, root, "cp"))


def latest_of(spark: SparkSession, root: str) -> DataFrame:
    """Latest WhatsApp time, latest call time and the later of the two per borrower."""
    return profiles.latest_of(_stats(spark, root, "wa", "cp", "cb"))


def days_since(spark: SparkSession, root: str) -> DataFrame:
    """Whole days from each borrower's last field visit to the latest visit."""
    return profiles.visit_recency(_stats(spark, root, "fv"), _anchor(spark, root, "fv"))


def global_last_time(spark: SparkSession, root: str) -> DataFrame:
    """The three recency anchors: WhatsApp, calls, overall."""
    t = Tables(spark, root)
    return profiles.global_anchors(t.whatsapp_activity, t.call_placed, t.teleco_callback)


def join_channels(spark: SparkSession, root: str) -> DataFrame:
    """WhatsApp, SMS and call profiles side by side; absent channels null."""
    return customer360.join_channels(_stats(spark, root, "wa", "sms", "cp", "cb"),
                                     _anchor(spark, root, "wa"))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """The customer-360 engagement feature table, one row per borrower."""
    t = Tables(spark, root)
    return customer360.customer_360(t.whatsapp_activity, t.ai_sms_callback, t.call_placed,
                                    t.teleco_callback)


def customer_360_all_channels(spark: SparkSession, root: str) -> DataFrame:
    """Totals, channel count and recency over all five logs."""
    t = Tables(spark, root)
    return customer360.all_channel_summary(t.whatsapp_activity, t.ai_sms_callback,
                                           t.call_placed, t.teleco_callback, t.field_visits)


# ---- visits and transcripts ----------------------------------------------------------

def visit_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Visits and counts of MET, DOOR_LOCKED and SHIFTED per borrower."""
    return visits.visit_outcomes(Tables(spark, root).field_visits)


def visit_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean visit position and last visit time per borrower."""
    return visits.visit_location(Tables(spark, root).field_visits)


def usual_visit_place(spark: SparkSession, root: str) -> DataFrame:
    """The place where each borrower is visited most, unmoved by second homes and faulty positions."""
    return visit_places.usual_visit_place(Tables(spark, root).field_visits)


def remark_keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    """Keyword flags from field-visit remarks per borrower."""
    return visits.remark_keyword_flags(Tables(spark, root).field_visits)


def transcript_signals(spark: SparkSession, root: str) -> DataFrame:
    """Callback transcripts per borrower by stated intent and sentiment."""
    return visits.transcript_signals(Tables(spark, root).teleco_callback)


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, null keys, null times and exact repeats of each contact log."""
    t = Tables(spark, root)
    return quality.log_quality_report({
        name: (getattr(t, name), TIME_COLUMNS.get(name))
        for name in ("whatsapp_activity", "ai_sms_callback", "call_placed",
                     "teleco_callback", "field_visits")
    })


def channel_spend_report(spark: SparkSession, root: str) -> DataFrame:
    """What contacts cost and whom they reached, by month, delinquency bucket and action, with all subtotals."""
    t, answered = Tables(spark, root), F.col("disposition") == ANSWERED
    return spend.channel_spend({
        "WHATSAPP": (t.whatsapp_activity, "sent_at", F.col("status").isin("READ", "REPLIED")),
        "BOT_CALL": (t.teleco_callback, "start_time", answered), "HUMAN_CALL": (t.call_placed, "start_time", answered),
        "FIELD_VISIT": (t.field_visits, "visited_at", F.col("outcome") == "MET")}, t.lead_meta, t.action_costs)


def customer_360_table(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build the customer-360 table and write it as Parquet at ``out_path``, by default a new folder of the shared one."""
    df, out_path = customer_360(spark, root), out_path or work_path(spark, f"customer_360-{uuid.uuid4().hex}")
    output.write(df, out_path)
    return spark.read.parquet(out_path)

