"""Declared schemas of every input table.

Readers select columns by name and cast them to these types, so a source
with extra columns or a different physical type still yields the same
logical table, and no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "lead_code"

LEAD_META = T.StructType([
    T.StructField("lead_code", T.StringType()),
    T.StructField("total_due", T.DoubleType()),
    T.StructField("dpd_bucket", T.StringType()),
    T.StructField("state", T.StringType()),
])

TRAIN_ACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lead_code", T.StringType()),
    T.StructField("suggested_action", T.StringType()),
    T.StructField("TARGET", T.DoubleType()),
])

TEST_ACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lead_code", T.StringType()),
    T.StructField("suggested_action", T.StringType()),
])

ACTION_TIMES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("suggested_at", T.TimestampNTZType()),
])

WHATSAPP_ACTIVITY = T.StructType([
    T.StructField("lead_code", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

AI_SMS_CALLBACK = T.StructType([
    T.StructField("lead_code", T.StringType()),
    T.StructField("status", T.StringType()),
])

CALL_PLACED = T.StructType([
    T.StructField("lead_code", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("disposition", T.StringType()),
    T.StructField("duration", T.StringType()),
])

TELECO_CALLBACK = T.StructType([
    T.StructField("lead_code", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("disposition", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("transcript_json", T.StringType()),
])

FIELD_VISITS = T.StructType([
    T.StructField("lead_code", T.StringType()),
    T.StructField("visited_at", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("remarks", T.StringType()),
])

ACTION_COSTS = T.StructType([
    T.StructField("suggested_action", T.StringType()),
    T.StructField("cost", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "lead_meta": LEAD_META,
    "train_actions": TRAIN_ACTIONS,
    "test_actions": TEST_ACTIONS,
    "train_action_times": ACTION_TIMES,
    "test_action_times": ACTION_TIMES,
    "whatsapp_activity": WHATSAPP_ACTIVITY,
    "ai_sms_callback": AI_SMS_CALLBACK,
    "call_placed": CALL_PLACED,
    "teleco_callback": TELECO_CALLBACK,
    "field_visits": FIELD_VISITS,
    "action_costs": ACTION_COSTS,
}

# The event-time column of each timed contact log.
TIME_COLUMNS = {
    "whatsapp_activity": "sent_at",
    "call_placed": "start_time",
    "teleco_callback": "start_time",
    "field_visits": "visited_at",
}

CONTACT_LOGS = ("whatsapp_activity", "ai_sms_callback", "call_placed",
                "teleco_callback", "field_visits")
