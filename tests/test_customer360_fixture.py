"""Hand-worked customer-360 example: four borrowers A-D over the four logs.

All rows are made up for the test; times are in January 2024.
"""

import datetime as dt

import pytest

from duesight.operators.customer360 import customer_360


def t(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


@pytest.fixture(scope="module")
def c360(spark):
    wa = spark.createDataFrame([
        ("A", t(1, 9), "sent"), ("A", t(2, 9), "DELIVERED"), ("A", t(3, 9), "READ"),
        ("A", t(9, 23), "REPLIED"), ("B", t(5, 12), "SENT"), ("B", None, None),
        (None, t(10, 1), "READ"),
    ], "lead_code string, sent_at timestamp_ntz, status string")
    sms = spark.createDataFrame([("A", "DELIVERED"), ("A", "DELIVERED"), ("A", "FAILED"),
                                 ("C", "DELIVERED")], "lead_code string, status string")
    cp = spark.createDataFrame([
        ("A", t(4, 10), "ANSWERED", "120"), ("A", t(6, 10), "NO ANSWER", "abc"),
        ("D", t(7, 8), "answered", None),
    ], "lead_code string, start_time timestamp_ntz, disposition string, duration string")
    cb = spark.createDataFrame([("D", t(12, 9), "ANSWERED", "30.5", None)],
                               "lead_code string, start_time timestamp_ntz, disposition string, "
                               "duration string, transcript_json string")
    return {r["lead_code"]: r.asDict() for r in customer_360(wa, sms, cp, cb).collect()}


def test_borrowers(c360):
    assert sorted(c360) == ["A", "B", "C", "D"]


def test_whatsapp(c360):
    a = c360["A"]
    assert [a[f"whatsapp_{k}"] for k in ("total_messages", "sent_messages", "delivered_messages",
                                         "read_messages", "replied_messages")] == [4, 4, 3, 2, 1]
    assert (a["whatsapp_read_rate"], a["whatsapp_reply_rate"]) == (0.5, 0.25)
    assert [c360[k]["whatsapp_days_since_last_message"] for k in "ABCD"] == [0, 4, 0, 0]
    assert c360["B"]["whatsapp_total_messages"] == 2 and c360["B"]["whatsapp_sent_messages"] == 0


def test_sms(c360):
    a = c360["A"]
    assert (a["ai_sms_total_activities"], a["ai_sms_delivered_count"]) == (3, 2)
    assert a["ai_sms_delivered_rate"] == pytest.approx(2 / 3)
    assert c360["C"]["ai_sms_delivered_rate"] == 1.0


def test_calls(c360):
    a, d = c360["A"], c360["D"]
    assert (a["call_placed_total_calls"], a["call_placed_answered_calls"], a["call_placed_answer_rate"],
            a["call_placed_avg_duration"], a["call_placed_max_duration"]) == (2, 1, 0.5, 60.0, 120.0)
    assert (d["call_placed_total_calls"], d["call_placed_answered_calls"], d["call_placed_answer_rate"],
            d["call_placed_avg_duration"], d["call_placed_max_duration"]) == (1, 0, 0.0, 0.0, 0.0)
    assert (d["teleco_total_callbacks"], d["teleco_answered_callbacks"], d["teleco_callback_answer_rate"],
            d["teleco_avg_duration"], d["teleco_max_duration"]) == (1, 1, 1.0, 30.5, 30.5)
    assert [c360[k]["human_calls_days_since_last_interaction"] for k in "ABCD"] == [5, 0, 0, 0]


def test_totals_and_recency(c360):
    assert [c360[k]["total_interactions"] for k in "ABCD"] == [9, 2, 1, 2]
    assert [c360[k]["number_of_active_channels"] for k in "ABCD"] == [3, 1, 1, 1]
    assert [c360[k]["last_interaction_time"] for k in "ABCD"] == [t(9, 23), t(5, 12), None, t(12, 9)]
    assert [c360[k]["days_since_last_interaction"] for k in "ABCD"] == [2, 6, 0, 0]
