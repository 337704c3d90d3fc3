"""Features as of a moment see earlier contacts only."""

import datetime as dt

from duesight.operators.as_of import features_before

WA = "lead_code string, sent_at timestamp_ntz, status string"
CALLS = "lead_code string, start_time timestamp_ntz, disposition string, duration string"


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def test_only_strictly_earlier_rows_count(spark):
    whatsapp = spark.createDataFrame(
        [("A", at(1), "READ"), ("A", at(1), "READ"), ("A", at(5, 9), "sent"), ("A", at(5, 10), "READ"),
         ("A", None, "READ"), (None, at(1), "READ"), ("B", at(9), "sent")], WA)
    calls = spark.createDataFrame([("A", at(5, 8), "ANSWERED", "30"), ("A", at(4, 23), "BUSY", "bad")], CALLS)
    moments = [(1, "A", at(5, 10)), (2, "A", at(5, 10)), (3, "A", at(1)), (4, "A", None), (5, None, at(9)), (6, "B", at(30)), (7, "A", at(7))]
    frame = spark.createDataFrame(moments, "id long, lead_code string, seen timestamp_ntz")
    rows = {r["id"]: r for r in features_before(frame, "seen", whatsapp, calls, calls.limit(0)).collect()}
    assert len(rows) == len(moments)
    for i in (1, 2):
        assert rows[i]["whatsapp_total_messages"] == 3 and rows[i]["call_placed_total_calls"] == 2
        assert rows[i]["call_placed_avg_duration"] == 15 and rows[i]["last_interaction_time"] == at(5, 9)
        assert rows[i]["whatsapp_days_since_last_message"] == 0 and rows[i]["teleco_total_callbacks"] == 0
    for i in (3, 4, 5):
        assert rows[i]["total_interactions"] is None and rows[i]["whatsapp_total_messages"] is None
    assert rows[6]["total_interactions"] == 1 and rows[6]["days_since_last_interaction"] == 21
    assert rows[7]["whatsapp_total_messages"] == 4
