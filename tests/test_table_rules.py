"""Hand-worked cases of table rules that real exports seldom show."""

import datetime as dt

import pytest

from duesight.operators import encoding, visits
from duesight.plans.upsert import FeatureStore


def test_repeated_metadata_fails_without_reading_it(spark):
    train = spark.createDataFrame([(1, "a", "BOT_CALL", 1.0)], "id long, lead_code string, suggested_action string, TARGET double")
    meta = spark.createDataFrame([("b", 1.0, "0-30", "x")] * 2, "lead_code string, total_due double, dpd_bucket string, state string")
    for job in (encoding.join_metadata, encoding.static_features):
        with pytest.raises(Exception, match="repeats a lead_code"):
            job(train, train.drop("TARGET"), meta).count()
        assert job(train, train.drop("TARGET"), meta.distinct()).count() == 2


@pytest.mark.parametrize("text, valid", [
    ('{"intent":"DISPUTE"}', True), ('\n {"intent":"DISPUTE"} ', True), ("{}", True),
    ('{"intent":"DISPUTE"} junk', False), ('{"a":1},{"b":2}', False), ('{"a":1}{"b":2}', False), ("[1]", False),
    ("1", False), ('{"intent":', False), ("", False), (None, False),
    ('{"intent":"DISPUTE","x":1,"x":2}', True), ('{"x":1,"x":2} junk', False), ('{"x":1,"x":2},{}', False),
    ('{"x":1,"x":2}] junk', False), ('{"x":1,"x":2}} junk', False), ('{"x":1,"x":', False)])
def test_transcript_is_one_whole_object(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(*visits.parsed_transcript("t")).first()
    assert row[0] is valid
    assert row[1] == ("DISPUTE" if valid and "DISPUTE" in text else None)


def test_store_of_features_without_some_logs(spark, tmp_path):
    sms = spark.createDataFrame([("a", "DELIVERED")], "lead_code string, status string")
    store = FeatureStore(spark, str(tmp_path / "store"))
    assert store.apply(1, {"ai_sms_callback": sms}) and not store.apply(1, {"ai_sms_callback": sms})
    assert [r["lead_code"] for r in store.features().collect()] == ["a"]


def test_label_codes_follow_the_shared_order(spark):
    rows = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "id long, state string")
    codes = {r["id"]: r["state_code"] for r in encoding.label_codes(rows, ("state",)).collect()}
    assert codes == {1: 1, 2: 0, 3: 2, 4: 1}
