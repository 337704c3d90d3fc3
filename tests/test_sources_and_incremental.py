"""Metadata checks, CSV exports, the upsert store and the streaming table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from duesight.operators.customer360 import customer_360
from duesight.operators.encoding import join_metadata
from duesight.plans.upsert import FeatureStore
from duesight.sources.tables import Tables
from duesight.streaming.customer360_stream import StreamingFeatureTable, files_a_batch

LOGS = ("whatsapp_activity", "ai_sms_callback", "call_placed", "teleco_callback")


def same_rows(a, b):
    cols = b.columns
    a = a.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_metadata_key_fails(spark):
    train = spark.createDataFrame([(1, "A", "WHATSAPP", 0.7)],
                                  "id bigint, lead_code string, suggested_action string, TARGET double")
    test = spark.createDataFrame([(2, "B", "BOT_CALL")], "id bigint, lead_code string, suggested_action string")
    meta = spark.createDataFrame([("A", 10.0, "0-30", "Goa"), ("A", 20.0, "0-30", "Goa")],
                                 "lead_code string, total_due double, dpd_bucket string, state string")
    with pytest.raises(Exception, match="repeats lead_code"):
        join_metadata(train, test, meta).collect()
    ok = join_metadata(train, test, meta.limit(1)).collect()
    assert {r["id"]: r["total_due"] for r in ok} == {1: 10.0, 2: None}


def _logs(spark, root):
    t = Tables(spark, root)
    return {name: getattr(t, name) for name in LOGS}


def test_upsert_equals_rebuild_and_ignores_replays(spark, sf0001):
    logs = _logs(spark, sf0001)
    store = FeatureStore(spark, os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "c360"))
    parts = 3
    for b in range(parts):
        batch = {n: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == b) for n, df in logs.items()}
        assert store.apply(b, batch)
        if b == 0:
            assert not store.apply(b, batch)
    rebuilt = customer_360(*[logs[n] for n in LOGS])
    assert same_rows(store.features(), rebuilt)


def test_a_batch_writes_only_the_buckets_it_touches(spark, sf0001):
    logs = _logs(spark, sf0001)
    store = FeatureStore(spark, os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "c360"), buckets=16)
    store.apply(0, logs)
    one = logs["whatsapp_activity"].where("lead_code is not null").limit(1).collect()
    extra = {"whatsapp_activity": spark.createDataFrame(one * 3, logs["whatsapp_activity"].schema)}
    store.apply(1, extra)
    first, second = (row["folders"] for row in store.applied())
    assert len(first) == 16 and sum(first[b] != second[b] for b in first) == 1
    total = "whatsapp_total_messages"
    before = customer_360(*[logs[n] for n in LOGS]).where(F.col("lead_code") == one[0]["lead_code"]).first()[total]
    assert store.features().where(F.col("lead_code") == one[0]["lead_code"]).first()[total] == before + 3


def test_stream_resumes_and_matches_batch(spark, sf0001):
    logs = _logs(spark, sf0001)
    src = tempfile.mkdtemp(prefix="stream-src-")
    dirs = {n: os.path.join(src, n) for n in LOGS}
    for n, df in logs.items():
        df.repartition(2).write.mode("append").parquet(dirs[n])
    table = StreamingFeatureTable(spark, os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "c360"))
    table.start(dirs, max_files=1).awaitTermination()
    first = table.stats().count()
    for n, df in logs.items():
        df.repartition(3).write.mode("append").parquet(dirs[n])
    table.start(dirs, max_files=1).awaitTermination()
    doubled = {n: df.unionAll(df) for n, df in logs.items()}
    assert first > 0
    assert same_rows(table.features(), customer_360(*[doubled[n] for n in LOGS]))


def test_old_logs_are_read_in_a_fixed_number_of_batches(spark, tmp_path):
    for name, files in (("short", 3), ("long", 40)):
        (tmp_path / name).mkdir()
        for i in range(files):
            (tmp_path / name / f"part-{i}.parquet").touch()
    short, long = str(tmp_path / "short"), str(tmp_path / "long")
    assert files_a_batch(spark, [short]) == 1 and files_a_batch(spark, [short, long]) == 10
