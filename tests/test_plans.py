"""Physical plans of the table jobs: no Python evaluation, no window without partitioning,
filters and column pruning reaching the Parquet scans."""

import contextlib
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duesight.operators.profiles import whatsapp_profile
from duesight.operators.stats import log_stats
from duesight.plans import examples, features

JOBS = [features.customer_360, features.customer_360_all_channels, features.join_channels,
        features.combined_call_profile, features.transcript_signals, features.log_quality_report,
        features.group_count, examples.static_features, examples.join_features,
        examples.stratified_folds, examples.quantile_bins]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    windows = re.findall(r"\(\d+\) Window\n.*?Arguments: (.*?)\n", text, flags=re.S)
    for arguments in windows:
        assert "], [], [" not in arguments, arguments
    if job is examples.stratified_folds:
        assert len(windows) >= 2


def test_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(features.sms_profile(spark, sf001))
    assert "ReadSchema: struct<lead_code:string,status:string>" in text
    assert "PushedFilters: [IsNotNull(lead_code)]" in text


statuses = st.sampled_from(["sent", "DELIVERED", "READ", "REPLIED", "SENT", "READ ", "FAILED", None])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), statuses), min_size=1, max_size=40))
def test_whatsapp_funnel_laws(spark, rows):
    wa = spark.createDataFrame([(k, None, s) for k, s in rows],
                               "lead_code string, sent_at timestamp_ntz, status string")
    for r in whatsapp_profile(log_stats({"wa": wa})).collect():
        assert (r["whatsapp_replied_messages"] <= r["whatsapp_read_messages"]
                <= r["whatsapp_delivered_messages"] <= r["whatsapp_sent_messages"]
                <= r["whatsapp_total_messages"])
        assert 0 <= r["whatsapp_read_rate"] <= 1 and 0 <= r["whatsapp_reply_rate"] <= 1
        assert r["whatsapp_total_messages"] == sum(1 for k, _ in rows if k == r["lead_code"])
