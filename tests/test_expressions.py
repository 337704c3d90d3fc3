"""Single-operator cases for the column expressions, bins and AUC."""

import datetime as dt
import math

import pytest

from duesight.functions.expressions import (
    binarize, clip_unit, days_between, duration_value, funnel_flags, log_amount, null_tokens,
)


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_duration_is_never_null(spark):
    texts = ["5\u0085", "5\n", "5 \u2028", "7", None]
    got = values(spark, [(t,) for t in texts], "d string", duration_value("d"))
    assert None not in got and got[3] == 7.0


def test_duration_value(spark):
    texts = [" 12 ", "1e2", "-3", "1d", "NaN", "00:01:05", "1,000", None, "", "inf", "12.5",
             "unknown", "\t7\n"]
    got = values(spark, [(t,) for t in texts], "d string", duration_value("d"))
    assert got == [12.0, 100.0, -3.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 12.5, 0.0, 7.0]


def test_log_amount(spark):
    got = values(spark, [(0.0,), (-1.0,), (-2.0,), (None,), (math.e - 1,)], "x double", log_amount("x"))
    assert got[:4] == [0.0, None, None, None]
    assert got[4] == pytest.approx(1.0)


def test_clip_unit(spark):
    got = values(spark, [(-0.1,), (0.4,), (1.2,), (None,)], "x double", clip_unit("x"))
    assert got == [0.0, 0.4, 1.0, None]


def test_binarize(spark):
    got = values(spark, [(0.5,), (0.51,), (None,), (float("nan"),)], "x double", binarize("x"))
    assert got == [0, 1, 0, 0]


def test_days_between_counts_whole_periods(spark):
    rows = [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),
            (dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9)),
            (None, dt.datetime(2024, 1, 2, 9))]
    got = values(spark, rows, "a timestamp_ntz, b timestamp_ntz", days_between("a", "b"))
    assert got == [0, 1, None]


def test_funnel_flags_are_cumulative_and_exact(spark):
    statuses = ["sent", "DELIVERED", "READ", "REPLIED", "SENT", "Delivered", "READ ", "FAILED", None]
    df = spark.createDataFrame([(s,) for s in statuses], "status string")
    rows = [tuple(r) for r in df.select(*funnel_flags("status")).collect()]
    assert rows == [(1, 0, 0, 0), (1, 1, 0, 0), (1, 1, 1, 0), (1, 1, 1, 1)] + [(0, 0, 0, 0)] * 5


def test_null_tokens(spark):
    got = values(spark, [("NA",), ("n/a",), ("",), (" NA",), ("x",), (None,)], "s string", null_tokens("s"))
    assert got == [None, None, None, " NA", "x", None]
