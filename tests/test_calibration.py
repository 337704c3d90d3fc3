"""Calibrated probabilities equal the max-min formula of isotonic regression."""

import numpy as np
import pytest

from duesight.operators import calibration


def closest(scores, labels, at):
    """Value of the curve at each of ``at``, from the means of all runs of distinct scores."""
    points = np.unique(scores)
    total = np.array([labels[scores == p].sum() for p in points])
    rows = np.array([(scores == p).sum() for p in points])
    sums, counts = np.append(0, np.cumsum(total)), np.append(0, np.cumsum(rows))
    curve = [max(min((sums[b] - sums[a]) / (counts[b] - counts[a]) for b in range(i + 1, len(points) + 1)) for a in range(i + 1))
             for i in range(len(points))]
    return np.interp(at, points, curve)


@pytest.mark.parametrize("at_once", [3, 500_000])
def test_equals_the_formula(spark, monkeypatch, at_once):
    monkeypatch.setattr(calibration, "STEPS_AT_ONCE", at_once)
    r = np.random.default_rng(2)
    scores = r.integers(0, 90, 400) / 7
    labels = (r.random(400) < scores / 13).astype(int)
    train = spark.createDataFrame(list(zip(scores.tolist(), labels.tolist())) + [(None, 1), (0.5, None)], "score double, label int")
    at = np.sort(np.append(r.random(100) * 16 - 1, scores))
    rows = spark.createDataFrame([(float(x),) for x in at] + [(None,)], "score double").repartition(7)
    curve = calibration.fit_curve(train.repartition(9), "score", "label")
    got = sorted(calibration.apply_curve(rows, curve, "score").collect(), key=lambda x: (x[0] is None, x))
    assert got[-1]["calibrated"] is None
    assert np.allclose([x["calibrated"] for x in got[:-1]], closest(scores, labels, at), atol=1e-12)


def test_no_labels(spark):
    rows = spark.createDataFrame([(0.5, None)], "score double, label int")
    assert calibration.apply_curve(rows, calibration.fit_curve(rows, "score", "label"), "score").first()["calibrated"] is None
