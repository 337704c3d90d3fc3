"""Whole groups in balanced folds."""

import random
from collections import Counter

import pytest
from duesight.plans import examples


def check(rows, k=5):
    """(group, stratum, fold) rows: one fold a group, and each stratum spread within the largest group's size."""
    assert len({(g, f) for g, _, f in rows}) == len({g for g, _, _ in rows})
    largest, strata, found = max(Counter(g for g, _, _ in rows).values()), Counter(s for _, s, _ in rows), Counter((s, f) for _, s, f in rows)
    for s, n in strata.items():
        for f in range(k):
            assert abs(found[s, f] - n / k) <= largest


def test_borrowers(spark, sf001):
    check([(x["lead_code"], x["stratum"], x["fold"]) for x in examples.borrower_folds(spark, sf001).collect()])
