"""Plans within capacity reach the greatest return that any plan can."""

import random

import pytest

from duesight.operators.capacity import plan_within_capacity

FREE, CALL, VISIT = "WHATSAPP", "HUMAN_CALL", "FIELD_VISIT"


def greatest(options, calls, visits):
    """Best total over every way to hand out calls and visits, borrower by borrower."""
    best = {(0, 0): 0.0}
    for own in options.values():
        new = dict(best)
        for (c, v), total in best.items():
            for action, net in own.items():
                at = (c + (action == CALL), v + (action == VISIT))
                if net is not None and at[0] <= calls and at[1] <= visits:
                    new[at] = max(new.get(at, 0.0), total + net)
        best = new
    return max(best.values())


@pytest.mark.parametrize("seed, values", [(1, None), (2, None), (3, [10.0, 20.0]), (4, [5.0]), (5, [-3.0, 0.0, None, 7.0])])
def test_total_return_is_the_greatest(spark, seed, values):
    r = random.Random(seed)
    draw = (lambda: r.choice(values)) if values else (lambda: r.lognormvariate(3, 2) - 5)
    options = {f"B{i}": {a: draw() for a in (FREE, CALL, VISIT)} for i in range(40)}
    rows = [(b, a, net) for b, own in options.items() for a, net in own.items()]
    frame = spark.createDataFrame(rows, "lead_code string, suggested_action string, expected_net double")
    plan = plan_within_capacity(frame, {CALL: 8, VISIT: 2}).collect()
    actions = [r["suggested_action"] for r in plan]
    assert len(plan) == 40 and actions.count(CALL) <= 8 and actions.count(VISIT) <= 2
    for row in plan:
        if row["suggested_action"]:
            assert row["expected_net"] == options[row["lead_code"]][row["suggested_action"]] > 0
    assert sum(r["expected_net"] or 0 for r in plan) == pytest.approx(greatest(options, 8, 2), rel=1e-6)


def test_no_room_and_no_limits(spark):
    frame = spark.createDataFrame([("A", CALL, 5.0), ("A", FREE, 1.0), ("B", CALL, 9.0), ("C", FREE, None)],
                                  "lead_code string, suggested_action string, expected_net double")
    assert sorted(tuple(r) for r in plan_within_capacity(frame, {CALL: 0}).na.fill("").collect()) == [
        ("A", FREE, 1.0), ("B", "", None), ("C", "", None)]
    assert {r["suggested_action"] for r in plan_within_capacity(frame, {}).collect()} == {CALL, None}
    assert plan_within_capacity(frame.limit(0), {CALL: 3}).count() == 0
