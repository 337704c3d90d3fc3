"""The usual place equals a search through neighbouring cells."""

import datetime as dt
import math
import random

import pytest

from duesight.operators.visit_places import usual_visit_place

SCHEMA = "lead_code string, visited_at timestamp_ntz, lat double, lon double"


def places(rows):
    """(places, visits, lat, lon) of one borrower by walking from cell to cell."""
    cells = {}
    for _, at, lat, lon in rows:
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180 and (lat or lon):
            cells.setdefault((math.floor(20 * lat), math.floor(20 * lon)), []).append((at, lat, lon))
    found, left = [], set(cells)
    while left:
        place, open_cells = [], [min(left)]
        left.discard(open_cells[0])
        while open_cells:
            y, x = open_cells.pop()
            place.append((y, x))
            near = {(y + a, x + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & left
            left -= near
            open_cells += near
        visits = [v for c in place for v in cells[c]]
        latest = max((at for at, _, _ in visits if at), default=dt.datetime.min)
        found.append((len(visits), latest, [-c for c in min(place)], visits))
    if not found:
        return 0, 0, None, None
    n, _, _, visits = max(found, key=lambda f: f[:3])
    return len(found), n, sum(v[1] for v in visits) / n, sum(v[2] for v in visits) / n


def test_random_visits(spark):
    r, rows = random.Random(8), []
    for b in range(60):
        spread = r.choice([0.1, 0.4, 1.5])
        for _ in range(r.choice([1, 3, 40, 200])):
            at = r.choice([None, dt.datetime(2024, 1, r.randint(1, 28))])
            lat, lon = r.choice([(0.0, 0.0), (None, None), (95.0, 10.0), *[(12 + r.uniform(-spread, spread), -77 + r.uniform(-spread, spread))] * 9])
            rows.append((f"B{b}", at, lat, lon))
    rows += [("edge", None, 90.0, 180.0), ("edge", None, -90.0, -180.0), ("edge", None, 0.0, 0.01), (None, None, 1.0, 1.0)]
    got = {x[0]: tuple(x)[1:] for x in usual_visit_place(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()}
    assert set(got) == {b for b, *_ in rows if b}
    for b, own in got.items():
        assert own == pytest.approx(places([x for x in rows if x[0] == b]))


def test_two_homes_and_faulty_points(spark):
    home, other = [("A", None, 28.61, 77.21)] * 5, [("A", None, 19.07, 72.88)] * 4
    rows = home + other + [("A", None, 0.0, 0.0)] * 20
    assert tuple(usual_visit_place(spark.createDataFrame(rows, SCHEMA)).first())[1:] == pytest.approx((2, 5, 28.61, 77.21))
