"""Where each borrower is usually visited, from the dense parts of a grid.

A mean of all positions lies between two homes and is pulled away by faulty points.  Here positions
are counted in the cells of a grid, cells that touch are merged into places, and the place with
the most visits wins.  Visits are added up by cell before any borrower's cells are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.operators.stats import KEY
from duesight.session import ship_package

CELLS_PER_DEGREE = 20
_ROW = 1 << 14  # more than twice the cells around the earth
_CELL = "y int, x int, visits long, lat double, lon double, latest timestamp_ntz"


def connected(borrower: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each cell the first cell of its place; cells are distinct and sorted by borrower, y and x."""
    key = (borrower * _ROW + y + _ROW // 2) * _ROW + x + _ROW // 2
    links = []
    for step in (1, _ROW - 1, _ROW, _ROW + 1):  # the neighbours that come later in order
        at = np.minimum(np.searchsorted(key, key + step), len(key) - 1)
        own = np.flatnonzero(key[at] == key + step)
        links.append(np.stack([own, at[own]]))
    a, b = np.concatenate(links, axis=1)
    first = np.arange(len(key))
    while True:
        least = np.minimum(first[a], first[b])
        new = first.copy()
        for end in (first[a], first[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _place_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the places of each borrower; cells come sorted, and a borrower's may go on in the next batch."""
    def placed(cells: pd.DataFrame) -> pd.DataFrame:
        borrower = np.cumsum(cells[KEY].ne(cells[KEY].shift()).to_numpy())
        return cells.assign(place=connected(borrower, cells["y"].to_numpy(np.int64), cells["x"].to_numpy(np.int64)))

    kept = None
    for batch in batches:
        cells = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        if not len(cells):
            continue
        whole = (cells[KEY] != cells[KEY].iloc[-1]).to_numpy()
        kept = cells[~whole].reset_index(drop=True)
        if whole.any():
            yield placed(cells[whole])
    if kept is not None and len(kept):
        yield placed(kept)


def usual_visit_place(visits: DataFrame) -> DataFrame:
    """(lead_code, places, place_visits, usual_lat, usual_lon) of every borrower in the visit log.

    Positions off the earth, at exactly (0, 0) (a device fault) or missing don't count.  Ties go to the
    place visited last, then to the one with the smallest cell, latitude first.
    """
    ship_package(visits.sparkSession)
    counts = F.coalesce(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
                        & ((F.col("lat") != 0) | (F.col("lon") != 0)), F.lit(False))
    cell = [F.floor(F.col(c) * CELLS_PER_DEGREE).cast("int").alias(name) for c, name in (("lat", "y"), ("lon", "x"))]
    known = visits.where(F.col(KEY).isNotNull())
    cells = known.where(counts).groupBy(KEY, *cell).agg(
        F.count("*").alias("visits"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"), F.max("visited_at").alias("latest"))
    places = (cells.repartition(KEY).sortWithinPartitions(KEY, "y", "x").mapInPandas(_place_batches, f"{KEY} string, {_CELL}, place long")
              .groupBy(KEY, "place").agg(*[F.sum(c).alias(c) for c in ("visits", "lat", "lon")], F.max("latest").alias("latest"),
                                         F.min(F.struct("y", "x")).alias("cell")))
    best = F.max_by(F.struct("visits", (F.col("lat") / F.col("visits")).alias("lat"), (F.col("lon") / F.col("visits")).alias("lon")),
                    F.struct("visits", "latest", -F.col("cell.y"), -F.col("cell.x")))
    found = places.groupBy(KEY).agg(F.count("*").alias("places"), best.alias("best"))
    none = F.lit(0).cast("long")
    return known.select(KEY).distinct().join(found, KEY, "left").select(
        KEY, F.coalesce("places", none).alias("places"), F.coalesce("best.visits", none).alias("place_visits"),
        F.col("best.lat").alias("usual_lat"), F.col("best.lon").alias("usual_lon"))
