"""The nearest neighbour of every unit vector, without comparing all pairs.

The vectors are divided into cells around trained centres. A vector first searches its own cell. It
then visits only the cells that could hold something nearer, going by their border and their radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.measures import argmax_by
from coplay.operators.tiles import assign_join_tiles
from coplay.sources.workspace import materialize

# There are this many cells per root of the vectors: 32 MB of centres for a billion vectors.
CELLS_PER_ROOT = 4
TRAINING_PASSES = 3

# The vectors that are held against all centres, or against as many other vectors, at a time.
TILE_ROWS = 1024


@dataclass(frozen=True)
class _CellIndex:
    """The ``centres``, and the stored vectors with their ``cell`` and ``closeness`` to it."""

    centres: np.ndarray
    placed: DataFrame

    @classmethod
    def train(cls, vectors: DataFrame) -> _CellIndex:
        """Spherical k-means over all vectors, started from some of them."""
        count = math.ceil(CELLS_PER_ROOT * math.sqrt(vectors.count()))
        seeds = (
            vectors.select("vector")
            .distinct()
            .orderBy(F.xxhash64("vector"))
            .take(count)
        )
        centres = np.array([row.vector for row in seeds])
        for _ in range(TRAINING_PASSES if seeds else 0):
            sums = F.array(
                *(F.sum(F.col("vector")[axis]) for axis in range(centres.shape[1]))
            )
            for cell, total in (
                _assign_cells(vectors, centres).groupBy("cell").agg(sums).collect()
            ):
                if length := np.linalg.norm(total):
                    centres[cell] = total / length
        return cls(centres, materialize(_assign_cells(vectors, centres), "cells"))

    def visits(self, searched: DataFrame, slack: float) -> DataFrame:
        """Each vector with every other ``cell`` that may beat its ``cosine`` by ``slack``."""
        radii = np.full(len(self.centres), -np.inf)
        for cell, closeness in (
            self.placed.groupBy("cell").agg(F.min("closeness")).collect()
        ):
            radii[cell] = np.arccos(np.clip(closeness, -1, 1))
        shared = searched.sparkSession.sparkContext.broadcast((self.centres, radii))

        def within_reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            centres, radii = shared.value
            for batch in batches:
                for start in range(0, len(batch), TILE_ROWS):
                    some = batch[start : start + TILE_ROWS]
                    rows = np.arange(len(some))
                    home = some.cell.to_numpy()
                    closeness = np.clip(np.stack(some.vector) @ centres.T, -1, 1)
                    spacing = np.sqrt(
                        np.maximum(2 - 2 * centres[home] @ centres.T, 1e-12)
                    )
                    sine = np.minimum(
                        (closeness[rows, home][:, None] - closeness) / spacing, 1
                    )
                    angle = np.maximum(np.arcsin(sine), np.arccos(closeness) - radii)
                    to_beat = some.cosine.fillna(-np.inf).to_numpy()[:, None] + slack
                    in_reach = np.cos(np.minimum(angle, np.pi)) > to_beat
                    in_reach[rows, home] = False
                    yield some[["name", "vector"]].assign(
                        cell=list(map(np.flatnonzero, in_reach))
                    )

        schema = "name string, vector array<double>, cell array<int>"
        reach = self.placed.join(searched, "name").mapInPandas(within_reach, schema)
        return materialize(reach, "visits").withColumn("cell", F.explode("cell"))


def _assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def nearest_centre(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                some = batch[start : start + TILE_ROWS]
                closeness = np.stack(some.vector) @ shared.value.T
                yield some.assign(
                    cell=closeness.argmax(axis=1), closeness=closeness.max(axis=1)
                )

    schema = "name string, vector array<double>, cell int, closeness double"
    return vectors.select("name", "vector").mapInPandas(nearest_centre, schema)


def nearest_by_cosine(vectors: DataFrame, slack: float = 0.0) -> DataFrame:
    """For stored rows of ``name`` and a unit ``vector``: the ``nearest`` other name, if any.

    Its cosine is within ``slack`` of the greatest. ``compared`` counts the vectors looked at.
    """
    cells = _CellIndex.train(vectors)
    at_home = materialize(
        _select_best_candidate(_search_cells(cells.placed, cells.placed)), "near"
    )
    elsewhere = _search_cells(cells.visits(at_home, slack), cells.placed)
    return _select_best_candidate(at_home.unionByName(elsewhere)).drop("cosine")


def _select_best_candidate(found: DataFrame) -> DataFrame:
    return found.groupBy("name").agg(
        argmax_by(F.col("nearest"), F.col("cosine")).alias("nearest"),
        F.max("cosine").alias("cosine"),
        F.sum("compared").alias("compared"),
    )


def _search_cells(visitors: DataFrame, residents: DataFrame) -> DataFrame:
    """Candidates for each visitor's ``nearest`` among the residents of the ``cell`` it visits."""

    def best_in_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = left[["name"]].assign(nearest=None, cosine=np.nan, compared=len(right))
        if left.empty or right.empty:
            return found
        cosines = np.stack(left["vector"]) @ np.stack(right["vector"]).T
        itself = pd.Index(right["name"]).get_indexer(left["name"])
        cosines[itself >= 0, itself[itself >= 0]] = -np.inf
        best = cosines.max(axis=1)
        names = right["name"].iloc[cosines.argmax(axis=1)]
        found["nearest"] = np.where(best > -np.inf, names, None)
        found["cosine"] = np.where(best > -np.inf, best, np.nan)
        return found

    sides = (rows.select("cell", "name", "vector") for rows in (visitors, residents))
    tiled = assign_join_tiles(*sides, ["cell"], TILE_ROWS)
    left, right = (rows.toDF(*rows.columns).groupBy("tile") for rows in tiled)
    schema = "name string, nearest string, cosine double, compared bigint"
    return left.cogroup(right).applyInPandas(best_in_tile, schema)
