"""Whitening of embeddings: uncorrelated components of unit variance.

Three passes over the vectors gather sums that do not grow with the table: the mean,
the covariance, and the covariance of the result as a check. Only matrices of the
vectors' width reach the Spark driver and are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.spectral import EPS, eigenvectors
from playlens.llm.vectors import by_width, in_steps, matrix

# Vectors turned into an array at once.
ROWS_AT_ONCE = 4096


@dataclass
class Whitening:
    """How vectors of one width are whitened: ``(point - total / count) @ scaled``."""

    count: int
    total: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """``count`` times each point's distance from the mean, in whole numbers."""
        return self.count * points - self.total

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return self.deviations(points) / self.count @ self.scaled


def summed(points: DataFrame, table: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each width of vectors, the sum of the tables that ``table`` makes of its points.

    Each task adds up its own share first, and Spark the shares, cell by cell.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for width, part in by_width(batch.slice(start, ROWS_AT_ONCE), "point"):
                    if width:
                        totals[width] = totals.get(width, 0) + table(width, matrix(part["point"], width))
        for width, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "width": pa.array([width] * len(total), pa.int32()), "line": pa.array(range(len(total)), pa.int32()),
                "cells": pa.array(list(total.astype(float)), pa.list_(pa.float64()))})

    shares = points.select("point").mapInArrow(run, "width int, line int, cells array<double>")
    cells = (shares.select("width", "line", F.posexplode("cells").alias("place", "cell"))
             .groupBy("width", "line", "place").agg(F.sum("cell").alias("cell")).toPandas())
    return {int(width): part.pivot(index="line", columns="place", values="cell").to_numpy()
            for width, part in cells.groupby("width")}


def fit(points: DataFrame, most: int) -> dict[int, Whitening]:
    """The whitening of each width of vectors.

    Covariances are taken about the whole number next to the mean, so that their sums are
    exact and do not depend on how Spark splits the table; the rest is taken off afterwards.
    """
    sums = {width: (int(total[0, 0]), total[0, 1:]) for width, total in
            summed(points, lambda width, x: np.append(len(x), x.sum(axis=0))[None, :]).items()}
    centres = {width: np.rint(total / count) for width, (count, total) in sums.items()}
    products = summed(points, lambda width, x: (x - centres[width]).T @ (x - centres[width]))
    fitted = {}
    for width, (count, total) in sums.items():
        rest = total / count - centres[width]
        covariance = products[width] / count - np.outer(rest, rest)
        values, vectors = eigenvectors(covariance, most)
        real = values > width * EPS * np.trace(covariance)
        fitted[width] = Whitening(count, total.astype(np.int64), vectors[:, real] / np.sqrt(values[real]),
                                  values[real] / np.trace(covariance))
    return fitted


def whiten(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", most: int = 32) -> DataFrame:
    """Whiten the vectors of a table onto their ``most`` strongest components.

    Returns (id, n, deviation, whitened, explained, identity_error) for each row with a
    finite vector; rows with a NULL vector or one with NULL, NaN or infinite entries go.
    ``n`` counts the vectors that were fitted. ``deviation`` is the squared distance from
    the mean times the square of ``n``, exact, and NULL where a long cannot hold it. ``whitened`` and
    ``explained`` have a value for each component, the strongest first: the vector's, and
    the component's share of the variance. ``identity_error`` says how far the covariance
    of all whitened vectors is from the identity.

    Vectors of different lengths are whitened apart. Components without variance are left
    out, so equal vectors get none. Repeated rows count as often as they occur.
    """
    points = in_steps(rows, id_column, vector_column)
    fitted = fit(points, most)
    shared = rows.sparkSession.sparkContext.broadcast(fitted)
    squares = summed(points, lambda width, x: shared.value[width](x).T @ shared.value[width](x)
                     if shared.value[width].scaled.size else np.zeros((1, 1)))
    error = max((float(np.abs(squares[width] / model.count - np.eye(model.scaled.shape[1])).max())
                 for width, model in fitted.items() if model.scaled.size), default=0.0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for width, part in by_width(batch.slice(start, ROWS_AT_ONCE), "point"):
                    if not width:
                        continue
                    model, x = shared.value[width], matrix(part["point"], width)
                    away = model.deviations(x)
                    too_long = (away.astype(float) ** 2).sum(axis=1) >= 2.0**63
                    yield pa.RecordBatch.from_pydict({
                        "id": part["id"], "n": pa.array(np.full(len(x), model.count)),
                        "deviation": pa.array((away**2).sum(axis=1), mask=too_long),
                        "whitened": pa.array(list(model(x)), pa.list_(pa.float64())),
                        "explained": pa.array([model.explained] * len(x), pa.list_(pa.float64()))})

    kind = points.schema["id"].dataType.simpleString()
    return (points.mapInArrow(run, f"id {kind}, n bigint, deviation bigint, whitened array<double>, explained array<double>")
            .withColumn("identity_error", F.lit(error)))
