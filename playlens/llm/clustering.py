"""Exact k-means that skips most distances.

Every vector remembers its second-nearest centroid and two bounds: its distance to its own
centroid is at most ``upper``, that to any other at least ``lower``. While ``upper`` stays
below, nothing is computed. Otherwise the search starts at the closer of the two remembered
centroids and goes through that one's neighbours by distance. It ends where the triangle
inequality rules out the rest, which comes sooner with every closer centroid found.
Distances are compared as whole numbers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.texts import stored
from playlens.llm.vectors import in_steps, matrix

# Bounds are rounded numbers: they decide only where they differ by more than this share.
SLACK = 1e-9
FAR = np.iinfo(np.int64).max
# Squared distances of points within this range fit a long, up to 64 components.
REACH = 2**27

STATE = "cluster int, second int, upper double, lower double"


def squared(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return ((points - centroid) ** 2).sum(axis=1)


@dataclass
class Centroids:
    """Centroids with what the search needs to know of them: their distances, and how far they last moved."""

    places: np.ndarray
    moved: np.ndarray

    def __post_init__(self):
        self.gaps = np.sqrt(np.array([squared(self.places, place) for place in self.places], dtype=float))
        self.neighbours = [[j for j in np.argsort(gaps, kind="stable") if j != i] for i, gaps in enumerate(self.gaps)]
        self.nearest_gap = np.array([min((self.gaps[i, j] for j in js), default=np.inf)
                                     for i, js in enumerate(self.neighbours)])
        # How far any other centroid moved, for each.
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0) for i in range(len(self.moved))])

    def assign(self, points, cluster, second, upper, lower):
        """Bring the clusters and bounds of ``points`` up to date, in place."""
        upper += self.moved[cluster]
        lower -= self.others_moved[cluster]
        safe = np.maximum(lower, self.nearest_gap[cluster] / 2)
        open_rows = np.flatnonzero(~(upper * (1 + SLACK) < safe))
        own = squared(points[open_rows], self.places[cluster[open_rows]])
        upper[open_rows] = np.sqrt(own)
        still = ~(upper[open_rows] * (1 + SLACK) < safe[open_rows])
        self._search(points, open_rows[still], own[still], cluster, second, upper, lower)

    def _search(self, points, rows, own, cluster, second, upper, lower):
        points = points[rows]
        near, next_ = cluster[rows], second[rows]
        near_far = own
        next_far = np.where(next_ == near, FAR, squared(points, self.places[next_]))
        swap = (next_far < near_far) | ((next_far == near_far) & (next_ < near))
        near, next_ = np.where(swap, next_, near), np.where(swap, near, next_)
        near_far, next_far = np.where(swap, next_far, near_far), np.where(swap, near_far, next_far)
        start, other, start_far = near.copy(), next_.copy(), np.sqrt(near_far)
        for i in np.unique(start):
            left = np.flatnonzero(start == i)
            for j in self.neighbours[i]:
                # A centroid within next_far of the point is within start_far + next_far of where the search starts.
                left = left[self.gaps[i, j] <= (start_far[left] + np.sqrt(next_far[left])) * (1 + SLACK)]
                if not len(left):
                    break
                new = left[other[left] != j]
                far = squared(points[new], self.places[j])
                first = (far < near_far[new]) | ((far == near_far[new]) & (j < near[new]))
                middle = ~first & (far < next_far[new])
                to, by = new[first], far[first]
                next_[to], next_far[to] = near[to], near_far[to]
                near[to], near_far[to] = j, by
                next_[new[middle]], next_far[new[middle]] = j, far[middle]
        cluster[rows], second[rows] = near, next_
        upper[rows], lower[rows] = np.sqrt(near_far), np.sqrt(next_far)


def assigned(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Points with their state brought up to date, and the exact squared distance to their centroid."""
    shared = points.sparkSession.sparkContext.broadcast(centroids)
    width = centroids.places.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = shared.value, matrix(batch["point"], width)
            state = [batch[name].to_numpy(zero_copy_only=False).copy() for name in ("cluster", "second", "upper", "lower")]
            at.assign(x, *state)
            distance = squared(x, at.places[state[0]])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["point"], *map(pa.array, state), pa.array(distance)], schema=pa.schema(
                    [batch.schema.field("id"), batch.schema.field("point"), ("cluster", pa.int32()), ("second", pa.int32()),
                     ("upper", pa.float64()), ("lower", pa.float64()), ("distance", pa.int64())]))

    kind = points.schema["id"].dataType.simpleString()
    return points.mapInArrow(run, f"id {kind}, point array<bigint>, {STATE}, distance bigint")


def moved_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid at the mean of its points, rounded down; one without points stays."""
    count, width = centroids.places.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, width + 1), dtype=np.int64)
        for batch in batches:
            cluster, x = batch["cluster"].to_numpy(), matrix(batch["point"], width)
            for i in np.unique(cluster):
                mine = x[cluster == i]
                totals[i] += np.append(mine.sum(axis=0), len(mine))
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(count), pa.int32()), "totals": list(totals)})

    shares = points.select("cluster", "point").mapInArrow(run, "cluster int, totals array<bigint>")
    sums = np.zeros((count, width + 1), dtype=np.int64)
    for cluster, place, total in (shares.select("cluster", F.posexplode("totals").alias("place", "total"))
                                  .groupBy("cluster", "place").agg(F.sum("total")).collect()):
        sums[cluster, place] = total
    filled = sums[:, -1] > 0
    places = centroids.places.copy()
    places[filled] = sums[filled, :-1] // sums[filled, -1:]
    return Centroids(places, np.sqrt(((places - centroids.places) ** 2).sum(axis=1, dtype=float)))


def cluster_vectors(rows: DataFrame, first: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                    width: int = 64, clusters: int = 16, rounds: int = 3) -> tuple[DataFrame, DataFrame]:
    """Cluster the vectors of a table; returns the clustered vectors and the clusters.

    Vectors take part if they have ``width`` finite components. Components are counted in
    steps of 1/64, rounded down, and within 2**27 steps. The first centroids are the vectors
    with the smallest values of ``first``, an expression over ``id``; fewer vectors than
    ``clusters`` make fewer centroids, and none make empty tables. A vector as near to two centroids goes
    to the one with the smaller number. Repeated rows count as often as they occur.

    The vectors have (id, cluster, distance), where ``distance`` is squared. The clusters, at most
    ``clusters`` rows, have (cluster, centroid, cluster_inertia): the sum of distances, 0 without vectors.
    """
    points = in_steps(rows.where(F.size(vector_column) == width), id_column, vector_column)
    reach = F.lit(REACH)
    points = points.withColumn("point", F.transform("point", lambda c: F.greatest(F.least(c, reach), -reach)))
    start = points.orderBy(first, "point").limit(clusters).collect()
    places = np.array([row["point"] for row in start], dtype=np.int64).reshape(-1, width)
    centroids = Centroids(places, np.zeros(len(places)))
    # Nothing is known yet: every vector stands at the first centroid, with bounds that hold nowhere.
    points = points.selectExpr("id", "point", "0 as cluster", "0 as second", "double('inf') as upper", "0d as lower")
    if start:
        for _ in range(rounds):
            points = stored(assigned(points, centroids).drop("distance"), "clusters")
            centroids = moved_centroids(points, centroids)
        points = assigned(points, centroids)
    else:
        points = points.withColumn("distance", F.lit(0).cast("bigint"))
    points = stored(points.select("id", "cluster", "distance"), "clustered")
    inertia = dict(points.groupBy("cluster").agg(F.sum("distance")).collect())
    table = [(i, place.tolist(), inertia.get(i, 0)) for i, place in enumerate(centroids.places)]
    return points, rows.sparkSession.createDataFrame(table, "cluster int, centroid array<bigint>, cluster_inertia bigint")
