"""Cluster vectors around centroids, with exact distances.

Each vector keeps its distances to a few fixed pivots.  By Ptolemy's inequality,
two of them and a centroid's distances to the same pair of pivots give a lower
bound of the distance between vector and centroid.  Centroids are tried from the
lowest bound up, and one whose bound exceeds the best distance found is never
looked at.  Bounds are rounded down and what survives is compared exactly, so
the clusters are those of a plain search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.vectors import is_finite, matrix, scaled
from marketlens.session import materialize

MOST = 1 << 27  # squared distances of 64 such components still fit 64 bits
ROUNDING = 1e-12  # far above the error of a few operations on doubles


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to the centre in the same row."""
    apart = points.astype(np.int64) - centres
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(points, p[None]) for p in pivots], axis=1).astype(np.float64))


def lower_bounds(to_pivots: np.ndarray, centre_pivots: np.ndarray, between: np.ndarray) -> np.ndarray:
    """No squared distance of a point (row) to a centre (column) is below this.

    Pivots are paired with their successors; ``between`` holds the pairs' distances.
    """
    found = np.zeros((len(to_pivots), len(centre_pivots)))
    for i, apart in enumerate(between):
        j = (i + 1) % len(between)
        if apart:
            one, other = np.outer(to_pivots[:, i], centre_pivots[:, j]), np.outer(to_pivots[:, j], centre_pivots[:, i])
            np.maximum(found, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=found)
    return np.square(found) * (1 - 4 * ROUNDING)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest centre, of equally near ones the first, and the exact squared distance."""
    between = np.sqrt(squared_distances(pivots, np.roll(pivots, -1, axis=0)).astype(np.float64))
    bounds = lower_bounds(to_pivots, pivot_distances(centres, pivots), between)
    order = np.argsort(bounds, axis=1, kind="stable")
    best, cluster = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(centres))
    for centre in order.T:
        rows = np.flatnonzero(bounds[np.arange(len(points)), centre] <= best)
        distance, centre = squared_distances(points[rows], centres[centre[rows]]), centre[rows]
        closer = (distance < best[rows]) | (distance == best[rows]) & (centre < cluster[rows])
        best[rows[closer]], cluster[rows[closer]] = distance[closer], centre[closer]
    return cluster, best


def _stored_points(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with their distances to the pivots, which stay the same through all rounds."""
    def measure(batches):
        for batch in batches:
            apart = pivot_distances(matrix(batch.column("vector"), pivots.shape[1]), pivots)
            lists = pa.ListArray.from_arrays(np.arange(len(apart) + 1, dtype=np.int32) * len(pivots), apart.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "to_pivots"])

    return materialize(vectors.mapInArrow(measure, "vec_id bigint, vector array<int>, to_pivots array<double>"), "points")


def _assigned(batches, centres: np.ndarray, pivots: np.ndarray):
    for batch in batches:
        if batch.num_rows:
            points = matrix(batch.column("vector"))
            to_pivots = batch.column("to_pivots").flatten().to_numpy().reshape(len(points), -1)
            yield batch, points, *nearest(points, to_pivots, centres, pivots)


def _moved(points: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centre replaced by the mean of its points, rounded down; one without points stays."""
    def totals(batches):
        sums = np.zeros((len(centres), centres.shape[1] + 1), np.int64)  # the last column counts
        for _, found, cluster, _ in _assigned(batches, centres, pivots):
            for c in np.unique(cluster):
                own = found[cluster == c]
                sums[c] += np.append(own.sum(0, dtype=np.int64), len(own))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(sums), dtype=np.int32), "sums": sums.tolist()})

    parts = points.mapInArrow(totals, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums"))
    rows = parts.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()  # one per centre and component
    total = {(r.cluster, r.pos): int(r.total) for r in rows}
    size = centres.shape[1]
    return np.array([[total[c, i] // total[c, size] for i in range(size)] if total.get((c, size)) else old.tolist()
                     for c, old in enumerate(centres)], np.int64)


def cluster(embeddings: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster ``vec_id, embedding`` by ``rounds`` rounds of k-means over ``floor(scale * x)``.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``
    for each vector of exactly ``dimensions`` finite components; others give no row.
    Centroids start as the vectors whose ``seed:vec_id`` has the smallest SHA-256.
    With fewer than ``k`` vectors there are fewer clusters.  Repeated rows count
    each time.  Distances are squared; a sum of them beyond 64 bits is NULL.
    """
    spark = embeddings.sparkSession
    kept = embeddings.where(is_finite(F.col("embedding")) & (F.size("embedding") == dimensions)) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding"), scale, MOST).alias("vector"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(name.asc_nulls_last(), "vector").limit(k).collect()
    pivots = centres = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    columns = "vec_id bigint, cluster int, distance bigint"
    if not first:
        return spark.createDataFrame([], columns + ", cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    points = _stored_points(kept, pivots)
    for _ in range(rounds):
        centres = _moved(points, centres, pivots)

    def assign(batches):
        for batch, _, found, distance in _assigned(batches, centres, pivots):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    placed = materialize(points.mapInArrow(assign, columns), "clusters")
    sums = {r.cluster: int(r.total) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    sha = lambda centre: hashlib.sha256(",".join(map(str, centre.tolist())).encode()).hexdigest()
    facts = spark.createDataFrame([(c, fits(total), fits(sum(sums.values())), sha(centres[c])) for c, total in sums.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
