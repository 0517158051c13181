"""Exact integer k-means whose distances come from tables of squared differences.

Vectors become small integers, so a dimension holds few distinct values. For every batch, task
code tabulates the squared difference between each occurring value and each centroid, one
dimension at a time, and adds up what it reads there. Sums stay integers: the result does not
depend on how rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written

#: Components up to this size keep squared distances of 64 components within 64 bits.
LARGEST = 1 << 27


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, steps: int = 64,
              seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` of every usable vector, and the centroids as rows of integers.

    * a vector is usable if it has ``width`` components, none null, infinite or NaN; others are left out;
    * component x becomes ``floor(steps * x)``; one beyond 2**27 in size stops the job;
    * the first centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:id``, or all if
      there are fewer; an empty table has no centroid and no rows;
    * equal distances go to the lower centroid number, and a centroid without vectors stays put;
    * repeated rows and ids count each time; null ids are kept and never chosen as centroids.
    """
    x = F.col(vector_col)
    usable = (F.size(x) == width) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    points = written(vectors.where(usable).select(
        F.col(id_col).alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * steps).cast("int")).alias("point")), "points")
    first = points.where(F.col("id").isNotNull()).orderBy(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "point").limit(k).collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch["point"], width), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    return written(points.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters"), centroids


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    points = column.flatten().to_numpy().reshape(-1, width)
    if len(points) and max(-int(points.min()), int(points.max())) > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST}; use fewer steps")
    return points


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, and the squared distance to it."""
    total = np.zeros((len(points), len(centroids)), np.int64)
    for own, theirs in zip(points.T, centroids.T):
        values, at = np.unique(own, return_inverse=True)
        total += ((values[:, None] - theirs) ** 2)[at]
    if not total.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's vectors. A task sends one row per centroid and dimension."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            own = _matrix(batch["point"], width)
            cluster, _ = nearest(own, centroids)
            for c in np.unique(cluster):
                total[c] += own[cluster == c].sum(axis=0, dtype=np.int64)
            count += np.bincount(cluster, minlength=k)
        cell = np.flatnonzero(np.repeat(count, width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cell), pa.array(total.ravel()[cell]), pa.array(np.repeat(count, width)[cell])],
            ["cell", "total", "n"])

    found = points.select("point").mapInArrow(sums, "cell long, total long, n long").groupBy("cell").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    moved = centroids.copy()
    for r in found:
        moved.flat[r["cell"]] = r["total"] // r["n"]
    return moved
