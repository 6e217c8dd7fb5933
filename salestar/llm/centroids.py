"""Exact k-means over vectors of whole numbers that mostly reads one byte a dimension.

Every vector is stored twice: in full, and as the cells in which its components
lie. Cells give an interval for the distance to each centroid, added up from
lookup tables. Where the intervals of two centroids overlap, the full vector is
fetched. So a round reads the cells of all vectors, but in full only those whose
nearest centroid is in doubt or has changed; these move from one sum to another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.session import materialize, materialize_by_key

CELLS = 256
#: Components below this size in both directions keep all distances within 64 bits.
LARGEST = 1 << 26
_ROWS = 4096


def scaled_vectors(embeddings: DataFrame, dimensions: int = 64, scale: int = 1024) -> DataFrame:
    """(vec_id, x): vectors of ``embeddings`` (vec_id, embedding) as whole numbers floor(scale * component).

    Vectors that are NULL, have another number of components or hold NULL, NaN
    or an infinite number are left out. A component of 2^26 or more after scaling is an error.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = embeddings.filter((F.size("embedding") == dimensions) & finite)
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    largest = F.greatest(F.array_max(x), -F.array_min(x))
    checked = F.when(largest < LARGEST, x.cast("array<int>")).otherwise(F.raise_error(F.lit("a vector has a component that is too large")))
    return kept.select("vec_id", checked.alias("x"))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1)


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class CellBounds:
    """Lookup tables of what each cell adds, at least and at most, to the distance from each centroid.

    All distances are taken less that from the middle of the centroids. This
    keeps their order, and narrows the intervals the nearer the centroids are.
    """

    def __init__(self, centroids: np.ndarray, least: np.ndarray, width: np.ndarray) -> None:
        middle = centroids.sum(axis=0) // len(centroids)
        first = (least + np.arange(CELLS)[:, None] * width).T[:, :, None]  # dimension, cell, centroid
        last = first + width[:, None, None] - 1
        slope, level = (centroids - middle).T[:, None, :], (centroids + middle).T[:, None, :]
        ends = slope * (level - 2 * first), slope * (level - 2 * last)
        self.table = np.concatenate([np.minimum(*ends), np.maximum(*ends)], axis=2)

    def nearest(self, cells: np.ndarray) -> np.ndarray:
        """The nearest centroid of each row of cells, or -1 where intervals overlap."""
        sums = np.zeros((len(cells), self.table.shape[2]), np.int64)
        for values, found in zip(self.table, cells.T):
            sums += values[found]
        least, most = np.split(sums, 2, axis=1)
        best = most.argmin(axis=1)
        rivals = (least <= most[np.arange(len(cells)), best][:, None]).sum(axis=1)
        return np.where(rivals == 1, best, -1)


def _moved(vectors: DataFrame, old: np.ndarray | None, new: np.ndarray) -> np.ndarray:
    """What the clusters' counts and sums gain when vectors go from their nearest old centroid to the nearest new one.

    A row for each cluster: the number of vectors, then the sum of each component, as Python integers.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gained = np.zeros((len(new), new.shape[1] + 1), np.int64)
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                x = _matrix(batch["x"].slice(begin, _ROWS))
                rows = np.insert(x, 0, 1, axis=1)
                np.add.at(gained, _distances(x, new).argmin(axis=1), rows)
                if old is not None:
                    np.subtract.at(gained, _distances(x, old).argmin(axis=1), rows)
        cluster, place = np.nonzero(gained)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(gained[cluster, place])], ["cluster", "place", "gain"])

    parts = vectors.select("x").mapInArrow(summed, "cluster bigint, place bigint, gain bigint")
    total = np.zeros((len(new), new.shape[1] + 1), object)
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("gain").cast("decimal(38,0)")).alias("gain")).collect():
        total[row["cluster"], row["place"]] = int(row["gain"])
    return total


def cluster_vectors(vectors: DataFrame, starts: list[list[int]], rounds: int = 10) -> tuple[DataFrame, DataFrame]:
    """Clusters of ``vectors`` (vec_id, x array<int>, all of one length) after ``rounds`` rounds from the given centroids.

    A round gives every vector to its nearest centroid, the first of equals,
    and moves each centroid to the mean of its vectors, rounded down. A centroid
    without vectors stays where it is. Returns (vec_id, cluster, distance) with
    one row for each given row, repeated ones included, and (cluster, centroid).
    """
    spark = vectors.sparkSession
    names = "cluster bigint, centroid array<bigint>"
    if not starts:  # an empty table
        return vectors.selectExpr("vec_id", "cast(null as int) cluster", "cast(null as bigint) distance").limit(0), spark.createDataFrame([], names)
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "x")
    full = materialize_by_key(rows, "vectors", "row")
    centroids = np.array(starts, np.int64)
    size = centroids.shape[1]
    edges = full.agg(*(f(F.col("x")[i]) for f in (F.min, F.max) for i in range(size))).first()
    least = np.array(edges[:size], np.int64)
    width = (np.array(edges[size:], np.int64) - least) // CELLS + 1

    def in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch["x"]) - least) // width).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(map(bytes, cells), pa.binary())], ["row", "cells"])

    cells = materialize(full.select("row", "x").mapInArrow(in_cells, "row bigint, cells binary"), "vector-cells")

    def in_doubt(old: np.ndarray, new: np.ndarray) -> DataFrame:
        """Vectors whose nearest centroid has changed, or may have."""

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            before, now = CellBounds(old, least, width), CellBounds(new, least, width)
            for batch in batches:
                here = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(-1, size)
                was, is_now = before.nearest(here), now.nearest(here)
                yield pa.RecordBatch.from_arrays([batch["row"].filter(pa.array((was != is_now) | (was < 0)))], ["row"])

        return full.join(cells.mapInArrow(found, "row bigint"), "row")

    old, sums = None, np.zeros((len(centroids), size + 1), object)
    for _ in range(rounds):
        sums += _moved(full if old is None else in_doubt(old, centroids), old, centroids)
        means = [s[1:] // s[0] if s[0] else c for s, c in zip(sums, centroids)]
        old, centroids = centroids, np.array(means, np.int64)
        if (old == centroids).all():
            break  # no later round can change anything

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _distances(_matrix(batch["x"]), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(distances.argmin(axis=1).astype(np.int32)), pa.array(distances.min(axis=1))], ["vec_id", "cluster", "distance"]
            )

    found = full.select("vec_id", "x").mapInArrow(assigned, f"vec_id {dict(full.dtypes)['vec_id']}, cluster int, distance bigint")
    return found, spark.createDataFrame(list(enumerate(centroids.tolist())), names)


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the ``embeddings`` table, with each vector's and cluster's part of the inertia."""
    vectors = scaled_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    starts = [row["x"] for row in vectors.orderBy(drawn.asc_nulls_last(), "x").limit(8).collect()]
    found, centroids = cluster_vectors(vectors, starts)
    found = materialize(found, "clusters")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    digests = centroids.select("cluster", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    of_cluster = inertia.join(digests, "cluster").crossJoin(F.broadcast(total))  # a row for each cluster
    return found.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
