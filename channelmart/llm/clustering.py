"""k-means over integer-quantized embeddings, deterministic across partitioning and task retries.

Each vector is projected onto a simplex of pivots once and stored with its apex. Each iteration
scans that table once, using the apexes to prune most centroids; see ``simplex``. Vectors are never
shuffled: each task emits one partial sum per cluster, regardless of cluster size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.llm.batches import from_byte_buffer, to_byte_buffer
from channelmart.llm.columns import nested_literal
from channelmart.llm.simplex import Simplex, to_exact_dtype, find_nearest_centroids
from channelmart.llm.vectors import to_matrix
from channelmart.session import materialize

_CANDIDATES_PER_PIVOT = 8
_BOUNDS_PER_BATCH = 2**21
_INT64_LIMIT = 2**63


@dataclass(frozen=True)
class KMeans:
    """Settings for k-means clustering. The number of ``pivots`` affects only performance."""

    dimensions: int
    clusters: int = 8
    iterations: int = 10
    scale: int = 1024  # Each component x is quantized to floor(scale * x).
    seed: int = 0
    pivots: int = 24

    def __post_init__(self) -> None:
        if min(self.dimensions, self.clusters, self.scale, self.pivots) < 1:
            raise ValueError("dimensions, clusters, scale and pivots must be positive")


@dataclass(frozen=True)
class Clustering:
    """The final centroids, and each vector's ``vec_id``, ``cluster`` and squared ``distance``."""

    centroids: list[list[int]]
    members: DataFrame

    def with_inertia(self) -> DataFrame:
        """Return ``members`` with per-cluster and total inertia, each null on bigint overflow."""
        distance = F.coalesce(
            F.col("distance").cast("decimal(20,0)"), F.expr(str(_INT64_LIMIT))
        )
        sums = dict(self.members.groupBy("cluster").agg(F.sum(distance)).collect())
        inertias = [
            int(sums.get(cluster_id, 0)) for cluster_id in range(len(self.centroids))
        ]
        *cluster_inertias, total_inertia = _as_longs([*inertias, sum(inertias)])
        return self.members.withColumns(
            {
                "cluster_inertia": nested_literal(cluster_inertias, "array<bigint>")[
                    F.col("cluster")
                ],
                "inertia": F.lit(total_inertia).cast("bigint"),
            }
        )


def cluster_vectors(embeddings_df: DataFrame, settings: KMeans) -> Clustering:
    """Cluster rows of ``vec_id`` and ``embedding`` by squared Euclidean distance.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns vectors to the nearest centroid, breaking ties by lowest cluster ID, and
    updates each non-empty cluster's centroid to its floored mean. A final assignment pass follows.

    Vectors are skipped if they are null, have the wrong dimension, or contain a component that is
    null, non-finite or overflows int64 after scaling. Arithmetic is exact, and distances that
    overflow int64 are reported as null. Rows and IDs are not deduplicated; rows with a null ID are
    chosen last as initial centroids. Fewer vectors than clusters gives fewer centroids, and no
    valid vectors gives an empty result. Other columns are ignored.
    """
    points_df = _scale_embeddings(embeddings_df, settings)
    sample_key = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    sample_size = max(settings.clusters, settings.pivots * _CANDIDATES_PER_PIVOT)
    sorted_df = points_df.withColumn("draw", sample_key).orderBy(
        F.asc_nulls_last("draw"), "scaled"
    )
    sample = _floor_to_int64([row.scaled for row in sorted_df.take(sample_size)])
    if not len(sample):
        empty_df = points_df.limit(0).selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance"
        )
        return Clustering([], empty_df)

    simplex = Simplex(sample, settings.pivots)
    projected_df = materialize(_project(points_df, simplex, settings.dimensions))
    centroids = sample[: settings.clusters]
    for _ in range(settings.iterations):
        prev_centroids = centroids
        centroids = _update_centroids(projected_df, simplex, centroids)
        if np.array_equal(prev_centroids, centroids):
            break
    return Clustering(
        centroids.tolist(),
        materialize(_assign_clusters(projected_df, simplex, centroids)),
    )


def _scale_embeddings(embeddings_df: DataFrame, settings: KMeans) -> DataFrame:
    def scale_component(component: Column) -> Column:
        return component.cast("double") * settings.scale

    fits_int64 = F.forall(
        "embedding", lambda x: F.abs(scale_component(x)) < float(_INT64_LIMIT)
    )
    valid_df = embeddings_df.filter(
        (F.size("embedding") == settings.dimensions) & fits_int64
    )
    return valid_df.select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", scale_component).alias("scaled"),
    )


def _floor_to_int64(values: Iterable) -> np.ndarray:
    return np.floor(values).astype(np.int64)


def _project(points_df: DataFrame, simplex: Simplex, dimensions: int) -> DataFrame:
    """Encode each quantized point and its apex as binary, so later scans avoid array decoding."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _floor_to_int64(to_matrix(batch["scaled"], dimensions))
            columns = [
                batch["vec_id"],
                _pack_matrix(matrix),
                _pack_matrix(simplex.apexes(matrix)),
            ]
            yield pa.record_batch(columns, ["vec_id", "point", "apex"])

    return points_df.mapInArrow(
        project_batches, "vec_id bigint, point binary, apex binary"
    )


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return from_byte_buffer(matrix.ravel().view(np.uint8), offsets).cast(pa.binary())


def _unpack_matrix(packed_rows: pa.Array, dtype: type) -> np.ndarray:
    return to_byte_buffer(packed_rows)[0].view(dtype).reshape(len(packed_rows), -1)


def _assign_batches(
    batches: Iterable[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of the projected table with their points, cluster IDs and distances."""
    centroid_apexes = simplex.apexes(centroids)
    step = max(_BOUNDS_PER_BATCH // len(centroids), 1)
    for batch in batches:
        for chunk in (
            batch[start : start + step] for start in range(0, len(batch), step)
        ):
            points = _unpack_matrix(chunk["point"], np.int64)
            bounds = simplex.bounds(
                _unpack_matrix(chunk["apex"], np.float64), centroid_apexes
            )
            yield chunk, points, *find_nearest_centroids(points, centroids, *bounds)


def _update_centroids(
    projected_df: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, object)
        sizes = np.zeros(len(centroids), np.int64)
        for _, points, cluster_ids, _ in _assign_batches(batches, simplex, centroids):
            order = np.argsort(cluster_ids)
            unique_ids, starts = np.unique(cluster_ids[order], return_index=True)
            sums[unique_ids] += np.add.reduceat(
                to_exact_dtype(points[order]), starts
            ).astype(object)
            sizes += np.bincount(cluster_ids, minlength=len(sizes))
        nonempty_ids = np.flatnonzero(sizes)
        totals = pa.array(sums[nonempty_ids].tolist(), pa.list_(pa.decimal128(38, 0)))
        yield pa.record_batch(
            [nonempty_ids, sizes[nonempty_ids], totals], ["cluster", "size", "sums"]
        )

    partials_df = projected_df.drop("vec_id").mapInArrow(
        compute_partial_sums, "cluster bigint, size bigint, sums array<decimal(38,0)>"
    )
    components_df = partials_df.select(
        "cluster", "size", F.posexplode("sums").alias("axis", "sum")
    )
    totals_df = components_df.groupBy("cluster", "axis").agg(
        F.sum("sum"), F.sum("size")
    )
    new_centroids = centroids.copy()
    for cluster_id, axis, total, size in totals_df.collect():
        new_centroids[cluster_id, axis] = int(total) // size
    return new_centroids


def _assign_clusters(
    projected_df: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, cluster_ids, distances in _assign_batches(
            batches, simplex, centroids
        ):
            distance_array = pa.array(_as_longs(distances.tolist()), pa.int64())
            columns = [chunk["vec_id"], cluster_ids.astype(np.int32), distance_array]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    return projected_df.mapInArrow(
        assign, "vec_id bigint, cluster int, distance bigint"
    )


def _as_longs(values: Iterable[int]) -> list[int | None]:
    return [value if value < _INT64_LIMIT else None for value in values]
