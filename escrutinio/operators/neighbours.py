"""Approximate nearest neighbours among points of other groups, at a fixed cost per point.

Points are sorted along several randomly rotated Z-order curves, and each is compared only with
nearby points on a curve. The sort uses Spark's range partitioning, so dense regions and large sets
of duplicate points are distributed across tasks like any other data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escrutinio.operators.batches import as_matrix, rebatch

_MAX_AXES = 16
_QUERIES_PER_STEP = 128
_POINT_COLUMNS = ["id", "group", "point"]


def _z_order(matrix: np.ndarray) -> np.ndarray:
    """Encode points in the unit cube as Z-order byte keys by interleaving the top 24 bits of each coordinate."""
    quantized = (matrix * 2**32).astype(">u4")
    bits = np.unpackbits(
        quantized.view(np.uint8).reshape(*quantized.shape, 4)[:, :, :3], axis=2
    )
    return np.packbits(bits.transpose(0, 2, 1).reshape(len(matrix), -1), axis=1)


def _curve_keys(n_dims: int, n_curves: int, seed: int) -> Column:
    """Build one binary sort key per curve for a `point` in the unit ball: the curve index, then the Z-order key."""
    rng = np.random.default_rng(seed)
    axes = [
        np.linalg.qr(rng.normal(size=(n_dims, min(n_dims, _MAX_AXES))))[0]
        for _ in range(n_curves)
    ]
    shifts = rng.uniform(1, 3, size=(n_curves, axes[0].shape[1]))

    def encode_keys(points: pa.Array) -> pa.Array:
        matrix = as_matrix(points)
        z_keys = (
            _z_order((matrix @ axes[curve] + shifts[curve]) / 4)
            for curve in range(n_curves)
        )
        packed = np.stack(
            [np.insert(key, 0, curve, axis=1) for curve, key in enumerate(z_keys)],
            axis=1,
        )
        buffers = [None, pa.py_buffer(packed.tobytes())]
        flat = pa.Array.from_buffers(
            pa.binary(packed.shape[2]), len(matrix) * n_curves, buffers
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1, dtype=np.int32) * n_curves,
            flat.cast(pa.binary()),
        )

    return F.arrow_udf(encode_keys, "array<binary>")("point")


def _cap_duplicate_points(matrix: np.ndarray, groups: np.ndarray, k: int) -> np.ndarray:
    """Return indices of sorted points, dropping a group's duplicates beyond `k` as they only fill the search window."""
    keep_mask = np.ones(len(matrix), bool)
    keep_mask[k:] = (groups[k:] != groups[:-k]) | (matrix[k:] != matrix[:-k]).any(
        axis=1
    )
    return np.flatnonzero(keep_mask)


def _search_neighbours(
    batch: pa.Table, fallback: pa.Table, k: int, reach: int
) -> pa.Table:
    """Find the `k` nearest neighbours of each point in a sorted batch, among `reach` points per side and `fallback`."""
    points = pa.concat_tables([batch, fallback.cast(batch.schema)]).combine_chunks()
    matrix = as_matrix(points["point"])
    ids, groups = (
        points[name].chunk(0).dictionary_encode().indices.to_numpy()
        for name in ("id", "group")
    )
    candidates = _cap_duplicate_points(matrix[: len(batch)], groups[: len(batch)], k)
    fallback_idx = np.arange(len(batch), len(points))

    def find_nearest(queries: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        """Return index pairs matching each query to its `k` nearest in the surrounding window of `candidate_idx`."""
        window_size = 2 * reach + _QUERIES_PER_STEP
        start = max(
            0,
            min(
                np.searchsorted(candidate_idx, queries[0]) - reach,
                len(candidate_idx) - window_size,
            ),
        )
        window_idx = np.concatenate(
            [candidate_idx[start : start + window_size], fallback_idx]
        )
        window_idx = window_idx[np.unique(ids[window_idx], return_index=True)[1]]
        query_vectors = matrix[queries] - matrix[queries[0]]
        target_vectors = matrix[window_idx] - matrix[queries[0]]
        # Squared distances minus a per-query constant, which is sufficient for ranking.
        scores = (target_vectors**2).sum(axis=1) - 2 * query_vectors @ target_vectors.T
        scores[groups[queries, None] == groups[window_idx]] = np.inf
        top_k = window_idx[
            np.argpartition(scores, min(k, len(window_idx)) - 1, axis=1)[:, :k]
        ]
        return np.stack([np.repeat(queries, top_k.shape[1]), top_k.ravel()])

    pair_chunks = []
    for start in range(0, len(batch), _QUERIES_PER_STEP):
        queries = np.arange(start, min(start + _QUERIES_PER_STEP, len(batch)))
        # If one group dominates this curve segment, exclude its own points so its search window reaches other groups.
        dominant_group = np.sort(groups[queries])[len(queries) // 2]
        is_dominant = groups[queries] == dominant_group
        if 2 * is_dominant.sum() > len(queries):
            pair_chunks.append(
                find_nearest(
                    queries[is_dominant],
                    candidates[groups[candidates] != dominant_group],
                )
            )
            queries = queries[~is_dominant]
        if len(queries):
            pair_chunks.append(find_nearest(queries, candidates))
    pairs = np.concatenate(pair_chunks, axis=1)
    src, dst = pairs[:, groups[pairs[0]] != groups[pairs[1]]]
    distances = np.sqrt(((matrix[src] - matrix[dst]) ** 2).sum(axis=1))
    return pa.table(
        {
            "id": points["id"].take(src),
            "neighbour": points["id"].take(dst),
            "distance": distances,
        }
    )


def _fallback_points(points: DataFrame, k: int) -> pa.Table:
    """Collect up to 2k points, at most k per group, so each point gets k neighbours from other groups if k exist."""
    rank_in_group = F.row_number().over(Window.partitionBy("group").orderBy("id"))
    fallback = (
        points.withColumn("n", rank_in_group)
        .filter(F.col("n") <= k)
        .orderBy("id")
        .limit(2 * k)
    )
    return fallback.select(*_POINT_COLUMNS).toArrow()


def nearest_in_other_groups(
    points: DataFrame,
    k: int,
    n_curves: int = 8,
    reach: int = 512,
    seed: int = 1,
    points_per_slab: int = 100_000,
) -> DataFrame:
    """Find `k` approximate nearest neighbours per `id` outside its `group`: `nearness` (rank), `neighbour`, `distance`.

    Each `point` must lie in the unit ball. `points` should be materialized, as it is read more than once.
    Distances are exact; increasing `n_curves` or `reach` improves recall.
    """
    fallback = _fallback_points(points, k)
    n_dims = len(fallback["point"][0]) if len(fallback) else 1
    keyed_points = points.withColumn(
        "key", F.explode(_curve_keys(n_dims, n_curves, seed))
    )
    sorted_points = keyed_points.repartitionByRange(
        "key", "group", "id"
    ).sortWithinPartitions("key", "group", "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, points_per_slab):
            yield from _search_neighbours(batch, fallback, k, reach).to_batches()

    pairs = sorted_points.select(*_POINT_COLUMNS).mapInArrow(
        search, "id string, neighbour string, distance double"
    )
    top_k = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "neighbour"))), 1, k
    )
    ranked = (
        pairs.groupBy("id")
        .agg(top_k.alias("closest"))
        .select("id", F.posexplode("closest"))
    )
    return ranked.selectExpr(
        "id", "pos + 1 AS nearness", "col.neighbour", "col.distance"
    )
