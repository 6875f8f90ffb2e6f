"""Exact top-k search by inner product, as a kNN join over Voronoi cells.

An extra coordinate projects all data vectors onto a sphere, where a query's nearest neighbours are
those with the highest inner product. Data and queries are partitioned by their nearest pivot.
Per-cell statistics bound the distance from a cell's queries to their neighbours, which prunes the
candidate data. Only the candidates are shuffled, and each task computes an exact local top-k (Lu,
Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012).

Pruning helps when vectors are clustered. Otherwise, every query block is compared with all data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from fleetpulse.session import staged

# The cell routing table is broadcast and can have up to MAX_PIVOTS**2 rows.
MAX_PIVOTS = 1024

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_ROUTE_SCHEMA = "group int, cell int, min_distance double, blocks int, slices int"

# Distances on the unit sphere have a rounding error below 1e-7. Every bound is relaxed by this.
_DISTANCE_TOLERANCE = 1e-5

_SCORE_BATCH_SIZE = 2**21


def quantize(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding the shorter ones."""
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(squared.clip(0))


@dataclass(frozen=True)
class _SphereProjection:
    """Projects queries and data so that a higher inner product means a smaller distance."""

    dimensions: int
    radius: float

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.dimensions) / max(self.radius, 1)
        return np.column_stack([points, np.sqrt((1 - (points**2).sum(axis=1)).clip(0))])

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.dimensions + 1).astype(np.float64)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    by_id = rows.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return staged(by_id.agg(F.min(col("vector").cast("array<long>")).alias("vector")))


def _compute_vector_stats(rows: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, the maximum number of dimensions and the maximum L2 norm."""
    norm_sq = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return tuple(
        rows.agg(F.count("*"), F.max(size("vector")), sqrt(F.max(norm_sq))).first()
    )


def _assign_cells(
    rows: DataFrame, projection: _SphereProjection, pivots: np.ndarray, is_data: bool
) -> DataFrame:
    """Add the nearest pivot as `cell`, and the `distance` to it."""
    project = projection.data_points if is_data else projection.query_points

    @arrow_udf("cell int, distance double")
    def find_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = _SCORE_BATCH_SIZE // max(pivots.shape)
        for vectors in batches:
            for start in range(0, len(vectors), step):
                distances = _pairwise_distances(
                    project(vectors[start : start + step]), pivots
                )
                nearest = distances.argmin(axis=1).astype(np.int32), distances.min(
                    axis=1
                )
                yield pa.StructArray.from_arrays(
                    list(map(pa.array, nearest)), ["cell", "distance"]
                )

    return staged(
        rows.withColumn("place", find_cell("vector")).select(
            "vec_id", "vector", "place.*"
        )
    )


def _compute_cell_stats(
    rows: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (the maximum distance from its pivot)."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    for cell, count, radius in (
        rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _smallest_pivot_distances(
    data: DataFrame, num_cells: int, count: int
) -> np.ndarray:
    """Return each cell's `count` smallest distances. Spark ranks per task before the shuffle."""
    rank = (
        row_number().over(Window.partitionBy("cell").orderBy("distance")).alias("rank")
    )
    ranked = (
        data.select("cell", rank, "distance").filter(col("rank") <= count).toArrow()
    )
    smallest = np.full((num_cells, count), np.inf)
    smallest[ranked["cell"].to_numpy(), ranked["rank"].to_numpy() - 1] = ranked[
        "distance"
    ].to_numpy()
    return smallest


def _group_query_cells(
    apart: np.ndarray, counts: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Group neighbouring cells up to `block_size` queries. An oversized cell gets its own group."""
    pending = np.flatnonzero(counts)
    while len(pending):
        pending = pending[np.argsort(apart[pending[-1], pending], kind="stable")]
        group_size = max(
            1, np.searchsorted(np.cumsum(counts[pending]), block_size, "right")
        )
        yield pending[:group_size]
        pending = pending[group_size:]


def _plan_routes(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    tile_shape: tuple[int, int],
) -> tuple[list[tuple], list[tuple]]:
    """Build the query and data routes for rows at least `min_distance` from their cell's pivot.

    By the triangle inequality, the `k` nearest rows of a query in cell i lie within `knn_bounds`,
    so a row of cell j can be pruned if it is closer to its pivot than `lower_bounds[i, j]`.
    """
    query_counts, query_radii = _compute_cell_stats(queries, len(pivots))
    data_counts, data_radii = _compute_cell_stats(data, len(pivots))
    smallest = _smallest_pivot_distances(data, len(pivots), k)
    pivot_distances = _pairwise_distances(pivots, pivots)
    pivot_bounds = [
        np.partition(row[:, None] + smallest, k - 1, None)[k - 1]
        for row in pivot_distances
    ]
    knn_bounds = query_radii + pivot_bounds
    lower_bounds = (
        pivot_distances - (query_radii + knn_bounds)[:, None] - _DISTANCE_TOLERANCE
    )

    query_routes, data_routes = [], []
    for group, cells in enumerate(
        _group_query_cells(pivot_distances, query_counts, tile_shape[0])
    ):
        min_distance = lower_bounds[cells].min(axis=0)
        data_cells = np.flatnonzero((data_counts > 0) & (data_radii >= min_distance))
        row_counts = query_counts[cells].sum(), data_counts[data_cells].sum()
        grid = [
            math.ceil(count / max_rows)
            for count, max_rows in zip(row_counts, tile_shape)
        ]
        query_routes += [(group, int(cell), 0.0, *grid) for cell in cells]
        data_routes += [
            (group, int(cell), float(min_distance[cell]), *grid) for cell in data_cells
        ]
    return query_routes, data_routes


def _routed(rows: DataFrame, routes: list[tuple], dealt: str, copied: str) -> DataFrame:
    """Assign rows to a group's tiles: hash-partition along `dealt`, replicate along `copied`."""
    table = pa.table(
        list(zip(*routes)), [field.split()[0] for field in _ROUTE_SCHEMA.split(",")]
    )
    return (
        rows.join(
            broadcast(rows.sparkSession.createDataFrame(table, _ROUTE_SCHEMA)), "cell"
        )
        .filter("distance >= min_distance")
        .withColumn(dealt, pmod(xxhash64("vec_id"), f"{dealt}s").cast("int"))
        .withColumn(copied, explode(sequence(lit(0), col(f"{copied}s") - 1)))
        .select("group", "block", "slice", "vec_id", "vector")
    )


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, k: int, dimensions: int, dtype: type
) -> pa.Table:
    """Return each query's `k` highest scores in one tile, breaking ties by the smaller id."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("vec_id")
        ids = data["vec_id"].to_numpy()
        vectors = _to_padded_matrix(data["vector"], dimensions).astype(dtype)
        k = min(k, len(ids))
        step = max(1, _SCORE_BATCH_SIZE // len(ids))
        for start in range(0, len(queries), step):
            block = queries.slice(start, step)
            scores = (
                _to_padded_matrix(block["vector"], dimensions).astype(dtype) @ vectors.T
            )
            kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
            above = scores > kth_score
            tied = scores == kth_score
            remaining_slots = k - above.sum(axis=1, keepdims=True)
            rows, columns = np.nonzero(
                above | (tied & (tied.cumsum(axis=1) <= remaining_slots))
            )
            top_scores = scores[rows, columns].astype(np.int64)
            results.append(
                np.stack([block["vec_id"].to_numpy()[rows], ids[columns], top_scores])
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = False,
    pivots: int = 256,
    block_queries: int = 8192,
    slice_rows: int = 8192,
) -> DataFrame:
    """Find up to `k` rows of `data` with the highest inner product for each row of `queries`.

    Both have vec_id and an integer `vector`. Returns query_id, rank (1-based), vec_id and score,
    with ties broken by the smaller vec_id. `skip_own_id` excludes the row with the query's id.
    Sampling is only used to choose the pivots. `pivots` and the tile size (`block_queries` by
    `slice_rows`) affect performance but never the result.

    Rows with a null id, vector or component are ignored, and empty input gives an empty result.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded. Raises `ValueError` if scores could overflow 64 bits.
    """
    if k < 1 or not 0 < pivots <= MAX_PIVOTS:
        raise ValueError(f"k must be at least 1 and pivots from 1 to {MAX_PIVOTS}")
    queries = _prepare_vectors(queries)
    data = _prepare_vectors(data)
    counts, dimensions, max_norms = zip(
        _compute_vector_stats(queries), _compute_vector_stats(data)
    )
    if not all(counts):
        return data.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    if math.prod(max_norms) >= 2**63 * (1 - _DISTANCE_TOLERANCE):
        raise ValueError("inner products of these vectors do not fit into 64 bits")
    dtype = np.float64 if math.prod(max_norms) < 2**52 else np.int64
    projection = _SphereProjection(max(dimensions), max_norms[1])
    search_k = k + skip_own_id

    sample = data.orderBy(xxhash64("vec_id")).limit(pivots).toArrow()
    pivot_points = np.unique(projection.data_points(sample["vector"]), axis=0)
    queries = _assign_cells(queries, projection, pivot_points, is_data=False)
    data = _assign_cells(data, projection, pivot_points, is_data=True)
    query_routes, data_routes = _plan_routes(
        queries, data, pivot_points, search_k, (block_queries, slice_rows)
    )

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            tile_queries, tile_data, search_k, projection.dimensions, dtype
        )

    tile_keys = ["group", "block", "slice"]
    candidates = (
        _routed(queries, query_routes, dealt="block", copied="slice")
        .groupBy(tile_keys)
        .cogroup(
            _routed(data, data_routes, dealt="slice", copied="block").groupBy(tile_keys)
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    if skip_own_id:
        candidates = candidates.filter("query_id <> vec_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
