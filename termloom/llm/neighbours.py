"""Approximate nearest neighbour search by cosine similarity, using 2-stable random projections (Sun et al., 2014).

Unit vectors are projected onto a few Gaussian directions. A pair's projected squared distance is its true squared
distance times a chi-square variable. Candidates are verified in order of projected distance, and the search stops
once any vector closer than the current k-th neighbour would already have been seen with the given confidence.

The projected points are indexed by a kd-tree. Its top levels partition them into *cells*, and each task builds the
subtree for one cell. A query searches its home cell first, then only the cells within its distance bound.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.kd_tree import KdTree, squared_box_distances, assign_leaves
from termloom.plans.ordering import top_per_group
from termloom.plans.workspace import materialize, temporary_tables

LEAF_SIZE = 64

# Squared distance between opposite unit vectors, used as the initial search bound.
_MAX_SQUARED_DISTANCE = 4.0

# Floating-point tolerance, so that vectors tied with the k-th neighbour are also verified.
_EPSILON = 1e-12

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    confidence: float = 0.97,
    num_projections: int = 12,
    cell_rows: int = 8192,
    block_queries: int = 2048,
    sample_rows: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` by cosine similarity as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Expected recall is about ``confidence``,
    scores are exact, and ties go to the smaller id. A query is not compared with its own id or with vectors of another
    dimension. Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or non-finite
    value. Duplicate ids are deduplicated by keeping the minimum vector. If either input is empty, so is the result.

    The top-level splits are fitted on at most ``sample_rows`` points, but every row is indexed. Each task gets at most
    about ``cell_rows`` vectors and ``block_queries`` queries: skewed cells, e.g. from duplicates, are salted by id.
    """
    if (
        min(k, num_projections, cell_rows, block_queries, sample_rows) < 1
        or not 0 < confidence < 1
    ):
        raise ValueError(
            "all sizes must be positive, and the confidence between 0 and 1"
        )
    bound_factor = chi_square_quantile(confidence, num_projections)
    rank_order = [F.desc("score"), "vec_id"]
    with temporary_tables(vectors.sparkSession) as keep_result:
        points = materialize(_project_embeddings(vectors, num_projections, seed))
        splits = _fit_top_level_splits(points, cell_rows, sample_rows)

        @F.arrow_udf("long")
        def assign_cell(coordinates: pa.Array) -> pa.Array:
            return pa.array(assign_leaves(splits, _to_matrix(coordinates)))

        points = points.withColumn("cell", assign_cell("point"))
        bounding_box = [
            F.array(*[agg(F.col("point")[axis]) for axis in range(num_projections)])
            for agg in (F.min, F.max)
        ]
        cells = (
            points.groupBy("cell")
            .agg(F.ceil(F.count("*") / cell_rows), *bounding_box)
            .toDF("cell", "parts", "low", "high")
        )
        cells = materialize(cells)

        query_points = materialize(
            _project_embeddings(queries, num_projections, seed).withColumn(
                "cell", assign_cell("point")
            )
        )
        home_matches = _search_cells(
            points,
            cells,
            query_points.withColumn("bound", F.lit(_MAX_SQUARED_DISTANCE)),
            k,
            bound_factor,
            block_queries,
        )
        home_matches = materialize(
            top_per_group(home_matches, ["query_id"], rank_order, k)
        )

        bounds = home_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "2 - 2 * score AS bound"
        )
        bounded_queries = query_points.join(bounds, "vec_id", "left").fillna(
            {"bound": _MAX_SQUARED_DISTANCE}
        )
        probes = materialize(
            bounded_queries.withColumn(
                "cell", _find_candidate_cells(cells.toArrow(), bound_factor)
            )
        )
        other_matches = _search_cells(
            points,
            cells,
            probes.withColumn("cell", F.explode("cell")),
            k,
            bound_factor,
            block_queries,
        )
        neighbours = top_per_group(
            home_matches.drop("rank").union(other_matches), ["query_id"], rank_order, k
        )
        return keep_result(neighbours.select("query_id", "rank", "vec_id", "score"))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute a chi-square quantile by bisection on the power series of the CDF."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 60))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 200
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class CellIndex:
    """A kd-tree index over the projections of one task's vectors, which all have the same dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray):
        self._ids = ids
        self._vectors = _rescale_vectors(vectors)
        self._tree = KdTree(points, LEAF_SIZE)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self.verified = 0

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        point: np.ndarray,
        k: int,
        bound: float,
        bound_factor: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and cosine similarities, stopping at a projected distance over ``bound_factor * bound``.

        Distances are squared. ``bound`` starts as the distance to the k-th neighbour found in other cells.
        """
        vector = _rescale_vectors(vector)
        norm = np.linalg.norm(vector)
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for candidates, distances in self._tree.neighbours(point):
            in_range = distances <= bound_factor * (bound + _EPSILON)
            candidates = candidates[in_range & (self._ids[candidates] != query_id)]
            self.verified += len(candidates)
            similarities = np.einsum("ij,j->i", self._vectors[candidates], vector) / (
                self._norms[candidates] * norm
            )
            within_bound = 2 - 2 * similarities <= bound + _EPSILON
            ids = np.append(ids, self._ids[candidates[within_bound]])
            scores = np.append(scores, similarities[within_bound])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(top_k) == k:
                bound = min(bound, 2 - 2 * scores[-1])
            if not in_range[-1]:
                break
        return ids, scores


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1 if len(lists) else 1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by a power of two to avoid overflow or underflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _project_embeddings(df: DataFrame, num_projections: int, seed: int) -> DataFrame:
    """Drop invalid rows, deduplicate by id and project the embeddings, returning ``(vec_id, embedding, point)``."""

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        points = np.empty((len(embeddings), num_projections))
        for dim in np.unique(dims):
            vectors = _rescale_vectors(_to_matrix(embeddings.filter(dims == dim)))
            directions = np.random.default_rng(seed).standard_normal(
                (dim, num_projections)
            )
            points[dims == dim] = (
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ directions
            )
        return pa.FixedSizeListArray.from_arrays(points.ravel(), num_projections).cast(
            pa.list_(pa.float64())
        )

    embedding = F.col("embedding").cast("array<double>")
    is_valid = F.forall(embedding, lambda x: F.abs(x) < math.inf) & F.exists(
        embedding, lambda x: x != 0
    )
    valid_rows = df.filter(F.col("vec_id").isNotNull() & is_valid)
    deduplicated = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(embedding).alias("embedding")
    )
    return deduplicated.withColumn("point", project("embedding"))


def _fit_top_level_splits(
    points: DataFrame, cell_rows: int, sample_rows: int
) -> np.ndarray:
    """Fit kd-tree splits on a sample so each leaf covers about ``cell_rows`` rows (minimum leaf size: 16 samples)."""
    row_count = points.count()
    sampled_points = points.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(row_count, 1))) < sample_rows
    )
    sample = _to_matrix(
        sampled_points.orderBy("vec_id")
        .select("point")
        .limit(sample_rows)
        .toArrow()["point"]
    )
    return (
        KdTree(sample, max(len(sample) * cell_rows // row_count, 16)).splits
        if len(sample)
        else np.zeros((1, 2))
    )


def _find_candidate_cells(cells: pa.Table, bound_factor: float) -> Column:
    """Return the cells whose bounding box is within each query's search radius, excluding its home cell."""
    cell_ids = cells["cell"].to_numpy()
    lows = _to_matrix(cells["low"])
    highs = _to_matrix(cells["high"])

    @F.arrow_udf("array<long>")
    def find_cells_in_range(
        points: pa.Array, bounds: pa.Array, home_cells: pa.Array
    ) -> pa.Array:
        candidates = [
            cell_ids[
                (
                    squared_box_distances(point, lows, highs)
                    <= bound_factor * (bound + _EPSILON)
                )
                & (cell_ids != home_cell)
            ]
            for point, bound, home_cell in zip(
                _to_matrix(points), bounds.to_numpy(), home_cells.to_numpy()
            )
        ]
        return pa.array(candidates, pa.list_(pa.int64()))

    return find_cells_in_range("point", "bound", "cell")


def _search_cells(
    points: DataFrame,
    cells: DataFrame,
    probes: DataFrame,
    k: int,
    bound_factor: float,
    block_queries: int,
) -> DataFrame:
    """Return each query's top ``k`` from every partition of the cells it probes.

    The sample size limits the number of cells, so the cell layout is small enough to broadcast.
    """
    block_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / block_queries).alias("blocks")
    )
    layout = F.broadcast(
        materialize(block_counts.join(cells.select("cell", "parts"), "cell"))
    )

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
        salted = df.join(layout, "cell").withColumns(
            {
                "length": F.size("embedding"),
                salt_col: F.pmod(F.xxhash64("vec_id"), salt_col),
            }
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated.groupBy("cell", "length", "parts", "blocks")

    def search_partition(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return _RESULT_SCHEMA.empty_table()
        candidates = candidates.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        index = CellIndex(
            candidates["vec_id"].to_numpy(),
            _to_matrix(candidates["embedding"]),
            _to_matrix(candidates["point"]),
        )
        query_rows = zip(
            query_ids,
            _to_matrix(queries["embedding"]),
            _to_matrix(queries["point"]),
            queries["bound"].to_numpy(),
        )
        results = [
            index.search(query_id, vector, point, k, bound, bound_factor)
            for query_id, vector, point, bound in query_rows
        ]
        result_query_ids = np.repeat(query_ids, [len(ids) for ids, _ in results])
        return pa.table(
            [result_query_ids, *map(np.concatenate, zip(*results))],
            schema=_RESULT_SCHEMA,
        )

    cogrouped = salt_and_group(points, "parts", "blocks").cogroup(
        salt_and_group(probes, "blocks", "parts")
    )
    return cogrouped.applyInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
