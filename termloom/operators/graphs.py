"""Graph algorithms over terms and documents.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a lost executor to one
iteration. The previous iteration's data is then released.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import lookup_join
from termloom.plans.sparse import SparseMatrix
from termloom.plans.workspace import materialize, release, temporary_tables


def rank_central_terms(
    neighbours: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.008,
    max_iterations: int = 100,
) -> DataFrame:
    """Compute weighted PageRank as ``(term, neighbours, score)`` over the symmetric edges from ``count_neighbours``.

    The graph is undirected, so the iteration matrix has real eigenvalues and Chebyshev acceleration
    applies; it needs about a third as many iterations as plain power iteration. The loop ends once the
    residual guarantees that every score is within the relative ``tolerance``.
    """
    edges = materialize(neighbours)
    degrees = [F.count("*").alias("neighbours"), F.sum("together").alias("weight")]
    terms = materialize(edges.groupBy(F.col("term").alias("id")).agg(*degrees))
    num_terms, total_weight = terms.agg(F.count("*"), F.sum("weight")).first()
    restart = (1 - damping) / max(num_terms, 1)
    # Error reduction factor per iteration, used to defer the costly convergence check until it is likely to pass.
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    score, weight = F.col("score"), F.col("weight")
    state = terms.withColumn(
        "score", restart + damping * weight / total_weight
    ).withColumn("previous", score)

    with SparseMatrix(edges, "term", "neighbour", "together") as matrix:
        momentum, next_check, checkpoints = 1.0, 0, []
        for iteration in range(max_iterations):
            contribs = matrix.times(
                state.withColumn("vector", F.array(score / weight)), 1
            )
            state = materialize(
                state.join(contribs, "id")
                .withColumn("update", restart + damping * F.col("vector")[0])
                .drop("vector")
            )
            release(*checkpoints)
            checkpoints = [state]
            if iteration >= next_check:
                error = _relative_error_bound(state, restart, damping)
                if error <= tolerance:
                    return state.select(
                        F.col("id").alias("term"),
                        "neighbours",
                        F.col("update").alias("score"),
                    )
                next_check = iteration + math.log(tolerance / error, convergence_rate)
            extrapolated = F.col("previous") + momentum * (
                F.col("update") - F.col("previous")
            )
            state = state.withColumns({"score": extrapolated, "previous": score})
            momentum = 1 / (1 - damping**2 * (0.5 if iteration == 0 else momentum / 4))
    raise RuntimeError(f"centrality did not converge in {max_iterations} steps")


def _relative_error_bound(state: DataFrame, restart: float, damping: float) -> float:
    """Return an upper bound on the relative error of every score.

    A uniform residual of ``e * restart`` gives an error of ``e`` times the true scores. A residual of
    ``e * (1 - damping) * min_ratio * weight`` gives an error of ``e * min_ratio * weight``, which is at most ``e``
    times the score if ``min_ratio`` is the minimum score-to-weight ratio. Residuals within the sum of the two
    therefore give a relative error of at most ``2 * e``.
    """
    min_ratio = state.agg(
        F.greatest(F.min(F.col("score") / F.col("weight")), F.lit(0.0))
    ).scalar()
    residual_scale = restart + (1 - damping) * min_ratio * F.col("weight")
    residuals = state.select(
        (F.abs(F.col("update") - F.col("score")) / residual_scale).alias("residual")
    )
    return 2 * (residuals.agg(F.max("residual")).first()[0] or 0.0)


def group_linked_documents(
    postings: DataFrame, max_df: int = 10, min_tf: int = 3
) -> DataFrame:
    """Return ``(doc, group_doc, group_size)`` for the connected components of documents linked by rare terms.

    Two documents are linked if a term in at most ``max_df`` documents occurs at least ``min_tf`` times in each.
    A term links its documents only to the smallest ``doc``, which gives the same components as linking all pairs.
    """
    postings = materialize(postings)
    meets_min_tf = F.col("tf") >= min_tf
    terms = postings.groupBy("term").agg(
        F.count("*").alias("df"), F.count_if(meets_min_tf).alias("users")
    )
    linking_terms = terms.filter((F.col("df") <= max_df) & (F.col("users") > 1)).select(
        "term"
    )
    linking_postings = lookup_join(
        postings.filter(meets_min_tf), linking_terms, ["term"], "left_semi"
    )
    docs_by_term = linking_postings.groupBy("term").agg(
        F.collect_list("doc").alias("docs")
    )
    edges = docs_by_term.select(
        F.explode("docs").alias("node"), F.array_min("docs").alias("other")
    )

    components = connected_components(edges).toDF("doc", "root")
    docs = postings.select("doc").distinct().join(components, "doc", "left")
    groups = materialize(
        docs.select("doc", F.coalesce("root", "doc").alias("group_doc"))
    )
    sizes = groups.groupBy("group_doc").agg(F.count("*").alias("group_size"))
    return lookup_join(groups, sizes, ["group_doc"]).select(
        "doc", "group_doc", "group_size"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the ``(node, other)`` edges. A root is its component's minimum.

    Uses the large-star, small-star algorithm of Kiveris et al. (2014), whose iteration count is logarithmic
    in path length. Each node's minimum neighbour is computed by an aggregation and joined back, so no task
    collects the adjacency list of a high-degree node.
    """
    edges = materialize(_orient_edges(input_edges, F.col("node"), F.col("other")))
    while not _is_forest_of_stars(edges):
        with temporary_tables(input_edges.sparkSession) as retain:
            previous_edges, edges = edges, retain(_run_star_contraction_step(edges))
        release(previous_edges)
    return edges.toDF("node", "root")


def _run_star_contraction_step(edges: DataFrame) -> DataFrame:
    """Run large-star then small-star: link each node's larger, then smaller, neighbours to its neighbourhood minimum."""
    node = F.col("node")
    other = F.col("other")
    degree = F.count("*").alias("degree")
    symmetric_edges = edges.unionByName(edges.toDF("other", "node"))
    minima = symmetric_edges.groupBy("node").agg(
        F.min(F.least(node, other)).alias("least"), degree
    )
    larger_neighbours = lookup_join(
        edges.toDF("other", "node"), minima, ["node"], counted_by="degree"
    )
    edges = materialize(_orient_edges(larger_neighbours, other, F.col("least")))

    minima = materialize(edges.groupBy("node").agg(F.min(other).alias("least"), degree))
    smaller_neighbours = lookup_join(
        edges, minima, ["node"], counted_by="degree"
    ).select(other.alias("node"), "least")
    return _orient_edges(
        smaller_neighbours.unionByName(minima.drop("degree")), node, F.col("least")
    )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Direct each edge from its larger endpoint to its smaller one, dropping self-loops and duplicates."""
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")]
    return edges.filter(src != dst).select(*endpoints).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
