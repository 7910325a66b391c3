"""Unsupervised document clustering and topic modelling.

Both models use every term of every document. Term factors and document factors are both stored as DataFrames.
Term frequencies are log-scaled, so that a few repeated names do not outweigh a document's subject.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.vectors import as_matrix, as_vectors, unit_length
from termloom.operators.latent import gram_matrix, truncated_svd
from termloom.operators.tokens import filter_stopwords
from termloom.operators.weights import unit_vectors
from termloom.plans.ordering import top_per_group
from termloom.plans.sparse import SparseMatrix
from termloom.plans.workspace import materialize, replace_materialized


def cluster_documents(
    postings: DataFrame, shelves: int = 12, seed: int = 1
) -> DataFrame:
    """Return ``(doc, cluster_no)`` from k-means on normalized latent document vectors, with ``k = shelves``.

    Zero-vector documents, whose terms occur in all documents or in no other, share the cluster nearest the origin.
    """
    postings = materialize(postings)
    docs = materialize(postings.select("doc").distinct())
    svd = truncated_svd(
        _sublinear_tfidf_weights(postings, docs.count()),
        shelves,
        tolerance=0.1,
        oversampling=4,
    )
    dim = len(svd.singular_values)
    if shelves < 2 or not dim:
        return docs.withColumn("cluster_no", F.lit(0))

    # Rounding removes floating-point summation noise, so documents with equal counts map to identical points.
    normalized = F.transform(
        unit_length(F.col("vector"), dim), lambda value: F.round(value, 6)
    )
    point = F.when(
        F.exists("vector", lambda value: F.abs(value) > 1e-6), normalized
    ).otherwise(F.lit([0.0] * dim))
    doc_vectors = docs.join(svd.coordinates.toDF("doc", "vector"), "doc", "left")
    points = materialize(
        doc_vectors.select("doc", array_to_vector(point).alias("features"))
    )
    return (
        KMeans(k=shelves, seed=seed, predictionCol="cluster_no")
        .fit(points)
        .transform(points)
        .drop("features")
    )


def learn_topics(
    postings: DataFrame,
    stop_words: DataFrame,
    topics: int = 10,
    terms_per_topic: int = 10,
    steps: int = 8,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Fit topics by non-negative factorisation of the TF-IDF matrix, in ``steps`` passes of alternating least squares.

    Returns ``(topic, rank, term, weight)`` for each topic's top terms, and ``(doc, topic, share)`` for every
    document. A document with no topic weight, such as one with only stop words, gets the corpus-wide distribution.
    """
    postings = materialize(postings)
    docs = materialize(postings.select("doc").distinct())
    # Smooth the IDF by adding one to the document count, so terms that occur in every document keep a small weight.
    weights = _sublinear_tfidf_weights(
        filter_stopwords(postings, stop_words), docs.count() + 1
    )
    init_values = [
        F.pow(F.xxhash64("doc", F.lit(seed), F.lit(topic)) / 2.0**63, 4)
        for topic in range(topics)
    ]
    doc_factors = by_doc = materialize(
        docs.select(F.col("doc").alias("id"), F.array(*init_values).alias("vector"))
    )
    with SparseMatrix(weights, "doc", "term", "weight") as matrix:
        for step in range(steps):
            gram = gram_matrix(doc_factors, topics)
            by_term = replace_materialized(
                by_doc, matrix.transposed_times(doc_factors, topics)
            )
            term_factors = _solve_nonnegative_least_squares(by_term, gram)
            gram, product = gram_matrix(term_factors, topics), matrix.times(
                term_factors, topics
            )
            by_doc = (
                materialize(product)
                if step == steps - 1
                else replace_materialized(by_term, product)
            )
            doc_factors = _solve_nonnegative_least_squares(by_doc, gram)

    term_factors = materialize(term_factors)
    topic_totals = _column_sums(term_factors, topics)
    topic = F.col("topic")
    entries = term_factors.selectExpr(
        "id AS term", "posexplode(vector) AS (topic, weight)"
    ).filter("weight > 0")
    top_terms = top_per_group(
        entries, ["topic"], [F.desc("weight"), "term"], terms_per_topic
    )
    normalized_weight = F.col("weight") / F.lit(topic_totals.tolist())[topic]
    topic_terms = top_terms.select(
        "topic", "rank", "term", normalized_weight.alias("weight")
    )

    corpus_mass = _column_sums(doc_factors, topics) * topic_totals + 1e-12
    masses = [
        F.col("vector")[i] * topic_total
        for i, topic_total in enumerate(topic_totals.tolist())
    ]
    mixture = F.when(
        F.col("total") > 0, F.array(*[mass / F.col("total") for mass in masses])
    )
    shares = F.posexplode(
        mixture.otherwise(F.lit((corpus_mass / corpus_mass.sum()).tolist()))
    ).alias("topic", "share")
    doc_topics = docs.join(doc_factors.toDF("doc", "vector"), "doc", "left").withColumn(
        "total", sum(masses)
    )
    return topic_terms, doc_topics.select("doc", shares)


def _sublinear_tfidf_weights(postings: DataFrame, doc_count: int) -> DataFrame:
    log_scaled = postings.withColumn("tf", F.log1p("tf"))
    return unit_vectors(log_scaled, doc_count, stored=True).select(
        "doc", "term", "weight"
    )


def _solve_nonnegative_least_squares(
    products: DataFrame, gram: np.ndarray, sweeps: int = 30
) -> DataFrame:
    """For each row ``b``, find the ``x >= 0`` that minimises ``x'Gx - 2 b'x`` by coordinate descent."""

    def solve(vectors: pa.Array) -> pa.Array:
        residuals = as_matrix(vectors, len(gram)).T.copy()
        solutions = np.zeros_like(residuals)
        for i in np.flatnonzero(gram.diagonal() > 0).tolist() * sweeps:
            delta = np.maximum(residuals[i] / gram[i, i], -solutions[i])
            solutions[i] += delta
            residuals -= gram[:, i, None] * delta
        return as_vectors(solutions.T)

    return products.withColumn("vector", F.arrow_udf(solve, "array<double>")("vector"))


def _column_sums(rows: DataFrame, dim: int) -> np.ndarray:
    return np.array(
        [
            total or 0.0
            for total in rows.agg(
                *[F.sum(F.col("vector")[i]) for i in range(dim)]
            ).first()
        ]
    )
