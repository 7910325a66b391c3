"""Shared classifier helpers for sampling training data and scoring texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.ordering import top_per_group


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` ids from the ``(doc_id, label)`` rows and return their ``docs`` rows with ``label``.

    Ids are selected by hash, so the sample is reproducible and small enough to broadcast. Null ids and labels other
    than 0 and 1 are dropped. An id with both labels is labelled 1. The sample is deduplicated by text.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )
    return top_per_group(sample, ["text_hash"], ["doc_id"], 1).select(
        *docs.columns, "label"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
