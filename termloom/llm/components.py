"""Connected components of linked documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termloom.operators.graphs import connected_components

LINKS_PER_TASK = 1_000_000


def find_linked_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(doc_id, group)`` for every linked document except the one with the smallest ID in its component.

    ``links`` holds materialized ``(doc_id, other_id)`` edges. Each task first contracts a bounded partition of them
    into star graphs, which shortens paths and saves most iterations of the distributed algorithm that follows.
    """
    num_tasks = max(math.ceil(links.count() / links_per_task), 1)
    stars = (
        links.select("doc_id", "other_id")
        .repartition(num_tasks)
        .mapInArrow(_contract_edges, "node long, other long")
    )
    return connected_components(stars).toDF("doc_id", "group")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, node_indices = np.unique(np.hstack(edges), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
    yield pa.record_batch({"node": nodes, "other": nodes[parent]})
