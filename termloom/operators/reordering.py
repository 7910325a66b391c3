"""Document ID reassignment to reduce gaps in posting lists and improve compression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.numbers import integer_divide
from termloom.operators.postings import document_lengths, join_documents
from termloom.operators.topics import cluster_documents
from termloom.plans.joins import split_lookup_join
from termloom.plans.ordering import with_preceding_aggregates
from termloom.plans.workspace import materialize, temporary_tables

# Approximate maximum number of postings per partition of consecutive documents when computing gaps.
STRETCH_POSTINGS = 2_000_000


def renumber_documents(postings: DataFrame, shelves: int = 12) -> DataFrame:
    """Return ``(doc, old_no, old_cost, new_no, new_cost)``: zero-based IDs in name order, and reassigned IDs.

    A document's cost is the sum of ``log2`` of its gaps in the posting lists of all its terms. Documents are grouped
    into ``shelves`` topic clusters and sorted by cluster, which brings topic words together, then by distinct term
    count, since long documents share the most terms. The sort direction alternates to avoid a jump at cluster
    boundaries. The old IDs are kept unless the new order lowers the total cost.
    """
    with temporary_tables(postings.sparkSession) as retain:
        postings = materialize(postings)
        with temporary_tables(postings.sparkSession) as retain_docs:
            docs = retain_docs(
                document_lengths(postings).join(
                    cluster_documents(postings, shelves), "doc"
                )
            )
        by_size = F.when(F.col("cluster_no") % 2 == 0, -F.col("terms")).otherwise(
            F.col("terms")
        )
        old, new = (
            _number_with_gap_costs(docs, postings, order)
            for order in (["doc"], ["cluster_no", by_size, "doc"])
        )
        best = min(
            old,
            new,
            key=lambda candidate: candidate.agg(F.sum("cost")).first()[0] or 0.0,
        )
        return retain(
            old.toDF("doc", "old_no", "old_cost").join(
                best.toDF("doc", "new_no", "new_cost"), "doc"
            )
        )


def renumber_postings(postings: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return ``(term, doc_no, tf)`` with the reassigned document IDs, sorted by term and ID."""
    numbered = join_documents(
        materialize(postings), doc_ids.selectExpr("doc", "new_no AS doc_no")
    )
    return numbered.select("term", "doc_no", "tf").orderBy("term", "doc_no")


def _number_with_gap_costs(
    docs: DataFrame, postings: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Assign document IDs in the given order and return ``(doc, number, cost)``.

    Postings are shuffled once into document ID ranges (``stretch``), where most gaps are computed and summed. Only each
    term's first and last ID per partition are shuffled again, to compute the gaps across partition boundaries.
    """
    num_postings = docs.agg(F.sum("terms")).first()[0] or 0
    num_partitions = max(
        num_postings // STRETCH_POSTINGS + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    doc_offsets = with_preceding_aggregates(
        docs, [], order, sums={"number": F.lit(1), "start": F.col("terms")}
    )
    partition_id = (
        integer_divide(F.col("start"), num_postings // num_partitions + 1)
        .cast("int")
        .alias("stretch")
    )
    doc_ids = materialize(doc_offsets.select("doc", "number", "terms", partition_id))
    numbered = split_lookup_join(
        postings, doc_ids, ["doc"], "terms", salt_from=["term"]
    )
    entries = numbered.select("term", "stretch", "number").repartitionById(
        num_partitions, "stretch"
    )

    local_window = Window.partitionBy("term", "stretch")
    term_window = Window.partitionBy("term")
    bounds = entries.groupBy("term", "stretch").agg(
        F.min("number").alias("number"), F.max("number").alias("last")
    )
    local_pairs = entries.select(
        "number", F.lag("number").over(local_window.orderBy("number")).alias("previous")
    )
    all_pairs = local_pairs.union(
        bounds.select("number", F.lag("last").over(term_window.orderBy("stretch")))
    )
    cost = F.sum(F.log2(F.coalesce(F.col("number") - F.col("previous"), F.lit(1))))
    costs = all_pairs.groupBy("number").agg(cost.alias("cost"))
    return materialize(
        doc_ids.join(costs, "number", "left").select("doc", "number", "cost")
    )
