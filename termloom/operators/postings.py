"""Postings and term statistics.

Throughout the library, *postings* are flat rows ``(term, doc, tf)``, one per term and document that
contains it. This representation avoids large rows, so operators use it directly where possible. Posting
lists are collected only when the output requires them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.numbers import integer_divide
from termloom.functions.text import has_terms
from termloom.operators.arrangement import SHARD_COLUMN, shard_id
from termloom.operators.tokens import tokenize
from termloom.plans.joins import lookup_join, split_lookup_join
from termloom.plans.unions import union_all
from termloom.plans.workspace import materialize

# Maximum number of postings per term that a single task collects and sorts.
BLOCK_POSTINGS = 100_000

# Target text size for a task that counts the terms of whole documents.
TASK_TEXT_BYTES = 12 << 20

# A row or a line of text cannot exceed 2 GB. This leaves room for the rest of a term's record.
MAX_LIST_BYTES = (2 << 30) - (16 << 20)

# Size of a typed posting list entry in Spark's row format, excluding the document name.
_TYPED_ENTRY_BYTES = 40


def term_frequency(tokens: DataFrame) -> DataFrame:
    """Build postings, where ``tf`` counts a term's occurrences in a document. Counts are pre-aggregated map-side."""
    return tokens.groupBy("term", "doc").agg(F.count("*").alias("tf"))


def partition_documents(
    docs: DataFrame, task_bytes: int = TASK_TEXT_BYTES
) -> list[DataFrame]:
    """Split ``(doc, text)`` rows into DataFrames with disjoint documents, each to be aggregated by document separately.

    The first is partitioned by document into about ``task_bytes`` per task, so counting needs no further shuffle.
    The few documents larger than a quarter of a partition go in a second DataFrame and are not repartitioned.
    """
    lines = docs.select("doc", "text")
    doc_hash = F.xxhash64("doc")
    sizes = materialize(
        lines.groupBy(doc_hash.alias("key")).agg(
            F.sum(F.octet_length("text")).alias("bytes")
        )
    )
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = max(
        total_bytes // task_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    large_doc_hashes = [
        row.key
        for row in sizes.filter(
            F.col("bytes") > total_bytes / num_partitions / 4
        ).collect()
    ]
    small_docs = lines.filter(~doc_hash.isin(large_doc_hashes)).repartition(
        num_partitions, "doc"
    )
    return (
        [small_docs, lines.filter(doc_hash.isin(large_doc_hashes))]
        if large_doc_hashes
        else [small_docs]
    )


def postings_by_document(docs: DataFrame) -> DataFrame:
    """Build the same postings as :func:`term_frequency`, co-located by document.

    This layout takes less storage, and per-document sums or top-k queries reduce to a few rows before the shuffle.
    """
    return union_all(
        term_frequency(tokenize(lines)) for lines in partition_documents(docs)
    )


def join_documents(
    postings: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join materialized postings to ``metadata`` on ``doc``. ``how`` is ``inner``, ``left_semi`` or ``left_anti``."""
    doc_lookup = (
        document_lengths(postings)
        .select("doc", F.col("terms").alias("_terms"))
        .join(metadata, "doc", how)
    )
    return split_lookup_join(
        postings, doc_lookup, ["doc"], "_terms", salt_from=["term"]
    ).drop("_terms")


def term_statistics(postings: DataFrame, **more: Column) -> DataFrame:
    """Compute document frequency ``df``, collection frequency ``cf``, any ``more`` aggregates and ``avg_tf`` per term."""
    aggregates = {"df": F.count("*"), "cf": F.sum("tf"), **more}
    return with_average(
        postings.groupBy("term").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )


def with_average(terms: DataFrame) -> DataFrame:
    """Add ``avg_tf``, the unrounded ``cf / df``; null where ``df`` is 0."""
    return terms.withColumn("avg_tf", F.try_divide("cf", "df"))


def document_frequency(postings: DataFrame) -> DataFrame:
    """Return ``(term, df)``: the exact number of documents that contain each term."""
    return term_statistics(postings).select("term", "df")


def collection_frequency(postings: DataFrame) -> DataFrame:
    """Return ``(term, cf)``: each term's total occurrences in the corpus."""
    return term_statistics(postings).select("term", "cf")


def average_frequency(postings: DataFrame) -> DataFrame:
    """Return ``(term, avg_tf)``: the mean term frequency over only the documents that contain the term."""
    return term_statistics(postings).select("term", "avg_tf")


def document_lengths(postings: DataFrame) -> DataFrame:
    """Return each document's ``length`` in tokens and its number of distinct ``terms``."""
    return postings.groupBy("doc").agg(
        F.sum("tf").alias("length"), F.count("*").alias("terms")
    )


def count_documents(docs: DataFrame) -> int:
    """Count the documents whose text contains at least one term.

    A document's lines are co-located while its postings are spread across partitions, so this shuffles
    far less than counting distinct documents in the postings.
    """
    return docs.filter(has_terms("text")).select("doc").distinct().count()


def split_common_terms(
    postings: DataFrame, max_df: int, terms: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split postings into those of terms in at most ``max_df`` documents and the rest (``None`` if there are none).

    ``terms`` optionally supplies the materialized term statistics for these postings.
    """
    postings = materialize(postings)
    if terms is None:
        # With this few documents no term can exceed max_df. An approximate count avoids shuffling the postings.
        if postings.agg(F.approx_count_distinct("doc")).first()[0] <= max_df / 2:
            return postings, None
        terms = materialize(document_frequency(postings).filter(F.col("df") > max_df))
    common_terms = terms.filter(F.col("df") > max_df).select("term", "df")
    if common_terms.isEmpty():
        return postings, None
    joined = lookup_join(
        postings, common_terms, ["term"], "left", salt_from=["doc"], counted_by="df"
    )
    return joined.filter(F.col("df").isNull()).drop("df"), joined.filter(
        F.col("df").isNotNull()
    ).drop("df")


def aggregate_postings(
    postings: DataFrame,
    entry: Column,
    entry_bytes: Column,
    concatenate: Callable[[Column], Column],
    in_ranges: bool = False,
    terms: DataFrame | None = None,
    block_postings: int = BLOCK_POSTINGS,
    shards: int | None = None,
) -> DataFrame:
    """Aggregate each term's postings, in byte order of ``doc``, into one row ``(term, df, cf, body)``.

    ``entry`` encodes one posting as a string or array of size ``entry_bytes``, and ``concatenate`` merges an array of
    such entries. With ``in_ranges`` the single shuffle range-partitions by term, which a sorted writer can reuse.
    With ``shards`` the rows also include ``SHARD_COLUMN``, and the ranges are ordered by shard, then term.

    A term with more than ``block_postings`` postings is first range-partitioned by ``doc``, so its blocks are sorted
    and concatenated in parallel. One task then only concatenates the finished blocks. Such terms are size-checked
    up front, and one that would not fit in a row raises a ``ValueError`` naming the term.
    """
    null_body = F.lit(None).cast(postings.select(entry).schema[0].dataType)
    posting_defaults = {"df": F.lit(1).cast("long"), "body": null_body}
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("doc", F.coalesce("body", entry).alias("body")))
    )
    aggregates = [
        F.sum("df").alias("df"),
        F.sum("tf").alias("tf"),
        concatenate(sorted_entries["body"]).alias("body"),
    ]

    # A run is a contiguous posting list segment starting at ``doc``: a single posting, or a block with its ``body``.
    regular, skewed = split_common_terms(postings, block_postings, terms)
    runs = regular.select("term", "doc", "tf").withColumns(posting_defaults)
    if skewed is not None:
        _check_posting_list_sizes(skewed, entry_bytes)
        blocks = (
            _assign_blocks(skewed, block_postings)
            .withColumns(posting_defaults)
            .groupBy("term", "block")
        )
        runs = runs.unionByName(
            blocks.agg(F.min("doc").alias("doc"), *aggregates).drop("block")
        )
    keys = ["term"]
    if shards is not None:
        runs = runs.withColumn(SHARD_COLUMN, shard_id("term", shards))
        keys = [SHARD_COLUMN, "term"]
    partitioned = (
        runs.repartitionByRange(*keys) if in_ranges else runs.repartition(*keys)
    )
    return partitioned.groupBy(*keys).agg(*aggregates).withColumnRenamed("tf", "cf")


def _check_posting_list_sizes(postings: DataFrame, entry_bytes: Column) -> None:
    sizes = postings.groupBy("term").agg(F.sum(entry_bytes).alias("bytes"))
    if oversized := sizes.filter(F.col("bytes") > MAX_LIST_BYTES).first():
        raise ValueError(
            f"the postings of term {oversized.term!r} take {oversized.bytes} bytes, more than one row can hold; "
            "write the index as split lines or as a postings table instead"
        )


def _assign_blocks(postings: DataFrame, block_size: int) -> DataFrame:
    """Add a ``block`` ID that increases with term and doc, with at most ``block_size`` postings per block.

    Row IDs are assigned after sorting on a unique key, so a retried task produces the same blocks.
    """
    ordered = (
        postings.select("term", "doc", "tf")
        .repartitionByRange("term", "doc")
        .sortWithinPartitions("term", "doc")
    )
    return ordered.withColumn(
        "block", integer_divide(F.monotonically_increasing_id(), block_size)
    )


def build_posting_lists(
    postings: DataFrame, block_postings: int = BLOCK_POSTINGS
) -> DataFrame:
    """Build the typed index ``(term, df, cf, avg_tf, postings)``, with each full list in byte order of ``doc``.

    A list has to fit in one row. For terms in many millions of documents use ``encode_posting_blocks``.
    """
    entry = F.array(F.struct("doc", "tf"))
    entry_bytes = F.octet_length("doc") + _TYPED_ENTRY_BYTES
    posting_lists = aggregate_postings(
        postings, entry, entry_bytes, F.flatten, block_postings=block_postings
    )
    return with_average(posting_lists).select(
        "term", "df", "cf", "avg_tf", F.col("body").alias("postings")
    )
