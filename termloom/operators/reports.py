"""Render postings as text records for output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.layouts import (
    INDEX_LINES,
    POSTING_REPORT,
    POSTING_TOTALS,
    Layout,
)
from termloom.operators.arrangement import shard_by_term
from termloom.operators.postings import BLOCK_POSTINGS, aggregate_postings
from termloom.plans.workspace import materialize

# Maximum average number of postings per shard for which each shard is sorted in a single task.
SHARD_POSTINGS = 2_000_000


def render_records(
    postings: DataFrame,
    layout: Layout,
    shards: int | None = None,
    terms: DataFrame | None = None,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Render one ``(term, line)`` per term, in byte order of term globally or within each of ``shards`` partitions.

    Pass materialized ``terms`` statistics, if available, to avoid recomputing them. A record that would not fit
    in a row raises an error naming the term; ``operators.split_lines`` has a layout without that limit.
    """
    postings = materialize(postings)
    has_large_shards = shards is not None and postings.count() > shards * SHARD_POSTINGS
    entry = layout.posting(F.col("doc"), F.col("tf"))
    aggregated = aggregate_postings(
        postings,
        entry,
        F.octet_length(entry),
        lambda entries: F.array_join(entries, ""),
        in_ranges=shards is None or has_large_shards,
        terms=terms,
        block_postings=block_postings,
        shards=shards if has_large_shards else None,
    )
    line = layout.record(*map(F.col, ("term", "df", "cf", "body")))
    records = aggregated.withColumn("line", line).drop("df", "cf", "body")
    # Range-partitioned rows sort globally without another shuffle. Shards are few, so they receive only rendered lines.
    return (
        records.orderBy("term")
        if shards is None
        else shard_by_term(records, shards, in_runs=has_large_shards)
    )


def render_index_lines(postings: DataFrame, shards: int | None = None) -> DataFrame:
    r"""Render records such as ``term\t1.50,\td1:2;d2:1;``."""
    return render_records(postings, INDEX_LINES, shards)


def render_posting_report(postings: DataFrame, shards: int | None = None) -> DataFrame:
    r"""Multi-line records such as ``term\t\n\t<d1,2>;\n\t<d2,1>;\n\t[total=3/2,average=1.50].``"""
    return render_records(postings, POSTING_REPORT, shards)


def render_posting_totals(postings: DataFrame, shards: int | None = None) -> DataFrame:
    r"""Render records such as ``term\t<d1,2>;<d2,1>;<total,3>.``"""
    return render_records(postings, POSTING_TOTALS, shards)
