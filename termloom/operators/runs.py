"""Split posting lists of any length into fixed-size parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.numbers import integer_divide
from termloom.operators.postings import BLOCK_POSTINGS, split_common_terms
from termloom.plans.joins import lookup_join
from termloom.plans.workspace import materialize


def split_posting_lists(
    postings: DataFrame,
    entry: Column,
    part_size: int,
    block_postings: int = BLOCK_POSTINGS,
    in_ranges: bool = False,
) -> DataFrame:
    """Split each posting list into ``(term, df, cf, part, entries)`` rows of up to ``part_size`` entries.

    Postings are encoded with ``entry`` and sorted by ``doc``. Parts are numbered from 0, and ``df`` and ``cf`` cover
    the whole term. Each task collects a *run* of complete parts with at most about ``block_postings`` postings, which
    for most terms is the entire list. With ``in_ranges`` the output is range-partitioned by term and part.
    """
    parts_per_run = max(block_postings // part_size, 1)
    regular, skewed = split_common_terms(postings, block_postings)
    runs = regular.selectExpr(
        "term", "doc", "tf", "0L AS run", "bigint(NULL) AS df", "bigint(NULL) AS cf"
    )
    # Omit ``run`` when constant: Spark would drop it from the grouping but not the partitioning, and shuffle again.
    keys = ["term"]
    if skewed is not None:
        runs = runs.unionByName(_assign_runs(skewed, parts_per_run * part_size))
        keys = ["term", "run"]
    partitioned = (
        runs.repartitionByRange(*keys) if in_ranges else runs.repartition(*keys)
    )
    aggregated = partitioned.groupBy("term", "run").agg(
        F.coalesce(F.max("df"), F.count("*")).alias("df"),
        F.coalesce(F.max("cf"), F.sum("tf")).alias("cf"),
        F.sort_array(F.collect_list(F.struct("doc", entry.alias("entry"))))[
            "entry"
        ].alias("listed"),
    )
    starts = F.sequence(F.lit(1), F.array_size("listed"), F.lit(part_size))
    slices = F.posexplode_outer(
        F.transform(starts, lambda start: F.slice("listed", start, part_size))
    )
    parts = aggregated.select(
        "term", "df", "cf", "run", slices.alias("part", "entries")
    )
    return parts.withColumn("part", F.col("run") * parts_per_run + F.col("part")).drop(
        "run"
    )


def _assign_runs(postings: DataFrame, size: int) -> DataFrame:
    """Add each term's ``df`` and ``cf``, and a ``run`` number that increments every ``size`` postings of the term.

    Postings are numbered within balanced range partitions, then converted to per-term positions by joining one
    offset per term and partition.
    """
    ordered = (
        postings.select("term", "doc", "tf")
        .repartitionByRange("term", "doc")
        .sortWithinPartitions("term", "doc")
    )
    indexed = materialize(
        ordered.withColumns(
            {"slice": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    subtotals = indexed.groupBy("term", "slice").agg(
        F.count("*").alias("rows"),
        F.sum("tf").alias("tf"),
        F.max("row").alias("last_row"),
    )
    window = Window.partitionBy("term")
    offset = F.sum("rows").over(window.orderBy("slice")) - 1 - F.col("last_row")
    totals = subtotals.withColumns(
        {
            "df": F.sum("rows").over(window),
            "cf": F.sum("tf").over(window),
            "shift": offset,
        }
    )
    joined = lookup_join(
        indexed,
        totals.drop("tf"),
        ["term", "slice"],
        salt_from=["doc"],
        counted_by="rows",
    )
    return joined.select(
        "term",
        "doc",
        "tf",
        integer_divide(F.col("row") + F.col("shift"), size).alias("run"),
        "df",
        "cf",
    )
