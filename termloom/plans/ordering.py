"""Rankings and running aggregates over groups of any size.

A standard window sorts each group in a single task. These helpers give the same results without that bottleneck.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termloom.plans.workspace import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark pushes a limit on ``row_number`` down to every map task before the shuffle, so a group of any
    size sends at most ``limit`` rows per task to the final ranking.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows preceding each row in its group, or in the whole DataFrame if ``keys`` is empty.

    ``sums`` total an expression over those rows and start at 0, so summing 1 gives a 0-based row number.
    ``lasts`` give an expression's last non-null value among them. ``order_by`` must have no ties.

    The rows are range-partitioned evenly in global sort order. Each partition is aggregated locally and then
    combined with the carry-over from earlier partitions. Only a partition's first group can start in an
    earlier one, so there is at most one carry-over row per partition and those rows are safe to broadcast.
    """
    sums, lasts = dict(sums or {}), dict(lasts or {})
    output_cols = [*sums, *lasts]
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id(),
                **sums,
                **lasts,
            }
        )
    )

    def aggregate_preceding(window: WindowSpec) -> list[Column]:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return [
            (F.sum(name) if name in sums else F.last(name, ignorenulls=True))
            .over(preceding_rows)
            .alias(name)
            for name in output_cols
        ]

    partition_totals = partitioned.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in sums],
        *[
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_row"))).alias(name)
            for name in lasts
        ],
        F.max("_row").alias("_last_row"),
    )
    cross_partition_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_overs = partition_totals.select(
        "_slice",
        "_last_row",
        F.struct(*aggregate_preceding(cross_partition_window)).alias("_carry"),
        (F.row_number().over(cross_partition_window) > 1).alias("_continues"),
    ).filter("_continues")

    local_window = Window.partitionBy("_slice", *keys).orderBy("_row")
    # Each partition was written as one file and gets one task. Hashing would give some tasks several and others none.
    repartitioned = partitioned.repartitionById(
        max(len(partitioned.inputFiles()), 1), "_slice"
    )
    local_aggregates = repartitioned.select(
        *df.columns, "_slice", "_row", *aggregate_preceding(local_window)
    )
    carry_over = F.when(F.col("_row") <= F.col("_last_row"), F.col("_carry"))
    return local_aggregates.join(F.broadcast(carry_overs), "_slice", "left").select(
        *df.columns,
        *[
            (F.coalesce(name, F.lit(0)) + F.coalesce(carry_over[name], F.lit(0))).alias(
                name
            )
            for name in sums
        ],
        *[F.coalesce(name, carry_over[name]).alias(name) for name in lasts],
    )
