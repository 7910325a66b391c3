"""Partition and sort output, either as globally sorted files or as individually sorted shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.plans.unions import union_all
from termloom.plans.workspace import materialize

SHARD_COLUMN = "_shard"


def sort_by_term(df: DataFrame, key: str = "term") -> DataFrame:
    """Range-partition and sort by the key's UTF-8 bytes. All rows with the same key go to the same partition.

    To spread a heavily skewed key across tasks, use ``sources.tables.write_sharded_table``.
    """
    return df.repartitionByRange(key).sortWithinPartitions(key)


def shard_id(key: str, num_shards: int) -> Column:
    """Hash the key to a zero-based shard id."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    return F.pmod(F.hash(key), F.lit(num_shards))


def shard_by_term(
    df: DataFrame, num_shards: int, key: str = "term", in_runs: bool = False
) -> DataFrame:
    """Hash-partition into ``num_shards`` sorted partitions. A row's partition depends only on its key.

    A plain ``repartition(num_shards, key)`` is not enough: after an aggregation on the key, Spark may optimise it
    away and then coalesce the partitions.

    Use ``in_runs`` for shards too large to sort in one task. Multiple tasks then each sort and materialize a range,
    and a shard's task only reads its sorted runs in order. Input that is already range-partitioned by
    ``SHARD_COLUMN`` and the key is not shuffled.
    """
    shard = shard_id(key, num_shards)
    if not in_runs:
        return df.repartitionById(num_shards, shard).sortWithinPartitions(key)
    with_shard = (
        df if SHARD_COLUMN in df.columns else df.withColumn(SHARD_COLUMN, shard)
    )
    return _concat_sorted_runs(
        materialize(with_shard.orderBy(SHARD_COLUMN, key)), num_shards
    )


def _concat_sorted_runs(runs: DataFrame, num_shards: int) -> DataFrame:
    """Return one partition per shard, streaming its rows from the sorted table in file order."""
    spark = runs.sparkSession
    file_name = F.col("_metadata.file_name")
    files_by_shard = dict(
        runs.groupBy(SHARD_COLUMN).agg(F.collect_set(file_name)).collect()
    )
    empty_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), runs.schema)

    def read_shard(shard: int) -> DataFrame:
        # Scan each file separately, because a single scan would order the files by size.
        names = sorted(
            files_by_shard.get(shard, []), key=lambda name: (len(name), name)
        )
        scans = [
            runs.filter((file_name == name) & (F.col(SHARD_COLUMN) == shard))
            for name in names
        ]
        return union_all(scans or [empty_df]).coalesce(1)

    # Append an empty DataFrame, because Spark collapses a union into one partition if every input has exactly one.
    return union_all([*map(read_shard, range(num_shards)), empty_df]).drop(SHARD_COLUMN)
