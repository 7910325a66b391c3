"""Partition sizing for scans and shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.plans.settings import set_defaults

# Below this many rows, task startup overhead outweighs the work.
MIN_TASK_ROWS = 200_000

# Maximum lines and bytes of text per term-counting task.
MAX_TASK_LINES = 400_000
MAX_TASK_BYTES = 48 << 20

# Each initial shuffle partition holds the postings for about this many bytes of text.
SHUFFLE_TEXT_BYTES = 16 << 20

# Small partitions are coalesced up to this many compressed bytes. Aggregating them takes about 8x that in memory.
ADVISORY_PARTITION_BYTES = 16 << 20

_ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Records the initial partition count last set by the library, to distinguish it from a user override.
_AUTO_PARTITIONS_KEY = "termloom.initialPartitionNum"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = (
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        if _is_coalescing_enabled(spark)
        else None
    )
    return int(initial or spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, or fewer if ``row_count`` does not justify that many tasks.

    Use this for fixed partitionings that adaptive query execution (AQE) is not allowed to coalesce.
    """
    max_partitions = max(
        row_count // MIN_TASK_ROWS, spark.sparkContext.defaultParallelism
    )
    return min(max_partitions, shuffle_partitions(spark))


def tune_shuffle_partitions(spark: SparkSession, text_bytes: int) -> None:
    """Scale the initial shuffle partition count to ``text_bytes``, unless the user has configured it.

    AQE coalesces small partitions, but never splits those of an aggregation or a sort. With a fixed partition
    count, task memory would grow with the corpus. A smaller input does not lower the count again, because
    DataFrames over the larger input may not have been evaluated yet. Without AQE coalescing Spark ignores the
    initial count, so ``spark.sql.shuffle.partitions`` itself is raised.

    Also sets the advisory partition size, if unset, so that AQE does not coalesce several full partitions into one.
    """
    set_defaults(spark, {_ADVISORY_SIZE_KEY: str(ADVISORY_PARTITION_BYTES)})
    current = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    if current not in (None, spark.conf.get(_AUTO_PARTITIONS_KEY, None)):
        return
    target = max(text_bytes // SHUFFLE_TEXT_BYTES + 1, int(current or 0))
    needs_increase = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) < target
    if needs_increase and not _is_coalescing_enabled(spark):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, str(target))
    for key in (_INITIAL_PARTITIONS_KEY, _AUTO_PARTITIONS_KEY):
        if needs_increase:
            spark.conf.set(key, str(target))
        else:
            spark.conf.unset(key)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work such as tokenization.

    A scan that already uses most cores is returned unchanged, so a large corpus is never shuffled as raw text.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_splits > 2 * cores or (
        num_splits > cores / 2 and _largest_split_fraction(df) < 2 / cores
    ):
        return df
    return df.repartition(cores)


def repartition_text_scan(
    df: DataFrame, max_task_lines: int = MAX_TASK_LINES
) -> DataFrame:
    """Like :func:`repartition_small_scan`, for a Parquet table with a ``text`` column.

    Also repartitions when row groups, which are not splittable, have too many lines or too much text.
    Downstream shuffles are sized for the text by :func:`tune_shuffle_partitions`.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_lines, total_lines, max_bytes, total_bytes = _split_sizes(
        df, F.lit(1), F.octet_length("text")
    )
    tune_shuffle_partitions(df.sparkSession, total_bytes)
    if (
        max_lines <= max_task_lines
        and max_bytes <= MAX_TASK_BYTES
        and max_lines < 2 * total_lines / cores
    ):
        return df
    return df.repartition(
        max(2 * total_lines // max_task_lines, 2 * total_bytes // MAX_TASK_BYTES, cores)
    )


def _is_coalescing_enabled(spark: SparkSession) -> bool:
    config_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    return all(spark.conf.get(key).lower() == "true" for key in config_keys)


def _largest_split_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest split. A Parquet file with few row groups leaves most splits empty."""
    max_rows, total_rows = _split_sizes(df, F.lit(1))
    return max_rows / max(total_rows, 1)


def _split_sizes(df: DataFrame, *metrics: Column) -> list[int]:
    """Return the maximum per-split sum and the overall sum of each per-row metric, as a flat list."""
    sums = [F.sum(metric).alias(f"size{i}") for i, metric in enumerate(metrics)]
    sizes = df.groupBy(F.spark_partition_id().alias("split")).agg(*sums).drop("split")
    return [
        size or 0
        for size in sizes.agg(
            *[fn(name) for name in sizes.columns for fn in (F.max, F.sum)]
        ).first()
    ]
