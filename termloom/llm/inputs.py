"""Readers for the input tables of the built-in queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.sources import filesystem

# A file up to this size is usually a single row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20

# Arrow batch size for text sent to Python. Spark's much larger default uses off-heap memory in both the JVM and Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table. Also sets the session's Arrow batch size if it is not already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is a single small file."""
    docs = read_input(spark, input_dir, "documents")
    path = f"{input_dir}/documents.parquet"
    if (
        filesystem.is_file(spark, path)
        and filesystem.size_in_bytes(spark, path) <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_training_labels(
    spark: SparkSession, input_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    """Read ``(doc_id, label)`` from ``label_col`` of the ``labels`` table, excluding held-out rows."""
    return (
        read_input(spark, input_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )
