"""Input table schemas, and plain Parquet readers and writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from termloom.plans.settings import set_defaults
from termloom.sources import filesystem
from termloom.sources.staging import staged_output

# A term-counting task needs about 20x its input size in memory, so use an eighth of Spark's default split
# size. Lower the file open cost too, so that small files are still packed into few tasks.
SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "128k",
}

SCHEMAS = {
    "corpus_lines": (
        "file_name string, folder string, byte_offset bigint, text string, modified_at timestamp, received_at timestamp"
    ),
    "corpus_files": "path string, content binary",
    "documents": "doc_id bigint, text string",
    "term_cells": "row_key string, family string, qualifier string, value string",
    "cell_writes": (
        "write_id bigint, row_key string, family string, qualifier string, value string, "
        "written_at timestamp, received_at timestamp"
    ),
    "frequency_rows": "row_key string, cells array<struct<family:string,qualifier:string,value:binary>>",
    "archived_index": "run_id bigint, index_file string, byte_offset bigint, line string",
    "archived_reports": "path string, byte_offset bigint, line string",
    "document_changes": (
        "change_id bigint, doc string, change_kind string, text string, changed_at timestamp, received_at timestamp"
    ),
    "doc_catalog": "doc string, author string, genre string, listed_at timestamp",
    "stop_words": "list_name string, term string",
    "saved_searches": "search_id bigint, kind string, wanted string, unwanted string",
}


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory with the schema declared for ``table_name``.

    Also applies ``SPLIT_SETTINGS`` to the session, unless the user has already configured them.
    """
    set_defaults(spark, SPLIT_SETTINGS)
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that limits files per micro-batch and reads new files regardless of modification time."""
    set_defaults(spark, SPLIT_SETTINGS)
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a Parquet file or directory as a stream, picking up files that land in the directory later."""
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only itself.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return file_stream(spark, files_per_batch).schema(SCHEMAS[table_name]).parquet(path)


def write_table(
    df: DataFrame, output: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table, preserving row order, and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with staged_output(spark, output) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(output)


def write_sharded_table(
    df: DataFrame, output: str, num_shards: int, sort_cols: Sequence[str]
) -> DataFrame:
    """Write partitions ``shard=0`` and up, each sorted by ``sort_cols``, and return a DataFrame that reads them back.

    Rows are sharded by a hash of the first sort column only. A shard can span multiple sorted files,
    so large shards, and even a single hot key, can be written by many tasks in parallel.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sharded_df = df.withColumn("shard", F.pmod(F.hash(sort_cols[0]), F.lit(num_shards)))
    return write_table(
        sharded_df.orderBy("shard", *sort_cols), output, partition_by=["shard"]
    )
