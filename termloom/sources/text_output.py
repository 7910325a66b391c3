"""Readers and writers for the text output directories that jobs produce."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.plans.joins import lookup_join
from termloom.plans.ordering import with_preceding_aggregates
from termloom.plans.unions import union_all
from termloom.plans.workspace import materialize
from termloom.sources.staging import staged_output

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Supported output codecs, all of which the corpus reader can decompress.
COMPRESSIONS = ("none", "gzip", "bzip2", "deflate")

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def require_compression(compression: str) -> None:
    """Raise if the compression codec is unsupported. Jobs call this up front to fail fast."""
    if compression not in COMPRESSIONS:
        raise ValueError(
            f"unknown compression {compression!r}; choose from {', '.join(COMPRESSIONS)}"
        )


def write_text_output(
    records: DataFrame,
    output: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write the ``line`` column, unquoted and in row order, to a directory that must not exist yet.

    Each partition becomes one independently decompressible file, and the file names sort in partition order.
    """
    require_compression(compression)
    line = F.col("line")
    if not partition_by:
        # Readers strip a file's leading byte order mark (BOM), so add another if the first line starts with one.
        is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
        records = records.withColumn("_opens_file", is_first_row)
        needs_bom = F.col("_opens_file") & line.startswith(BYTE_ORDER_MARK)
        line = F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)
    with staged_output(records.sparkSession, output) as staging_path:
        writer = records.select(*partition_by, line.alias("line")).write
        writer.option("maxRecordsPerFile", 0).partitionBy(*partition_by).text(
            staging_path, compression=compression
        )


def read_text_output(
    spark: SparkSession, output: str, terminator: str = "", partition_schema: str = ""
) -> DataFrame:
    """Read output records as ``line``, along with the partition columns declared in ``partition_schema``.

    If ``terminator`` is set, a record ends only at that string followed by a line feed, so it may span lines.
    """
    schema = ", ".join(filter(None, ["line string", partition_schema]))
    records = spark.read.schema(schema).text(output, lineSep=f"{terminator}\n")
    return records.withColumn("line", F.concat("line", F.lit(terminator)))


def read_numbered_output(
    spark: SparkSession, output: str, terminator: str = "", per_shard: bool = False
) -> DataFrame:
    """Read output records as ``(line, shard, position)``.

    ``shard`` is the part file number. ``position`` is 1-based, and restarts in each file if ``per_shard`` is set.
    The window that computes positions processes one row per file split, so it does not shuffle the text.
    """
    split_keys = ["shard", "split_start"]
    shard = F.regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1).cast("int")
    records = _with_read_order(
        read_text_output(spark, output, terminator).withColumn("shard", shard)
    )
    splits = records.groupBy(*split_keys).agg(
        F.count("*").alias("records"), F.max("row").alias("last_row")
    )
    window = (
        Window.partitionBy("shard").orderBy("split_start")
        if per_shard
        else Window.orderBy(*split_keys)
    )
    offsets = splits.select(
        *split_keys, (F.sum("records").over(window) - F.col("last_row")).alias("offset")
    )
    position = F.col("row") + F.col("offset")
    return lookup_join(records, offsets, split_keys).select(
        "line", "shard", position.alias("position")
    )


def read_records_with_offsets(
    spark: SparkSession,
    output: str,
    terminator: str,
    keep: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Read output records as ``(line, file_no, byte_offset)``.

    Nonempty files are numbered from 0 in name order, and byte offsets refer to the uncompressed file.
    ``keep`` selects the part of a record to return as ``line``, such as its key. Only that is materialized and sorted.
    """
    raw_records = read_text_output(spark, output, terminator).withColumn(
        "file", F.col("_metadata.file_name")
    )
    line_stats = {
        "size": F.octet_length("line").cast("long") + 1,
        "marked": F.col("line").startswith(BYTE_ORDER_MARK),
    }
    records = _with_read_order(
        raw_records.withColumns(line_stats).withColumn("line", keep("line"))
    )
    split_keys = ["file", "split_start"]
    size = F.col("size")
    splits = records.groupBy(*split_keys).agg(
        F.sum(size).alias("bytes"), F.min_by("marked", "row").alias("has_mark")
    )
    # These windows process one row per split. Account for the extra BOM that the writer adds before a leading one.
    file_window = Window.partitionBy("file").orderBy("split_start")
    extra_bom_bytes = F.when(
        F.first("has_mark").over(file_window), len(BYTE_ORDER_MARK.encode())
    ).otherwise(0)
    split_offsets = splits.select(
        *split_keys,
        (F.dense_rank().over(Window.orderBy("file")) - 1).alias("file_no"),
        (F.sum("bytes").over(file_window) - F.col("bytes") + extra_bom_bytes).alias(
            "start"
        ),
    )
    record_offsets = records.withColumn(
        "within",
        F.sum(size).over(Window.partitionBy(*split_keys).orderBy("row")) - size,
    )
    return record_offsets.join(split_offsets, split_keys).select(
        "line", "file_no", (F.col("start") + F.col("within")).alias("byte_offset")
    )


def read_lines_with_offsets(spark: SparkSession, output: str) -> DataFrame:
    """Read text files as ``(path, byte_offset, line)``, the schema that ``operators.archives`` expects for reports."""
    lines = _with_read_order(
        read_text_output(spark, output).withColumn("path", F.col("_metadata.file_path"))
    )
    line_offsets = with_preceding_aggregates(
        lines,
        ["path"],
        ["split_start", "row"],
        sums={"byte_offset": F.octet_length("line") + 1},
    )
    return line_offsets.select("path", "byte_offset", "line")


def read_index_runs(spark: SparkSession, outputs: Sequence[str]) -> DataFrame:
    """Read the index text of several runs, oldest first, as ``(run_id, index_file, byte_offset, line)``."""
    runs = [
        read_lines_with_offsets(spark, output).select(F.lit(run_id).cast("long"), "*")
        for run_id, output in enumerate(outputs)
    ]
    return union_all(
        run_df.toDF("run_id", "index_file", "byte_offset", "line") for run_df in runs
    )


def _with_read_order(records: DataFrame) -> DataFrame:
    """Add ``split_start`` and ``row`` to order a file's records, and materialize since splits may vary by scan."""
    order_cols = {
        "split_start": F.col("_metadata.file_block_start"),
        "row": F.monotonically_increasing_id(),
    }
    return materialize(records.withColumns(order_cols))
