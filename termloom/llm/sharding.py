"""Reproducibly shuffle a table and split it into shards, using a two-pass external shuffle.

The first pass partitions the records into buckets by a seeded hash. The second runs a Fisher-Yates shuffle
in each bucket and writes it. Concatenating the buckets gives a uniform random permutation of the table.
Only built-in expressions are used. Records cross the network once, or twice if duplicates skew their bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.columns import bind_once, indices, unpack_row
from termloom.plans.ordering import with_preceding_aggregates
from termloom.plans.workspace import materialize, temporary_tables
from termloom.sources.staging import require_output_absent
from termloom.sources.tables import write_table

# Bucket offsets use a two-level prefix sum: within runs of this many buckets, then across runs.
RUN_BUCKETS = 4096

# A bucket is skewed if it exceeds this multiple of its target row count or byte size.
SKEW_FACTOR = 2

# Skewed buckets are tracked by bucket id modulo this value, which caps the size of the broadcast list.
SKEWED_BUCKET_CELLS = 1 << 20


def write_shuffled_shards(
    docs: DataFrame,
    output: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Write ``docs`` in random order to new Parquet partitions ``output/shard=N``, and return a scan of them.

    Adds ``shard`` and ``slot``, the row's contiguous index within the shard, replacing any input columns with
    those names. Shard row counts differ by at most one. A bucket is expected to hold at most ``bucket_bytes``
    of text and ``bucket_rows`` rows. The order depends on the parameters and on the ``doc_id`` and ``text``
    values, never on partitioning, so task retries produce identical output.

    Null ids and null, empty or very long texts are processed normally. Duplicate texts are distributed by their
    ids. Rows with the same id and text each get their own slot; if they would skew a bucket, they are salted
    with their rank among the duplicates. Empty input yields empty output.
    """
    if min(shards, bucket_bytes, bucket_rows) < 1:
        raise ValueError(
            "the number of shards and the size of a bucket must be positive"
        )
    require_output_absent(docs.sparkSession, output)
    row_count, text_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_buckets = max(
        math.ceil((text_bytes or 0) / bucket_bytes),
        math.ceil(row_count / bucket_rows),
        1,
    )
    bucketed = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash"),
    )
    bucket = F.pmod("hash", F.lit(num_buckets))
    bucketed = bucketed.withColumn("bucket", bucket)

    with temporary_tables(docs.sparkSession):
        bucket_sizes = _compute_bucket_sizes(bucketed)
        skewed_buckets = bucket_sizes.filter(
            f"size > {SKEW_FACTOR * bucket_rows} OR bytes > {SKEW_FACTOR * bucket_bytes}"
        )
        if not skewed_buckets.isEmpty():
            bucketed = _rehash_duplicates(bucketed, skewed_buckets).withColumn(
                "bucket", bucket
            )
            bucket_sizes = _compute_bucket_sizes(bucketed)
        positions = fisher_yates_positions(
            F.col("size").cast("int"), F.xxhash64(F.lit(seed), "bucket")
        )
        permutations = _with_bucket_offsets(bucket_sizes).select(
            "bucket", "first", positions.alias("places")
        )

        index_in_bucket = (
            F.row_number().over(
                Window.partitionBy("bucket").orderBy("row.doc_id", "hash")
            )
            - 1
        )
        joined = bucketed.withColumn("arrival", index_in_bucket).join(
            permutations.hint("merge"), "bucket"
        )
        permuted = joined.select(
            "row",
            (F.col("first") + F.get("places", F.col("arrival"))).alias("position"),
        )
        permuted = permuted.withColumn(
            "shard", F.expr(f"position * {shards} div {max(row_count, 1)}")
        )
        slot = F.expr(f"position - (shard * {row_count} + {shards - 1}) div {shards}")
        sharded = unpack_row(permuted, slot=slot, shard=F.col("shard").cast("int"))
        return write_table(
            sharded.sortWithinPartitions("shard", "slot"),
            output,
            partition_by=["shard"],
        )


def swap_index(step: Column, seed: Column) -> Column:
    """Return the index in ``[0, step]`` that the Fisher-Yates shuffle swaps with index ``step``."""
    return F.pmod(F.xxhash64(seed, step), step + 1).cast("int")


def fisher_yates_positions(size: Column, seed: Column) -> Column:
    """Return each item's final position after ``for step in range(size): swap(step, swap_index(step))``.

    Spark arrays are immutable, so applying each swap would copy the whole array. The swaps are traced instead.
    Step ``s`` makes two moves: move ``size + s`` puts item ``s`` at its swap index, and move ``s`` sends the
    displaced item to position ``s``. An item stays in place until a later step selects its position. Sorting the
    moves by position links each move to its successor, and pointer doubling finds every item's final move.
    """

    def make_move(position: Column, step: Column, move_id: Column) -> Column:
        return F.struct(
            position.alias("place"), step.alias("step"), move_id.alias("number")
        )

    displacements = F.transform(indices(size), lambda step: make_move(step, step, step))
    insertions = F.transform(
        indices(size), lambda step: make_move(swap_index(step, seed), step, size + step)
    )

    def link_moves(sorted_moves: Column) -> Column:
        def add_successor(move: Column, i: Column) -> Column:
            next_move = F.get(sorted_moves, i + 1)
            successor = F.when(
                next_move["place"] == move["place"], next_move["step"]
            ).otherwise(move["number"])
            return F.struct(
                move["number"].alias("number"),
                move["place"].alias("place"),
                successor.alias("onward"),
            )

        return F.sort_array(F.transform(sorted_moves, add_successor))

    def resolve_positions(moves: Column) -> Column:
        rounds = indices(F.ceil(F.log2(size + 1)).cast("int"))
        final_moves = F.aggregate(
            rounds,
            moves["onward"],
            lambda pointers, _: F.transform(pointers, lambda i: pointers[i]),
        )
        return F.transform(
            F.slice(final_moves, size + 1, size),
            lambda move_id: moves[move_id]["place"],
        )

    return bind_once(
        bind_once(F.sort_array(F.concat(displacements, insertions)), link_moves),
        resolve_positions,
    )


def _compute_bucket_sizes(bucketed: DataFrame) -> DataFrame:
    aggregates = F.count("*").alias("size"), F.sum(F.octet_length("row.text")).alias(
        "bytes"
    )
    return materialize(bucketed.groupBy("bucket").agg(*aggregates))


def _rehash_duplicates(bucketed: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Return ``(row, hash)`` for all rows, salting the hashes in ``skewed_buckets`` to separate duplicates.

    Identical rows are indistinguishable, so they are materialized with a serial number that is stable across task
    retries. The salt is only a row's rank among its duplicates, so the result is independent of input partitioning.
    """
    cell = F.pmod("bucket", F.lit(SKEWED_BUCKET_CELLS)).alias("cell")
    skewed_cells = F.broadcast(skewed_buckets.select(cell).distinct())
    records = bucketed.select("row", "hash", cell)
    skewed_rows = materialize(
        records.join(skewed_cells, "cell", "left_semi").withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    ranks = materialize(
        with_preceding_aggregates(
            skewed_rows.select("hash", "serial"),
            ["hash"],
            ["serial"],
            {"repeat": F.lit(1)},
        )
    )
    rehashed = skewed_rows.join(ranks, ["hash", "serial"]).select(
        "row", F.xxhash64("hash", "repeat").alias("hash")
    )
    return (
        records.join(skewed_cells, "cell", "left_anti")
        .select("row", "hash")
        .unionByName(rehashed)
    )


def _with_bucket_offsets(bucket_sizes: DataFrame) -> DataFrame:
    """Add ``first``, the total row count of all preceding buckets."""
    bucket_sizes = bucket_sizes.withColumn("run", F.expr(f"bucket div {RUN_BUCKETS}"))
    run_sizes = bucket_sizes.groupBy("run").agg(F.sum("size").alias("rows"))
    run_starts = run_sizes.select(
        "run",
        (F.sum("rows").over(Window.orderBy("run")) - F.col("rows")).alias("run_start"),
    )
    offset_in_run = F.sum("size").over(
        Window.partitionBy("run").orderBy("bucket")
    ) - F.col("size")
    return (
        bucket_sizes.join(run_starts, "run")
        .withColumn("first", F.col("run_start") + offset_in_run)
        .repartition("bucket")
    )
