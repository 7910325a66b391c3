"""Exact corpus-wide counts of integer keys from a bounded range, such as pairs of word IDs.

There is about one key per word, too many to shuffle as individual rows. Each task pre-aggregates its partition into
compressed blocks, by key modulo the block count. A block's size is bounded by its key space, even with hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from termloom.llm.batches import find_run_starts, iter_text_chunks

# The number of blocks is a power of two within these limits.
MIN_BLOCKS, MAX_BLOCKS = 1 << 6, 1 << 15

# Number of keys a task buffers before aggregating them.
PENDING_KEYS = 1_500_000

BLOCK_SCHEMA = "block long, size long, packed binary"


def count_keys(
    docs: DataFrame, key_func: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count the keys that ``key_func`` extracts from ``text``, returning one row per block for :func:`unpack`.

    Keys that are equal modulo ``MAX_BLOCKS`` share a block.
    """
    return merge_partial_counts(
        partial_counts_from_text(docs, key_func, choose_num_blocks(docs.sparkSession))
    )


def choose_num_blocks(spark: SparkSession, keys: int = 0) -> int:
    """Choose a block count that covers all shuffle partitions and keeps blocks small for ``keys`` distinct keys."""
    target = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), keys // PENDING_KEYS
    )
    return min(max(1 << target.bit_length(), MIN_BLOCKS), MAX_BLOCKS)


def partial_counts_from_text(
    docs: DataFrame, key_func: Callable[[pa.Array], np.ndarray], num_blocks: int
) -> DataFrame:
    """Compute per-partition counts of the keys that ``key_func`` extracts from the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in iter_text_chunks(batches):
            pending.append(key_func(chunk["text"]).astype(np.int64))
            if sum(map(len, pending)) >= PENDING_KEYS:
                yield from _count_pending_keys(pending, num_blocks)
                pending = []
        yield from _count_pending_keys(pending, num_blocks)

    return docs.select("text").mapInArrow(count_partition, BLOCK_SCHEMA)


def partial_counts_from_rows(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Sum ``(key, count)`` rows by key within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, num_pending = [], 0
        for batch in batches:
            parts.append((batch["key"].to_numpy(), batch["count"].to_numpy()))
            num_pending += len(batch)
            if num_pending >= PENDING_KEYS:
                yield _partition_into_blocks(*_sum_counts_by_key(parts), num_blocks)
                parts, num_pending = [], 0
        if num_pending:
            yield _partition_into_blocks(*_sum_counts_by_key(parts), num_blocks)

    return rows.select(rows["key"].cast("long"), rows["count"].cast("long")).mapInArrow(
        sum_partition, BLOCK_SCHEMA
    )


def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts into one row per block. All inputs must use the same number of blocks."""
    return partial_counts.groupBy("block").applyInArrow(_merge_block, BLOCK_SCHEMA)


def unpack(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode each block and yield its sorted keys and their counts."""
    for size, packed in zip(rows["size"].to_pylist(), rows["packed"]):
        deltas, counts = np.frombuffer(
            pa.decompress(packed.as_buffer(), 16 * size, "zstd"), np.int64
        ).reshape(2, size)
        yield np.cumsum(deltas), counts


def pack(block: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """Delta-encode a block's sorted keys and compress them with their counts into one row."""
    packed = pa.compress(
        np.concatenate([np.diff(keys, prepend=0), counts]), "zstd", asbytes=True
    )
    return {"block": block, "size": len(keys), "packed": packed}


def _count_pending_keys(
    pending: list[np.ndarray], num_blocks: int
) -> Iterator[pa.RecordBatch]:
    if not sum(map(len, pending)):
        return
    keys = np.concatenate(pending)
    keys.sort()
    run_starts = find_run_starts(keys)
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    yield _partition_into_blocks(keys, counts, num_blocks)


def _partition_into_blocks(
    keys: np.ndarray, counts: np.ndarray, num_blocks: int
) -> pa.RecordBatch:
    block_ids = (keys & (num_blocks - 1)).astype(np.uint16)
    order = np.argsort(block_ids, kind="stable")
    groups = np.split(order, find_run_starts(block_ids[order])[1:])
    return pa.RecordBatch.from_pylist(
        [pack(int(block_ids[idx[0]]), keys[idx], counts[idx]) for idx in groups]
    )


def _merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, num_pending = [], 0
    for batch in batches:
        block = batch["block"][0].as_py()
        for keys, counts in unpack(batch):
            parts.append((keys, counts))
            num_pending += len(keys)
            if num_pending >= PENDING_KEYS:
                parts = [_sum_counts_by_key(parts)]
                num_pending = 0
    yield pa.RecordBatch.from_pylist([pack(block, *_sum_counts_by_key(parts))])


def _sum_counts_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    run_starts = find_run_starts(keys[order])
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)
