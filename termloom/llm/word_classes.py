"""Exchange clustering of words for a class-based bigram model (Brown et al., 1992; Kneser and Ney, 1993).

The items being clustered are *units* with integer ids. Unit 0 is the text boundary and the only member of class 0.
Bigram counts stay distributed, partitioned into blocks by unit. Each step aggregates them by class and then reassigns
half of the units in parallel, following the distributed exchange algorithm of Uszkoreit and Brants (2008).

Class assignments are also stored in a table. Those of the lowest unit ids, which should be the most frequent units,
are broadcast, and the rest are joined to their bigrams. The broadcast threshold does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import mix64
from termloom.llm.counting import (
    BLOCK_SCHEMA,
    pack,
    partial_counts_from_rows,
    merge_partial_counts,
    unpack,
)
from termloom.plans.joins import SaltedRows
from termloom.plans.workspace import materialize, release, temporary_tables

BOUNDARY_UNIT = 0

# The unit id occupies a key's low bits, which determine its block. Two ids and a direction bit take 63 bits.
_UNIT_BITS = 31
MAX_UNITS = 1 << _UNIT_BITS


@dataclass(frozen=True)
class Clustering:
    """The ``(unit, word_class)`` assignments, the classes of the broadcast units, and the class bigram counts."""

    table: DataFrame
    class_of: np.ndarray
    transitions: np.ndarray


def bigram_keys(
    first: np.ndarray | Column, second: np.ndarray | Column
) -> list[np.ndarray | Column]:
    """Return two count keys per bigram, one partitioned by its first unit and one by its second."""
    return [2 * second * MAX_UNITS + first, (2 * first + 1) * MAX_UNITS + second]


def run_exchange_clustering(
    bigrams: DataFrame,
    num_blocks: int,
    num_units: int,
    broadcast_units: int,
    classes: int,
    num_sweeps: int,
) -> Clustering:
    """Cluster all units from the counts of :func:`bigram_keys`, materialized in ``num_blocks`` blocks.

    Initial classes are assigned round-robin. Parallel updates can overshoot, so the clustering with the highest
    likelihood across all steps is returned.
    """
    if num_units > MAX_UNITS:
        raise ValueError(f"pairs of {num_units} units do not fit 64-bit keys")
    unit = F.col("id")
    initial_class = F.when(unit == BOUNDARY_UNIT, BOUNDARY_UNIT).otherwise(
        (unit - 1) % (classes - 1) + 1
    )
    assignments = bigrams.sparkSession.range(num_units).select(
        unit.alias("unit"), initial_class.alias("word_class")
    )
    best = None
    with _sort_by_neighbour(
        _get_non_broadcast_pairs(bigrams, broadcast_units)
    ) as sorted_pairs:
        for step in range(2 * num_sweeps + 1):
            class_by_unit = (
                assignments.filter(F.col("unit") < broadcast_units)
                .toArrow()
                .sort_by("unit")["word_class"]
                .to_numpy()
            )
            with temporary_tables(bigrams.sparkSession) as keep:
                joined_counts = partial_counts_from_rows(
                    _count_joined_contexts(
                        sorted_pairs, assignments, broadcast_units, classes
                    ),
                    num_blocks,
                )
                contexts = keep(
                    merge_partial_counts(
                        _count_broadcast_contexts(
                            bigrams, num_blocks, class_by_unit, classes
                        ).union(joined_counts)
                    )
                )
            transitions = _count_class_bigrams(contexts, num_blocks, classes)
            if best is None or log_likelihood(transitions) > log_likelihood(
                best.transitions
            ):
                best = Clustering(assignments, class_by_unit, transitions)
            if step < 2 * num_sweeps:
                assignments = materialize(
                    _reassign_classes(contexts, num_blocks, transitions, step)
                )
            release(contexts)
    return best


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the part of the training log-likelihood that depends on the clustering."""
    return float(
        _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()
    )


def find_best_class(
    transitions: np.ndarray,
    current_class: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood class for one or more units, each evaluated with all other units held fixed.

    Ties keep ``current_class``. ``next_counts`` and ``prev_counts`` count a unit's successors and predecessors by
    class. They exclude self-transitions, which are given in ``self_counts``.
    """
    (current_class, self_counts), (next_counts, prev_counts) = np.atleast_1d(
        current_class, self_counts
    ), np.atleast_2d(next_counts, prev_counts)
    current_idx = np.arange(len(current_class)), current_class
    class_totals = transitions.sum(axis=1)
    unit_totals = next_counts.sum(axis=1) + self_counts
    within_class = next_counts + prev_counts + self_counts[:, None]
    gains = _x_log_x_delta(transitions.diagonal(), within_class) - 2 * _x_log_x_delta(
        class_totals, unit_totals[:, None]
    )
    removal_delta = _x_log_x_delta(
        transitions[current_class, current_class], -within_class[current_idx]
    ) - 2 * _x_log_x_delta(class_totals[current_class], -unit_totals)
    for pair_counts, counts, reverse_counts in (
        (transitions, next_counts, prev_counts),
        (transitions.T, prev_counts, next_counts),
    ):
        cross_class = counts.copy()
        cross_class[current_idx] = 0
        removal_delta += _x_log_x_delta(pair_counts[current_class], -cross_class).sum(
            axis=1
        )
        gains += _x_log_x_delta(
            pair_counts.T[current_class] - reverse_counts, counts[current_idx][:, None]
        )
        for neighbour_class in np.flatnonzero(cross_class.any(axis=0)):
            # Most units co-occur with a class only once or twice, so compute the delta once per distinct count.
            rows = np.flatnonzero(cross_class[:, neighbour_class])
            unique_counts, inverse = np.unique(
                cross_class[rows, neighbour_class], return_inverse=True
            )
            deltas = _x_log_x_delta(
                pair_counts[:, neighbour_class], unique_counts[:, None]
            )
            deltas[:, neighbour_class] = 0
            gains[rows] += deltas[inverse]
    gains[current_idx] = -removal_delta
    return np.where(
        gains[:, 1:].max(axis=1) > gains[current_idx] + 1e-6,
        1 + gains[:, 1:].argmax(axis=1),
        current_class,
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _iter_bigram_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's units, neighbours, direction bits (1 if the neighbour comes first) and counts."""
    for batch in batches:
        for keys, counts in unpack(batch):
            high_bits = keys >> _UNIT_BITS
            yield keys & (MAX_UNITS - 1), high_bits >> 1, high_bits & 1, counts


def _get_non_broadcast_pairs(bigrams: DataFrame, broadcast_units: int) -> DataFrame:
    """Return the counts of pairs whose neighbour's class is not broadcast, excluding self-transitions."""

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, neighbour, precedes, counts in _iter_bigram_blocks(batches):
            pairs = pa.record_batch(
                {
                    "unit": unit,
                    "neighbour": neighbour,
                    "precedes": precedes,
                    "count": counts,
                }
            )
            yield pairs.filter(
                pa.array((neighbour >= broadcast_units) & (neighbour != unit))
            )

    return bigrams.mapInArrow(
        filter_pairs, "unit long, neighbour long, precedes long, count long"
    )


@contextmanager
def _sort_by_neighbour(pairs: DataFrame) -> Iterator[SaltedRows]:
    """Yield the pairs salted, sorted by neighbour and persisted, so each step shuffles only the class assignments."""
    salted = SaltedRows(materialize(pairs), ["neighbour"], salt_from=["unit"])
    sorted_rows = salted.rows.repartition(
        salted.tasks, *salted.keys
    ).sortWithinPartitions(*salted.keys)
    salted.rows = sorted_rows.persist(StorageLevel.DISK_ONLY)
    try:
        salted.rows.count()
        yield salted
    finally:
        salted.rows.unpersist()


def _count_broadcast_contexts(
    bigrams: DataFrame, num_blocks: int, class_by_unit: np.ndarray, classes: int
) -> DataFrame:
    """Count the contexts that need no join: broadcast neighbours and self-transitions."""

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, neighbour, precedes, counts in _iter_bigram_blocks(batches):
            block = int(unit[0] % num_blocks)
            block_size = unit.max() // num_blocks + 1
            is_self_pair = neighbour == unit
            # Self-transitions get a separate column because the neighbour changes class along with the unit.
            column = np.where(
                is_self_pair,
                2 * classes,
                precedes * classes + class_by_unit.take(neighbour, mode="clip"),
            )
            mask = np.where(is_self_pair, precedes == 0, neighbour < len(class_by_unit))
            totals = np.bincount(
                column * block_size + unit // num_blocks, counts * mask
            ).astype(np.int64)
            if len(cells := np.flatnonzero(totals)):
                keys = (
                    cells // block_size * MAX_UNITS
                    + cells % block_size * num_blocks
                    + block
                )
                yield pa.RecordBatch.from_pylist([pack(block, keys, totals[cells])])

    return bigrams.mapInArrow(count_by_class, BLOCK_SCHEMA)


def _count_joined_contexts(
    pairs: SaltedRows, assignments: DataFrame, broadcast_units: int, classes: int
) -> DataFrame:
    """Return ``(key, count)`` rows for non-broadcast neighbours by class, plus each unit's current class."""
    neighbour_classes = assignments.filter(F.col("unit") >= broadcast_units).toDF(
        "neighbour", "word_class"
    )
    column = F.col("precedes") * classes + F.col("word_class")
    joined = pairs.rows.join(
        pairs.replicate(neighbour_classes).hint("merge"), pairs.keys
    )
    neighbour_counts = joined.select(column * MAX_UNITS + F.col("unit"), "count")
    current_classes = assignments.select(
        (2 * classes + 1) * MAX_UNITS + F.col("unit"), "word_class"
    )
    return neighbour_counts.union(current_classes).toDF("key", "count")


def _iter_context_blocks(
    batches: Iterator[pa.RecordBatch], num_blocks: int, classes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(units, current_class, next_counts, prev_counts, self_counts)`` per block for :func:`find_best_class`.

    Each key encodes a column and a unit. The columns are successor counts by class, predecessor counts by class,
    the self-transition count and the current class.
    """
    for batch in batches:
        for keys, counts in unpack(batch):
            unit = keys & (MAX_UNITS - 1)
            units = np.arange(unit[0] % num_blocks, unit.max() + 1, num_blocks)
            matrix = np.zeros((len(units), 2 * classes + 2))
            matrix[unit // num_blocks, keys >> _UNIT_BITS] = counts
            yield units, matrix[:, -1].astype(np.int64), matrix[:, :classes], matrix[
                :, classes:-2
            ], matrix[:, -2]


def _count_class_bigrams(
    contexts: DataFrame, num_blocks: int, classes: int
) -> np.ndarray:
    def sum_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(classes * classes)
        for _, current_class, next_counts, _, self_counts in _iter_context_blocks(
            batches, num_blocks, classes
        ):
            totals += np.bincount(
                current_class * classes + current_class, self_counts, len(totals)
            )
            totals += np.bincount(
                (current_class[:, None] * classes + np.arange(classes)).ravel(),
                next_counts.ravel(),
                len(totals),
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    cell_totals = (
        contexts.mapInArrow(sum_transitions, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    return np.bincount(
        cell_totals[0].to_numpy(), cell_totals[1].to_numpy(), classes * classes
    ).reshape(classes, classes)


def _reassign_classes(
    contexts: DataFrame, num_blocks: int, transitions: np.ndarray, step: int
) -> DataFrame:
    """Return all class assignments after one exchange step. Each sweep rehashes the units across its two steps."""
    sweep, phase = divmod(step, 2)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, word_class, *context_counts in _iter_context_blocks(
            batches, num_blocks, len(transitions)
        ):
            is_active = (
                mix64((sweep * MAX_UNITS + units).astype(np.uint64)) % 2 == phase
            ) & (units != BOUNDARY_UNIT)
            word_class[is_active] = find_best_class(
                transitions,
                word_class[is_active],
                *(counts[is_active] for counts in context_counts),
            )
            yield pa.record_batch({"unit": units, "word_class": word_class})

    return contexts.mapInArrow(assign_classes, "unit long, word_class long")
