"""Word shingle sets as sorted arrays of integer tokens, in a global order that puts rare shingles first.

A token is a 4-bit frequency class (high bits) and a 59-bit shingle hash (low bits). Prefix filtering is exact under
any fixed order. Sorting frequent shingles last makes it cheap, because boilerplate stays out of the prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termloom.llm.batches import hash_words, mix64, find_run_starts
from termloom.llm.counting import count_keys, unpack
from termloom.plans.workspace import materialize, release

HASH_BITS = 59

# Frequencies are counted per cell, keyed by this many leading bits of the hash.
CELL_BITS = 22

_MAX_FREQUENCY_CLASS = 15


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and each text's offsets into them.

    A text with at least one word but fewer than ``shingle_size`` is padded to a single shingle.
    """
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - shingle_size + 1, 0)
    window_hashes = word_hashes.copy()
    for shift in range(1, shingle_size):
        window_hashes[:-shift] = (
            window_hashes[:-shift] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift:]
        )
    run_lengths = np.column_stack(
        [shingle_counts, word_counts + padding - shingle_counts]
    ).ravel()
    within_text = np.repeat(np.tile([True, False], len(word_counts)), run_lengths)
    return (mix64(window_hashes[within_text]) >> (64 - HASH_BITS)).astype(
        np.int64
    ), np.append(0, np.cumsum(shingle_counts))


def iter_shingle_sets(
    texts: pa.Array, shingle_size: int, classes: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield each text's distinct tokens in ascending order. Without frequency ``classes``, tokens are the raw hashes."""
    tokens, offsets = hash_shingles(texts, shingle_size)
    if classes is not None:
        tokens |= classes[_cell_indices(tokens)].astype(np.int64) << HASH_BITS
    for start, end in zip(offsets[:-1], offsets[1:]):
        sorted_tokens = np.sort(tokens[start:end])
        yield sorted_tokens[find_run_starts(sorted_tokens)]


def frequency_classes(docs: DataFrame, shingle_size: int) -> np.ndarray:
    """Assign each hash cell a frequency class based on corpus-wide shingle counts.

    Class 0 covers cells whose count is within the collision noise from rare shingles.
    Each subsequent class represents twice the excess over the median count.
    """
    counts = np.zeros(1 << CELL_BITS, np.int64)
    # Materialize the counts to free the upstream shuffle data, which grows with the corpus.
    count_blocks = materialize(
        count_keys(
            docs, lambda texts: _cell_indices(hash_shingles(texts, shingle_size)[0])
        )
    )
    for cells, cell_counts in unpack(count_blocks.toArrow()):
        counts[cells] = cell_counts
    release(count_blocks)
    median, one_sigma_quantile = np.quantile(counts, [0.5, 0.84])
    noise = 4 * (one_sigma_quantile - median + 1)
    return np.searchsorted(
        median + noise * 2.0 ** np.arange(_MAX_FREQUENCY_CLASS), counts
    ).astype(np.uint8)


def _cell_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (HASH_BITS - CELL_BITS)
