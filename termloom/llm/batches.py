"""Vectorized helpers for Arrow batches. Text is processed in small chunks to bound memory use per task.

A word is a run of characters other than space and U+0009 to U+000D, with A to Z lowercased. Null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

# Words up to this length use a vectorized hash, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 64


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield nonempty slices with at most ``chunk_bytes`` of ``text`` plus one extra row. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        starts = find_run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)
    # The Python worker is reused across tasks, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``large_string`` or ``large_binary`` array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and each text's offsets into that array."""
    data, starts, lengths, offsets = _find_word_boundaries(texts)
    return (
        from_bytes(
            data[~is_whitespace(data)],
            np.append(0, np.cumsum(lengths)),
            pa.large_string(),
        ),
        offsets,
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes in order, and each text's offsets into that array."""
    data, starts, lengths, offsets = _find_word_boundaries(texts)
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    masks = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
    hashes = mix64(
        mix64(lengths.astype(np.uint64))
        ^ (uint64_view[starts] & masks[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for pos in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - pos
        hashes[pending] = mix64(
            hashes[pending]
            ^ (uint64_view[starts[pending] + pos] & masks[np.minimum(remaining, 8)])
        )
        pending = pending[remaining > 8]
    for i in pending:
        digest = hashlib.blake2b(
            data[starts[i] : starts[i] + lengths[i]], digest_size=8
        ).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes, offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _find_word_boundaries(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercased bytes with a space after each text, word starts, word lengths and per-text word offsets."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    data, byte_offsets = to_byte_buffer(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    boundaries = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
    starts = np.ascontiguousarray(boundaries[::2])
    return (
        data,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, byte_offsets),
    )
