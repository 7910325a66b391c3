"""Bin-pack documents into as few fixed-length training sequences as possible, splitting only oversized documents.

Only the histogram of piece lengths is collected to the driver, where packing is solved as a linear program. The plan
is broadcast as slot ranges per length, and each piece is assigned a slot by its rank among pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import CHUNK_BYTES, from_bytes, iter_text_chunks
from termloom.llm.columns import unpack_row
from termloom.llm.configurations import Configuration, plan_sequences
from termloom.llm.token_ids import ID_TYPE, Encoder, TokenizerFile
from termloom.plans.ordering import with_preceding_aggregates
from termloom.plans.workspace import materialize, release

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id`` and split it into ``(doc_id, piece, start, length, ids)`` rows.

    Only documents longer than ``capacity`` are split, and every piece after the first is full. ``start`` is the
    piece's token offset in the document, and ``ids`` are little-endian unsigned 32-bit integers. A null or empty text
    yields only the EOS token. Rows with null or duplicate ids are processed normally, other columns are ignored, and
    empty input yields no pieces.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer = TokenizerFile.read(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer)
            ids, offsets = encoder.encode(chunk["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - (np.cumsum(piece_counts) - piece_counts)[row_indices]
            )
            ends = (
                token_counts[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            byte_offsets = np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
            packed_ids = from_bytes(
                np.insert(ids, offsets[1:], eos_id), byte_offsets, pa.large_binary()
            ).cast(pa.binary())
            columns = {
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": packed_ids,
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"].take(row_indices), **columns}
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``. ``length`` must be from 1 to ``capacity``.

    Existing columns with those two names are replaced, and the rest are kept. Pieces of equal length are assigned
    to slots in row-hash order, and each duplicate row gets its own slot. Empty input yields an empty result.
    """
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long"))
    materialized = materialize(
        rows.withColumn("serial", F.monotonically_increasing_id())
    )
    histogram = np.zeros(capacity + 1, np.int64)
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in materialized.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slot_ranges = pieces.sparkSession.createDataFrame(
        _build_slot_ranges(plan_sequences(histogram))
    )

    ranked = with_preceding_aggregates(
        materialized, ["length"], [F.xxhash64("row"), "serial"], sums={"rank": F.lit(1)}
    )
    release(materialized)
    assigned = ranked.join(F.broadcast(slot_ranges), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return unpack_row(
        assigned,
        sequence_id=F.expr("first_sequence + (rank - first_rank) div copies"),
        offset=F.expr("first_offset + (rank - first_rank) % copies * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, lengths, doc_ids)``, keeping piece order for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    assembled = sequences.select("sequence_id", ids, "parts.length", "parts.doc_id")
    return assembled.toDF("sequence_id", "ids", "lengths", "doc_ids")


def _build_slot_ranges(plan: dict[Configuration, int]) -> pa.Table:
    """Build one row per configuration and piece length, with its rank range and starting sequence and offset."""
    rows, next_rank, next_sequence = [], Counter(), 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, copies in configuration:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_sequences * copies,
                    copies,
                    next_sequence,
                    offset,
                )
            )
            next_rank[length] += num_sequences * copies
            offset += length * copies
        next_sequence += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
