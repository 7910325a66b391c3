"""Encode full texts as token ids using a ``tokenizers`` library tokenizer file.

With a byte-level BPE tokenizer, a token never extends from a non-whitespace character into the following whitespace,
or from a letter into punctuation. Texts are split at these boundaries, and each distinct segment is encoded once and
cached. This produces identical ids several times faster. Other tokenizer types encode each text directly.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from termloom.llm.batches import from_bytes, is_whitespace, to_byte_buffer

ID_TYPE = np.dtype("<u4")

# Segment cache size limit per encoder. When exceeded, the newest entries are evicted down to half this size.
REMEMBERED_SEGMENTS = 500_000

_SEGMENTS_PER_CALL = 1_000
_PUNCTUATION = ".,;:!?#$%&*"


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer sent to tasks. ``token_bytes`` (byte length per id) is set if segmentation is safe."""

    definition: str
    token_bytes: np.ndarray | None

    @staticmethod
    def read(path: str) -> TokenizerFile:
        """Load a tokenizer from the submitting machine, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        vocabulary = tokenizer.get_vocab()
        can_segment = (
            isinstance(tokenizer.model, models.BPE)
            and not (
                tokenizer.model.continuing_subword_prefix
                or tokenizer.model.end_of_word_suffix
            )
            and tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(
                "!" <= char <= "~" and char not in _PUNCTUATION
                for token in added_tokens
                for char in token.content
            )
        )
        token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        return TokenizerFile(tokenizer.to_str(), token_bytes if can_segment else None)


class Encoder:
    """Per-task text encoder. Does not add special tokens."""

    def __init__(self, file: TokenizerFile):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._token_bytes = file.token_bytes
        self._segments = pa.array([], pa.large_string())
        self._segment_ids = pa.array([], pa.large_binary())
        self._ends_like_space = np.zeros((256, 256), bool)
        for space in filter(str.isspace, map(chr, range(0x3001))):
            *leading_bytes, last_byte = space.encode()
            self._ends_like_space[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts produce no ids."""
        if self._token_bytes is None:
            ids, counts = self._encode_each([text or "" for text in texts.to_pylist()])
            return ids, np.append(0, np.cumsum(counts))
        if len(self._segments) > REMEMBERED_SEGMENTS:
            # Keep the oldest entries, since frequent segments tend to be cached first.
            num_retained = REMEMBERED_SEGMENTS // 2
            self._segments, self._segment_ids = (
                self._segments[:num_retained],
                self._segment_ids[:num_retained],
            )
        data, offsets = to_byte_buffer(texts)
        is_split = self._may_cut(data)
        num_cached = len(self._segments)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        encoded = pa.concat_arrays(
            [self._segments, from_bytes(data, splits, pa.large_string())]
        ).dictionary_encode()
        self._segments = encoded.dictionary
        self._segment_ids = pa.concat_arrays(
            [self._segment_ids, self._encode_segments(self._segments[num_cached:])]
        )
        packed, byte_offsets = to_byte_buffer(
            self._segment_ids.take(encoded.indices[num_cached:])
        )
        return (
            packed.view(ID_TYPE),
            byte_offsets[np.searchsorted(splits, offsets)] // ID_TYPE.itemsize,
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets that are safe to split at because no token can span them."""
        can_split = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(data[2:] < ord("A")) + 2
        prev_byte = data[positions - 1]
        next_byte = data[positions]
        starts_whitespace = (
            is_whitespace(next_byte)
            & ~self._ends_like_space[data[positions - 2], prev_byte]
        )
        ends_word = (
            (prev_byte >= ord("a"))
            & (prev_byte <= ord("z"))
            & np.isin(next_byte, list(_PUNCTUATION.encode()))
        )
        can_split[positions] = starts_whitespace | ends_word
        return can_split

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Return each segment's ids as bytes. Adjacent segments are encoded together if no token can span them."""
        data, offsets = to_byte_buffer(segments)
        is_chunk_boundary = ~self._may_cut(data)[offsets]
        is_chunk_boundary[::_SEGMENTS_PER_CALL] = True
        ids = self._encode_each(
            from_bytes(data, offsets[is_chunk_boundary], pa.large_string()).to_pylist()
        )[0]
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return from_bytes(ids, token_offsets * ID_TYPE.itemsize, pa.large_binary())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), list(map(len, ids))
