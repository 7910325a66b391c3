"""Test vectorized word splitting and block-wise counting against a pure-Python reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import counting
from termloom.llm.batches import hash_words, split_words, iter_text_chunks
from tests.llm.corpus import EDGE_CASE_DOCS, blank_separated, make_docs_df

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "É",
        "𠮟",
        "\x00",
        "\x1c",
        "\x85",
        " ",
        "\t",
        "\v",
        "\r\n",
        "1234567",
        "x" * 31,
    ]
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join)))
def test_words_match_reference_and_hash_consistently(texts):
    sliced = pa.array(["cut off", *texts], pa.string())[1:]
    words, offsets = split_words(sliced)
    words_by_text = [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ]
    assert words_by_text == list(map(blank_separated, texts))
    hashes, hash_offsets = hash_words(sliced)
    assert hash_offsets.tolist() == offsets.tolist()
    assert (
        len(set(hashes))
        == len(set(words.to_pylist()))
        == len(set(zip(hashes, words.to_pylist())))
    )


def test_chunks_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["abcd", None, "efgh", "", "i" * 50, "j", "k"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([batch, batch.slice(0, 0)], chunk_bytes=8)
    ]
    assert chunks == [["abcd", None, "efgh"], ["", "i" * 50], ["j", "k"]]


def test_key_counts_are_exact_across_many_merges(spark, monkeypatch):
    def extract_keys(texts: pa.Array) -> np.ndarray:
        return hash_words(texts)[0] % 100_000

    monkeypatch.setattr(counting, "PENDING_KEYS", 10)
    docs = EDGE_CASE_DOCS * 3
    blocks = counting.unpack(
        counting.count_keys(make_docs_df(spark, docs), extract_keys).toArrow()
    )
    key_counts = [
        entry
        for keys, counts in blocks
        for entry in zip(keys.tolist(), counts.tolist())
    ]
    assert sorted(key_counts) == sorted(
        Counter(extract_keys(pa.array([text for _, text in docs])).tolist()).items()
    )
