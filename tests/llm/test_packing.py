"""Test tokenization, chunking and packing for exact round trips and bounded sequence counts."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termloom.llm.configurations import (
    best_fit_decreasing,
    price_configurations,
    plan_sequences,
)
from termloom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from termloom.llm.queries import packed_sequences
from termloom.llm.token_ids import Encoder, TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    random_text,
    read_rows,
    tokenizer_path,
)
from tests.support import row_multiset, rows

TEXT_FRAGMENTS = [
    *"aBé𠮟7.,!'  \n\n\t\r\v\x00\x1c\x85\xa0\u180e\u2028\u3000",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "ß",
    "à",
]


def expected_chunks(docs: list[tuple], capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id, piece_index, start, end - start, ids[start:end].tobytes()
            ] += 1
    return pieces


def count_gapless_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def count_planned_sequences(histogram: np.ndarray) -> int:
    plan = plan_sequences(histogram)
    planned_counts = np.zeros_like(histogram)
    for configuration, repeats in plan.items():
        assert repeats > 0 and 0 < sum(
            length * count for length, count in configuration
        ) < len(histogram)
        for length, count in configuration:
            planned_counts[length] += repeats * count
    assert planned_counts.tolist() == histogram.tolist()
    return sum(plan.values())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_file = TokenizerFile.read(tokenizer_path(request.param))
    assert (tokenizer_file.token_bytes is not None) == request.param.startswith("byte")
    return Encoder(tokenizer_file), Tokenizer.from_file(tokenizer_path(request.param))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        max_size=6,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_token_ids_are_correct_after_cache_eviction(encoders, monkeypatch):
    monkeypatch.setattr("termloom.llm.token_ids.REMEMBERED_SEGMENTS", 6)
    encoder, tokenizer = encoders
    for text in [random_text(30, seed, vocabulary=20) for seed in range(4)]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_knapsack_finds_highest_value_configuration_per_length():
    rng = np.random.default_rng(1)
    histogram = np.bincount([2] * 9 + [3, 5, 5, 7, 7, 7, 11, 19], minlength=21)
    lengths = np.flatnonzero(histogram)
    candidates = product(*[range(count + 1) for count in histogram[lengths]])
    feasible = [counts for counts in candidates if 0 < counts @ lengths <= 20]
    for prices in rng.uniform(0.6, 1.3, (20, 21)) * np.arange(21) / 20:
        best_values = defaultdict(float)
        for counts in feasible:
            max_length = lengths[np.flatnonzero(counts)[-1]]
            best_values[max_length] = max(
                best_values[max_length], counts @ prices[lengths]
            )
        best_configs = price_configurations(prices, histogram)
        actual = {
            config[0][0]: sum(prices[length] * count for length, count in config)
            for config in best_configs
        }
        assert actual == pytest.approx(
            {length: value for length, value in best_values.items() if value > 1}
        )


def test_linear_program_beats_best_fit_on_worst_case_input():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = [6_000, 6_000, 6_000, 12_000]
    assert sum(best_fit_decreasing(histogram, {}).values()) == 11_000
    assert count_planned_sequences(histogram) <= 9_000 + 9


@pytest.mark.parametrize(
    ("pieces", "repeats"), [(0, 1), (1, 1), (300, 1), (30_000, 1), (30_000, 10**6)]
)
def test_plans_cover_all_pieces_and_approach_lower_bound(pieces, repeats):
    lengths = (
        np.random.default_rng(pieces).lognormal(4.2, 1, pieces).astype(int) % 256 + 1
    )
    num_sequences = count_planned_sequences(
        repeats * np.bincount(lengths, minlength=257)
    )
    assert num_sequences <= 1.001 * repeats * lengths.sum() / 256 + 1


def test_edge_case_rows_round_trip_through_packing(large_data_plans, spark):
    docs = [
        *EDGE_CASE_DOCS,
        *[(num_tokens, " a" * num_tokens) for num_tokens in (62, 63, 64, 127, 128)],
    ]
    docs += [(doc_id, "copy") for doc_id in range(200, 400)]
    pieces = tokenize_into_pieces(
        make_docs_df(spark, docs), tokenizer_path(), capacity=64
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'kept' AS rank", "'replaced' AS offset"), capacity=64
    )
    expected = expected_chunks(docs, 64)
    assert (
        row_multiset(packed.filter("rank = 'kept'").select(*pieces.columns)) == expected
    )
    count_gapless_sequences(rows(packed.select("sequence_id", "offset", "length")), 64)
    unpacked = Counter()
    for _, ids, lengths, doc_ids in rows(assemble_sequences(packed)):
        unpacked.update(
            zip(
                doc_ids,
                map(bytes, np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))),
            )
        )
    assert unpacked == Counter((doc_id, ids) for doc_id, *_, ids in expected.elements())


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame([(4,), (5,), (None,)], "length int"), capacity=4
        )


def test_query_sequence_count_is_near_optimal(spark, small_tables):
    result = packed_sequences(spark, small_tables)
    pieces = expected_chunks(
        read_rows(small_tables, "documents", "doc_id", "text"), 2048
    )
    assert row_multiset(result.drop("sequence_id", "offset")) == Counter(
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    )
    num_sequences = count_gapless_sequences(
        rows(result.select("sequence_id", "offset", "length")), 2048
    )
    assert num_sequences <= sum(piece[3] for piece in pieces) / 2048 + 2
