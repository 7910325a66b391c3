"""Test winnowing-based benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from termloom.llm.decontamination import CHUNK_WORDS, find_contamination
from termloom.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    ascii_lower,
    random_text,
    read_rows,
    make_arrow_table,
)
from tests.support import row_multiset, rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_matches(
    docs: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(len(words) - window + 1, 1)):
                item_ids_by_ngram[words[start : start + window]].add(item_id)
    result = []
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                tuple(sorted(matched_ids - {None})),
                contaminated,
            )
        )
    return result


def search(spark, docs: list[tuple], items: list[tuple], window: int = 13):
    return find_contamination(
        make_docs_df(spark, docs),
        spark.createDataFrame(make_arrow_table("benchmark", items)),
        window,
    )


def test_contamination_requires_13_word_match_and_five_percent_overlap(spark):
    item = [f"q{i}" for i in range(20)]
    passage = ", ".join(item[3:16]).upper()
    docs = [
        (1, " ".join(item[:12])),
        (2, f"{random_text(247, 1)} {passage}"),
        (3, f"{passage}\n{random_text(248, 1)}"),
    ]
    result = search(spark, docs, [(7, " ".join(item))]).select(
        "doc_id", "hit_spans", "item_ids", "contaminated"
    )
    assert sorted(rows(result)) == [
        (1, (), (), False),
        (2, ((247, 260),), (7,), True),
        (3, ((0, 13),), (7,), False),
    ]


def test_finds_matches_across_chunk_boundaries(spark):
    item = random_text(2 * CHUNK_WORDS + 5, seed=1).split()
    offsets = range(CHUNK_WORDS - 15, CHUNK_WORDS + 15)
    docs = [
        (offset, "pad " * offset + " ".join(item[offset : offset + 13]))
        for offset in offsets
    ]
    assert row_multiset(search(spark, docs, [(1, " ".join(item))]).select("n_hit")) == {
        (13,): len(docs)
    }


@pytest.mark.parametrize("window", [13, 6])
def test_short_items_repeated_words_and_edge_cases_match_brute_force(
    large_data_plans, spark, window
):
    rng = random.Random(window)

    def generate_text(num_words: int, vocabulary: str = "aAb") -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", "_", ".\n"])
            for _ in range(num_words)
        )

    items = [
        (length % 17, generate_text(length, "aAb" if length > 5 else "abéÉ"))
        for length in range(2, 24)
    ]
    items += [
        (None, "no id"),
        (30, None),
        (31, "?!"),
        (32, "twice"),
        (32, "twice"),
        (33, "a " * 30),
    ]
    docs = [
        (doc_id, generate_text(doc_id % 60, "aAb" if doc_id % 2 else "abéÉ"))
        for doc_id in range(200)
    ]
    docs += [*EDGE_CASE_DOCS, (200, "a " * 700)]
    assert row_multiset(
        search(spark, docs, items, window).select(*RESULT_COLUMNS)
    ) == Counter(brute_force_matches(docs, items, window))


def test_empty_benchmark_produces_no_matches(spark):
    assert rows(search(spark, [(1, "some words")], []).select(*RESULT_COLUMNS)) == [
        (1, 2, 0, (), False)
    ]


def test_query_hashes_item_ids_in_lexicographic_order(spark, medium_tables):
    docs = read_rows(medium_tables, "documents", "doc_id", "text")
    items = read_rows(medium_tables, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in brute_force_matches(docs, items)
    ]
    assert sorted(rows(benchmark_contamination(spark, medium_tables))) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)
