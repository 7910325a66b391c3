"""Test queries against hand-computed results on a small corpus with ties, duplicate rows, overlaps and nulls.

Term frequencies for the three documents with terms, including the duplicate row:
x = 8 a, 3 b, 1 c; y = 1 a, 1 c; z = 1 a, 1 MULTIBYTE_TERM.
"""

from datetime import date
from math import exp, log

import pytest

from termloom.queries import archives, keyed, search, statistics, structures
from tests import awkward
from tests.support import assert_same_rows, rows, utc

MULTIBYTE_TERM = "𠮟é𠮟"
X, Y, Z, W = (f"{doc}.txt.segmented" for doc in "xyzw")

TABLES = {
    "corpus_lines": [
        (X, "f", 0, "a a a a b", None, utc(1, 1, 23)),
        (X, "f", 0, "a a a a b", None, utc(1, 1, 23)),
        (X, "f", 10, "b c", None, utc(1, 2)),
        (Y, "f", 0, "a \tc", None, utc(1, 2)),
        (Z, "f", 0, f"a {MULTIBYTE_TERM}", None, utc(1, 2)),
        (W, "f", 0, None, None, utc(1, 3)),
        ("short", "f", 0, "c b", None, utc(1, 4)),
    ],
    "doc_catalog": [
        ("x", "A", "g", utc(1, 1)),
        ("y", None, "h", utc(1, 1)),
        ("w", "A", "g", utc(1, 1)),
    ],
    "stop_words": [
        ("one", "c"),
        ("one", "c"),
        ("two", "c"),
        ("two", " a"),
        ("two", None),
    ],
    "saved_searches": [
        (1, "all", "a c a", None),
        (2, "any", "b c", "b"),
        (3, "all", " ", None),
        (4, "phrase", "a  a", "b"),
        (5, "phrase", "b b", None),
        (6, "near", "c a c", None),
        (7, "ranked", "c c", None),
        (8, "context", "c", None),
        (9, None, "d 𠮟𠮟", None),
        (10, "wildcard", "e", None),
        (11, "phrase", None, None),
    ],
    "term_cells": [
        ("a", "value", "num", "3.33"),
        ("b", "value", "num", "3.0"),
        ("c", "value", "alt", "1.00"),
        ("q", "value", "num", None),
    ],
    "cell_writes": [
        (1, "a", "value", "num", "1", utc(1, 1), utc(3, 4)),
        (3, "a", "value", "num", "1", utc(2, 1), utc(2, 1)),
        (2, "a", "value", "num", "9", utc(2, 1), utc(2, 2)),
        (4, "a", "value", "num", None, utc(2, 15), utc(2, 26)),
        (4, "a", "value", "num", None, utc(2, 15), utc(2, 26)),
        (5, "a", "value", "num", None, utc(3, 1), utc(3, 3, 23)),
        (6, "", "value", "num", "7", utc(1, 1), utc(1, 1)),
    ],
    "archived_index": [
        (1, "p", 0, "a\t1.50,\tx:2;y:1;"),
        (1, "p", 0, "a\t1.50,\tx:2;y:1;"),
        (1, "p", 9, "b\t1.00,\tx:1;"),
        (2, "p", 0, "a\t1.00,\ty:1;y:1;"),
        (2, "p", 9, None),
        (5, "p", 0, "a\t2.00,\tx:2;"),
        (5, "p", 9, "c\t0.00,\tx:0;"),
    ],
}


def bm25_of_c(doc_length: int) -> float:
    return log(1 + 1.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * doc_length / (16 / 3)))


def expected_burstiness(cf: int, df: int) -> tuple[float, float]:
    return 3 * (1 - exp(-cf / 3)), 3 * (1 - exp(-cf / 3)) / df


EXPECTED = {
    search.boolean_search: [(1, "x", 2, 9), (1, "y", 2, 2), (2, "y", 1, 1)],
    search.phrase_search: [(4, "x", 3, 1)],
    search.proximity_search: [(6, "y", 1, 2)],
    search.bm25_search: [(7, 1, "y", bm25_of_c(2)), (7, 2, "x", bm25_of_c(12))],
    search.keyword_in_context: [
        (8, "f", X, 10, 1, "c", "b", ""),
        (8, "f", Y, 0, 1, "c", "a", ""),
        (8, "f", "short", 0, 0, "c", "", "b"),
    ],
    search.spelling_suggestions: [
        ("d", 1, "a", 3),
        ("d", 2, "c", 2),
        ("d", 3, "b", 1),
        ("𠮟𠮟", 1, MULTIBYTE_TERM, 1),
    ],
    statistics.document_keywords: [
        ("x", 1, "b", 3, 3 * log(3)),
        ("x", 2, "c", 1, log(1.5)),
        ("y", 1, "c", 1, log(1.5)),
        ("z", 1, MULTIBYTE_TERM, 1, log(3)),
    ],
    statistics.author_tf_idf: [
        ("A", "a", 1, 8, 3, 0.0),
        ("A", "b", 1, 3, 1, 3 * log(3)),
        ("A", "c", 1, 1, 2, log(1.5)),
    ],
    statistics.genre_keywords: [("g", 1, "b", 1, 0, 2.0)],
    statistics.terms_by_average_frequency: [
        ("a", 3, 10, 10 / 3, 1),
        ("b", 1, 3, 3.0, 2),
        ("c", 2, 2, 1.0, 3),
        (MULTIBYTE_TERM, 1, 1, 1.0, 4),
    ],
    statistics.bursty_terms: [
        ("a", 3, 10, 8, "x", *expected_burstiness(10, 3)),
        ("b", 1, 3, 3, "x", *expected_burstiness(3, 1)),
        ("c", 2, 2, 1, "x", *expected_burstiness(2, 2)),
        (MULTIBYTE_TERM, 1, 1, 1, "z", *expected_burstiness(1, 1)),
    ],
    statistics.frequency_spectrum: [
        (10, 1, 1, 3, 10 / 16),
        (3, 1, 2, 4, 13 / 16),
        (2, 1, 3, 6, 15 / 16),
        (1, 1, 4, 7, 1.0),
    ],
    statistics.vocabulary_growth: [
        (date(2024, 1, 1), 10, 2, 2, 10, 2, 2),
        (date(2024, 1, 2), 6, 2, 5, 16, 4, 7),
    ],
    statistics.stop_word_candidates: [
        ("a", 3, 10, 1.0, 3 / 7, 0),
        ("b", 1, 3, 1 / 3, 1 / 7, 0),
        ("c", 2, 2, 2 / 3, 2 / 7, 2),
        (MULTIBYTE_TERM, 1, 1, 1 / 3, 1 / 7, 0),
    ],
    statistics.catalog_rollup: [
        ("author", "g", "A", 1, 12, 3, 3, 1),
        ("author", "h", None, 1, 2, 2, 2, 2),
        ("author", None, None, 1, 2, 2, 2, 2),
        ("genre", "g", None, 1, 12, 3, 3, 1),
        ("genre", "h", None, 1, 2, 2, 2, 2),
        ("genre", None, None, 1, 2, 2, 2, 2),
        ("all", None, None, 3, 16, 7, 4, 1),
    ],
    statistics.collocations: [("a", "a", 6, 10, 6, 6 * 12 / 60)],
    statistics.term_cooccurrence: [
        ("a", 1, "b", 8),
        ("a", 2, MULTIBYTE_TERM, 1),
        ("b", 1, "a", 8),
        (MULTIBYTE_TERM, 1, "a", 1),
    ],
    structures.term_dictionary: [
        ("a", 0, 3, 10, 10 / 3, 0),
        ("b", 1, 1, 3, 3.0, 3),
        ("c", 2, 2, 2, 1.0, 4),
        (MULTIBYTE_TERM, 3, 1, 1, 1.0, 6),
    ],
    structures.positional_index: [
        *zip("xxxxxxx", range(7), "aaaabbc", [None, 1, 1, 1, None, 1, None]),
        *[
            ("y", 0, "a", None),
            ("y", 1, "c", None),
            ("z", 0, "a", None),
            ("z", 1, MULTIBYTE_TERM, None),
        ],
    ],
    structures.character_bigram_index: [
        *[("a", "x", 8), ("b", "x", 3), ("c", "x", 1), ("a", "y", 1), ("c", "y", 1)],
        *[("a", "z", 1), ("𠮟é", "z", 1), ("é𠮟", "z", 1)],
    ],
    structures.prefix_completions: [
        *[("a", 1, "a", 3, 10), ("b", 1, "b", 1, 3), ("c", 1, "c", 2, 2)],
        *[
            (prefix, 1, MULTIBYTE_TERM, 1, 1)
            for prefix in ("𠮟", "𠮟é", MULTIBYTE_TERM)
        ],
    ],
    keyed.stored_average_history: [
        ("a", 1, "1", utc(1, 1), utc(2, 15), 2),
        ("a", 2, None, utc(2, 15), None, 2),
    ],
    keyed.scan_keyed_table_as_of: [
        ("a", (("value", "num", "1"),), utc(2, 1)),
        ("b", (("value", "num", "3.0"),), None),
        ("c", (("value", "alt", "1.00"),), None),
        ("q", (("value", "num", None),), None),
    ],
    keyed.reconcile_stored_averages: [
        ("a", "3.33", "3.33", "equal"),
        ("b", "3.00", "3.0", "different"),
        ("c", "1.00", None, "missing"),
        (MULTIBYTE_TERM, "1.00", None, "missing"),
        ("q", None, None, "orphan"),
    ],
    keyed.compact_keyed_table: [
        ("a", "value", "num", None, 5, utc(3, 1), 4),
        ("b", "value", "num", "3.0", None, None, 1),
        ("c", "value", "alt", "1.00", None, None, 1),
        ("q", "value", "num", None, None, None, 1),
    ],
    archives.diff_index_runs: [
        (1, "x", "a", None, None, 2, "added"),
        (1, "x", "b", None, None, 1, "added"),
        (1, "y", "a", None, None, 1, "added"),
        (2, "y", "a", 1, 1, 2, "changed"),
        (5, "x", "b", 1, 1, None, "removed"),
        (5, "x", "c", 1, None, 0, "added"),
    ],
}


@pytest.fixture(scope="module")
def tiny_tables(spark, tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, tiny_tables, query):
    assert_same_rows(rows(query(spark, tiny_tables)), EXPECTED[query])
