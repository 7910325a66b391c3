"""Test the adaptive prefix-filtering join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from termloom.llm.components import find_linked_components
from termloom.llm.jaccard_join import JaccardJoin, find_near_duplicate_groups
from termloom.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    blank_separated,
    make_docs_df,
    random_text,
    read_rows,
)
from tests.support import row_multiset, rows


def shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    words = tuple(blank_separated(text))
    return frozenset(
        words[pos : pos + shingle_size]
        for pos in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[tuple], threshold_pct: int
) -> list[tuple]:
    return [
        (max(id_a, id_b), min(id_a, id_b), overlap / (len(a) + len(b) - overlap))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
        and None not in (id_a, id_b)
    ]


def brute_force_clusters(
    docs: list[tuple], shingle_size: int = 5, threshold_pct: int = 80
) -> Counter:
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in docs]
    cluster_ids = {doc_id: doc_id for doc_id, _ in docs}
    edges = brute_force_similar_pairs(shingle_sets, threshold_pct)
    while any(cluster_ids[id_a] != cluster_ids[id_b] for id_a, id_b, _ in edges):
        for id_a, id_b, _ in edges:
            cluster_ids[id_a] = cluster_ids[id_b] = min(
                cluster_ids[id_a], cluster_ids[id_b]
            )
    return Counter(
        (doc_id, len(doc_shingles), cluster_ids[doc_id])
        for doc_id, doc_shingles in shingle_sets
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[pos] = rng.choice(["", f"new{rng.random()}", f"{words[pos]} more"])
    return " ".join(words)


def families(num_groups: int, seed: int) -> list[tuple]:
    """Generate texts of varying length, each followed by successively edited copies that span similarity thresholds."""
    rng, texts = random.Random(seed), []
    for group_id in range(num_groups):
        texts.append(
            random_text(
                rng.choice([1, 3, 5, 6, 9, 14, 40, 120]), group_id, vocabulary=30
            )
        )
        texts += [
            apply_random_edits(texts[-1], rng.randrange(4), rng) for _ in range(3)
        ]
        for _ in range(4):
            texts.append(apply_random_edits(texts[-1], 1, rng))
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(30)]
    docs = [
        (doc_id, " ".join(words[:length]))
        for doc_id, length in [(9, 20), (7, 29), (1, 16)]
    ]
    docs.append((5, "\v".join(words[:24]).upper()))
    docs += [(2, "É b"), (3, "é b"), (4, " É  B ")]
    assert sorted(rows(find_near_duplicate_groups(make_docs_df(spark, docs)))) == [
        (1, 12, 1),
        (2, 1, 2),
        (3, 1, 3),
        (4, 1, 2),
        (5, 20, 5),
        (7, 25, 5),
        (9, 16, 5),
    ]


@pytest.mark.parametrize(
    ("size", "percent", "max_matches"), [(5, 80, 8), (1, 50, 3), (2, 65, 1)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, size, percent, max_matches
):
    docs = families(40, seed=percent)
    representatives = {
        shingles(text, size): doc_id for doc_id, text in sorted(docs, reverse=True)
    }
    join = JaccardJoin(make_docs_df(spark, docs), size, percent, max_matches)
    assert sorted(rows(join.pairs())) == sorted(
        brute_force_similar_pairs(
            [entry[::-1] for entry in representatives.items()], percent
        )
    )
    members = [
        (doc_id, representatives[shingles(text, size)])
        for doc_id, text in docs
        if text.strip()
    ]
    assert sorted(rows(join.copies())) == sorted(
        member for member in members if member[0] != member[1]
    )


def test_clusters_large_groups_without_all_pairs_comparison(
    large_data_plans, spark, monkeypatch
):
    rng = random.Random(3)
    original = random_text(150, seed=1)
    passage = random_text(60, seed=2)
    texts = [apply_random_edits(original, 1 + i % 2, rng) for i in range(300)] + [
        random_text(50, seed=3)
    ] * 200
    texts += [f"{random_text(5 + i % 40, i + 10)} {passage}" for i in range(150)]
    docs = [
        *EDGE_CASE_DOCS,
        *families(15, seed=1),
        *enumerate(texts, start=10_000),
        (None, original),
        (-8, original),
    ]
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    assert row_multiset(
        find_near_duplicate_groups(make_docs_df(spark, docs))
    ) == brute_force_clusters(docs)
    assert sum(candidate_counts) < 2 * len(docs)


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame(
        [*zip(chain, chain[1:]), (500, 500), (302, 301)], "doc_id long, other_id long"
    )
    assert sorted(rows(find_linked_components(edges, links_per_task=80))) == [
        *((node, 0) for node in range(1, 200)),
        (302, 301),
    ]


def test_query_matches_brute_force_on_full_table(spark, medium_tables):
    expected = brute_force_clusters(
        read_rows(medium_tables, "documents", "doc_id", "text")
    )
    assert row_multiset(near_duplicates(spark, medium_tables)) == expected
