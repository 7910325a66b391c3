"""Test that edited copies of a text are clustered without an all-pairs comparison. All texts are synthetic."""

import random

import numpy as np

from termloom.llm import jaccard_join
from termloom.llm.jaccard_join import JaccardJoin, find_near_duplicate_groups
from termloom.llm.shingles import CELL_BITS
from tests.llm.corpus import make_docs_df
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.support import row_multiset


def family(prefix: str, num_copies: int, num_words: int, num_edits: int) -> list[str]:
    rng = random.Random(prefix)
    edits_per_copy = [
        set(rng.sample(range(4, num_words - 4, 5), num_edits))
        for _ in range(num_copies)
    ]
    return [
        " ".join(
            f"{prefix}{pos}-{copy_id}" if pos in edited_positions else f"{prefix}{pos}"
            for pos in range(num_words)
        )
        for copy_id, edited_positions in enumerate(edits_per_copy)
    ]


def test_copies_below_similarity_threshold_produce_few_candidates(spark, monkeypatch):
    # Simulate a large corpus, where tokens shared by this few copies are in the same frequency class as unique ones.
    monkeypatch.setattr(
        jaccard_join, "frequency_classes", lambda *_: np.zeros(1 << CELL_BITS, np.uint8)
    )
    docs = list(enumerate(family("far", 30, 400, 9) + family("near", 30, 400, 2)))
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    assert row_multiset(
        find_near_duplicate_groups(make_docs_df(spark, docs))
    ) == brute_force_clusters(docs)
    assert sum(candidate_counts) < len(docs)
