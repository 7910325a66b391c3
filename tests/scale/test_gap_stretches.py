"""Test that gap costs are computed the same way within and across document ranges."""

import pytest

from termloom.operators import reordering
from termloom.operators.postings import document_lengths
from termloom.plans.workspace import materialize
from tests.support import rows
from tests.test_mining import gap_costs, make_postings, make_topic_docs


def test_gaps_span_document_ranges_without_the_term(
    large_data_plans, spark, monkeypatch
):
    monkeypatch.setattr(reordering, "STRETCH_POSTINGS", 20)
    postings = materialize(
        make_postings(
            spark,
            [(doc[::-1], text) for doc, text in make_topic_docs(docs_per_theme=8)],
        )
    )
    docs, doc_numbers, costs = zip(
        *sorted(
            rows(
                reordering._number_with_gap_costs(
                    document_lengths(postings), postings, ["doc"]
                )
            )
        )
    )
    assert doc_numbers == tuple(range(24))
    assert dict(zip(docs, costs)) == pytest.approx(
        gap_costs(rows(postings), dict(zip(docs, doc_numbers)))
    )
