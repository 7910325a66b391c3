"""Test that common and rare terms are encoded into posting blocks in a single step."""

from termloom.operators.structures import encode_posting_blocks, number_documents
from termloom.plans.workspace import materialize
from tests.support import row_multiset, physical_plan
from tests.test_mining import make_postings, make_topic_docs


def test_block_encoding_avoids_window_over_postings(spark):
    postings = materialize(make_postings(spark, make_topic_docs()))
    doc_numbers = materialize(number_documents(postings))
    blocks = encode_posting_blocks(postings, doc_numbers, size=7, block_postings=27)
    assert "Window" not in physical_plan(blocks)
    assert row_multiset(blocks) == row_multiset(
        encode_posting_blocks(postings, doc_numbers, size=7)
    )
