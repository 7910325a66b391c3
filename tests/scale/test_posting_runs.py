"""Test that splitting long posting lists shuffles most postings only once."""

from termloom.operators.split_lines import render_split_lines
from tests.support import physical_plan, rows
from tests.test_mining import make_postings, make_topic_docs


def test_split_lines_use_one_shuffle_and_are_independent_of_block_size(
    large_data_plans, spark
):
    postings = make_postings(spark, make_topic_docs())
    baseline = render_split_lines(postings, per_line=7)
    assert physical_plan(baseline).count("Exchange") == 1
    assert rows(render_split_lines(postings, per_line=7, block_postings=27)) == rows(
        baseline
    )
