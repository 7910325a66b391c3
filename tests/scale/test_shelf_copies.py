"""Test that document clustering materializes the postings only once."""

from termloom.operators.topics import cluster_documents
from tests.support import tables_in
from tests.test_mining import make_postings, make_topic_docs


def test_clustering_materializes_postings_once(spark, tmp_path):
    postings = make_postings(spark, make_topic_docs())
    with tables_in(spark, tmp_path) as get_row_counts:
        assert cluster_documents(postings, shelves=3).count() == 90
        assert [count for count in get_row_counts() if count > 90] == [postings.count()]
