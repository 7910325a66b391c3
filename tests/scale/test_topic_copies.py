"""Test that topic modelling materializes the postings only once."""

from termloom.operators.topics import learn_topics
from tests.support import tables_in
from tests.test_mining import make_postings, make_topic_docs


def test_learn_topics_materializes_postings_once(spark, tmp_path):
    postings = make_postings(spark, make_topic_docs())
    with tables_in(spark, tmp_path) as get_row_counts:
        learn_topics(
            postings,
            spark.createDataFrame([("the",)], "term string"),
            topics=3,
            steps=1,
        )
        assert [count for count in get_row_counts() if count > 90] == [postings.count()]
