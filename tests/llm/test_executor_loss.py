"""Test that sharding and packing assignments stay deterministic when shuffle outputs are lost mid-job."""

from termloom.llm.packing import pack_pieces
from termloom.llm.sharding import write_shuffled_shards
from tests.support import row_multiset
from tests.test_executor_loss import losing_shuffles

__all__ = ["losing_shuffles"]


def test_sharding_is_deterministic_under_shuffle_loss(spark, tmp_path, request):
    docs = spark.range(3_000, numPartitions=5).selectExpr(
        "id AS doc_id", "string(id % 3) AS text"
    )
    expected = row_multiset(
        write_shuffled_shards(docs, f"{tmp_path}/calm", 4, bucket_rows=100)
    )
    request.getfixturevalue("losing_shuffles")
    assert (
        row_multiset(
            write_shuffled_shards(docs, f"{tmp_path}/troubled", 4, bucket_rows=100)
        )
        == expected
    )


def test_packing_is_deterministic_under_shuffle_loss(spark, request):
    pieces = spark.range(3_000, numPartitions=5).selectExpr(
        "id", "least(id % 24 + 1, 16) AS length"
    )
    expected = row_multiset(pack_pieces(pieces, capacity=16))
    request.getfixturevalue("losing_shuffles")
    assert row_multiset(pack_pieces(pieces, capacity=16)) == expected
