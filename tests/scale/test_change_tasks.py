"""Test that the text size per task stays bounded as the change feed grows."""

from pyspark.sql import functions as F

from termloom.jobs.stored_index import StoredIndex
from termloom.operators.tokens import tokenize
from tests.support import rows


def test_large_change_feed_is_repartitioned_by_text_size(spark, tmp_path, monkeypatch):
    num_docs = 300 * spark.sparkContext.defaultParallelism
    partition_sizes = []

    def tokenize_spy(lines):
        partition_sizes.extend(
            size
            for _, size in rows(
                lines.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("text")))
            )
        )
        return tokenize(lines)

    monkeypatch.setattr(
        "termloom.plans.partitioning.MAX_TASK_BYTES", 100_000, raising=False
    )
    monkeypatch.setattr("termloom.jobs.stored_index.tokenize", tokenize_spy)
    changes = spark.range(num_docs).selectExpr(
        "id change_id",
        "string(id) doc",
        "'put' change_kind",
        "repeat('word ', 200) text",
        "timestamp(0) changed_at",
    )
    index = StoredIndex(spark, f"{tmp_path}/index")
    index.apply_changes(changes)
    assert sum(partition_sizes) == 1_000 * num_docs and max(partition_sizes) <= 100_000
    assert rows(index.terms()) == [("word", num_docs, 200 * num_docs, 200.0)]
