"""Test that exchange clustering iterations shuffle the class assignments, not the word pairs they are joined to."""

from termloom.llm import word_classes
from tests.support import physical_plan


def test_pairs_are_shuffled_once_across_iterations(large_data_plans, spark):
    pairs = spark.range(500).selectExpr(
        "id % 50 AS unit", "id % 7 + 10 AS neighbour", "0L AS precedes", "1L AS count"
    )
    assignments = spark.range(50).selectExpr("id AS unit", "id % 3 AS word_class")
    with word_classes._sort_by_neighbour(pairs) as sorted_pairs:
        contexts = word_classes._count_joined_contexts(
            sorted_pairs, assignments, broadcast_units=10, classes=3
        )
        plan_above_scan, cache_scan, _ = physical_plan(contexts).partition(
            "InMemoryTableScan"
        )
        assert (
            cache_scan
            and "Exchange" not in plan_above_scan
            and contexts.count() == 500 + 50
        )
