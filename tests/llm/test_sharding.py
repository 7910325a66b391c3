"""Test the external shuffle for Fisher-Yates order, complete and balanced shards, and partitioning independence."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.llm.columns import indices
from termloom.llm.queries import shuffled_shards
from termloom.llm.sharding import (
    fisher_yates_positions,
    swap_index,
    write_shuffled_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, read_rows
from tests.support import row_multiset, rows, settings


def assert_balanced_and_contiguous(
    positions: list[tuple[int, int]], num_shards: int
) -> None:
    sizes = [
        sum(shard == shard_id for shard, _ in positions)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(positions) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_fisher_yates_positions_match_sequential_swaps(spark):
    size = F.when(F.col("id") == 0, 3_000).otherwise(F.col("id") % 40 + 1).cast("int")
    seed = F.col("id")
    swaps = F.transform(indices(size), lambda step: swap_index(step, seed))
    for targets, positions in rows(
        spark.range(400).select(
            swaps.alias("a"), fisher_yates_positions(size, seed).alias("b")
        )
    ):
        items = list(range(len(targets)))
        for step, target in enumerate(targets):
            items[step], items[target] = items[target], items[step]
        assert list(positions) == np.argsort(items).tolist()


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts = row_multiset(
        spark.range(12_000).select(
            fisher_yates_positions(F.lit(4), F.col("id")).alias("places")
        )
    )
    assert len(permutation_counts) == 24 and all(
        400 < count < 600 for count in permutation_counts.values()
    )


@pytest.mark.parametrize(("shards", "bucket_bytes"), [(3, 50), (500, 1 << 20)])
def test_edge_case_rows_round_trip_through_shards(
    large_data_plans, spark, tmp_path, shards, bucket_bytes
):
    docs = make_docs_df(
        spark, [*EDGE_CASE_DOCS, *[(doc_id, "the same text") for doc_id in range(20)]]
    )
    docs_with_slot = docs.withColumn("slot", F.lit("replaced"))
    written = write_shuffled_shards(
        docs_with_slot, f"{tmp_path}/out", shards, bucket_bytes=bucket_bytes
    )
    assert row_multiset(written.drop("shard", "slot")) == row_multiset(docs)
    assert_balanced_and_contiguous(rows(written.select("shard", "slot")), shards)


def test_order_depends_on_seed_but_not_on_partitioning(spark, tmp_path):
    def get_shuffled_ids(num_partitions: int, seed: int) -> list[int]:
        docs = spark.range(2_000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id", "'copy' AS text"
        )
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            written = write_shuffled_shards(
                docs, f"{tmp_path}/{num_partitions}-{seed}", 4, seed, bucket_rows=100
            )
        return [
            doc_id
            for _, _, doc_id in sorted(rows(written.select("shard", "slot", "doc_id")))
        ]

    baseline_ids = get_shuffled_ids(1, seed=1)
    reseeded_ids = get_shuffled_ids(1, seed=2)
    assert baseline_ids == get_shuffled_ids(7, seed=1)
    assert (
        np.abs(
            np.corrcoef([baseline_ids, reseeded_ids, range(2_000)]) - np.eye(3)
        ).max()
        < 0.08
    )


@pytest.mark.parametrize(
    "limit", [{"bucket_rows": 100}, {"bucket_bytes": 400}], ids=["rows", "bytes"]
)
def test_duplicate_rows_do_not_skew_buckets(large_data_plans, spark, tmp_path, limit):
    def get_shuffled_ids(num_partitions: int) -> list[int | None]:
        docs = spark.range(3_000, numPartitions=num_partitions)
        docs = docs.selectExpr(
            "if(id % 3 = 0, NULL, id) AS doc_id", "'copy' AS text", "'kept' AS serial"
        )
        written = write_shuffled_shards(
            docs, f"{tmp_path}/{num_partitions}", 6, **limit
        )
        assert row_multiset(written.drop("shard", "slot")) == row_multiset(docs)
        sorted_rows = sorted(
            rows(written.select("shard", "slot", "doc_id")), key=lambda row: row[:2]
        )
        assert_balanced_and_contiguous([row[:2] for row in sorted_rows], 6)
        return [doc_id for _, _, doc_id in sorted_rows]

    baseline_ids = get_shuffled_ids(1)
    assert baseline_ids == get_shuffled_ids(7)
    assert all(
        120 < baseline_ids[start : start + 500].count(None) < 215
        for start in range(0, 3_000, 500)
    )


def test_query_returns_metadata_for_written_rows(spark, small_tables):
    result = shuffled_shards(spark, small_tables)
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in read_rows(small_tables, "documents", "doc_id", "text")
    ]
    expected = Counter(
        (doc_id, len(raw) + 1, zlib.crc32(raw), "rows", None)
        for doc_id, raw in encoded_docs
    )
    assert row_multiset(result.drop("shard", "slot")) == expected
    assert_balanced_and_contiguous(rows(result.select("shard", "slot")), 8)
