"""Test that large shards are sorted in parallel but still written as one file each."""

import pytest
from pyspark.sql import functions as F

from termloom.functions.layouts import POSTING_TOTALS
from termloom.operators.arrangement import shard_by_term
from termloom.operators.reports import render_records
from termloom.sources.text_output import write_text_output
from tests.support import part_files, physical_plan, rows, settings


def test_large_shards_are_sorted_before_write_stage(
    large_data_plans, spark, tmp_path, monkeypatch
):
    postings = spark.range(900).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 200)) term", "string(id) doc", "id tf"
    )
    write_text_output(
        render_records(postings, POSTING_TOTALS, shards=3), f"{tmp_path}/whole"
    )
    monkeypatch.setattr("termloom.operators.reports.SHARD_POSTINGS", 100, raising=False)
    records = render_records(postings, POSTING_TOTALS, shards=3, block_postings=50)
    assert "Sort" not in physical_plan(records) and "Exchange" not in physical_plan(
        records
    )
    write_text_output(records, f"{tmp_path}/runs")
    assert len(part_files(tmp_path / "runs")) == 3
    assert part_files(tmp_path / "runs") == part_files(tmp_path / "whole")


@pytest.mark.parametrize(("terms", "shards"), [(0, 2), (2, 6), (6_000, 1), (6_000, 2)])
def test_sorted_runs_preserve_order_and_partitioning_with_splits_and_empty_shards(
    large_data_plans, spark, terms, shards
):
    df = spark.range(terms).selectExpr("md5(string(nullif(id, 0))) AS term")
    with settings(
        spark, {"parquet.block.size": "4096", "spark.sql.files.maxPartitionBytes": "8k"}
    ):
        expected, actual = (
            shard_by_term(df, shards, in_runs=in_runs) for in_runs in (False, True)
        )
        assert rows(actual.select(F.spark_partition_id(), "*")) == rows(
            expected.select(F.spark_partition_id(), "*")
        )
