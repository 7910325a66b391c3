"""Test that skew-resistant plans match standard Spark operations and distribute hot keys."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termloom.plans.joins import SALT, SaltedRows, fits_broadcast, lookup_join
from termloom.plans.ordering import top_per_group, with_preceding_aggregates
from termloom.plans.partitioning import repartition_small_scan
from termloom.plans.workspace import (
    materialize,
    shared_folder,
    replace_materialized,
    temporary_tables,
)
from tests.support import row_multiset, physical_plan, rows, settings, tables_in


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have the key ``hot`` and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 50 != 1, (F.col("id") % 97).cast("string")
    )
    value = F.nullif(F.col("id") % 7, F.lit(0))
    return spark.range(3_000, numPartitions=4).select(
        key.alias("key"), "id", value.alias("value")
    )


@pytest.fixture
def facts(spark):
    return spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), ("absent", 4), (None, 5)],
        "key string, fact int",
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, facts, how, threshold):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert row_multiset(lookup_join(skewed, facts, ["key"], how)) == row_multiset(
            skewed.join(facts, "key", how)
        )


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed, facts):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, facts, ["key"], "full")


def test_broadcast_check_uses_uncompressed_lookup_size(spark, skewed):
    compressible = spark.range(2_000).selectExpr(
        "string(id) AS key", "repeat('x', 1000) AS text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(compressible.select("key"))
        assert not fits_broadcast(compressible)
        assert SALT in physical_plan(lookup_join(skewed, compressible, ["key"]))
        assert SALT not in physical_plan(
            lookup_join(skewed, compressible.select("key"), ["key"])
        )


@pytest.mark.parametrize("counts_known", [False, True])
def test_salting_splits_hot_key(skewed, counts_known):
    counts = (
        skewed.groupBy("key").agg(F.count("*").alias("_rows")) if counts_known else None
    )
    salted = SaltedRows(skewed, ["key"], counts=counts).rows
    assert (
        salted.groupBy("key", SALT).count().agg(F.max("count")).first()[0]
        < 3_000 / 8 / 2
    )


def test_salted_join_does_not_materialize_large_side(
    large_data_plans, spark, skewed, facts, tmp_path
):
    with tables_in(spark, tmp_path) as get_row_counts:
        assert lookup_join(skewed, facts, ["key"], "left").count() > 3_000
        assert sum(get_row_counts()) < 200


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_aggregates_match_standard_window(large_data_plans, skewed, keys):
    sparse_col = F.when(F.col("id") % 999 == 0, F.col("id"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*",
        F.count("*").over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.last("value", ignorenulls=True).over(window),
        F.last(sparse_col, ignorenulls=True).over(window),
    )
    sum_cols = {"number": F.lit(1), "total": F.col("value")}
    last_cols = {"previous": F.col("value"), "rare": sparse_col}
    assert row_multiset(
        with_preceding_aggregates(skewed, keys, [F.desc("id")], sum_cols, last_cols)
    ) == row_multiset(expected)


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_rows = top_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert row_multiset(top_rows.filter("key = 'hot'").select("id", "rank")) == {
        (2997, 1): 1,
        (2994, 2): 1,
    }
    assert "row_number(), 2, Partial" in physical_plan(top_rows).split("Exchange")[1]


def test_repartition_small_scan_skips_scan_with_enough_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in physical_plan(
        repartition_small_scan(spark.range(100, numPartitions=cores + 1))
    )


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temp_file = get_first_file(materialize(spark.range(3)))
        assert materialize(outer_df) is outer_df
        assert temp_file.exists() and temp_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert get_first_file(outer_df).exists() and not temp_file.exists()


def test_cleanup_retains_results_and_deletes_intermediate_tables(spark, tmp_path):
    with tables_in(spark, tmp_path) as get_row_counts:
        with temporary_tables(spark) as retain:
            state = retain(materialize(spark.range(5)).filter("id > 0"))
        assert get_row_counts() == [4]
        assert replace_materialized(
            state, state.filter("id > 1")
        ).count() == 3 and get_row_counts() == [3]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
