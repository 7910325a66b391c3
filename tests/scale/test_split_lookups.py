"""Test split lookup joins, which shuffle only rows with rarer keys when the lookup is too large to broadcast."""

import pytest
from termloom.plans.joins import split_lookup_join
from tests.support import row_multiset, settings

PARTIAL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "400"}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_lookup_join_matches_regular_join(spark, how):
    df = spark.range(3_000).selectExpr("nullif(floor(3000 / (id + 1)), 2) AS key", "id")
    counts = df.groupBy("key").count().filter("key IS NULL OR key != 3")
    with settings(spark, PARTIAL_BROADCASTS):
        assert row_multiset(
            split_lookup_join(df, counts, ["key"], "count", how)
        ) == row_multiset(df.join(counts, "key", how))
