"""Test that candidate pairs are verified without materializing their text."""

import pyarrow.parquet as pq

from termloom.llm.jaccard_join import JaccardJoin
from tests.support import rows, tables_in


def test_text_column_is_not_materialized(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame(
        [(1, text), (2, f"{text} end"), (3, "other")], ["doc_id", "text"]
    )
    with tables_in(spark, tmp_path):
        assert rows(JaccardJoin(docs).pairs()) == [(2, 1, 46 / 47)]
        assert not any(
            "text" in pq.read_schema(path).names
            for path in tmp_path.rglob("part-*.parquet")
        )
