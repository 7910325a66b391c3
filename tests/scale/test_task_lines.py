"""Test that the number of lines per task stays bounded as the corpus grows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termloom.queries.inputs import corpus_docs, corpus_lines, input_table
from tests.support import settings

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("read", [corpus_lines, corpus_docs])
def test_large_row_groups_are_repartitioned(spark, tmp_path, read):
    parallelism = spark.sparkContext.defaultParallelism
    table_dir = tmp_path / "corpus_lines.parquet"
    table_dir.mkdir()
    for i in range(parallelism):
        pq.write_table(
            pa.table({"file_name": pa.repeat("a.txt.segmented", 400_001)}),
            table_dir / f"{i}.parquet",
        )
    row_counts = [
        row["count"]
        for row in read(spark, str(tmp_path))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(row_counts) == 400_001 * parallelism and max(row_counts) <= 400_000


def test_split_size_defaults_to_16m_unless_configured(spark, small_tables):
    with settings(spark, {SPLIT_SIZE_KEY: "1g"}):
        input_table(spark, small_tables, "corpus_lines")
        assert spark.conf.get(SPLIT_SIZE_KEY) == "1g"
        spark.conf.unset(SPLIT_SIZE_KEY)
        input_table(spark, small_tables, "corpus_lines")
        assert spark.conf.get(SPLIT_SIZE_KEY) == "16m"
