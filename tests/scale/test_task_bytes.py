"""Test that the text size per task stays bounded as lines get longer."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from termloom.queries.inputs import corpus_docs
from tests.support import rows


def test_row_groups_with_few_long_lines_are_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "termloom.plans.partitioning.MAX_TASK_BYTES", 100_000, raising=False
    )
    parallelism = spark.sparkContext.defaultParallelism
    table_dir = tmp_path / "corpus_lines.parquet"
    table_dir.mkdir()
    lines = pa.table(
        {
            "file_name": pa.repeat("a.txt.segmented", 300),
            "text": pa.repeat("word " * 200, 300),
        }
    )
    for i in range(parallelism):
        pq.write_table(lines, table_dir / f"{i}.parquet")
    by_partition = corpus_docs(spark, str(tmp_path)).groupBy(F.spark_partition_id())
    partition_sizes = [
        size for _, size in rows(by_partition.agg(F.sum(F.octet_length("text"))))
    ]
    assert (
        sum(partition_sizes) == 300_000 * parallelism
        and max(partition_sizes) <= 100_000
    )
