"""Test that a report's offset directory is computed from record keys and sizes, without the record text."""

from termloom.jobs.indexing import publish_report
from termloom.plans.workspace import materialize
from tests.support import rows


def test_directory_does_not_materialize_or_sort_postings(spark, tmp_path, monkeypatch):
    materialized_rows = []

    def materialize_spy(df):
        materialized_rows.extend(rows(df))
        return materialize(df)

    monkeypatch.setattr("termloom.sources.text_output.materialize", materialize_spy)
    publish_report(
        spark.sql("SELECT 'chapter' AS doc, '剑 江湖' AS text"),
        f"{tmp_path}/out",
        compression="gzip",
    )
    first_record = "剑\t\n\t<chapter,1>;\n\t[total=1/1,average=1.00].\n".encode()
    directory = spark.read.parquet(f"{tmp_path}/out/directory")
    assert sorted(rows(directory)) == [("剑", 0, 0), ("江湖", 0, len(first_record))]
    assert len(materialized_rows) == 2 and "chapter" not in repr(materialized_rows)
