"""End-to-end tests for job output, failure handling and crash recovery."""

import gzip
import re
from collections import Counter

import pytest

from termloom.jobs import indexing, keyed
from termloom.jobs.stored_index import StoredIndex
from termloom.operators.archives import parse_index_lines, parse_posting_reports
from termloom.operators.postings import term_frequency
from termloom.operators.tokens import derive_doc_name, docs_from_table, tokenize
from termloom.queries.indexing import (
    FILTERED_REPORT_SQL,
    FILTERED_TOTALS_LINES_SQL,
    filtered_totals_shards,
    publish_compressed_report,
)
from termloom.queries.steps import DOCUMENT_FREQUENCY_SQL, shard_by_term
from termloom.sources import filesystem
from termloom.sources.keyed_table import scan_keyed_table, upsert_keyed_table
from termloom.sources.quarantine import Quarantine, read_quarantine
from termloom.sources.tables import SCHEMAS
from tests.support import (
    assert_matches_sql,
    row_multiset,
    with_injected_failure,
    part_files,
    physical_plan,
    rows,
    sql_rows,
    utc,
    written_lines,
)

DOCS = [
    ("alpha", "江湖 剑 江湖"),
    ("alpha", "sword"),
    ("beta", "江湖\t侠\n\n剑 剑 剑"),
    ("gamma", "江湖 江湖 Sword"),
]
INDEX = [
    "Sword\t1.00,\tgamma:1;",
    "sword\t1.00,\talpha:1;",
    "侠\t1.00,\tbeta:1;",
    "剑\t2.00,\talpha:1;beta:3;",
    "江湖\t1.67,\talpha:2;beta:1;gamma:2;",
]
AVERAGES = {
    "Sword": "1.00",
    "sword": "1.00",
    "侠": "1.00",
    "剑": "2.00",
    "江湖": "1.67",
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a specific point in a job."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(DOCS, "doc string, text string")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def table(tmp_path):
    return f"{tmp_path}/table"


def stored(spark, table_path) -> dict:
    return dict(rows(scan_keyed_table(spark, table_path).select("row_key", "value")))


def store_cells(spark, table_path, cells) -> None:
    upsert_keyed_table(spark.createDataFrame(cells, SCHEMAS["term_cells"]), table_path)


def test_index_text_is_sorted_across_files(
    large_data_plans, spark, docs, output, table
):
    indexing.build_inverted_index(docs, str(output), table)
    assert len(part_files(output)) > 1 and written_lines(output) == INDEX
    assert stored(spark, table) == AVERAGES
    assert {path.name for path in output.parent.iterdir()} == {"out", "table"}


def test_sharded_index_has_same_lines_sorted_per_shard(docs, output, table):
    indexing.build_inverted_index(docs, str(output), table, shards=2)
    assert sorted(written_lines(output)) == INDEX
    assert [
        text.splitlines() == sorted(text.splitlines()) for text in part_files(output)
    ] == [True, True]


def test_existing_output_fails_fast(docs, output, table):
    output.mkdir()
    with pytest.raises(FileExistsError):
        indexing.build_inverted_index(with_injected_failure(docs), str(output), table)
    with pytest.raises(FileExistsError):
        indexing.write_filtered_index_report(with_injected_failure(docs), str(output))


@pytest.mark.parametrize("change", ["none", "input", "options"])
def test_retry_reuses_staged_output_only_if_nothing_changed(
    spark, docs, output, table, monkeypatch, change
):
    store_cells(
        spark, table, [("剑", "value", "num", "9.00"), ("old", "value", "num", "3.00")]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "create_marker", stop)
        first_run_docs = docs.filter("text != 'sword'") if change == "input" else docs
        compression = "gzip" if change == "options" else "none"
        indexing.build_inverted_index(
            first_run_docs, str(output), table, compression=compression
        )
    assert not output.exists() and stored(spark, table) == {"剑": "9.00", "old": "3.00"}
    (staging_dir,) = output.parent.glob(".out.partial-*")

    indexing.build_inverted_index(docs, str(output), table)
    assert written_lines(output) == INDEX and stored(spark, table) == {
        **AVERAGES,
        "old": "3.00",
    }
    assert staging_dir.exists() == (change != "none")


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_directory_offsets_locate_records_in_decompressed_files(
    large_data_plans, docs, output, compression
):
    docs_with_bom = docs.union(docs.limit(1).selectExpr("doc", "'\ufeffmark'"))
    indexing.publish_report(docs_with_bom, str(output), compression)
    decompress = gzip.decompress if compression == "gzip" else bytes
    files = list(
        filter(
            None,
            (
                decompress(path.read_bytes())
                for path in sorted((output / "records").glob("part-*"))
            ),
        )
    )
    directory = rows(docs.sparkSession.read.parquet(f"{output}/directory"))
    assert (
        sorted(term for term, _, _ in directory) == ["侠", "剑", "江湖", "\ufeffmark"]
        and len(files) > 1
    )
    assert all(
        files[file_no][offset:].startswith(f"{term}\t\n".encode())
        for term, file_no, offset in directory
    )


def test_unknown_compression_fails_fast(docs, output):
    with pytest.raises(ValueError, match="unknown compression 'zip'"):
        indexing.publish_report(with_injected_failure(docs), str(output), "zip")
    assert list(output.parent.iterdir()) == []


def test_published_records_are_contiguous_and_sorted_by_term(spark, tables):
    result = publish_compressed_report(spark, tables)
    assert_matches_sql(result.select("term", "record"), FILTERED_REPORT_SQL, tables)
    valid_starts = {(0, 0)}
    for term, record, file_no, offset in sorted(rows(result)):
        assert (file_no, offset) in valid_starts or (
            term[0] == "\ufeff" and (file_no, offset - 3) in valid_starts
        )
        valid_starts = {(file_no, offset + len(record.encode()) + 1), (file_no + 1, 0)}


@pytest.mark.parametrize("name", ["a.txt", "abcdefghij.txt"])
def test_short_file_name_fails_job_or_is_quarantined(
    spark, tmp_path, output, table, name
):
    lines = spark.createDataFrame(
        [(name, "lost"), ("d.txt.segmented", "kept")], "file_name string, text string"
    )
    with pytest.raises(Exception, match=f"file name too short: {name}"):
        indexing.build_inverted_index(derive_doc_name(lines), str(output), table)
    quarantine = Quarantine(f"{tmp_path}/quarantine")
    indexing.build_inverted_index(
        derive_doc_name(lines, quarantine=quarantine), str(output), table
    )
    assert written_lines(output) == ["kept\t1.00,\td:1;"]
    assert rows(read_quarantine(spark, quarantine.path, "file_name_too_short")) == [
        (name, "lost")
    ]


@pytest.mark.parametrize("text", ["a", None])
def test_null_document_id_fails_job(spark, output, text):
    docs = docs_from_table(
        spark.createDataFrame([(1, "a"), (None, text)], "id int, body string"),
        "id",
        "body",
    )
    with pytest.raises(Exception, match="null document id"):
        indexing.write_index_text(term_frequency(tokenize(docs)), str(output))


def test_rebuild_replaces_table_only_on_success_and_can_be_exported(
    spark, docs, output, table
):
    store_cells(spark, table, [("old", "audit", "by", "x")])
    with pytest.raises(Exception, match="made to fail"):
        indexing.rebuild_frequency_table(with_injected_failure(docs), table)
    assert stored(spark, table) == {"old": "x"}
    indexing.rebuild_frequency_table(docs, table)
    assert stored(spark, table).keys() == AVERAGES.keys()
    keyed.export_keyed_table(spark, table, "properties", str(output))
    assert written_lines(output) == [
        "Sword\t1.0",
        "sword\t1.0",
        "侠\t1.0",
        "剑\t2.0",
        "江湖\t1.6666666666666667",
    ]


def test_export_keeps_duplicates_and_rejects_malformed_numbers(
    large_data_plans, spark, tmp_path, table
):
    numeric_cells = [
        ("b", "value", "num", "12345678.00"),
        ("a", "value", "num", "1.50"),
        ("a", "value", "alt", "1.50"),
    ]
    store_cells(spark, table, [*numeric_cells, ("c", "meta", "note", "abc")])
    keyed.export_keyed_table(spark, table, "value", f"{tmp_path}/value")
    assert written_lines(tmp_path / "value") == ["a\t1.5", "a\t1.5", "b\t1.2345678E7"]
    keyed.export_keyed_table(spark, table, "unknown", f"{tmp_path}/unknown")
    assert (
        written_lines(tmp_path / "unknown") == []
        and (tmp_path / "unknown/_SUCCESS").exists()
    )
    with pytest.raises(Exception, match="malformed number"):
        keyed.export_keyed_table(spark, table, "meta", f"{tmp_path}/meta")
    assert not (tmp_path / "meta").exists()


def test_export_writes_sorted_partition_per_valid_family(
    large_data_plans, spark, output, table
):
    numeric_cells = [
        (f"k{key}", family, "n", str(key))
        for key in range(200)
        for family in ("value", "stats")
    ]
    store_cells(
        spark,
        table,
        [*numeric_cells, ("a", "meta", "n", "1"), ("b", "meta", "n", None)],
    )
    keyed.export_all_families(spark, table, str(output))
    assert {path.name for path in output.glob("family=*")} == {
        "family=value",
        "family=stats",
    }
    assert written_lines(output / "family=stats") == sorted(
        f"k{key}\t{key}.0" for key in range(200)
    )


def test_monthly_indexing_resumes_from_first_incomplete_month(
    spark, output, table, monkeypatch
):
    lines = [
        ("d", "a a b", utc(1, 31, 23)),
        ("d", "a c c", utc(2, 1)),
        ("d", "c c c", utc(3, 1)),
    ]
    docs = spark.createDataFrame(
        lines, "doc string, text string, received_at timestamp"
    )
    original_build = indexing.build_inverted_index
    attempts = []

    def crash_once_in_february(month_docs, output_dir, *args, **kwargs):
        attempts.append(output_dir[-2:])
        if attempts == ["01", "02"]:
            raise SimulatedCrash
        original_build(month_docs, output_dir, *args, **kwargs)

    monkeypatch.setattr(indexing, "build_inverted_index", crash_once_in_february)
    with pytest.raises(SimulatedCrash):
        indexing.index_by_month(docs, str(output), table)
    indexing.index_by_month(docs, str(output), table)
    assert attempts == ["01", "02", "02", "03"]
    assert stored(spark, table) == {"a": "1.00", "b": "1.00", "c": "3.00"}
    assert written_lines(output / "2024-02") == ["a\t1.00,\td:1;", "c\t2.00,\td:2;"]


def test_older_month_cannot_overwrite_newer_month(spark, output, table):
    (output / "2024-02").mkdir(parents=True)
    lines = [("d", "a", utc(1, 1)), ("d", "a", utc(2, 1))]
    with pytest.raises(ValueError, match="2024-01 is older"):
        indexing.index_by_month(
            spark.createDataFrame(lines, ["doc", "text", "received_at"]),
            str(output),
            table,
        )


def test_adding_delivery_is_atomic_and_idempotent(spark, docs, output, monkeypatch):
    index = StoredIndex(spark, str(output))
    index.add(term_frequency(tokenize(docs)), "first")
    terms_before = row_multiset(index.terms())
    new_postings = term_frequency(
        tokenize(
            spark.createDataFrame([("alpha", "剑 侠"), ("delta", "剑")], docs.schema)
        )
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "create_marker", stop)
        index.add(new_postings, "second")
    assert row_multiset(index.terms()) == terms_before
    for _ in range(2):
        index.add(new_postings, "second")
        assert row_multiset(index.terms()) - terms_before == Counter(
            [("剑", 3, 6, 2.0), ("侠", 2, 2, 1.0)]
        )
    assert ("剑", "alpha", 2) in row_multiset(index.postings())


def test_updating_existing_document_prunes_other_buckets(spark, output, monkeypatch):
    monkeypatch.setattr("termloom.sources.versioned.BUCKET_ROWS", 100)
    index = StoredIndex(spark, str(output))
    postings = spark.range(1_000).selectExpr(
        "string(id % 10) AS term", "string(id div 10) AS doc", "1L AS tf"
    )
    index.add(postings, "first")
    doc_postings = postings.filter("doc = '7'")
    plan = physical_plan(
        index.store.read_uncombined("postings", doc_postings.select("doc"))
    )
    assert re.search(r"PartitionFilters: \[[^]]*bucket", plan)

    (postings_dir,) = output.glob("*/postings")
    doc_bucket = (
        spark.read.parquet(str(postings_dir)).filter("doc = '7'").first().bucket
    )
    other_files = [
        file
        for file in postings_dir.glob("bucket=*/part-*")
        if file.parent.name != f"bucket={doc_bucket}"
    ]
    # Corrupt the other buckets so that reading any of them fails the test.
    for file in other_files:
        file.write_bytes(b"ruined")
    for delivery_id in ("second", "third"):
        index.add(doc_postings, delivery_id)
    assert len(other_files) > 8 and row_multiset(index.terms().select("df", "cf")) == {
        (100, 102): 10
    }


def test_apply_changes_removes_stale_terms_and_is_idempotent(
    spark, docs, tmp_path, output
):
    index = StoredIndex(spark, str(output))
    index.add(term_frequency(tokenize(docs)), "first")
    feed = [
        (1, "alpha", "put", "剑 new"),
        (2, "beta", "delete", "ignored"),
        (3, "gamma", "put", None),
    ]
    feed.append((4, "", "put", "no document"))
    changes = spark.createDataFrame(
        [(*change, utc(1, 1), utc(1, 1)) for change in feed],
        SCHEMAS["document_changes"],
    )
    with pytest.raises(Exception, match="invalid document change: 4"):
        index.apply_changes(changes)
    for _ in range(2):
        quarantine = Quarantine(f"{tmp_path}/quarantine", "feed")
        index.apply_changes(changes, quarantine)
        assert sorted(rows(index.postings())) == [
            ("new", "alpha", 1),
            ("剑", "alpha", 1),
        ]
        assert sorted(rows(index.terms())) == [("new", 1, 1, 1.0), ("剑", 1, 1, 1.0)]
    assert (
        read_quarantine(spark, quarantine.path, "invalid_document_change").count() == 1
    )


def test_loaders_quarantine_malformed_lines_with_source_location(spark, tmp_path):
    # The malformed lines are synthetic test data.
    quarantine = Quarantine(str(tmp_path))
    lines = [(7, "part", 0, "a\t1.00,\td:1;"), (7, "part", 13, None)]
    archive = spark.createDataFrame(lines, SCHEMAS["archived_index"])
    assert rows(parse_index_lines(archive, quarantine)) == [(7, "a", "d", 1)]
    rejected = read_quarantine(spark, quarantine.path, "malformed_index_line")
    assert rows(rejected.select("run_id", "index_file", "byte_offset")) == [
        (7, "part", 13)
    ]

    lines = [
        ("r", 0, "\t<stray,1>;"),
        ("r", 1, "cut\t"),
        ("r", 2, "\t<d,1>;"),
        ("r", 3, "a\t<d,1>;<total,1>."),
    ]
    reports = spark.createDataFrame(lines, SCHEMAS["archived_reports"])
    assert rows(parse_posting_reports(reports, quarantine)) == [("r", "a", "d", 1)]
    rejected = read_quarantine(spark, quarantine.path, "invalid_report_line")
    assert sorted(rows(rejected.select("path", "byte_offset", "line"))) == lines[:3]


def assert_sorted_shards(assignments: list[tuple[str, int, int]]) -> None:
    assert {shard for _, shard, _ in assignments} <= set(range(8))
    for shard in range(8):
        positions = [
            position
            for _, assigned_shard, position in sorted(assignments)
            if assigned_shard == shard
        ]
        assert positions == list(range(1, len(positions) + 1))
        assert len(assignments) < 1_000 or len(positions) <= len(assignments) / 4


def test_totals_shards_are_sorted_and_contain_each_line_once(spark, tables):
    result = filtered_totals_shards(spark, tables)
    assert_matches_sql(result.select("term", "line"), FILTERED_TOTALS_LINES_SQL, tables)
    assert_sorted_shards(rows(result.drop("line")))


def test_vocabulary_shards_are_sorted_and_contain_each_term_once(spark, tables):
    actual = rows(shard_by_term(spark, tables))
    assert sorted(term for term, _, _ in actual) == sorted(
        term for term, _ in sql_rows(DOCUMENT_FREQUENCY_SQL, tables)
    )
    assert_sorted_shards(actual)
