"""End-to-end tests for the CLI commands."""

import shutil

import pytest

from termloom.cli import main
from termloom.jobs.stored_index import StoredIndex
from termloom.queries import archives, indexing, keyed, steps, structures
from termloom.sources.keyed_table import scan_keyed_table
from tests.support import (
    assert_matches_sql,
    row_multiset,
    part_files,
    rows,
    sql_rows,
    write_files,
    written_lines,
)


@pytest.fixture
def run(spark, tmp_path, awkward_tables, monkeypatch):
    """Return a CLI runner that expands ``~`` to a temporary directory and ``@`` to the edge-case tables directory."""
    monkeypatch.setattr("termloom.cli.build_session", lambda settings: spark)
    write_files(
        tmp_path / "in",
        {
            "alpha.txt.segmented": "江湖 剑 江湖\nsword\n",
            "beta.txt.segmented": "江湖 は\n",
        },
    )
    return lambda line: main(
        [
            arg.replace("~", str(tmp_path)).replace("@", awkward_tables)
            for arg in line.split()
        ]
    )


def expected_lines(sql: str, tables_dir: str) -> list[str]:
    return sorted(row[-1] for row in sql_rows(sql, tables_dir))


def test_index_then_export(run, tmp_path):
    assert run("index ~/in ~/index ~/table") == 0
    assert written_lines(tmp_path / "index")[-1] == "江湖\t1.50,\talpha:2;beta:1;"
    assert run("export ~/table value ~/export") == 0
    assert written_lines(tmp_path / "export") == [
        "sword\t1.0",
        "は\t1.0",
        "剑\t1.0",
        "江湖\t1.5",
    ]


def test_rebuild_from_table_requires_quarantine_for_short_file_names(
    run, spark, tmp_path, awkward_tables, capsys
):
    assert run("rebuild @/corpus_lines.parquet ~/table --format table") == 1
    assert "file name too short" in capsys.readouterr().err
    assert (
        run("rebuild @/corpus_lines.parquet ~/table --format table --quarantine ~/bad")
        == 0
    )
    cells = scan_keyed_table(spark, f"{tmp_path}/table").selectExpr(
        "* EXCEPT (value)", "double(value) AS average"
    )
    assert_matches_sql(cells, indexing.FREQUENCY_CELLS_SQL, awkward_tables)


def test_report_and_totals_apply_token_filters(run, tmp_path):
    assert run("report ~/in ~/report") == 0
    first_record = written_lines(tmp_path / "report")[:3]
    assert first_record == [
        "剑\t",
        "\t<alpha.txt.segmented,1>;",
        "\t[total=1/1,average=1.00].",
    ]
    assert run("totals ~/in ~/totals 1 --drop 湖 --stop-words 剑 は") == 0
    assert part_files(tmp_path / "totals") == [
        "sword\t<alpha.txt.segmented,1>;<total,1>.\n"
    ]


@pytest.mark.parametrize(
    "line",
    [
        "",
        "report ~/in",
        "report ~/in ~/a ~/b",
        "totals ~/in ~/a 0",
        "query nothing @ ~/a",
    ],
)
def test_usage_error_exits_with_2(run, capsys, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


@pytest.mark.parametrize(
    "line",
    [
        "index ~/in ~/in ~/table",
        "index ~/missing ~/out ~/table",
        "export ~/missing value ~/out",
    ],
)
def test_failed_job_exits_with_1_and_leaves_no_output(run, tmp_path, line):
    assert run(line) == 1
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


@pytest.mark.parametrize(
    ("line", "sql"),
    [
        (
            "index-table @/documents.parquet doc_id text ~/out",
            indexing.DOCUMENTS_INDEX_SQL,
        ),
        (
            "merge-runs @/archived_index.parquet ~/out --format table --quarantine ~/bad",
            archives.MERGED_INDEX_SQL,
        ),
        (
            "index-months @/corpus_lines.parquet ~/months ~/table ~/out --quarantine ~/bad",
            indexing.LATEST_MONTH_AVERAGES_SQL,
        ),
    ],
    ids=["index-table", "merge-runs", "index-months"],
)
def test_commands_write_sorted_text(run, tmp_path, awkward_tables, line, sql):
    assert run(line) == 0
    assert written_lines(tmp_path / "out") == expected_lines(sql, awkward_tables)


def test_merge_runs_combines_index_outputs(run, tmp_path):
    write_files(tmp_path / "revised", {"alpha.txt.segmented": "剑 剑"})
    assert (
        run("index ~/in ~/first ~/table")
        == run("index ~/revised ~/second ~/table")
        == 0
    )
    assert run("merge-runs ~/first ~/second ~/merged") == 0
    assert written_lines(tmp_path / "merged") == [
        "は\t1.00,\tbeta:1;",
        "剑\t2.00,\talpha:2;",
        "江湖\t1.00,\tbeta:1;",
    ]


def test_report_round_trip(run, spark, tmp_path):
    assert run("report ~/in ~/report") == run("load-reports ~/report ~/postings") == 0
    loaded = spark.read.parquet(f"{tmp_path}/postings").selectExpr(
        "term", "left(doc, 1)", "tf"
    )
    assert sorted(rows(loaded)) == [("剑", "a", 1), ("江湖", "a", 2), ("江湖", "b", 1)]


def test_split_lines_round_trip_with_compression(run, spark, tmp_path):
    assert (
        run("index-split ~/in ~/split --per-line 1 --compression gzip")
        == run("load-split ~/split ~/postings")
        == 0
    )
    assert list((tmp_path / "split").glob("*.gz"))
    loaded = spark.read.parquet(f"{tmp_path}/postings")
    assert loaded.count() == 5 and sorted(rows(loaded.filter("term = '江湖'"))) == [
        ("江湖", "alpha", 2),
        ("江湖", "beta", 1),
    ]


def test_rebuild_binary_overwrites_averages_and_can_be_exported(run, tmp_path):
    assert (
        run("rebuild-binary ~/in ~/table")
        == run("rebuild-binary ~/in/alpha* ~/table")
        == 0
    )
    assert run("export-binary ~/table properties ~/out") == 0
    assert written_lines(tmp_path / "out") == ["sword\t1.0", "剑\t1.0", "江湖\t2.0"]


def test_incremental_index_matches_full_build(run, tmp_path):
    assert run("print-index ~/stored ~/printed") == 1
    assert (
        run("add-delivery ~/in/alpha* ~/stored first")
        == run("add-delivery ~/in/beta* ~/stored second")
        == 0
    )
    assert (
        run("print-index ~/stored ~/printed") == run("index ~/in ~/whole ~/table") == 0
    )
    assert written_lines(tmp_path / "printed") == written_lines(tmp_path / "whole")


def test_keyed_table_maintenance(run, spark, tmp_path, awkward_tables, capsys):
    assert run("import-cells @/term_cells.parquet ~/built") == 0
    assert run("upsert @/cell_writes.parquet ~/built --quarantine ~/bad") == 0
    # Copy the table to simulate one written by earlier runs.
    shutil.copytree(tmp_path / "built", tmp_path / "table")
    assert run("compact ~/table") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2
    merged_sql = f"SELECT * EXCLUDE (outcome) FROM ({keyed.MERGED_CELLS_SQL})"
    assert_matches_sql(
        scan_keyed_table(spark, f"{tmp_path}/table"), merged_sql, awkward_tables
    )
    assert run("export-families ~/table ~/families") == 1
    assert len(written_lines(tmp_path / "families/family=shelf")) == 20


def test_export_binary(run, tmp_path):
    assert (
        run(
            "export-binary @/frequency_rows.parquet properties ~/out --quarantine ~/bad"
        )
        == 0
    )
    assert "a\t1.6666666666666667" in written_lines(tmp_path / "out")


def test_batch_and_streaming_commands_produce_same_index(
    run, spark, tmp_path, awkward_tables
):
    assert (
        run(
            "add-delivery @/corpus_lines.parquet ~/batch first --format table --quarantine ~/bad"
        )
        == 0
    )
    assert (
        run(
            "stream-lines @/corpus_lines.parquet ~/streamed ~/table ~/checkpoint --quarantine ~/bad"
        )
        == 0
    )
    batch_index, streaming_index = (
        StoredIndex(spark, f"{tmp_path}/{name}") for name in ("batch", "streamed")
    )
    assert_matches_sql(batch_index.postings(), structures.POSTINGS_SQL, awkward_tables)
    assert (
        run("apply-changes @/document_changes.parquet ~/batch --quarantine ~/bad") == 0
    )
    assert (
        run(
            "stream-changes @/document_changes.parquet ~/streamed ~/checkpoint --quarantine ~/bad"
        )
        == 0
    )
    assert row_multiset(batch_index.postings()) == row_multiset(
        streaming_index.postings()
    )


def test_runs_query_by_name(run, spark, tmp_path, awkward_tables):
    assert run("query average_frequency @ ~/out") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        steps.AVERAGE_FREQUENCY_SQL,
        awkward_tables,
    )
