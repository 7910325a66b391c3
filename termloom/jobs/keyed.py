"""Jobs that write to a keyed table or export it as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.dates import utc_week_start
from termloom.functions.numbers import parse_number
from termloom.operators.cells import (
    FREQUENCY_COLUMN,
    binary_cells_as_text,
    decode_binary_numeric_cells,
    summarize_families,
    has_row_key,
    get_latest_writes,
    render_numeric_lines,
    parse_numeric_cells,
    select_family_cells,
    unnest_cells,
)
from termloom.plans.joins import lookup_join
from termloom.plans.workspace import materialize
from termloom.sources.keyed_table import (
    CELL_KEY,
    keyed_store,
    replace_keyed_table,
    scan_keyed_table,
    upsert_keyed_table,
)
from termloom.sources.quarantine import Quarantine, screen
from termloom.sources.staging import require_output_absent
from termloom.sources.text_output import write_text_output


def apply_cell_writes(
    writes: DataFrame, table: str, quarantine: Quarantine | None = None
) -> None:
    """Upsert the latest write for each cell. A write without a row key fails the job or is quarantined."""
    valid_writes = screen(
        writes, has_row_key(), "write_without_row_key", F.col("write_id"), quarantine
    )
    upsert_keyed_table(get_latest_writes(valid_writes), table, check=False)


def apply_writes_by_week(
    writes: DataFrame, table: str, quarantine: Quarantine | None = None
) -> None:
    """Like :func:`apply_cell_writes`, with one upsert for each UTC week of ``received_at``, oldest first."""
    valid_writes = screen(
        writes, has_row_key(), "write_without_row_key", F.col("write_id"), quarantine
    )
    for (week,) in sorted(
        valid_writes.select(utc_week_start("received_at")).distinct().collect()
    ):
        upsert_keyed_table(
            get_latest_writes(
                valid_writes.filter(utc_week_start("received_at") == week)
            ),
            table,
            check=False,
        )


def compact_keyed_table(spark: SparkSession, table: str) -> list[str]:
    """Compact a keyed table's versions into one without changing any cell. An interrupted merge has no effect.

    Once the compacted version is complete, superseded versions written by this application are deleted.
    The paths of those from earlier runs are returned for manual cleanup once no reader needs them.
    """
    store = keyed_store(spark, table)
    if not store.exists():
        raise FileNotFoundError(f"there is no keyed table at {table}")
    store.compact()
    store.remove_superseded()
    return store.superseded_folders()


def import_binary_rows(rows: DataFrame, table: str) -> None:
    """Replace a keyed table with the cells of a legacy table that has nested, binary values."""
    replace_keyed_table(binary_cells_as_text(unnest_cells(rows)), table)


def export_keyed_table(
    spark: SparkSession,
    table: str,
    family: str,
    output: str,
    quarantine: Quarantine | None = None,
) -> None:
    """Write a tab-separated key and number per cell of a family, in key order, without aggregating or deduplicating."""
    require_output_absent(spark, output)
    _write_numeric_cells(
        parse_numeric_cells(
            select_family_cells(scan_keyed_table(spark, table), family), quarantine
        ),
        output,
    )


def export_binary_rows(
    rows: DataFrame,
    output: str,
    family: str = FREQUENCY_COLUMN[0],
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Like :func:`export_keyed_table` for rows of nested cells with binary doubles. Returns the decoded cells."""
    require_output_absent(rows.sparkSession, output)
    numeric_cells = decode_binary_numeric_cells(
        select_family_cells(unnest_cells(rows), family), quarantine
    )
    _write_numeric_cells(numeric_cells, output)
    return numeric_cells


def export_all_families(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Export every column family whose cells are all numeric to ``output/family=NAME``, skipping the others.

    All families share one partitioned write. Returns a summary row per family with a boolean ``exported`` column.
    """
    require_output_absent(spark, output)
    cells = scan_keyed_table(spark, table)
    summary = materialize(
        summarize_families(cells).withColumn("exported", F.col("bad_cells") == 0)
    )
    valid_cells = lookup_join(
        cells,
        summary.filter("exported").select("family"),
        ["family"],
        "left_semi",
        salt_from=CELL_KEY,
    )
    _write_numeric_cells(
        valid_cells.withColumn("value", parse_number(F.col("value"))), output, "family"
    )
    return summary


def _write_numeric_cells(cells: DataFrame, output: str, *partition_cols: str) -> None:
    # Including the qualifier in the sort key lets a very wide row be split across tasks.
    write_text_output(
        render_numeric_lines(cells.orderBy(*partition_cols, "row_key", "qualifier")),
        output,
        partition_cols,
    )
