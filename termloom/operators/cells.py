"""Operators on the cells of a keyed table and on the writes to it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.numbers import (
    average_half_even,
    big_endian_bytes,
    big_endian_double,
    double_text,
    parse_number,
)
from termloom.plans.ordering import with_preceding_aggregates
from termloom.plans.workspace import materialize
from termloom.sources.keyed_table import CELL_COLUMNS, CELL_KEY, WRITE_COLUMNS
from termloom.sources.quarantine import Quarantine, screen

# The (family, qualifier) columns that store a term's average: rounded to two decimals, and unrounded.
AVERAGE_COLUMN = ("value", "num")
FREQUENCY_COLUMN = ("properties", "frequent")


def _as_cells(terms: DataFrame, column: tuple[str, str], value: Column) -> DataFrame:
    return terms.select("term", *map(F.lit, column), value).toDF(*CELL_COLUMNS)


def average_cells(
    terms: DataFrame, column: tuple[str, str] = AVERAGE_COLUMN
) -> DataFrame:
    """Return one cell per row of term statistics, with the average formatted as in an index line."""
    return _as_cells(terms, column, average_half_even(F.col("cf"), F.col("df")))


def frequency_cells(
    terms: DataFrame, column: tuple[str, str] = FREQUENCY_COLUMN
) -> DataFrame:
    """Return one cell per row of term statistics, with the average as a string that round-trips exactly."""
    return _as_cells(terms, column, double_text(F.col("avg_tf")))


def binary_frequency_rows(
    terms: DataFrame, column: tuple[str, str] = FREQUENCY_COLUMN
) -> DataFrame:
    """Return ``(row_key, cells)`` per term, with a single cell holding the average as a big-endian double."""
    cells = _as_cells(terms, column, big_endian_bytes(F.col("avg_tf")))
    return cells.select(
        "row_key", F.array(F.struct("family", "qualifier", "value")).alias("cells")
    )


def select_family_cells(cells: DataFrame, family: str) -> DataFrame:
    """Filter cells to one column family, with any qualifier. The predicate is pushed down to the Parquet scan."""
    return cells.filter(F.col("family") == family)


def select_column_cells(
    cells: DataFrame, column: tuple[str, str] = AVERAGE_COLUMN
) -> DataFrame:
    """Filter cells to one column family and qualifier."""
    family, qualifier = column
    return select_family_cells(cells, family).filter(F.col("qualifier") == qualifier)


def parse_numeric_cells(
    cells: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Parse each cell's ``value`` as a double. Non-numeric values fail the job or are quarantined."""
    number = parse_number(F.col("value"))
    valid_cells = screen(
        cells,
        number.isNotNull(),
        "malformed_number",
        F.struct(*CELL_COLUMNS),
        quarantine,
    )
    return valid_cells.withColumn("value", number)


def render_numeric_lines(numeric_cells: DataFrame) -> DataFrame:
    """Replace ``value`` with ``line``, the tab-separated row key and number."""
    return numeric_cells.withColumn(
        "line", F.concat("row_key", F.lit("\t"), double_text(F.col("value")))
    ).drop("value")


def unnest_cells(rows: DataFrame) -> DataFrame:
    """Explode the ``cells`` array into one row per cell."""
    return rows.select("row_key", F.inline("cells"))


def decode_binary_numeric_cells(
    cells: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Decode values as finite 8-byte big-endian doubles, handling invalid ones like :func:`parse_numeric_cells`."""
    number = big_endian_double(F.col("value"))
    valid_cells = screen(
        cells,
        number.isNotNull(),
        "invalid_binary_number",
        F.struct(*CELL_KEY),
        quarantine,
    )
    return valid_cells.withColumn("value", number)


def binary_cells_as_text(
    cells: DataFrame, number_family: str = FREQUENCY_COLUMN[0]
) -> DataFrame:
    """Convert binary cells for a keyed table: format doubles in ``number_family`` and decode the rest as UTF-8.

    Cells with a null key column are dropped. Duplicate keys are deduplicated by keeping the maximum value.
    """
    number = F.when(F.col("family") == number_family, big_endian_double(F.col("value")))
    deduplicated = (
        cells.dropna(subset=list(CELL_KEY))
        .groupBy(*CELL_KEY)
        .agg(F.max("value").alias("value"))
    )
    text = F.coalesce(
        double_text(F.col("number")), F.make_valid_utf8(F.col("value").cast("string"))
    )
    return deduplicated.withColumn("number", number).select(
        *CELL_KEY, text.alias("value")
    )


def summarize_families(cells: DataFrame) -> DataFrame:
    """Count distinct row keys, distinct qualifiers, cells and non-numeric cells per column family."""
    return cells.groupBy("family").agg(
        F.count_distinct("row_key").alias("row_keys"),
        F.count_distinct("qualifier").alias("qualifiers"),
        F.count("*").alias("cells"),
        F.count_if(parse_number(F.col("value")).isNull()).alias("bad_cells"),
    )


def has_row_key() -> Column:
    """Return a predicate for a non-null, non-empty row key. Writes without one are rejected."""
    return F.coalesce(F.col("row_key") != "", F.lit(False))


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each cell by ``written_at``, then ``write_id``. Also supports streaming input.

    Map-side aggregation keeps one write per cell in each task, so a hot key adds little to the shuffle.
    """
    latest_write = F.max(F.struct("written_at", "write_id", "value"))
    latest_per_cell = (
        writes.filter(has_row_key()).groupBy(*CELL_KEY).agg(latest_write.alias("last"))
    )
    return latest_per_cell.select(*CELL_KEY, "last.*").select(
        *CELL_COLUMNS, *WRITE_COLUMNS
    )


def classify_upsert_outcomes(
    before: DataFrame, after: DataFrame, was_written: Column
) -> DataFrame:
    """Label each cell in ``after`` with its upsert ``outcome``: added, changed, rewritten (same value) or kept."""
    old_cells = before.select(*CELL_KEY, F.struct("value").alias("old"))
    outcome = (
        F.when(F.col("old").isNull(), "added")
        .when(~was_written, "kept")
        .when(F.col("value").eqNullSafe(F.col("old.value")), "rewritten")
        .otherwise("changed")
    )
    return after.join(old_cells, list(CELL_KEY), "left").select(
        *CELL_COLUMNS, outcome.alias("outcome")
    )


def rows_as_of(cells: DataFrame, writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a ``(row_key, cells, last_written)`` snapshot of the table just before ``as_of``.

    ``cells`` is the initial state and ``writes`` holds all later writes. Versions are deduplicated per cell first,
    so each row collects only its current cells, however often they were written.
    """
    applied_writes = writes.filter(F.col("written_at") < F.lit(as_of)).select(
        *CELL_COLUMNS, *WRITE_COLUMNS
    )
    current_cells = get_latest_writes(
        applied_writes.unionByName(
            cells.select(*CELL_COLUMNS), allowMissingColumns=True
        )
    )
    return current_cells.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("family", "qualifier", "value"))).alias(
            "cells"
        ),
        F.max("written_at").alias("last_written"),
    )


def build_value_history(
    writes: DataFrame, column: tuple[str, str] = AVERAGE_COLUMN
) -> DataFrame:
    """Build an SCD Type 2 history of ``column``, with one row per key and interval of unchanged value.

    For writes with the same timestamp, only the highest ``write_id`` counts. Both passes over a key's
    writes are split into ranges, so a hot key is spread across tasks.
    """
    unique_writes = materialize(
        select_column_cells(writes, column)
        .filter(has_row_key())
        .groupBy("row_key", "written_at")
        .agg(F.max(F.struct("write_id", "value"))["value"].alias("value"))
    )
    numbered = with_preceding_aggregates(
        unique_writes,
        ["row_key"],
        ["written_at"],
        sums={"earlier": F.lit(1)},
        lasts={"previous": F.struct("value")},
    )
    changes = numbered.filter(
        F.col("previous").isNull() | ~F.col("value").eqNullSafe(F.col("previous.value"))
    )

    # Each change closes the previous interval, and one sentinel row per key closes the last interval.
    sentinels = unique_writes.groupBy("row_key").agg(F.count("*").alias("earlier"))
    intervals = with_preceding_aggregates(
        changes.drop("previous").unionByName(sentinels, allowMissingColumns=True),
        ["row_key"],
        ["earlier"],
        sums={"version": F.lit(1)},
        lasts={"period": F.struct("value", "written_at", "earlier")},
    )
    return intervals.filter(F.col("period").isNotNull()).select(
        "row_key",
        "version",
        "period.value",
        F.col("period.written_at").alias("valid_from"),
        F.col("written_at").alias("valid_to"),
        (F.col("earlier") - F.col("period.earlier")).alias("writes"),
    )


def reconcile_averages(
    terms: DataFrame, cells: DataFrame, column: tuple[str, str] = AVERAGE_COLUMN
) -> DataFrame:
    """Compare the corpus's averages with the stored ones. ``status`` is missing, orphan, equal or different."""
    expected = terms.select(
        "term", average_half_even(F.col("cf"), F.col("df")).alias("expected")
    )
    stored = select_column_cells(cells, column).select(
        F.col("row_key").alias("term"), F.struct("value").alias("cell")
    )
    status = (
        F.when(F.col("cell").isNull(), "missing")
        .when(F.col("expected").isNull(), "orphan")
        .when(F.col("expected") == F.col("cell.value"), "equal")
        .otherwise("different")
    )
    return expected.join(stored, "term", "full").select(
        "term", "expected", F.col("cell.value").alias("stored"), status.alias("status")
    )
