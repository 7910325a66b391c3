"""Queries on the keyed table: scans, exports, writes, history and reconciliation."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.layouts import record_key
from termloom.jobs import keyed
from termloom.operators import cells
from termloom.queries.inputs import (
    CORPUS_CTES,
    JobWorkspace,
    corpus_terms,
    input_table,
    job_with_keyed_table,
    utc_sql,
)
from termloom.sources import keyed_table
from termloom.sources.text_output import read_text_output

# Cutoff timestamp for the point-in-time scan of the keyed table.
SCAN_INSTANT = datetime(2024, 2, 15, tzinfo=timezone.utc)

_IS_NUMBER_SQL = r"""coalesce(regexp_full_match(
    value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *|NaN|Infinity|-Infinity'), false)"""


def last_writes_sql(condition: str = "true") -> str:
    """Return a subquery that selects each cell's latest valid write among those matching ``condition``."""
    return f"""(
        SELECT * FROM cell_writes WHERE row_key <> '' AND {condition}
        QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY written_at DESC, write_id DESC) = 1
    )"""


def scan_keyed_table(spark: SparkSession, tables: str) -> DataFrame:
    """Store ``term_cells`` as a keyed table and scan all its cells."""
    return keyed_table.scan_keyed_table(
        spark, job_with_keyed_table(spark, tables, "scan").table
    )


ALL_CELLS_SQL = "SELECT row_key, family, qualifier, value FROM term_cells"


def select_family_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored cells in column family ``value``, across all qualifiers."""
    return cells.select_family_cells(scan_keyed_table(spark, tables), "value")


FAMILY_CELLS_SQL = f"{ALL_CELLS_SQL} WHERE family = 'value'"


def numeric_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the cells in column family ``value`` as numbers, quarantining malformed values."""
    family_cells = cells.select_family_cells(
        input_table(spark, tables, "term_cells"), "value"
    )
    return cells.parse_numeric_cells(
        family_cells, JobWorkspace(spark, "numbers").quarantine
    ).select("row_key", "value")


FAMILY_NUMBERS_SQL = f"SELECT row_key, value::DOUBLE AS value FROM ({FAMILY_CELLS_SQL} AND {_IS_NUMBER_SQL})"


def export_keyed_table(spark: SparkSession, tables: str) -> DataFrame:
    """Export family ``value`` as sorted text, quarantining malformed numbers, and return the written lines."""
    workspace = job_with_keyed_table(spark, tables, "export")
    keyed.export_keyed_table(
        spark, workspace.table, "value", workspace.output, workspace.quarantine
    )
    return read_text_output(spark, workspace.output).select(
        record_key("line").alias("row_key"), "line"
    )


EXPORTED_LINES_SQL = rf"""
SELECT row_key, row_key || chr(9) || CASE
    WHEN isnan(value) THEN 'NaN'
    WHEN isinf(value) THEN replace(value::VARCHAR, 'inf', 'Infinity')
    WHEN value = 0 OR (abs(value) >= 1e-3 AND abs(value) < 1e7) THEN value::VARCHAR
    ELSE regexp_replace(
        list_filter(
            list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'e', value)),
            lambda printed: printed::DOUBLE = value
        )[1], 'e\+?(-?)0*', 'E\1')
    END AS line
FROM ({FAMILY_NUMBERS_SQL})
"""


def export_all_families(spark: SparkSession, tables: str) -> DataFrame:
    """Export each column family with strict validation, and report its export status and output line count."""
    workspace = job_with_keyed_table(spark, tables, "families")
    export_report = keyed.export_all_families(spark, workspace.table, workspace.output)
    # Empty partition values are read back as null. Family is never null, so restore the empty string.
    lines = read_text_output(
        spark, workspace.output, partition_schema="family string"
    ).fillna({"family": ""})
    line_counts = lines.groupBy("family").agg(F.count("*").alias("lines_written"))
    return export_report.join(line_counts, "family", "left").fillna(
        {"lines_written": 0}
    )


FAMILY_EXPORTS_SQL = f"""
SELECT family, count(DISTINCT row_key) AS row_keys, count(DISTINCT qualifier) AS qualifiers, count(*) AS cells,
       count(*) FILTER (NOT {_IS_NUMBER_SQL}) AS bad_cells,
       bad_cells = 0 AS exported, CASE WHEN bad_cells = 0 THEN count(*) ELSE 0 END AS lines_written
FROM term_cells GROUP BY family
"""


def export_binary_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Export the binary-encoded averages in ``frequency_rows`` as sorted text, and return the decoded values."""
    workspace = JobWorkspace(spark, "binary-export")
    rows = input_table(spark, tables, "frequency_rows")
    return keyed.export_binary_rows(
        rows, workspace.output, quarantine=workspace.quarantine
    ).select("row_key", "qualifier", "value")


BINARY_NUMBERS_SQL = """
WITH decoded AS (
    SELECT row_key, cell.qualifier AS qualifier,
           CASE WHEN octet_length(cell.value) = 8 THEN cell.value::BIT::DOUBLE END AS value
    FROM (SELECT row_key, unnest(cells) AS cell FROM frequency_rows) WHERE cell.family = 'properties'
)
SELECT * FROM decoded WHERE isfinite(value)
"""


def upsert_keyed_table(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert ``cell_writes`` into the keyed table, and return every cell with its upsert outcome."""
    workspace = job_with_keyed_table(spark, tables, "upsert")
    cells_before = keyed_table.scan_keyed_table(spark, workspace.table)
    keyed.apply_cell_writes(
        input_table(spark, tables, "cell_writes"), workspace.table, workspace.quarantine
    )
    cells_after = keyed_table.scan_keyed_table(spark, workspace.table, with_writes=True)
    return cells.classify_upsert_outcomes(
        cells_before, cells_after, F.col("write_id").isNotNull()
    )


MERGED_CELLS_SQL = f"""
SELECT row_key, family, qualifier, CASE WHEN w.write_id IS NULL THEN c.value ELSE w.value END AS value,
       CASE WHEN c.row_key IS NULL THEN 'added' WHEN w.write_id IS NULL THEN 'kept'
            WHEN c.value IS DISTINCT FROM w.value THEN 'changed' ELSE 'rewritten' END AS outcome
FROM term_cells c FULL JOIN {last_writes_sql()} w USING (row_key, family, qualifier)
"""


def compact_keyed_table(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert ``cell_writes`` in weekly batches, compact the table, and return each cell with its latest write."""
    workspace = job_with_keyed_table(spark, tables, "compact")
    keyed.apply_writes_by_week(
        input_table(spark, tables, "cell_writes"), workspace.table, workspace.quarantine
    )
    keyed.compact_keyed_table(spark, workspace.table)
    return keyed_table.scan_keyed_table(
        spark, workspace.table, with_writes=True, with_versions=True
    )


COMPACTED_CELLS_SQL = f"""
WITH weeks AS (
    SELECT row_key, family, qualifier, count(DISTINCT date_trunc('week', {utc_sql("received_at")})) AS upserts
    FROM cell_writes GROUP BY ALL
)
SELECT row_key, family, qualifier, CASE WHEN write_id IS NULL THEN c.value ELSE w.value END AS value, write_id,
       {utc_sql("written_at")} AS written_at, coalesce(upserts, 0) + (c.row_key IS NOT NULL)::BIGINT AS versions
FROM term_cells c FULL JOIN {last_writes_sql()} w USING (row_key, family, qualifier)
LEFT JOIN weeks USING (row_key, family, qualifier)
"""


def replace_keyed_table(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite the entire keyed table with the latest write per cell from ``cell_writes``."""
    workspace = job_with_keyed_table(spark, tables, "replace")
    keyed_table.replace_keyed_table(
        cells.get_latest_writes(input_table(spark, tables, "cell_writes")),
        workspace.table,
    )
    return keyed_table.scan_keyed_table(spark, workspace.table)


WRITTEN_CELLS_SQL = f"SELECT row_key, family, qualifier, value FROM {last_writes_sql()}"


def scan_keyed_table_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Return a snapshot of the keyed table as of ``SCAN_INSTANT``, with cells grouped by row key."""
    writes = input_table(spark, tables, "cell_writes")
    return cells.rows_as_of(
        input_table(spark, tables, "term_cells"), writes, SCAN_INSTANT
    )


ROWS_AS_OF_SQL = f"""
WITH current AS (
    SELECT row_key, family, qualifier, written_at, CASE WHEN write_id IS NULL THEN c.value ELSE w.value END AS value
    FROM term_cells c FULL JOIN {last_writes_sql(utc_sql("written_at") + " < '2024-02-15'")} w
    USING (row_key, family, qualifier)
)
SELECT row_key, list(struct_pack(family, qualifier, value) ORDER BY family, qualifier) AS cells,
       {utc_sql("max(written_at)")} AS last_written
FROM current GROUP BY row_key
"""


def stored_average_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build the SCD Type 2 history of each term's stored average, with one row per validity interval."""
    return cells.build_value_history(input_table(spark, tables, "cell_writes"))


AVERAGE_PERIODS_SQL = f"""
WITH steps AS (
    SELECT row_key, {utc_sql("written_at")} AS instant, value FROM cell_writes
    WHERE row_key <> '' AND family = 'value' AND qualifier = 'num'
    QUALIFY row_number() OVER (PARTITION BY row_key, written_at ORDER BY write_id DESC) = 1
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS opens
    FROM steps WINDOW w AS (PARTITION BY row_key ORDER BY instant)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY row_key ORDER BY instant)::BIGINT AS version FROM marked)
SELECT row_key, version, value, min(instant) AS valid_from,
       lead(min(instant)) OVER (PARTITION BY row_key ORDER BY version) AS valid_to, count(*) AS writes
FROM numbered GROUP BY row_key, version, value
"""


def reconcile_stored_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the stored averages against the corpus to find stale, missing or orphaned values."""
    return cells.reconcile_averages(
        corpus_terms(spark, tables), input_table(spark, tables, "term_cells")
    )


RECONCILED_AVERAGES_SQL = f"""
WITH {CORPUS_CTES},
cells AS (SELECT row_key AS term, value FROM term_cells WHERE family = 'value' AND qualifier = 'num')
SELECT term, printf('%.2f', avg_tf) AS expected, value AS stored,
       CASE WHEN cells.term IS NULL THEN 'missing' WHEN terms.term IS NULL THEN 'orphan'
            WHEN expected = value THEN 'equal' ELSE 'different' END AS status
FROM terms FULL JOIN cells USING (term)
"""
