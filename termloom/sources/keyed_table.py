"""Keyed tables of text cells identified by row key, column family and qualifier, plus the legacy binary format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.plans.unions import union_all
from termloom.sources.quarantine import screen
from termloom.sources.tables import SCHEMAS, read_table
from termloom.sources.versioned import Table, VersionedStore

CELL_KEY = ("row_key", "family", "qualifier")
CELL_COLUMNS = (*CELL_KEY, "value")

# Metadata of the write that set a cell. Both columns are null for cells computed by a job.
WRITE_COLUMNS = ("write_id", "written_at")


class _CellTable(Table):
    """A table where a computed cell overrides all earlier versions, and subsequent writes are last-write-wins.

    Conflicts are resolved on read by ``written_at``, so a stale write loses even though storing it never reads
    the table. A merged row records whether it overrides, and how many stored ``versions`` it has merged since.
    """

    def combine(self, *versions: DataFrame) -> DataFrame:
        keys = list(self.keys)
        is_override = F.coalesce("overrides", F.col("write_id").isNull())
        base, *deltas = [
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(versions)
        ]
        changes = union_all(deltas)
        unchanged = base.join(changes.select(*keys), keys, "left_anti")
        conflicts = base.join(
            changes.filter(~is_override).select(*keys), keys, "left_semi"
        )

        cell_window = Window.partitionBy(*keys)
        candidates = changes.unionByName(conflicts).withColumn(
            "_since", F.min(F.when(is_override, F.col("_age"))).over(cell_window)
        )
        ranked = candidates.filter("_since IS NULL OR _age <= _since").withColumns(
            {
                "overrides": F.col("_since").isNotNull(),
                "versions": F.sum(F.coalesce("versions", F.lit(1))).over(cell_window),
                "_rank": F.row_number().over(
                    cell_window.orderBy(
                        F.desc("written_at"), F.desc("write_id"), "_age"
                    )
                ),
            }
        )
        return union_all(
            df.select(*versions[0].columns)
            for df in (ranked.filter("_rank = 1"), unchanged)
        )


_CELLS = _CellTable(
    "cells",
    f"{SCHEMAS['term_cells']}, write_id bigint, written_at timestamp, versions bigint, overrides boolean",
    keys=("family", "row_key", "qualifier"),
)
_BINARY_ROWS = Table("rows", SCHEMAS["frequency_rows"], keys=("row_key",))


def keyed_store(spark: SparkSession, table_path: str) -> VersionedStore:
    """Return the versioned store backing a keyed table, for compaction and maintenance."""
    return VersionedStore(spark, table_path, _CELLS)


def create_keyed_table(spark: SparkSession, table_path: str) -> None:
    """Create an empty keyed table if it does not exist."""
    store = keyed_store(spark, table_path)
    if not store.exists():
        store.replace({})


def scan_keyed_table(
    spark: SparkSession,
    table_path: str,
    with_writes: bool = False,
    with_versions: bool = False,
) -> DataFrame:
    """Return each cell's latest value as ``(row_key, family, qualifier, value)``. Fails if the table does not exist.

    ``with_writes`` adds the metadata of the write that set the value. ``with_versions`` adds the number of
    stored versions of the cell, counting from the last one computed by a job.
    """
    store = keyed_store(spark, table_path)
    if not store.exists():
        raise FileNotFoundError(f"there is no keyed table at {table_path}")
    version_cols = (
        [F.coalesce("versions", F.lit(1)).alias("versions")] if with_versions else []
    )
    return store.read(_CELLS.name).select(
        *CELL_COLUMNS, *(WRITE_COLUMNS if with_writes else ()), *version_cols
    )


def upsert_keyed_table(cells: DataFrame, table_path: str, check: bool = True) -> None:
    """Update matching cells, insert new ones and keep the rest. Creates the table if it does not exist.

    A cell with ``WRITE_COLUMNS`` does not overwrite a more recent stored write. Readers see the previous snapshot
    until the write commits, so a failed write changes nothing. Incomplete or duplicate keys fail the write;
    disable ``check`` to avoid the validation shuffle when cells are unique by construction.
    """
    keyed_store(cells.sparkSession, table_path).update(
        {_CELLS.name: _prepare_cells_for_write(cells, check)}
    )


def replace_keyed_table(cells: DataFrame, table_path: str, check: bool = True) -> None:
    """Overwrite the table with ``cells``. The previous snapshot stays readable until the write commits."""
    keyed_store(cells.sparkSession, table_path).replace(
        {_CELLS.name: _prepare_cells_for_write(cells, check)}
    )


def replace_binary_table(df: DataFrame, table_path: str) -> None:
    """Like :func:`replace_keyed_table`, for a table with one row of nested, binary ``cells`` per key."""
    VersionedStore(df.sparkSession, table_path, _BINARY_ROWS).replace(
        {_BINARY_ROWS.name: df}
    )


def scan_binary_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read ``(row_key, cells)`` from :func:`replace_binary_table` output, or plain Parquet with the same schema."""
    store = VersionedStore(spark, table_path, _BINARY_ROWS)
    return (
        store.read(_BINARY_ROWS.name)
        if store.exists()
        else read_table(spark, table_path, "frequency_rows")
    )


def _prepare_cells_for_write(cells: DataFrame, check: bool) -> DataFrame:
    if check:
        has_complete_key = (
            (F.length("row_key") > 0)
            & F.col("family").isNotNull()
            & F.col("qualifier").isNotNull()
        )
        row_number = F.row_number().over(
            Window.partitionBy(*_CELLS.keys).orderBy(*_CELLS.keys)
        )
        is_valid = has_complete_key & (F.col("_copy") == 1)
        cells = screen(
            cells.withColumn("_copy", row_number),
            is_valid,
            "incomplete_or_repeated_cell",
            F.struct(*CELL_KEY),
            None,
        )
    missing_cols = [name for name in WRITE_COLUMNS if name not in cells.columns]
    return cells.withColumns(
        dict.fromkeys([*missing_cols, "versions", "overrides"], F.lit(None))
    )
