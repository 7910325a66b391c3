"""Helpers for building test input and comparing results."""

from __future__ import annotations

import codecs
import gzip
import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.plans.workspace import temporary_tables
from termloom.sources.tables import SCHEMAS

# Force small inputs to use the same plans as large ones: many partitions, and shuffle joins instead of broadcasts.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def utc(month: int, day: int, hour: int = 0, microsecond: int = 0) -> datetime:
    return datetime(
        2024, month, day, hour, microsecond=microsecond, tzinfo=timezone.utc
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [_normalize_value(row) for row in table.to_pylist()]


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in order, with nested values as tuples and timestamps in UTC."""
    return _to_tuples(df.toArrow())


def row_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset for order-independent comparison."""
    return Counter(rows(df))


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run DuckDB SQL over a directory of input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, tables_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, tables_dir))


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that column names, numeric types and rows match the SQL result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_integer(actual_field.type) or pa.types.is_floating(
            actual_field.type
        ):
            assert actual_field.type == expected_field.type, actual_field.name
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def sort_key(row: tuple) -> tuple[str, str]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), repr(
            [value for value in row if isinstance(value, float)]
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row == expected_row or all(
            map(values_match, row, expected_row)
        ), f"{row!r:.400} != {expected_row!r:.400}"
    assert len(actual) == len(expected)


def part_files(folder: Path | str) -> list[str]:
    """Return the contents of each non-empty part file, ordered by file name."""
    texts = [path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))]
    return [text for text in texts if text]


def written_lines(folder: Path | str) -> list[str]:
    return "".join(part_files(folder)).split("\n")[:-1]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tables_in(spark: SparkSession, folder: Path) -> Iterator[Callable[[], list[int]]]:
    """Redirect intermediate tables to ``folder`` and yield a function that returns the existing tables' row counts."""
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(folder)}), temporary_tables(
            spark
        ):
            yield lambda: sorted(
                pq.read_table(marker.parent).num_rows
                for marker in folder.glob("*/*/_SUCCESS")
            )


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.filter(
        F.when(F.xxhash64(*df.columns) == 0, True).otherwise(
            F.raise_error("made to fail")
        )
    )


def write_files(folder: Path, files: dict[str, bytes | str | None]) -> str:
    """Write the files under ``folder``, skipping those whose content is None, and return the directory path."""
    for path, content in files.items():
        if content is not None:
            (folder / path).parent.mkdir(parents=True, exist_ok=True)
            (folder / path).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
    return str(folder)


def expected_file_lines(files: dict[str, bytes | None]) -> list[tuple[str, str]]:
    """Return ``(path, line)`` pairs for all readable, non-hidden files, computed in plain Python."""
    lines = []
    for path, content in files.items():
        if content is None or Path(path).name[0] in "_.":
            continue
        try:
            raw = gzip.decompress(content) if path.endswith(".gz") else content
        except (OSError, EOFError, zlib.error):
            continue
        lines += [
            (path, line.decode(errors="replace"))
            for line in raw.removeprefix(codecs.BOM_UTF8).splitlines()
        ]
    return lines


def split_terms(text: str | None) -> list[str]:
    return [term for term in re.split("[ \t\n\r\f]", text or "") if term]
