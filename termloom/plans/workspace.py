"""Materialization of intermediate tables on the cluster's shared storage.

A DataFrame that is read more than once, or that has a long lineage, is written as Parquet under
``spark.checkpoint.dir``. Unlike cached blocks, these tables survive executor loss, and downstream
steps read only the columns they need.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from termloom.plans.settings import defaults
from termloom.sources.filesystem import OwnedFolder

# A materialized table's shuffle files are never read again. By default they remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: WeakKeyDictionary[SparkContext, OwnedFolder] = WeakKeyDictionary()
_scoped_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_tables: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termloom-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{shared_folder(spark)}/termloom-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and return a scan of it. An already materialized DataFrame is returned unchanged.

    The table is kept until it is released or the enclosing :func:`temporary_tables` block exits, or otherwise
    until the application exits.
    """
    return (
        df
        if df in _tables
        else _materialize_in_folder(df, _scratch_folder(df.sparkSession))
    )


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. DataFrames derived from them must not be used afterwards."""
    for df in dfs:
        _tables.pop(df).remove()


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, then release the previous state it was computed from."""
    next_df = materialize(next_df)
    release(previous_df)
    return next_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a function that materializes a result in the enclosing scope. No other DataFrame built in the block
    may be used afterwards.
    """
    outer_folder = _scoped_folder.get()
    folder = OwnedFolder(spark, new_shared_path(spark, "scratch"))
    token = _scoped_folder.set(folder)
    try:
        yield lambda result: _materialize_in_folder(
            result, outer_folder or _application_folder(spark)
        )
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _materialize_in_folder(df: DataFrame, parent: OwnedFolder) -> DataFrame:
    spark = df.sparkSession
    folder = OwnedFolder(spark, f"{parent.path}/{uuid.uuid4().hex}")
    with defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.mode("append").parquet(folder.path)
    materialized = spark.read.schema(df.schema).parquet(folder.path)
    _tables[materialized] = folder
    return materialized


def _scratch_folder(spark: SparkSession) -> OwnedFolder:
    return _scoped_folder.get() or _application_folder(spark)


def _application_folder(spark: SparkSession) -> OwnedFolder:
    if spark.sparkContext not in _application_folders:
        folder = OwnedFolder(spark, new_shared_path(spark, "scratch"))
        folder.remove_at_exit()
        _application_folders[spark.sparkContext] = folder
    return _application_folders[spark.sparkContext]
