"""Staged writes, so that output directories become visible only once complete.

Data is written to a hidden staging directory next to the output and renamed on success. An interrupted
run therefore leaves nothing at the output path, and the next run needs no cleanup.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from termloom.sources import filesystem
from termloom.sources.filesystem import OwnedFolder


def require_output_absent(spark: SparkSession, output: str) -> None:
    """Raise if the output already exists. Jobs call this up front to fail fast."""
    if filesystem.exists(spark, output):
        raise FileExistsError(f"output folder {output} already exists")


def staging_prefix(output: str) -> str:
    """Return the path prefix of an output's staging directories, which Spark and Hadoop readers skip as hidden."""
    parent, separator, name = output.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.partial-"


@contextmanager
def staged_output(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``output`` if the block succeeds."""
    require_output_absent(spark, output)
    staging_dir = OwnedFolder(spark, f"{staging_prefix(output)}{uuid.uuid4().hex}")
    try:
        yield f"{staging_dir.path}/output"
        filesystem.rename(spark, f"{staging_dir.path}/output", output)
    finally:
        staging_dir.remove()
