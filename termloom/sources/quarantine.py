"""Invalid input handling: either fail the run or quarantine the rows for inspection."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.sources import filesystem
from termloom.sources.tables import write_table


class Quarantine:
    """A directory of rejected rows, with one Parquet table under ``path/reason`` per set of rejected rows.

    Work that may be replayed, such as a micro-batch, should create a new quarantine with the same ``label`` on
    every attempt, which makes the writes idempotent. Without a label, each attempt writes its rejected rows again.
    """

    def __init__(self, path: str, label: str | None = None):
        self.path = path
        self._label = label or uuid.uuid4().hex
        self._calls: Counter[str] = Counter()

    def keep(self, rejected_df: DataFrame, reason: str) -> None:
        """Write the rows rejected for ``reason``, if there are any."""
        self._calls[reason] += 1
        output_dir = f"{self.path}/{reason}/{self._label}-{self._calls[reason]}"
        # isEmpty() reads only the columns used for validation, which avoids a full scan of clean input.
        if (
            not filesystem.exists(rejected_df.sparkSession, output_dir)
            and not rejected_df.isEmpty()
        ):
            write_table(rejected_df, output_dir)


def read_quarantine(spark: SparkSession, path: str, reason: str) -> DataFrame:
    """Read the rows rejected for ``reason`` across all runs. Fails if none were ever written."""
    return spark.read.option("recursiveFileLookup", True).parquet(f"{path}/{reason}")


def screen(
    df: DataFrame,
    is_valid: Column,
    reason: str,
    row_id: Column,
    quarantine: Quarantine | None,
) -> DataFrame:
    """Return the valid rows and quarantine the rest. Without a quarantine, the first invalid row fails the job.

    ``row_id`` identifies the invalid row in the error message.
    """
    is_valid = F.coalesce(is_valid, F.lit(False))
    if quarantine is None:
        message = F.concat(
            F.lit(f"{reason.replace('_', ' ')}: "),
            F.coalesce(row_id.cast("string"), F.lit("null")),
        )
        return df.filter(F.when(is_valid, True).otherwise(F.raise_error(message)))
    quarantine.keep(df.filter(~is_valid), reason)
    return df.filter(is_valid)
