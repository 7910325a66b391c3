"""Library defaults for the Spark session config. User-set values always take precedence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def set_defaults(spark: SparkSession, values: Mapping[str, str]) -> list[str]:
    """Apply ``values`` to the config keys that are not already set, and return those keys."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    return unset_keys


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of a block. Streaming queries started in it keep the values."""
    applied_keys = set_defaults(spark, values)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
