"""Test shuffle file cleanup, so that iterations over a sparse matrix keep only one copy of it."""

import time

import numpy as np
import pytest
from termloom.plans.workspace import materialize
from tests.support import rows


def test_materialize_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[str]:
        files = (
            spark._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
            .mkString("\n")
        )
        return {path for path in files.split("\n") if "/shuffle_" in path}

    initial_files = list_shuffle_files()
    counts = spark.range(1_000).repartition(4).groupBy("id").count()
    materialized = materialize(counts)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files and materialized.count() == 1_000
