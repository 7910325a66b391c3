"""Tests that results stay correct when executor state (shuffle outputs and cached blocks) is lost mid-job."""

import threading
from collections.abc import Iterator

import pytest

from termloom.functions.layouts import INDEX_LINES
from termloom.operators.reports import render_records
from termloom.queries import keyed, statistics, steps, structures
from termloom.queries.inputs import corpus_postings
from tests.support import assert_matches_sql


@pytest.fixture
def losing_shuffles(large_data_plans, spark) -> Iterator[None]:
    """Unregister all shuffle outputs several times during the test to force stage recomputation."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(12):
            if not stop_event.wait(0.2):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


def index_lines_from_blocks(spark, tables):
    return render_records(corpus_postings(spark, tables), INDEX_LINES, block_postings=3)


CASES = [
    (index_lines_from_blocks, steps.INDEX_LINES_SQL),
    (structures.positional_index, structures.POSITIONS_SQL),
    (statistics.document_vectors, statistics.UNIT_VECTORS_SQL),
    (keyed.stored_average_history, keyed.AVERAGE_PERIODS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_sliced_and_salted_plans_recover_from_shuffle_loss(
    spark, awkward_tables, losing_shuffles, query, sql
):
    assert_matches_sql(query(spark, awkward_tables), sql, awkward_tables)
