"""Test that labels are scored in tiles and that tile size does not affect predictions."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from termloom.operators.classification import (
    _find_best_label_per_tile,
    train_label_model,
)
from tests.support import row_multiset, rows
from tests.test_mining import make_postings, make_topic_docs


def test_predictions_are_independent_of_tile_size(spark):
    docs = make_topic_docs("vwxyz", 3)
    postings = make_postings(spark, [(doc, text[:12]) for doc, text in docs])
    labels = spark.createDataFrame(
        [(doc, doc[0]) for doc, _ in docs], "doc string, label string"
    )
    model = train_label_model(postings, labels, block_labels=2)
    baseline, tiled = (
        sorted(rows(model.predict(postings, tile_rows))) for tile_rows in (10_000, 4)
    )
    assert (
        [row[:2] for row in tiled]
        == [row[:2] for row in baseline]
        == sorted(rows(labels))
    )
    assert [row[2] for row in tiled] == pytest.approx([row[2] for row in baseline])


def test_each_task_scores_only_one_tile(spark):
    features = spark.range(4_000).selectExpr(
        "string(id) doc", "'word' input", "1L amount"
    )
    weights = spark.range(1).selectExpr(
        "'word' input", "id block", "array(1d, 2d) weights"
    )
    row_counts = row_multiset(
        _find_best_label_per_tile(features, weights, tile_rows=50).select(
            "label_no", F.spark_partition_id()
        )
    )
    assert {label_no for label_no, _ in row_counts} == {1}
    assert sum(row_counts.values()) == 4_000 and max(row_counts.values()) < 300
