"""Test the factorisation machine's linear-time formula, feature interactions and held-out accuracy."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.llm.labelled import sample_labelled_docs
from termloom.llm.quality import (
    NUM_FEATURES,
    SparseRows,
    score_quality,
    train_quality_model,
)
from termloom.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    random_text,
    read_rows,
    hash_fold,
    write_tables,
)
from tests.support import assert_same_rows, row_multiset, rows


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=NUM_FEATURES)
    factors = rng.normal(size=(4, NUM_FEATURES))
    sparse_rows = [
        (rng.choice(NUM_FEATURES, size, replace=False), rng.normal(size=size))
        for size in (1, 2, 30)
    ]
    expected = [
        weights[features] @ values
        + sum(
            factors[:, i] @ factors[:, j] * x * y
            for (i, x), (j, y) in combinations(zip(features, values), 2)
        )
        for features, values in sparse_rows
    ]
    assert SparseRows(sparse_rows).respond(weights, factors)[0] == pytest.approx(
        expected
    )


def test_learns_interaction_between_word_and_metadata(spark):
    words = ["left " * 3, "rite " * 3]
    docs = make_docs_df(
        spark,
        [(i, words[i % 2] + random_text(3, i, vocabulary=10)) for i in range(600)],
    )
    docs = docs.withColumn("shelf", F.when(F.col("doc_id") % 4 < 2, "upper"))
    is_positive = (F.col("doc_id") % 4).isin(0, 3)
    labels = docs.filter("doc_id < 500").select(
        "doc_id", is_positive.cast("int").alias("label")
    )
    model = train_quality_model(docs, labels, ["shelf"])
    is_correct = ((F.col("score") >= 0.5) == is_positive).alias("right")
    assert row_multiset(
        score_quality(docs.filter("doc_id >= 500"), model).select(is_correct)
    ) == {(True,): 100}


@pytest.mark.parametrize(
    "labels",
    [[], [(-1, 0), (-2, None), (None, 1), (-5, 0), (-6, 1), (-7, 1), (-7, 1), (-8, 7)]],
)
def test_training_and_scoring_handle_edge_case_rows(spark, labels):
    docs = make_docs_df(spark, EDGE_CASE_DOCS).withColumn("n_chars", F.length("text"))
    model = train_quality_model(
        docs,
        spark.createDataFrame(labels, "doc_id long, label int"),
        ["n_chars"],
        steps=50,
    )
    scored = score_quality(docs.withColumn("score", F.lit("replaced")), model)
    assert row_multiset(scored.drop("score")) == row_multiset(docs)
    scores = set(rows(scored.select("text", "score")))
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 if labels else score == 0.5 for _, score in scores
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_docs_df(
        spark, [(doc_id, str(min(doc_id, 10))) for doc_id in range(100)], clashing=False
    )
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    assert sample_labelled_docs(docs, labels, max_rows=1_000).count() == 11
    assert (
        sample_labelled_docs(docs, labels.filter("doc_id < 10"), max_rows=4).count()
        == 4
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    docs = read_rows(medium_tables, "documents", "doc_id", "text", "n_chars")
    labels = read_rows(medium_tables, "labels", "doc_id", "quality")
    result = rows(quality_scores(spark, medium_tables))
    assert sorted(row[:2] for row in result) == sorted(
        (doc[0], hash_fold(doc[0], 4) == 2) for doc in docs
    )
    assert all(prediction == (score >= 0.7) for _, _, score, prediction in result)
    predictions = {
        doc_id: prediction for doc_id, held_out, _, prediction in result if held_out
    }
    confusion = Counter(
        (quality, predictions[doc_id])
        for doc_id, quality in labels
        if doc_id in predictions
    )
    assert (
        confusion[1, 1] > 20 * confusion[1, 0] and confusion[0, 0] > 9 * confusion[0, 1]
    )

    masked_docs = [
        (doc_id, text, None, None, n_chars) for doc_id, text, n_chars in docs
    ]
    flipped = [
        (doc_id, quality ^ (doc_id in predictions)) for doc_id, quality in labels
    ]
    assert_same_rows(
        rows(
            quality_scores(
                spark, write_tables(tmp_path, documents=masked_docs, labels=flipped)
            )
        ),
        result,
    )
