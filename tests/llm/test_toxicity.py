"""Test lexicon matching and learning. The insults and their obfuscated variants are synthetic test data."""

import math
from collections import Counter

import pytest

from termloom.llm.queries import toxicity_scores
from termloom.llm.toxicity import (
    LENGTH_OFFSET,
    Lexicon,
    TermMatcher,
    learn_lexicon,
    toxicity_score,
)
from tests.conftest import sample_tables
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    random_text,
    read_rows,
    hash_fold,
    write_tables,
)
from tests.support import assert_same_rows, rows

TERMS = ["fool", "trash", "shut up", "sot", "dolt*"]
EXCEPTIONS = ["trash can", "april fool"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("FOOL, fool!fool", ["fool"] * 3),
        ("f00l f001 ｆｏｏｌ f\u0336ool fо\u200bοl 𝐟𝐨𝐨𝐥", ["fool"] * 6),
        ("tr@$h! 7r45h", ["trash"] * 2),
        ("@fool trash$$$", ["fool", "trash"]),
        ("shut\n\t UP", ["shut up"]),
        ("foolish tomfool trashy föol", []),
        ("dolt d0lt1sh adolt", ["dolt*"] * 2),
        ("507 s07 x507", ["sot"]),
        ("April f00l: trash-can trash, can't fool", ["fool"]),
        ("trash trash can trash", ["trash"] * 2),
        ("", []),
        (None, []),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, expected):
    matcher = TermMatcher(TERMS, EXCEPTIONS)
    scale = math.sqrt(len(matcher.readings(text)[0].split()) + LENGTH_OFFSET)
    match_counts = {
        TERMS[term_index]: value * scale
        for term_index, value in matcher.evidence(text).items()
    }
    assert match_counts == pytest.approx(dict(Counter(expected)))


def test_scores_are_normalized_by_document_length(spark):
    docs = [
        (1, "you fool you trash fool"),
        (2, "fool " + random_text(379, 1)),
        (3, random_text(39_880, 1) + " trash" * 100),
    ]
    logits = {1: -3 + (2 * 20 + 10) / 5, 2: -3 + 20 / 20, 3: -3 + 100 * 10 / 200}
    score = toxicity_score(
        "text", Lexicon({"fool": 20, "trash": 10, "?": 5}, bias=-3)
    ).alias("score")
    expected = [
        (doc_id, 1 / (1 + math.exp(-logits.get(doc_id, -3))))
        for doc_id, _ in [*docs, *EDGE_CASE_DOCS]
    ]
    assert_same_rows(
        rows(make_docs_df(spark, [*docs, *EDGE_CASE_DOCS]).select("doc_id", score)),
        expected,
    )


def test_learns_terms_and_exceptions_with_edge_case_labels(spark):
    phrases = ["fool", "trash", "trash can", "", "", "", "", "", ""]
    docs = [
        (i, f"{random_text(20, i)} {phrases[i % 9]} {random_text(20, i + 1_000)}")
        for i in range(450)
    ]
    labels = [(i, int(i % 9 < 2)) for i in range(450)]
    labels += [(0, 1), (None, 1), (-1, 0), (-2, None), (-7, 0), (999, 1)]
    labels_df = spark.createDataFrame(labels, "doc_id long, label int")
    lexicon = learn_lexicon(make_docs_df(spark, [*docs, *EDGE_CASE_DOCS]), labels_df)
    test_docs = make_docs_df(
        spark,
        list(
            enumerate(
                [
                    "what a F00L",
                    "such trash",
                    "empty the trash can",
                    random_text(40, 5_000),
                ]
            )
        ),
    )
    predictions = test_docs.select(
        "doc_id", (toxicity_score("text", lexicon) >= 0.5).alias("toxic")
    )
    assert sorted(rows(predictions)) == [(0, True), (1, True), (2, False), (3, False)]


@pytest.mark.parametrize("labels", [[], [(-7, 1)], [(-7, 0)]])
def test_lexicon_is_empty_unless_both_classes_are_present(spark, labels):
    labels_df = spark.createDataFrame(labels, "doc_id long, label int")
    assert learn_lexicon(make_docs_df(spark, EDGE_CASE_DOCS), labels_df) == Lexicon({})


def test_predicts_held_out_labels(spark):
    tables = sample_tables("sf0.1")
    predictions = dict(
        rows(
            toxicity_scores(spark, tables)
            .filter("held_out")
            .select("doc_id", "predicted")
        )
    )
    labels = read_rows(tables, "labels", "doc_id", "toxic")
    confusion = Counter(
        (toxic, predictions[doc_id])
        for doc_id, toxic in labels
        if doc_id in predictions
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 100 * confusion[0, 1]
        and confusion[1, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, medium_tables, tmp_path):
    docs = read_rows(medium_tables, "documents", "doc_id", "text")
    labels = read_rows(medium_tables, "labels", "doc_id", "quality", "toxic")
    result = rows(toxicity_scores(spark, medium_tables))
    assert sorted(row[:2] for row in result) == sorted(
        (doc_id, hash_fold(doc_id, 5) == 0) for doc_id, _ in docs
    )
    assert {(score >= 0.5, prediction) for _, _, score, prediction in result} == {
        (False, 0),
        (True, 1),
    }
    flipped = [
        (doc_id, quality, toxic ^ (hash_fold(doc_id, 5) == 0))
        for doc_id, quality, toxic in labels
    ]
    assert_same_rows(
        rows(
            toxicity_scores(
                spark, write_tables(tmp_path, documents=docs, labels=flipped)
            )
        ),
        result,
    )
