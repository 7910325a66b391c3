"""Test the class bigram model against plain Python counts, and its exchange step against exhaustive search."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from termloom.llm.language_model import (
    DISCOUNT,
    MIN_OWN_COUNT,
    TRANSITION_PRIOR,
    score_texts,
    train_class_model,
)
from termloom.llm.queries import language_model_scores
from termloom.llm.word_classes import find_best_class, log_likelihood
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    blank_separated,
    make_docs_df,
    random_text,
    read_rows,
    hash_fold,
)
from tests.support import assert_same_rows, rows

END_TOKEN = "the end"


def tokenize_text(text: str | None) -> list[str]:
    return [*blank_separated(text), END_TOKEN]


def unigram_rows(train_docs: list[tuple], docs: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in train_docs for token in tokenize_text(text))
    total, result = counts.total(), []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        result.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                total,
                base_score,
            )
        )
    return result


def test_find_best_class_maximizes_log_likelihood():
    rng = np.random.default_rng(1)
    tokens = np.concatenate(
        [[0], np.repeat(rng.integers(0, 12, 300), rng.integers(1, 3, 300)), [0]]
    )
    class_of = np.append(0, rng.integers(1, 5, 11))

    def count_transitions(unit: int, candidate: int) -> np.ndarray:
        class_sequence = np.where(tokens == unit, candidate, class_of[tokens])
        return np.bincount(
            class_sequence[:-1] * 5 + class_sequence[1:], minlength=25
        ).reshape(5, 5)

    for unit in range(1, 12):
        is_left = tokens[:-1] == unit
        is_right = tokens[1:] == unit
        current = class_of[unit]
        outgoing = np.bincount(class_of[tokens[1:][is_left & ~is_right]], minlength=5)
        incoming = np.bincount(class_of[tokens[:-1][is_right & ~is_left]], minlength=5)
        best = find_best_class(
            count_transitions(unit, current),
            current,
            outgoing,
            incoming,
            (is_left & is_right).sum(),
        )
        assert best == max(
            range(1, 5),
            key=lambda candidate: log_likelihood(count_transitions(unit, candidate)),
        )


def test_classes_recover_synthetic_parts_of_speech(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, " ".join(f"{tag}{rng.randrange(8)}" for tag in "dnv" * 4))
        for doc_id in range(150)
    ]
    model = train_class_model(make_docs_df(spark, docs), classes=8)
    class_tag_pairs = {
        (word_class, word[0]) for word, _, word_class in rows(model.vocabulary)
    }
    assert len(class_tag_pairs) == len(dict(class_tag_pairs))
    scored = score_texts(
        make_docs_df(spark, [(1, "d1 n2 v3 d4 n5 v6"), (2, "v3 n2 d1 v6 n5 d4")]), model
    )
    grammatical, scrambled = (
        perplexity
        for _, perplexity in sorted(rows(scored.select("doc_id", "perplexity")))
    )
    assert grammatical < 10 and scrambled > 100


def test_frequent_words_are_clustered_individually_in_large_vocabulary(spark):
    # The synthetic words share a suffix, so pooling would put both parts of speech in one class.
    docs = [
        (doc_id, f"the n{doc_id}ing will v{doc_id}ing " * MIN_OWN_COUNT)
        for doc_id in range(17_000)
    ]
    model = train_class_model(make_docs_df(spark, docs), classes=16, sweeps=2)
    class_tag_pairs = {
        (word_class, word[0])
        for word, _, word_class in rows(model.vocabulary)
        if word[0] in "nv"
    }
    assert len(class_tag_pairs) == len(dict(class_tag_pairs))


def test_classes_and_scores_are_independent_of_broadcast_limit(large_data_plans, spark):
    docs = make_docs_df(
        spark,
        [
            (i, f"the the {random_text(30, i, vocabulary=60)} rare{i}")
            for i in range(40)
        ],
    )
    models = [
        train_class_model(docs, classes=5, sweeps=1, broadcast_words=limit)
        for limit in (10, 1000)
    ]
    assert len(models[0].common.words) < models[1].common.clustered
    assert np.array_equal(*(model.transitions for model in models))
    assert_same_rows(*(rows(model.vocabulary) for model in models))
    assert_same_rows(*(rows(score_texts(docs, model)) for model in models))


def test_scores_match_formula_for_broadcast_joined_and_unseen_words(
    large_data_plans, spark
):
    train_docs = [
        *EDGE_CASE_DOCS,
        *[(i, "The the " + random_text(30, i, vocabulary=40)) for i in range(40)],
    ]
    docs = [*train_docs, (100, "the unseen W3 words"), (101, "x" * 100_000 + " É")]
    model = train_class_model(
        make_docs_df(spark, train_docs), classes=5, sweeps=1, broadcast_words=30
    )
    assert 0 < len(model.common.words) <= 30

    words = sorted({word for _, text in docs for word in blank_separated(text)})
    units = model.common.look_up(pa.array(words, pa.large_string()))[0]
    class_of = {END_TOKEN: 0, **dict(zip(words, model.class_of_unit[units].tolist()))}
    class_of |= dict(
        rows(
            model.vocabulary.filter(f"count >= {MIN_OWN_COUNT}").select(
                "word", "word_class"
            )
        )
    )
    tokens = [token for _, text in train_docs for token in tokenize_text(text)]
    counts = Counter(tokens)
    class_ids = [0, *map(class_of.get, tokens)]
    bigrams = Counter(zip(class_ids, class_ids[1:]))
    class_counts = Counter(class_ids[1:])
    vocab_sizes = Counter(map(class_of.get, counts))

    def log_probability(previous: str, token: str) -> float:
        source = class_of[previous]
        target = class_of[token]
        transition_prob = (bigrams[source, target] + TRANSITION_PRIOR) / (
            class_counts[source] + 5 * TRANSITION_PRIOR
        )
        weight = (
            counts[token] - DISCOUNT
            if token in counts
            else DISCOUNT * vocab_sizes[target] + 1
        )
        return math.log10(
            transition_prob
            * (1 if token == END_TOKEN else weight / (class_counts[target] + 1))
        )

    scores = [
        sum(
            map(log_probability, [END_TOKEN, *tokenize_text(text)], tokenize_text(text))
        )
        for _, text in docs
    ]
    expected = [
        (*row, score) for row, score in zip(unigram_rows(train_docs, docs), scores)
    ]
    assert_same_rows(
        rows(score_texts(make_docs_df(spark, docs), model).drop("perplexity")), expected
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_class_model(make_docs_df(spark, []), classes=10, sweeps=1)
    assert_same_rows(
        rows(score_texts(make_docs_df(spark, [(1, "a b")]), model)),
        [(1, 3, 0, 0, 0.0, -3.0, 10.0)],
    )


def test_query_beats_unigram_baseline_on_held_out_documents(spark, small_tables):
    docs = read_rows(small_tables, "documents", "doc_id", "text")
    result = language_model_scores(spark, small_tables)
    expected = unigram_rows([doc for doc in docs if hash_fold(doc[0], 7) != 2], docs)
    assert_same_rows(rows(result.drop("held_out", "score", "perplexity")), expected)
    doc_ids, base_scores, scores = zip(
        *rows(result.filter("held_out").select("doc_id", "base_score", "score"))
    )
    assert sorted(doc_ids) == sorted(
        doc_id for doc_id, _ in docs if hash_fold(doc_id, 7) == 2
    )
    assert sum(base_scores) < sum(scores) < 0
