"""Test graph, similarity and ML operators against brute-force results and held-out labels."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.operators.classification import train_label_model
from termloom.operators.graphs import connected_components
from termloom.operators.postings import term_frequency
from termloom.operators.reordering import renumber_documents
from termloom.operators.segmentation import segment_long_terms
from termloom.operators.tokens import tokenize
from termloom.operators.topics import learn_topics, cluster_documents
from termloom.queries.structures import POSTINGS_SQL
from tests.support import rows, split_terms, sql_rows, tables_in


def make_postings(spark, docs):
    return term_frequency(
        tokenize(spark.createDataFrame(docs, "doc string, text string"))
    )


def make_topic_docs(
    topics: str = "xyz", docs_per_theme: int = 30
) -> list[tuple[str, str]]:
    """Generate single-topic documents, prefixing document names and topic terms with the topic's letter."""
    rng = random.Random(5)
    return [
        (
            f"{topic}{i}",
            "the " + " ".join(f"{topic}{rng.randrange(15)}" for _ in range(40)),
        )
        for topic in topics
        for i in range(docs_per_theme)
    ]


def corpus_term_lists(tables) -> list[list[str]]:
    return [
        split_terms(text)
        for (text,) in sql_rows("SELECT text FROM corpus_lines", tables)
    ]


def cosine_matrix(postings: list[tuple]) -> tuple[dict[str, int], np.ndarray]:
    """Return a document-to-index mapping and the pairwise cosine similarities of the TF-IDF vectors."""
    term_index, doc_index = (
        {key: i for i, key in enumerate({row[col] for row in postings})}
        for col in (0, 1)
    )
    matrix = np.zeros((len(doc_index), len(term_index)))
    for term, doc, tf in postings:
        matrix[doc_index[doc], term_index[term]] = tf
    matrix *= np.log(len(doc_index) / (matrix > 0).sum(axis=0))
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    return doc_index, matrix @ matrix.T


def test_connected_components_handles_long_chain_star_and_cycle(spark, tmp_path):
    chain = random.Random(1).sample(range(1_000, 1_300), 300)
    star_edges = [(500, node) for node in range(400, 600)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (1, 2),
        (2, 3),
        (3, 1),
        (1, 2),
        (7, 7),
    ]
    with tables_in(spark, tmp_path) as get_row_counts:
        roots = rows(
            connected_components(spark.createDataFrame(edges, "node int, other int"))
        )
        assert get_row_counts() == [len(roots)]
    expected = [
        (node, root)
        for root, end in [(1, 4), (400, 600), (1_000, 1_300)]
        for node in range(root + 1, end)
    ]
    assert sorted(roots) == expected


def assert_good_neighbours(
    result: list[tuple], postings: list[tuple], min_score_ratio: float
) -> None:
    doc_index, cosines = cosine_matrix(postings)
    np.fill_diagonal(cosines, 0)
    scores_by_doc = defaultdict(list)
    for doc, neighbour, cosine, rank in sorted(result, key=lambda row: row[3]):
        assert (
            0 < cosine == pytest.approx(cosines[doc_index[doc], doc_index[neighbour]])
        )
        assert rank == len(scores_by_doc[doc]) + 1 <= 5 and cosine <= min(
            scores_by_doc[doc], default=math.inf
        )
        scores_by_doc[doc].append(cosine)
    assert len({row[:2] for row in result}) == len(result)
    assert (
        sum(row[2] for row in result)
        >= min_score_ratio * np.sort(cosines)[:, -5:].sum()
    )


def assert_leading_components(result: list[tuple], postings: list[tuple]) -> None:
    doc_index, cosines = cosine_matrix(postings)
    eigenvalues = np.linalg.eigvalsh(cosines)[::-1][:10]
    singular_values = np.sqrt(eigenvalues[eigenvalues > 1e-9])
    assert len(result) == len(doc_index) * len(singular_values)
    components = np.full((len(singular_values), len(doc_index)), np.nan)
    for doc, component, coordinate in result:
        components[component - 1, doc_index[doc]] = coordinate
    norms = np.linalg.norm(components, axis=1)
    directions = components / norms[:, None]
    assert norms == pytest.approx(singular_values, rel=0.05)
    assert np.sqrt(np.diag(directions @ cosines @ directions.T)) == pytest.approx(
        singular_values, rel=0.05
    )
    assert directions @ directions.T == pytest.approx(np.eye(len(norms)), abs=1e-4)


def test_segments_very_long_term_without_truncation(spark):
    tokens = spark.createDataFrame(
        [("江湖𠮟" * 20_000,), ("江湖",), ("剑",)], "term string"
    )
    assert segment_long_terms(tokens).first().pieces == " ".join(
        ["江湖", "𠮟"] * 20_000
    )


def test_predicts_rare_label_from_distinctive_terms(large_data_plans, spark):
    docs = make_topic_docs("xy", 6)[:-1] + [
        (name, "the hero hero town town") for name in ("z0", "z1", "unsigned")
    ]
    labels = spark.createDataFrame(
        [(doc, doc[0]) for doc, _ in docs[:-1]], "doc string, label string"
    )
    model = train_label_model(make_postings(spark, docs), labels, min_doc_share=0.3)
    predicted = dict(
        row[:2]
        for row in rows(
            model.predict(make_postings(spark, [docs[-1], ("alien", "unseen")]))
        )
    )
    assert predicted == {"unsigned": "z", "alien": "x"}


def test_distinguishes_many_authors_with_shared_vocabulary(large_data_plans, spark):
    def make_text(author: int) -> str:
        return " ".join(
            f"w{term_id} " * (30 if term_id == author else 2) for term_id in range(40)
        )

    training = [
        (f"{author}-{i}", make_text(author))
        for author in range(40)
        for i in range(1 + author % 3)
    ]
    labels = spark.createDataFrame(
        [(doc, doc.partition("-")[0]) for doc, _ in training],
        "doc string, label string",
    )
    model = train_label_model(make_postings(spark, training), labels, min_doc_share=0.2)
    unlabelled = [
        *((str(author), make_text(author)) for author in range(40)),
        ("?", "new"),
    ]
    result = rows(model.predict(make_postings(spark, unlabelled)))
    assert len(result) == 41 and all(doc in (label, "?") for doc, label, _ in result)
    assert [confidence for doc, _, confidence in result if doc == "?"] == pytest.approx(
        [3 / len(training)]
    )


def test_predicts_null_when_training_set_is_empty(spark):
    postings = make_postings(spark, [("d", "a b")])
    model = train_label_model(
        postings,
        spark.createDataFrame([], "doc string, label string"),
        min_doc_share=0.1,
    )
    assert rows(model.predict(postings)) == [("d", None, None)]


def test_identical_documents_cluster_together_with_more_clusters_than_documents(
    large_data_plans, spark
):
    postings = make_postings(
        spark, [("a", "x y z"), ("b", "z y x"), ("c", "w x"), ("d", "x")]
    )
    clusters = dict(rows(cluster_documents(postings)))
    assert len(clusters) == 4 and clusters["a"] == clusters["b"] != clusters["c"]


def test_clusters_and_topics_separate_documents_that_differ_only_in_rare_terms(spark):
    common_text = " ".join(f"common{i}" for i in range(2_100))
    postings = make_postings(
        spark, [(doc, f"{text} {common_text}") for doc, text in make_topic_docs()]
    )
    _, doc_topics = learn_topics(
        postings, spark.createDataFrame([], "term string"), topics=3
    )
    for assigned in (
        cluster_documents(postings, shelves=3),
        doc_topics.groupBy("doc").agg(F.max_by("topic", "share")),
    ):
        groups = {(group, doc[0]) for doc, group in rows(assigned)}
        assert len(groups) == len(dict(groups)) == 3


def gap_costs(postings: list[tuple], doc_ids: dict[str, int]) -> dict[str, float]:
    costs = dict.fromkeys(doc_ids, 0.0)
    last_id_by_term = {}
    for doc_id, term, doc in sorted(
        (doc_ids[doc], term, doc) for term, doc, _ in postings
    ):
        costs[doc] += math.log2(doc_id - last_id_by_term.get(term, doc_id - 1))
        last_id_by_term[term] = doc_id
    return costs


@pytest.mark.parametrize("interleaved", [True, False])
def test_renumbering_reduces_gap_cost_or_keeps_original_ids(spark, interleaved):
    chain = [(f"d{i:02}", f"t{i} t{i + 1}") for i in range(40)]
    postings = make_postings(
        spark,
        (
            [(doc[::-1], text) for doc, text in make_topic_docs()]
            if interleaved
            else chain
        ),
    )
    docs, old_ids, old_costs, new_ids, new_costs = zip(
        *sorted(rows(renumber_documents(postings, shelves=3)))
    )
    assert list(old_ids) == sorted(new_ids) == list(range(len(docs)))
    for doc_ids, costs in ((old_ids, old_costs), (new_ids, new_costs)):
        assert dict(zip(docs, costs)) == pytest.approx(
            gap_costs(rows(postings), dict(zip(docs, doc_ids)))
        )
    assert sum(new_costs) < 0.2 * sum(old_costs) if interleaved else new_ids == old_ids


def test_learn_topics_recovers_synthetic_topics(spark):
    postings = make_postings(
        spark, [*make_topic_docs(), ("only stop words", "the"), ("no text", None)]
    )
    topic_terms, doc_topics = learn_topics(
        postings, spark.createDataFrame([("the",), (None,)], "term string"), topics=6
    )
    topic_labels = {
        topic: term[0] for topic, rank, term, _ in rows(topic_terms) if rank == 1
    }
    total_shares = Counter()
    matching_shares = Counter()
    for doc, topic, share in rows(doc_topics):
        total_shares[doc] += share
        matching_shares[doc] += share * (topic_labels[topic] == doc[0])
    assert topic_terms.filter("term = 'the'").isEmpty()
    assert list(total_shares.values()) == pytest.approx([1] * 91)
    assert min(matching_shares[doc] for doc, _ in make_topic_docs()) > 0.8
