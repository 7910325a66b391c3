"""Test that only duplicate sets are shuffled to select a representative. All texts are synthetic."""

from termloom.llm import jaccard_join
from termloom.plans.ordering import top_per_group
from tests.llm.corpus import make_docs_df
from tests.support import rows


def test_unique_sets_are_not_ranked(spark, monkeypatch):
    texts = [" ".join(f"word{doc_id}-{i}" for i in range(60)) for doc_id in range(50)]
    ranked_ids = []

    def top_per_group_spy(df, *args):
        ranked_ids.extend(rows(df.select("doc_id")))
        return top_per_group(df, *args)

    monkeypatch.setattr(jaccard_join, "top_per_group", top_per_group_spy)
    join = jaccard_join.JaccardJoin(
        make_docs_df(spark, list(enumerate([*texts, texts[7], f"{texts[7]} end"])))
    )
    assert set(rows(join._adapted_postings().select("doc_id"))) == {(7,), (51,)}
    assert sorted(ranked_ids) == [(7,), (50,)]
