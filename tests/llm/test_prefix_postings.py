"""Test that a shared passage does not make otherwise unrelated texts a candidate pair."""

from pyspark.sql import functions as F

from termloom.llm.jaccard_join import JaccardJoin
from tests.support import rows


def test_texts_sharing_only_one_passage_are_not_candidates(spark):
    passage = " ".join(f"quoted{i}" for i in range(200))
    texts = [
        passage + "".join(f" own{doc_id}-{i}" for i in range(600))
        for doc_id in range(3)
    ]
    join = JaccardJoin(
        spark.createDataFrame(
            list(enumerate([*texts, texts[0] + " end"])), ["doc_id", "text"]
        )
    )
    postings = join._adapted_postings().withColumns(
        {"group": F.col("doc_id"), "in_main": F.lit(False)}
    )
    assert rows(join._candidates(postings).select("doc_id", "other_id")) == [(3, 0)]
