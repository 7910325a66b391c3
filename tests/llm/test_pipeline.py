"""Test the corpus pipeline on injected cases, and all queries on empty tables. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termloom.llm import queries
from termloom.plans.workspace import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    random_text,
    write_tables,
)
from tests.support import row_multiset, rows

PASSAGE = "\n".join(random_text(20, seed) for seed in (901, 902, 903))
BENCHMARK_ITEM = random_text(30, seed=904)
ORIGINAL = random_text(300, seed=905)

CLEAN = {doc_id: random_text(60, doc_id) for doc_id in range(10, 100)}
TOXIC = {
    doc_id: f"{random_text(30, doc_id)} fool {random_text(30, doc_id + 100)} fool"
    for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: f"{random_text(50, 300)}\n{PASSAGE}",
    201: f"{PASSAGE}\n{random_text(50, 301)}",
    202: PASSAGE,
    203: ORIGINAL,
    204: ORIGINAL,
    205: f"{ORIGINAL} and a little more",
    206: f"{random_text(100, 302)} {BENCHMARK_ITEM}",
    207: f"{random_text(2_000, 303)} {BENCHMARK_ITEM}",
    208: f"F00L {random_text(30, 304)} fool",
}

QUERY_SCHEMAS = {
    queries.deduplicated_lines: "doc_id:bigint,text:string,n_lines:bigint,n_removed:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.shuffled_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
        "train_tokens:bigint,base_score:double,score:double"
    ),
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    **dict.fromkeys(
        [queries.packed_sequences, corpus_pipeline.run],
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    ),
}


@pytest.fixture(scope="module")
def planted_tables(tmp_path_factory) -> str:
    docs = [*EDGE_CASE_DOCS, *(CLEAN | TOXIC | INJECTED_DOCS).items()]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, None, "hot", None if text is None else len(text))
            for doc_id, text in docs
        ],
        labels=[(doc_id, None, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_drops_only_expected_documents(
    large_data_plans, spark, planted_tables
):
    extra_cols = [
        *CONFLICTING_COLUMN_NAMES,
        "score",
        "n_removed",
        "component_id",
        "contaminated",
        "length",
        "offset",
    ]
    docs = spark.read.parquet(f"{planted_tables}/documents.parquet")
    docs = docs.select("*", *[F.lit(name).alias(name) for name in extra_cols])
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, planted_tables))
        assert filtered_docs.dtypes == docs.dtypes
        dropped_ids = row_multiset(docs.select("doc_id")) - row_multiset(
            filtered_docs.select("doc_id")
        )
        dropped_by_stage[name] = sorted(doc_id for (doc_id,) in dropped_ids.elements())
        docs = filtered_docs
    assert dropped_by_stage == {
        "toxicity": [*TOXIC, 208],
        "line_dedup": [202],
        "near_duplicates": [-7, 204, 205],
        "decontamination": [206],
    }
    deduplicated_text = random_text(50, 301)
    assert rows(docs.filter("doc_id = 201")) == [
        (201, deduplicated_text, None, "hot", len(deduplicated_text), *extra_cols)
    ]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, planted_tables)
    assert row_multiset(packed.filter("piece = 0").select("doc_id")) == row_multiset(
        docs.select("doc_id")
    )


def test_full_pipeline_packs_exactly_the_retained_documents(spark, planted_tables):
    expected_ids = [
        *(doc_id for doc_id, _ in set(EDGE_CASE_DOCS)),
        *CLEAN,
        200,
        201,
        203,
        207,
    ]
    packed = corpus_pipeline.run(spark, planted_tables)
    assert row_multiset(packed.filter("piece = 0").select("doc_id")) == Counter(
        (doc_id,) for doc_id in expected_ids
    )


@pytest.mark.parametrize("query", QUERY_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_result_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_tables(tmp_path))
    assert (
        result.schema.simpleString().startswith(f"struct<{QUERY_SCHEMAS[query]}")
        and rows(result) == []
    )
