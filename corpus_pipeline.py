"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, tables)``, where ``tables`` is the directory of input tables, and processes the full
output of the previous stage. All but the last preserve the input schema, including extra columns. Texts are never
truncated, and every stage accepts an empty table. Null and empty texts are kept and become a single end token.
Nulls in other columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.columns import document_key, unpack_row
from termloom.llm.decontamination import find_contamination
from termloom.llm.inputs import read_documents, read_input
from termloom.llm.jaccard_join import find_near_duplicate_groups
from termloom.llm.line_dedup import remove_repeated_lines
from termloom.llm.production import (
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    train_production_lexicon,
)
from termloom.llm.toxicity import toxicity_score
from termloom.plans.ordering import top_per_group
from termloom.plans.workspace import materialize, replace_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop toxic rows using a lexicon trained on the labelled documents. Each row is scored on its text alone."""
    return docs.filter(
        toxicity_score("text", train_production_lexicon(spark, tables))
        < TOXICITY_THRESHOLD
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and update ``n_chars``. Drop rows that this leaves blank.

    Duplicate rows are treated identically, and null ids sort first.
    """
    deduped = remove_repeated_lines(_wrap_row(docs))
    has_removed_lines = F.col("n_removed") > 0
    remaining = deduped.filter(~has_removed_lines | F.col("text").rlike(r"\S"))
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row(remaining, text=F.col("text"), n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Keep the smallest id in each group of exact and near duplicates, and one row per id and text.

    Rows with a null id or with no words belong to no group and are kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduped = (
        _wrap_row(docs)
        .withColumn("document", document_key())
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return unpack_row(
        top_per_group(
            deduped,
            ["doc_id", "document"],
            [F.xxhash64(F.col("row").cast("string"))],
            1,
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop rows with 5% or more of their words in benchmark n-grams. Each row is checked on its text alone."""
    flagged = find_contamination(
        _wrap_row(docs), read_input(spark, tables, "benchmark")
    )
    return unpack_row(flagged.filter("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack every row, including those with a null id, into sequences of 2048 tokens."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
    for _, stage in remaining_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a ``row`` struct of all columns, so operator output cannot overwrite any of them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
