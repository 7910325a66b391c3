"""Predefined queries, each applying one operator with production parameters to a full table.

All take ``(spark, tables)``, where ``tables`` is a directory with one ``NAME.parquet`` per input table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.columns import in_fold
from termloom.llm.decontamination import find_contamination
from termloom.llm.inputs import read_documents, read_input, read_training_labels
from termloom.llm.jaccard_join import find_near_duplicate_groups
from termloom.llm.language_model import score_texts, train_class_model
from termloom.llm.line_dedup import remove_repeated_lines
from termloom.llm.neighbours import find_nearest_neighbours
from termloom.llm.production import (
    TOXICITY_FOLD,
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    train_production_lexicon,
)
from termloom.llm.quality import score_quality, train_quality_model
from termloom.llm.sharding import write_shuffled_shards
from termloom.llm.toxicity import toxicity_score
from termloom.plans.workspace import new_shared_path


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate three-line windows in the documents, keeping the first occurrence, and report what was removed."""
    return remove_repeated_lines(read_documents(spark, tables).select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_input(spark, tables, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as the solver can, and return each piece's position."""
    return build_packing_manifest(read_documents(spark, tables))


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents in random order to eight shards of equal row count, and read back their shards and slots."""
    sharded = write_shuffled_shards(
        read_input(spark, tables, "documents"),
        new_shared_path(spark, "shards"),
        shards=8,
    )
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with one fifth of the labels held out."""
    score = toxicity_score("text", train_production_lexicon(spark, tables)).alias(
        "score"
    )
    scored = read_documents(spark, tables).select(
        "doc_id", in_fold(*TOXICITY_FOLD).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its connected component (Jaccard >= 0.8)."""
    return find_near_duplicate_groups(read_documents(spark, tables))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a class bigram model trained on 6/7 of the corpus."""
    docs = read_documents(spark, tables)
    held_out = in_fold(7, 2)
    scored = score_texts(docs, train_class_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap: matched words, matched items and whether overlap reaches 5%."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    contamination = find_contamination(docs, read_input(spark, tables, "benchmark"))
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality using a factorisation machine trained with one quarter of the labels held out."""
    docs = read_documents(spark, tables)
    held_out = in_fold(4, 2)
    model = train_quality_model(
        docs,
        read_training_labels(spark, tables, "quality", held_out),
        metadata=["n_chars"],
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
