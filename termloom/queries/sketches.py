"""Approximate queries that use sketches to keep memory usage small and bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import sketches
from termloom.operators.tokens import tokenize
from termloom.queries.inputs import (
    JobWorkspace,
    corpus_docs,
    corpus_lines,
    corpus_postings,
    input_table,
)
from termloom.sources.tables import write_table


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Store one sketch per day, and estimate daily, weekly and cumulative vocabulary size from the sketches alone."""
    daily_sketches = sketches.build_daily_term_sketches(corpus_lines(spark, tables))
    return sketches.estimate_vocabulary_sizes(
        write_table(daily_sketches, JobWorkspace(spark, "day-sketches").output)
    )


def approx_frequent_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the heavy hitters (terms with at least 0.1% of all tokens), which cause data skew in index builds."""
    return sketches.estimate_frequent_terms(tokenize(corpus_lines(spark, tables)))


def approx_average_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each term's document frequency and average term frequency without building postings."""
    return sketches.estimate_average_frequency(tokenize(corpus_docs(spark, tables)))


def approx_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Store a count-min sketch of the corpus, and use it to estimate the frequency of each ``term_cells`` row key."""
    sketch = sketches.CountMinSketch()
    counters = sketch.summarize(tokenize(corpus_lines(spark, tables)))
    stored_counters = write_table(counters, JobWorkspace(spark, "count-sketch").output)
    return sketch.estimate(
        stored_counters,
        input_table(spark, tables, "term_cells").withColumnRenamed("row_key", "term"),
    )


def approx_index_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of posting-list length, counts, averages and document length, for sizing shards and rows."""
    return sketches.estimate_index_quantiles(corpus_postings(spark, tables))


def approx_vocabulary_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate pairwise vocabulary overlap between genres, to help choose between shared and separate indexes."""
    return sketches.estimate_vocabulary_overlap(
        corpus_docs(spark, tables), input_table(spark, tables, "doc_catalog")
    )
