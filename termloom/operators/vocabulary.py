"""Corpus vocabulary statistics: term frequencies, burstiness, pruning candidates and vocabulary growth."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.dates import utc_day
from termloom.functions.text import term_count
from termloom.operators.postings import document_lengths
from termloom.operators.tokens import tokenize
from termloom.plans.joins import lookup_join
from termloom.plans.ordering import with_preceding_aggregates
from termloom.plans.unions import union_all
from termloom.plans.workspace import materialize


def with_token_share(terms: DataFrame) -> DataFrame:
    """Add ``token_share``, each term's fraction of the total token count, to term statistics."""
    terms = materialize(terms)
    return terms.withColumn(
        "token_share", F.col("cf") / terms.agg(F.sum("cf")).scalar()
    )


def rank_by_average(terms: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to term statistics, ordered by ``avg_tf`` descending and then by term."""
    ranked = with_preceding_aggregates(
        terms, [], [F.desc("avg_tf"), "term"], sums={"position": F.lit(1)}
    )
    return ranked.withColumn("position", F.col("position") + 1)


def measure_burstiness(postings: DataFrame, doc_count: int) -> DataFrame:
    """Compute each term's burstiness: its expected document frequency under random placement over the observed one."""
    terms = postings.groupBy("term").agg(
        F.count("*").alias("df"),
        F.sum("tf").alias("cf"),
        F.max("tf").alias("max_tf"),
        F.min(F.struct(-F.col("tf"), "doc"))["doc"].alias("peak_doc"),
    )
    expected_doc_freq = -doc_count * F.expm1(-F.col("cf") / doc_count)
    return terms.withColumns(
        {
            "expected_df": expected_doc_freq,
            "burstiness": expected_doc_freq / F.col("df"),
        }
    )


def rank_frequency_curve(terms: DataFrame) -> DataFrame:
    """For each ``cf``, return the term count, first rank, and postings and token share kept if rarer terms are pruned."""
    cf_totals = materialize(
        terms.groupBy("cf").agg(
            F.count("*").alias("terms"),
            F.sum("df").alias("postings"),
            F.sum("cf").alias("tokens"),
        )
    )
    preceding_sums = {
        f"{name}_above": F.col(name) for name in ("terms", "postings", "tokens")
    }
    return with_preceding_aggregates(
        cf_totals, [], [F.desc("cf")], sums=preceding_sums
    ).select(
        "cf",
        "terms",
        (F.col("terms_above") + 1).alias("first_rank"),
        (F.col("postings_above") + F.col("postings")).alias("postings_kept"),
        (
            (F.col("tokens_above") + F.col("tokens"))
            / cf_totals.agg(F.sum("tokens")).scalar()
        ).alias("token_share_kept"),
    )


def daily_growth(docs: DataFrame) -> DataFrame:
    """Count tokens, new terms and new postings per UTC arrival day, with running totals."""
    dated_docs = docs.select(utc_day("received_at").alias("day"), "doc", "text")
    first_seen = (
        tokenize(dated_docs).groupBy("term", "doc").agg(F.min("day").alias("day"))
    )
    term_days = materialize(
        first_seen.groupBy("term", "day").agg(F.count("*").alias("new_postings"))
    )
    new_terms = term_days.groupBy("term").agg(
        F.min("day").alias("day"), F.lit(1).alias("new_terms")
    )
    total_cols = {
        "tokens": "total_tokens",
        "new_terms": "total_terms",
        "new_postings": "total_postings",
    }
    daily = (
        union_all(
            [
                dated_docs.select("day", term_count("text").alias("tokens")),
                term_days,
                new_terms,
            ]
        )
        .groupBy("day")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in total_cols])
        .filter(F.col("tokens") > 0)
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    return daily.withColumns(
        {
            total: F.sum(name).over(Window.orderBy("day"))
            for name, total in total_cols.items()
        }
    )


def propose_stop_words(
    terms: DataFrame,
    doc_count: int,
    stop_words: DataFrame,
    min_doc_share: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Return terms in at least ``min_doc_share`` of the documents, with their posting share and stop list count."""
    terms = materialize(terms)
    candidates = terms.filter(F.col("df") >= math.ceil(min_doc_share * doc_count))
    list_counts = stop_words.groupBy("term").agg(
        F.count_distinct("list_name").alias("lists")
    )
    return candidates.join(list_counts, "term", "left").select(
        "term",
        "df",
        "cf",
        (F.col("df") / doc_count).alias("doc_share"),
        (F.col("df") / terms.agg(F.sum("df")).scalar()).alias("posting_share"),
        F.coalesce("lists", F.lit(0)).alias("lists"),
    )


def roll_up_catalog(postings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate corpus and index size by genre and author, by genre, and overall. Nulls form their own groups.

    Postings are pre-aggregated to one row per genre, author and term before the rollup.
    """
    postings = materialize(postings)
    dimensions = ["genre", "author"]
    catalog = materialize(catalog.select("doc", *dimensions))
    level = (
        F.when(F.grouping("genre") == 1, "all")
        .when(F.grouping("author") == 1, "genre")
        .otherwise("author")
    )

    docs = document_lengths(postings).join(catalog, "doc", "left")
    sizes = docs.rollup(*dimensions).agg(
        level.alias("level"),
        F.count("*").alias("docs"),
        F.sum("length").alias("tokens"),
        F.sum("terms").alias("postings"),
    )
    counts = (
        lookup_join(postings, catalog, ["doc"], "left")
        .groupBy("term", *dimensions)
        .agg(F.sum("tf").alias("cf"))
    )
    grouping_sets = [["term", *dimensions], ["term", "genre"], ["term"]]
    vocabularies = counts.groupingSets(grouping_sets, "term", *dimensions).agg(
        level.alias("level"),
        F.lit(1).alias("terms"),
        (F.sum("cf") == 1).cast("int").alias("single_terms"),
    )
    return (
        union_all([sizes, vocabularies])
        .groupBy("level", *dimensions)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("docs", "tokens", "postings", "terms", "single_terms")
            ]
        )
    )
