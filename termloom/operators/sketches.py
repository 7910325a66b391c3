"""Approximate statistics from sketches whose size is independent of the corpus size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.dates import utc_day
from termloom.operators.postings import document_lengths, term_statistics
from termloom.operators.tokens import tokenize
from termloom.plans.ordering import with_preceding_aggregates
from termloom.plans.unions import union_all
from termloom.plans.workspace import materialize

# Distinct-count sketches keep 2^14 entries, for a standard error of 0.8%.
SKETCH_BITS = 14

_MERGE_GROUPS = 1024


def build_daily_term_sketches(lines: DataFrame) -> DataFrame:
    """Return the exact ``tokens`` count and a mergeable HyperLogLog ``sketch`` of terms per UTC day of arrival."""
    tokens = tokenize(lines.select(utc_day("received_at").alias("day"), "text"))
    sketch = F.hll_sketch_agg("term", SKETCH_BITS)
    return tokens.groupBy("day").agg(
        F.count("*").alias("tokens"), sketch.alias("sketch")
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct term counts using only the daily sketches."""
    # There is one small row per calendar day, so an unpartitioned window is safe.
    by_day = Window.orderBy(F.unix_date("day"))
    return sketches.select(
        "day",
        "tokens",
        F.hll_sketch_estimate("sketch").alias("day_terms"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(by_day.rangeBetween(-6, 0))
        ).alias("week_terms"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(by_day)).alias(
            "total_terms"
        ),
    )


def estimate_frequent_terms(tokens: DataFrame, support: float = 0.001) -> DataFrame:
    """Return every term with a relative frequency of at least ``support``, and none below half of that.

    Each task keeps one frequent-items sketch and no term is shuffled. The sketches are merged in two
    stages, so that no single task merges them all. The error is less than ``3.5 / max_tracked`` of the
    token count, which is below a quarter of ``support``.
    """
    max_tracked = F.lit(math.ceil(16 / support))
    top_k = F.lit(math.ceil(2 / support))
    groups = tokens.withColumn(
        "group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    ).groupBy("group")
    sketch = F.call_function("approx_top_k_accumulate", F.col("term"), max_tracked)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    partial_sketches = groups.agg(sketch.alias("sketch"), F.count("*").alias("tokens"))
    # Spark fails when a task has no sketch to combine. With a grouping key, such a task emits nothing.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_estimate", merged, top_k).alias("heaviest"),
        F.sum("tokens").alias("total_tokens"),
    )
    estimates = summary.select(
        F.inline("heaviest").alias("term", "estimate"), "total_tokens"
    )
    return estimates.filter(F.col("estimate") >= 0.75 * support * F.col("total_tokens"))


def estimate_average_frequency(tokens: DataFrame) -> DataFrame:
    """Estimate each term's average frequency from its exact ``cf`` and a HyperLogLog estimate of ``df``.

    Only non-empty registers are stored, as narrow rows. A sketch object per term would force Spark to sort the tokens.
    """
    registers = 1 << SKETCH_BITS
    doc_hash = F.xxhash64("doc")
    used_registers = tokens.groupBy(
        "term", doc_hash.bitwiseAND(registers - 1).cast("short")
    ).agg(
        F.count("*").alias("cf"),
        F.min(F.shiftrightunsigned(doc_hash, 33).cast("int")).alias("least"),
    )
    # 2^-rank, where rank is the position of the leftmost 1 bit in the register's minimum 31-bit hash.
    power = F.pow(2, F.floor(F.log2(F.col("least") + 0.5)) - 31)
    terms = used_registers.groupBy("term").agg(
        F.sum("cf").alias("cf"),
        (registers - F.count("*")).alias("unused"),
        F.sum(power).alias("powers"),
    )
    raw_estimate = (
        registers**2 / (2 * math.log(2)) / (F.col("powers") + F.col("unused"))
    )
    linear_count = registers * F.log(F.try_divide(F.lit(registers), "unused"))
    df = F.least(
        F.round(
            F.when(linear_count <= 3 * registers, linear_count).otherwise(raw_estimate)
        ).cast("long"),
        "cf",
    )
    return terms.select(
        "term", "cf", df.alias("df_estimate"), (F.col("cf") / df).alias("avg_estimate")
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch stored as a table of at most ``depth * width`` counters.

    It never underestimates. It overestimates by more than ``e`` times the total token count with probability
    at most ``(e * width) ** -depth``: about 1 in 750 for ``e = 0.00002`` with the defaults.
    """

    depth: int = 4
    width: int = 1 << 18

    def summarize(self, tokens: DataFrame) -> DataFrame:
        """Return the nonzero counters as ``(counter, total)``. Each task holds at most ``depth * width`` counters."""
        return (
            self._with_counters(tokens)
            .groupBy("counter")
            .agg(F.count("*").alias("total"))
        )

    def estimate(self, summary: DataFrame, terms: DataFrame) -> DataFrame:
        """Return ``(term, estimate, total_tokens)`` for each distinct term in ``terms``, using only the summary."""
        probes = self._with_counters(terms.select("term").distinct()).join(
            summary, "counter", "left"
        )
        # Every token is counted exactly once among the first ``width`` counters.
        total_tokens = (
            summary.filter(F.col("counter") < self.width)
            .agg(F.coalesce(F.sum("total"), F.lit(0)))
            .scalar()
        )
        estimates = probes.groupBy("term").agg(
            F.min(F.coalesce("total", F.lit(0))).alias("estimate")
        )
        return estimates.withColumn("total_tokens", total_tokens)

    def _with_counters(self, terms: DataFrame) -> DataFrame:
        counters = [
            row * self.width + F.pmod(F.xxhash64(F.lit(row), "term"), F.lit(self.width))
            for row in range(self.depth)
        ]
        return terms.withColumn("counter", F.explode(F.array(*counters)))


def estimate_index_quantiles(
    postings: DataFrame, per_milles: Sequence[int] = (100, 500, 900, 990, 999)
) -> DataFrame:
    """Compute quantiles of ``df``, ``avg_tf``, ``tf`` and document length from a histogram of each.

    Counts and their ratios have low cardinality, so the partial aggregates stay small and the ranks are exact.
    """
    postings = materialize(postings)

    def unpivot_measures(frame: DataFrame, *measures: str) -> DataFrame:
        return frame.select(*[F.col(name).cast("double") for name in measures]).unpivot(
            [], None, "measure", "estimate"
        )

    values = [
        unpivot_measures(term_statistics(postings), "df", "avg_tf"),
        unpivot_measures(postings, "tf"),
        unpivot_measures(
            document_lengths(postings).withColumnRenamed("length", "doc_length"),
            "doc_length",
        ),
    ]
    histogram = materialize(union_all(values).groupBy("measure", "estimate").count())
    totals = histogram.groupBy("measure").agg(F.sum("count").alias("items"))
    targets = totals.withColumn("per_mille", F.explode(F.lit(list(per_milles))))
    ranked = with_preceding_aggregates(
        histogram, ["measure"], ["estimate"], sums={"below": F.col("count")}
    )
    rank = F.greatest(F.ceil(F.col("items") * F.col("per_mille") / 1000), F.lit(1))
    quantiles = ranked.join(F.broadcast(targets), "measure").filter(
        (rank - F.col("below")).between(1, F.col("count"))
    )
    return quantiles.select("measure", "per_mille", "items", "estimate")


def estimate_vocabulary_overlap(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the vocabulary union size and Jaccard index for each pair of genres, from one theta sketch per genre.

    Each document is aggregated into a sketch before the catalog join, so large documents cannot skew the
    join. Only the genre-level sketches are paired, once per output row.
    """
    per_doc = (
        tokenize(docs)
        .groupBy("doc")
        .agg(F.theta_sketch_agg("term", SKETCH_BITS).alias("sketch"))
    )
    labelled = per_doc.join(catalog.select("doc", "genre").dropna(), "doc")
    sketches = materialize(
        labelled.groupBy("genre").agg(
            F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch")
        )
    )
    numbered = with_preceding_aggregates(
        sketches, [], ["genre"], sums={"number": F.lit(1)}
    )
    genres_a = numbered.toDF("genre_a", "sketch_a", "number_a")
    genres_b = numbered.toDF("genre_b", "sketch_b", "number_b").filter(
        F.col("number_b") > 0
    )
    preceding_numbers = F.explode(F.sequence(F.lit(0), F.col("number_b") - 1))
    pairs = genres_b.withColumn("number_a", preceding_numbers).join(
        genres_a, "number_a"
    )
    union = F.theta_sketch_estimate(F.theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    jaccard = F.least(
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")) / union,
        F.lit(1.0),
    )
    return pairs.select(
        "genre_a", "genre_b", union.alias("union_terms"), jaccard.alias("jaccard")
    )
