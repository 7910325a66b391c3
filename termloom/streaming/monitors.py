"""Streaming jobs that monitor the corpus feed: top terms, new terms, search alerts and feed health.

Each job writes its result to a table under ``output``, which the matching ``read_`` function returns.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.dates import duration_exceeds, utc_day
from termloom.functions.text import SUFFIX_LENGTH, has_doc_name, has_terms
from termloom.operators.search import (
    filter_to_search_terms,
    explode_search_terms,
    min_required_matches,
)
from termloom.operators.tokens import LINE_KEY, filter_stopwords, tokenize
from termloom.plans.joins import lookup_join
from termloom.plans.ordering import top_per_group
from termloom.plans.partitioning import repartition_small_scan
from termloom.plans.workspace import materialize
from termloom.sources.versioned import CounterTable, Table, UpsertTable, VersionedStore
from termloom.streaming.runner import Batch, StreamRunner

_TOP_TERMS = Table("top_terms", "day date, rank int, term string, occurrences bigint")
_NEW_TERMS = UpsertTable(
    "new_terms", "term string, first_seen timestamp, first_doc string", keys=("term",)
)
_FIRST_OCCURRENCES = UpsertTable(
    "sightings", "doc string, term string, first_seen timestamp", keys=("doc", "term")
)
_ALERTS = UpsertTable(
    "alerts",
    "search_id bigint, doc string, matched_at timestamp",
    keys=("search_id", "doc"),
)

_LINE_FLAGS = ("late", "undated", "blank", "unnamed")
_SEEN_LINES = CounterTable(
    "lines",
    "day date, folder string, file_name string, byte_offset bigint, "
    "late boolean, undated boolean, blank boolean, unnamed boolean, copies bigint",
    keys=("day", *LINE_KEY, *_LINE_FLAGS),
)
_FEED_DAYS = UpsertTable(
    "days",
    "day date, lines bigint, repeats bigint, files bigint, "
    "late_lines bigint, undated_lines bigint, blank_lines bigint, unnamed_lines bigint",
    keys=("day",),
)


def track_daily_top_terms(
    lines: DataFrame,
    runner: StreamRunner,
    stop_words: DataFrame,
    output: str,
    limit: int = 20,
    max_delay: timedelta = timedelta(days=7),
    watermark: str | None = None,
) -> None:
    """Maintain the ``limit`` most frequent terms per UTC day of ``modified_at``.

    Lines without ``modified_at``, or received more than ``max_delay`` after it, are rejected. This check
    is stateless, so the result is independent of arrival order, at the cost of keeping every day's counts
    in state. If the feed does arrive in order, a ``watermark`` longer than ``max_delay``, such as
    ``"8 days"``, lets Spark evict the state of closed windows without changing the result.
    """
    store = VersionedStore(lines.sparkSession, output, _TOP_TERMS)
    is_on_time = ~duration_exceeds("modified_at", "received_at", max_delay)
    valid_lines = runner.screen(
        lines, is_on_time, "undated_or_late_line", F.struct(*LINE_KEY)
    ).select("modified_at", "text")
    if watermark:
        valid_lines = valid_lines.withWatermark("modified_at", watermark)
    counts = (
        tokenize(valid_lines)
        .groupBy(F.window("modified_at", "1 day"), "term")
        .agg(F.count("*").alias("occurrences"))
    )

    def process_batch(batch: Batch) -> None:
        # Counts only increase, so the new top terms are among the previous ones and those updated in this batch.
        updated = batch.rows.select(
            utc_day("window.start").alias("day"), "term", "occurrences"
        )
        candidates = filter_stopwords(updated, stop_words).unionByName(
            store.read(_TOP_TERMS.name).drop("rank")
        )
        latest_counts = candidates.groupBy("day", "term").agg(
            F.max("occurrences").alias("occurrences")
        )
        store.replace(
            {
                _TOP_TERMS.name: top_per_group(
                    latest_counts, ["day"], [F.desc("occurrences"), "term"], limit
                )
            }
        )

    runner.for_each_update("counts", counts, process_batch)
    runner.wait()


def read_daily_top_terms(spark: SparkSession, output: str) -> DataFrame:
    """Return the daily top terms as ``(day, rank, term, occurrences)``."""
    return VersionedStore(spark, output, _TOP_TERMS).read(_TOP_TERMS.name)


def track_new_terms(
    docs: DataFrame, runner: StreamRunner, cells: DataFrame, output: str
) -> None:
    """Upsert the earliest arrival time and document of each term that is not a row key in ``cells``."""
    spark = docs.sparkSession
    store = VersionedStore(spark, output, _NEW_TERMS)
    earliest = F.min(
        F.struct(
            F.col("received_at").alias("first_seen"), F.col("doc").alias("first_doc")
        )
    )
    # Repartition: each task sorts all its tokens for this aggregate, and stream splits can be as large as row groups.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        8 * spark.sparkContext.defaultParallelism,
    )
    lines = docs.select("doc", "received_at", "text").repartition(
        num_partitions, "doc", "text"
    )
    first_occurrences = (
        tokenize(lines)
        .groupBy("term")
        .agg(earliest.alias("earliest"))
        .select("term", "earliest.*")
    )
    known_terms = cells.select(F.col("row_key").alias("term")).distinct()

    def process_batch(batch: Batch) -> None:
        store.update(
            {_NEW_TERMS.name: batch.rows.join(known_terms, "term", "left_anti")}
        )

    runner.for_each_update("terms", first_occurrences, process_batch)
    runner.wait()


def read_new_terms(spark: SparkSession, output: str) -> DataFrame:
    """Return the new terms as ``(term, first_seen, first_doc)``."""
    return VersionedStore(spark, output, _NEW_TERMS).read(_NEW_TERMS.name)


def track_search_alerts(
    docs: DataFrame, runner: StreamRunner, searches: DataFrame, output: str
) -> None:
    """Upsert one alert for each search of kind ``all`` or ``any`` and each document that matches it.

    The job stores the first occurrence of each search term per document, so matches accumulate across
    files and batches. A line that arrives out of order can only move an alert's timestamp earlier.
    """
    store = VersionedStore(docs.sparkSession, output, _FIRST_OCCURRENCES, _ALERTS)

    def get_first_occurrences(occurrences: DataFrame) -> DataFrame:
        return materialize(
            occurrences.groupBy("doc", "term").agg(
                F.min("first_seen").alias("first_seen")
            )
        )

    def process_batch(batch: Batch) -> None:
        incoming = get_first_occurrences(
            filter_to_search_terms(
                tokenize(repartition_small_scan(batch.rows)), searches
            )
        )
        existing = store.read_uncombined(
            _FIRST_OCCURRENCES.name, among=incoming.select("doc").distinct()
        )
        first_occurrences = get_first_occurrences(incoming.unionByName(existing))
        matched_at = F.when(F.col("kind") == "all", F.max("first_seen")).otherwise(
            F.min("first_seen")
        )
        alerts = (
            lookup_join(first_occurrences, explode_search_terms(searches), ["term"])
            .groupBy("search_id", "kind", "size", "doc")
            .agg(F.count("*").alias("found"), matched_at.alias("matched_at"))
            .filter(F.col("found") >= min_required_matches())
        )
        store.update({_FIRST_OCCURRENCES.name: first_occurrences, _ALERTS.name: alerts})

    runner.for_each_batch(
        "alerts",
        docs.select("doc", F.col("received_at").alias("first_seen"), "text"),
        process_batch,
    )
    runner.wait()


def read_search_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the search alerts as ``(search_id, doc, matched_at)``."""
    return VersionedStore(spark, output, _ALERTS).read(_ALERTS.name)


def track_feed_health(
    lines: DataFrame,
    runner: StreamRunner,
    output: str,
    late_after: timedelta = timedelta(hours=24),
    suffix_length: int = SUFFIX_LENGTH,
) -> None:
    """Count, per UTC day of arrival, the lines that are duplicated, late, undated, blank or missing a document name.

    Duplicates of a line share its arrival time, so a batch only needs to read the lines stored for its
    own date range. This keeps the counts exact without holding every line ever seen in streaming state.
    """
    store = VersionedStore(lines.sparkSession, output, _SEEN_LINES, _FEED_DAYS)
    flagged = lines.select(
        utc_day("received_at").alias("day"),
        *LINE_KEY,
        F.coalesce(
            duration_exceeds("modified_at", "received_at", late_after), F.lit(False)
        ).alias("late"),
        F.col("modified_at").isNull().alias("undated"),
        (~has_terms("text")).alias("blank"),
        (~has_doc_name("file_name", suffix_length)).alias("unnamed"),
    )

    def process_batch(batch: Batch) -> None:
        if store.has(batch.label):
            return
        incoming = materialize(
            batch.rows.groupBy(*_SEEN_LINES.keys).agg(F.count("*").alias("copies"))
        )
        first_day, last_day = incoming.agg(F.min("day"), F.max("day")).first()
        existing = store.read_uncombined(_SEEN_LINES.name).filter(
            F.col("day").between(first_day, last_day)
        )
        daily_metrics = (
            _SEEN_LINES.combine(existing, incoming)
            .groupBy("day")
            .agg(
                F.count("*").alias("lines"),
                F.sum(F.col("copies") - 1).alias("repeats"),
                F.count_distinct("folder", "file_name").alias("files"),
                *[F.count_if(flag).alias(f"{flag}_lines") for flag in _LINE_FLAGS],
            )
        )
        store.update(
            {_SEEN_LINES.name: incoming, _FEED_DAYS.name: daily_metrics}, batch.label
        )

    runner.for_each_batch("feed", flagged, process_batch)
    runner.wait()


def read_feed_health(spark: SparkSession, output: str) -> DataFrame:
    """Return feed metrics as ``(day, lines, repeats, files, late_lines, undated_lines, blank_lines, unnamed_lines)``."""
    return VersionedStore(spark, output, _FEED_DAYS).read(_FEED_DAYS.name)
