"""Corpus-wide passage deduplication using sliding windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.columns import (
    SPANS_TYPE,
    bind_once,
    covered_length,
    document_key,
    indices,
    merge_spans,
    unpack_row,
)
from termloom.plans.joins import lookup_join
from termloom.plans.workspace import materialize, temporary_tables

# Characters trimmed from both ends of a line before comparison.
PADDING_CHARS = " \t\r\f\v"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every line covered by a duplicate occurrence of a window of ``window_lines`` lines.

    Lines are split on LF and trimmed for comparison. Blank lines do not count towards a window, and are dropped
    only if they fall inside a removed one. A window's first occurrence is the earliest in the document with the
    lowest ``doc_id``; repeats within that document are also duplicates, even if they overlap the first.

    Every row is returned with its other columns, the remaining ``text``, ``n_lines`` (before removal), ``n_removed``
    and ``removed_spans``, the merged zero-based, end-exclusive line ranges. Input columns with those names are
    overwritten. Texts that are null, empty or shorter than a window are unchanged; long texts are not truncated.
    Rows with the same id and text count as one document and get the same result. Null ids sort first, and different
    texts with the same id are ordered by hash. Empty input gives an empty result.

    Windows are shuffled as 128-bit hashes and first occurrences are found by aggregation, so a window that appears
    in every document causes no skew. The text is shuffled once, for the join with its spans.
    """
    if window_lines < 1:
        raise ValueError("a window must have at least one line")
    keyed = docs.select(F.struct("*").alias("row"), document_key().alias("document"))
    text = F.col("row.text")
    with temporary_tables(docs.sparkSession) as keep:
        windows = materialize(
            keyed.select("document", F.inline(_hash_line_windows(text, window_lines)))
        )
        duplicate_spans = keep(_find_duplicate_spans(windows))
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return unpack_row(
        keyed.join(duplicate_spans.hint("merge"), "document", "left"),
        text=F.when(F.col("spans").isNull(), text).otherwise(
            _remove_line_spans(text, F.col("spans"))
        ),
        n_lines=F.when(text != "", F.size(F.split(text, "\n")))
        .otherwise(0)
        .cast("long"),
        n_removed=covered_length(spans),
        removed_spans=spans,
    )


def _find_duplicate_spans(windows: DataFrame) -> DataFrame:
    """Return ``(document, spans)``: the merged line ranges of every window occurrence after the first."""
    occurrence = F.struct("document", "start")
    window_stats = windows.groupBy("high", "low").agg(
        F.count("*").alias("occurrences"), F.min(occurrence).alias("first")
    )
    repeated = lookup_join(
        windows,
        window_stats.filter("occurrences > 1"),
        ["high", "low"],
        counted_by="occurrences",
    )
    duplicates = repeated.filter(occurrence != F.col("first"))
    return duplicates.groupBy("document").agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
    )


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return each sliding window's 128-bit hash as ``high`` and ``low``, and its line range as ``start`` and ``end``."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hash_parts = [
            F.xxhash64(F.lit(part), line).alias(part) for part in ("high", "low")
        ]
        return F.when(line != "", F.struct(line_number.alias("number"), *hash_parts))

    def build_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            window = [lines[start + offset] for offset in range(window_lines)]
            hash_parts = [
                F.xxhash64(*[line[part] for line in window]).alias(part)
                for part in ("high", "low")
            ]
            return F.struct(
                *hash_parts,
                window[0]["number"].alias("start"),
                (window[-1]["number"] + 1).alias("end"),
            )

        return F.transform(indices(F.size(lines) - window_lines + 1), hash_window)

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(PADDING_CHARS))
    )
    return bind_once(
        F.filter(F.transform(trimmed, hash_line), lambda line: line.isNotNull()),
        build_windows,
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by ``spans``, which must be sorted and disjoint."""

    def join_remaining_lines(lines: Column) -> Column:
        gap_starts = F.array_prepend(spans["end"], 0)
        gap_ends = F.array_append(spans["start"], F.size(lines))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.array_remove(F.sequence(start, end), end),
        )
        return F.array_join(
            F.transform(F.flatten(gaps), lambda line_number: lines[line_number]), "\n"
        )

    return bind_once(F.split(text, "\n"), join_remaining_lines)
