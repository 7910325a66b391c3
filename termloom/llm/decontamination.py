"""Benchmark passages in training text, found by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of every ``w`` consecutive hashes of ``k`` words, only the least is kept as a fingerprint. Two texts that share
``w + k - 1`` words choose the same fingerprint within them, so joining fingerprints misses no such span. Each
hit is then extended to the whole window around it and compared word by word, so the result is exact.
Everything is a built-in expression.
"""

from __future__ import annotations

import string
from collections.abc import Callable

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
from termloom.plans.joins import lookup_join, prefilter_by_keys
from termloom.plans.unions import union_all
from termloom.plans.workspace import materialize, temporary_tables

# A word is a run of ASCII letters, ASCII digits and characters beyond ASCII.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Texts are handled in overlapping stretches in which this many windows start, so that no working row is long.
CHUNK_WORDS = 512

# The low bits of a gram's hash give way to its place, so that a minimum also tells where it lies.
_POSITION_MASK = (1 << 10) - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    contaminated_percent: int = 5,
) -> DataFrame:
    """Mark the words of each ``text`` that lie in an occurrence of a window of some ``(item_id, text)`` benchmark item.

    A window is ``window_words`` consecutive words of an item, or all of a shorter item. Only A to Z are lower-cased.
    Every row of ``docs`` comes back with these columns, which replace any of the same name:

    - ``n_words``, ``n_hit`` and ``hit_spans``, the merged runs of hit word numbers from 0 with exclusive ends;
    - ``item_ids``, the sorted, distinct ids of the items with an occurring window;
    - ``contaminated``: some words are hit, and they are at least ``contaminated_percent`` of all.

    Null and empty texts have no words, in either table, and long ones are searched whole. Repeated items count once.
    An item without an id marks words but is not listed. Rows whose ``doc_id`` is null or repeated each get the result
    of their own text. Without documents the result is empty, and without items nothing is hit.
    """
    if not 1 <= window_words <= _POSITION_MASK - CHUNK_WORDS:
        raise ValueError(
            f"a window must have from 1 to {_POSITION_MASK - CHUNK_WORDS} words"
        )
    keyed = docs.select(F.struct("*").alias("row"), document_key().alias("document"))
    covered = merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
    items = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
        "item_ids"
    )
    with temporary_tables(docs.sparkSession) as keep:
        occurrences = _find_window_matches(
            keyed.select("document", "row.text"), benchmark, window_words
        )
        hits = keep(occurrences.groupBy("document").agg(covered, items))

    counted = keyed.withColumn(
        "n_words",
        F.coalesce(F.regexp_count("row.text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        ),
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    n_words = F.col("n_words")
    n_hit = covered_length(spans)
    return unpack_row(
        counted.join(hits.hint("merge"), "document", "left"),
        n_words=n_words,
        n_hit=n_hit,
        hit_spans=spans,
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=(n_hit > 0) & (100 * n_hit >= contaminated_percent * n_words),
    )


def winnow(words: Column, guarantee: int) -> Column:
    """The ``(fingerprint, place)`` pairs of a stretch of words, one of which lies in every run of ``guarantee`` words.

    Of equal hashes in a window the leftmost is chosen, so the choice depends on nothing outside the window.
    """
    gram_words = guarantee // 2 + 1
    grams = _sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(word)), gram_words, F.xxhash64
    )
    placed = F.transform(
        grams, lambda gram, place: gram.bitwiseAND(~_POSITION_MASK).bitwiseOR(place)
    )
    minima = F.array_distinct(
        _sliding_reduce(placed, guarantee - gram_words + 1, F.least)
    )

    def unpacked(least: Column) -> Column:
        fingerprint = least.bitwiseAND(~_POSITION_MASK) + guarantee
        return F.struct(
            fingerprint.alias("fingerprint"),
            least.bitwiseAND(_POSITION_MASK).cast("int").alias("place"),
        )

    return F.transform(minima, unpacked)


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine every ``width`` consecutive values, from the results for two halves that may overlap."""
    if width == 1:
        return values
    shift = width // 2

    def joined(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - shift, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, shift + 1, count),
            lambda a, b: combine(a, b),
        )

    return bind_once(_sliding_reduce(values, width - shift, combine), joined)


def _split_word_chunks(texts: DataFrame, key: str, window_words: int) -> DataFrame:
    """``(key, first, words)``: slices of each text's words, from number ``first``, that hold every window whole."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)

    def cut(words: Column) -> Column:
        def stretch(first: Column) -> Column:
            last = F.least(first + CHUNK_WORDS + window_words - 1, F.size(words)) - 1
            own = F.transform(F.sequence(first, last), lambda at: words[at])
            return F.struct(first.alias("first"), own.alias("words"))

        firsts = F.when(
            F.size(words) > 0,
            F.sequence(F.lit(0), F.size(words) - 1, F.lit(CHUNK_WORDS)),
        )
        return F.transform(firsts, stretch)

    return texts.select(
        key,
        F.inline(bind_once(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0), cut)),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``(window, item_ids)`` for each distinct window, which is an array of words."""
    size = F.size("words")
    starts = indices(
        F.when((F.col("first") == 0) & (size < window_words), 1).otherwise(
            size - window_words + 1
        )
    )
    window = F.explode(
        F.transform(starts, lambda start: F.slice("words", start + 1, window_words))
    )
    windows = _split_word_chunks(benchmark, "item_id", window_words).select(
        "item_id", window.alias("window")
    )
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def _find_window_matches(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """``(document, start, end, item_ids)`` for every occurrence of a window, some of them twice."""
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    # Short items need denser fingerprints. Their lengths are rounded down to powers of two, to have few kinds.
    length = F.size("window")
    guarantee = F.when(length == window_words, length).otherwise(
        F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    )
    guarantees = windows.agg(F.sort_array(F.collect_set(guarantee))).first()[0] or [
        window_words
    ]

    def anchors_for(words: int) -> DataFrame:
        anchor = F.inline(winnow(F.slice("window", 1, words), words)).alias(
            "fingerprint", "lead"
        )
        return windows.filter(guarantee == words).select(anchor, length.alias("length"))

    anchors = materialize(union_all(map(anchors_for, guarantees)).distinct())

    chosen = F.concat(*[winnow(F.col("words"), words) for words in guarantees])
    stretches = _split_word_chunks(texts, "document", window_words).withColumn(
        "chosen", chosen
    )
    # The outer form keeps the optimizer from winnowing a second time just to test for an empty array.
    fingerprints = stretches.select(
        "document", "first", "words", F.inline_outer("chosen")
    )
    before = F.least("place", F.lit(window_words // 2))
    hits = prefilter_by_keys(fingerprints, anchors, "fingerprint").select(
        "document",
        "fingerprint",
        (F.col("first") + F.col("place")).alias("position"),
        before.alias("before"),
        F.slice("words", F.col("place") - before + 1, before + window_words).alias(
            "context"
        ),
    )

    anchored = lookup_join(
        materialize(hits), anchors, ["fingerprint"], salt_from=["document", "position"]
    )
    extended = anchored.filter(
        "lead <= before AND before - lead + length <= size(context)"
    ).select(
        "document",
        (F.col("position") - F.col("lead")).alias("start"),
        # The optimizer may evaluate a join key ahead of the filter above, so the slice must be valid for any row.
        F.expr("slice(context, greatest(before - lead, 0) + 1, length) AS window"),
    )
    confirmed = lookup_join(
        extended, windows, ["window"], salt_from=["document", "start"]
    )
    return confirmed.select(
        "document", "start", (F.col("start") + length).alias("end"), "item_ids"
    )
