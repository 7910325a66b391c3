"""A class-based bigram language model: ``P(word | previous) = P(class | previous class) * P(word | class)``.

Texts are tokenized into words, with A to Z lower-cased, plus one end token. Every training word has an exact count and
a class. Words that reach ``MIN_OWN_COUNT`` are clustered individually. Rarer words have too little context for that,
so they are clustered in buckets hashed from their last three bytes, which also gives out-of-vocabulary words a class.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded number of the most frequent words are also
broadcast, which keeps most tokens and all hot keys out of the vocabulary join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    CHUNK_BYTES,
    mix64,
    split_words,
    iter_text_chunks,
    to_byte_buffer,
)
from termloom.llm.counting import (
    choose_num_blocks,
    partial_counts_from_rows,
    merge_partial_counts,
    partial_counts_from_text,
)
from termloom.llm.word_classes import (
    BOUNDARY_UNIT,
    bigram_keys,
    run_exchange_clustering,
)
from termloom.plans.joins import lookup_join, prefilter_by_keys
from termloom.plans.ordering import with_preceding_aggregates
from termloom.plans.workspace import materialize, temporary_tables

SUFFIX_POOLS = 1024

# Smoothing: the absolute discount reserved for each class's unseen words, and the pseudocount added to class bigrams.
DISCOUNT = 0.5
TRANSITION_PRIOR = 0.5

# Minimum number of occurrences for a word to be clustered individually.
MIN_OWN_COUNT = 8

_MAX_BROADCAST_WORD_BYTES = 64


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words, by descending count. The first ``clustered`` each have their own clustering unit."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and count, falling back to its suffix bucket and 0 if it is not a common word."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        data, offsets = to_byte_buffer(words)
        suffixes = np.zeros(len(words), np.uint64)
        for offset_from_end in (1, 2, 3):
            suffixes = (
                suffixes << 8
                | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
            )
        buckets = (mix64(suffixes) % SUFFIX_POOLS).astype(np.int64)
        return (
            1 + np.where(ranks < self.clustered, SUFFIX_POOLS + ranks, buckets),
            np.append(self.counts, 0)[ranks],
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` is a ``(word, count, word_class)`` DataFrame; other fields have a fixed size."""

    vocabulary: DataFrame
    common: CommonWords
    class_of_unit: np.ndarray
    transitions: np.ndarray
    words_in_class: np.ndarray


def train_class_model(
    docs: DataFrame, classes: int = 64, sweeps: int = 4, broadcast_words: int = 1 << 18
) -> ClassModel:
    """Count all words and bigrams in the ``text`` column, and cluster the words into ``classes`` classes.

    At most ``broadcast_words`` words are broadcast and the rest are joined; this does not affect which words are
    clustered individually. Null text is treated as empty, duplicate rows are counted, and other columns are ignored.
    Empty input gives a model with uniform class probabilities.
    """
    if classes < 2:
        raise ValueError("there must be two classes")
    with temporary_tables(docs.sparkSession) as keep:
        partial_counts = docs.select("text").mapInArrow(
            _count_words, "word string, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        common, tail_words = _split_common_words(counts, broadcast_words)
        num_broadcast_units = 1 + SUFFIX_POOLS + common.clustered
        frequent = tail_words.filter(F.col("count") >= MIN_OWN_COUNT)
        ranked = with_preceding_aggregates(
            frequent, [], [F.desc("count"), "word"], sums={"rank": F.lit(1)}
        )
        tail_units = materialize(
            ranked.select(
                "word", "count", (num_broadcast_units + F.col("rank")).alias("unit")
            )
        )

        num_blocks = choose_num_blocks(
            docs.sparkSession, 2 * (counts.agg(F.sum("count")).first()[0] or 0)
        )
        with temporary_tables(docs.sparkSession) as keep_counts:
            bigrams = keep_counts(_count_bigrams(docs, common, tail_units, num_blocks))
        num_units = num_broadcast_units + tail_units.count()
        clustering = run_exchange_clustering(
            bigrams, num_blocks, num_units, num_broadcast_units, classes, sweeps
        )
        unit_to_class = clustering.class_of
        transitions = clustering.transitions

        @F.arrow_udf("long")
        def lookup_broadcast_class(words: pa.Array) -> pa.Array:
            return pa.array(
                unit_to_class[common.look_up(words.cast(pa.large_string()))[0]]
            )

        tail_classes = tail_units.join(clustering.table, "unit").select(
            "word", "word_class"
        )
        with_classes = counts.withColumn(
            "assumed_class", lookup_broadcast_class("word")
        ).join(tail_classes, "word", "left")
        word_class = F.coalesce("word_class", "assumed_class").alias("word_class")
        vocabulary = keep(with_classes.select("word", "count", word_class))
    class_sizes = vocabulary.groupBy("word_class").count().toArrow()
    words_in_class = np.bincount(
        class_sizes["word_class"].to_numpy(), class_sizes["count"].to_numpy(), classes
    )
    return ClassModel(vocabulary, common, unit_to_class, transitions, words_in_class)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each ``(doc_id, text)`` row, including rows with null or duplicate ids. Other columns are ignored.

    - ``n_tokens``; ``n_known``, the tokens seen in training; ``train_tokens``, the size of the training corpus;
    - ``base_score``, the log10 probability under a unigram baseline with add-one smoothing;
    - ``score``, the model's log10 probability of the whole text, and its ``perplexity`` per token.

    An out-of-vocabulary word is scored as its class's unknown token. A null or blank text has only the end token.
    Empty input gives an empty result.
    """
    common = model.common
    unit_to_class = model.class_of_unit
    class_tokens = model.transitions.sum(axis=1)
    smoothed = model.transitions + TRANSITION_PRIOR
    train_tokens = int(class_tokens.sum())
    train_texts = int(class_tokens[BOUNDARY_UNIT])
    unigram_log_norm = np.log10(
        train_tokens + model.words_in_class.sum() + (train_texts > 0) + 1
    )
    oov_scores = np.log10(DISCOUNT * model.words_in_class + 1)
    # Transition scores include the target class's emission denominator. The end token is the only member of its class.
    transition_scores = np.log10(
        smoothed
        / smoothed.sum(axis=1, keepdims=True)
        / np.append(1, class_tokens[1:] + 1)
    )

    def score_with_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Score texts using only the broadcast words, and list the remaining tokens with their fallback classes."""
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            words, word_ids, offsets = _dictionary_encode_words(chunk["text"])
            units, counts = common.look_up(words)
            emission_scores = np.where(
                counts > 0,
                np.log10(np.maximum(counts, 1) - DISCOUNT),
                oov_scores[unit_to_class[units]],
            )
            unigram_scores = (
                np.log10(np.append(counts, train_texts) + 1) - unigram_log_norm
            )
            class_ids = np.insert(
                unit_to_class[units][word_ids], offsets, BOUNDARY_UNIT
            )
            doc_starts = offsets[:-1] + np.arange(len(chunk))
            token_ids = np.insert(word_ids, offsets[1:], len(words))
            tail_indices = np.flatnonzero(counts[word_ids] == 0)
            tail_offsets = np.searchsorted(tail_indices, offsets).astype(np.int32)
            positions = tail_indices + np.searchsorted(offsets, tail_indices, "right")
            context = [
                field.astype(np.int32)
                for field in (
                    positions,
                    class_ids[positions - 1],
                    class_ids[positions],
                    class_ids[positions + 1],
                )
            ]
            tail_tokens = pa.StructArray.from_arrays(
                [words.take(word_ids[tail_indices]).cast(pa.string()), *context],
                ["word", "place", "before", "assumed", "after"],
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets) + 1,
                "n_known": np.diff(offsets) - np.diff(tail_offsets) + (train_texts > 0),
                "base_score": np.add.reduceat(unigram_scores[token_ids], doc_starts),
                "score": np.add.reduceat(
                    transition_scores[class_ids[:-1], class_ids[1:]]
                    + np.append(emission_scores, 0)[token_ids],
                    doc_starts,
                ),
                "others": pa.ListArray.from_arrays(tail_offsets, tail_tokens),
            }
            yield pa.record_batch(columns)

    @F.arrow_udf("double")
    def compute_transition_delta(doc_tokens: pa.Array) -> pa.Array:
        """Compute each text's transition score correction from its reclassified tokens, sorted by position."""
        doc_index = np.repeat(
            np.arange(len(doc_tokens)), pc.list_value_length(doc_tokens).to_numpy()
        )
        position, prev_class, assumed, next_class, actual = (
            field.to_numpy() for field in doc_tokens.flatten().flatten()
        )
        adjacent = np.flatnonzero((np.diff(position) == 1) & (np.diff(doc_index) == 0))
        incoming_deltas = (
            transition_scores[prev_class, actual]
            - transition_scores[prev_class, assumed]
        )
        actual_next = next_class.copy()
        # Correct the transition between two adjacent reclassified tokens only once, on the first token.
        incoming_deltas[adjacent + 1], actual_next[adjacent] = 0, actual[adjacent + 1]
        deltas = (
            incoming_deltas
            + transition_scores[actual, actual_next]
            - transition_scores[assumed, next_class]
        )
        return pa.array(np.bincount(doc_index, deltas, len(doc_tokens)), pa.float64())

    schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double,"
        " others array<struct<word: string, place: int, before: int, assumed: int, after: int>>"
    )
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_with_common_words, schema
    )
    with temporary_tables(docs.sparkSession) as keep:
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        known_tokens = lookup_join(
            scored.select("row", F.inline("others")), model.vocabulary, ["word"]
        )
        count = F.col("count")
        corrections = {
            "n_known": F.count("*"),
            "base_score": F.sum(F.log10(count + 1)),
            "score": F.sum(
                F.log10(count - DISCOUNT) - F.lit(oov_scores.tolist())[F.col("assumed")]
            ),
        }
        context = F.struct("place", "before", "assumed", "after", "word_class")
        reclassified = F.sort_array(
            F.collect_list(F.when(F.col("word_class") != F.col("assumed"), context))
        )
        agg_exprs = [expr.alias(f"more_{name}") for name, expr in corrections.items()]
        row_deltas = known_tokens.groupBy("row").agg(
            *agg_exprs, reclassified.alias("misplaced")
        )
        row_deltas = row_deltas.withColumn(
            "more_score", F.col("more_score") + compute_transition_delta("misplaced")
        )
        corrected = scored.join(row_deltas, "row", "left").withColumns(
            {
                name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
                for name in corrections
            }
        )
        train_tokens_col = F.lit(train_tokens).cast("long").alias("train_tokens")
        perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
        return keep(
            corrected.select(
                "doc_id",
                "n_tokens",
                "n_known",
                train_tokens_col,
                "base_score",
                "score",
                perplexity,
            )
        )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each token's dictionary index, and each text's token offsets."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
        words, word_ids, _ = _dictionary_encode_words(chunk["text"])
        yield pa.record_batch(
            {"word": words.cast(pa.string()), "count": np.bincount(word_ids)}
        )


def _count_bigrams(
    docs: DataFrame, common: CommonWords, tail_units: DataFrame, num_blocks: int
) -> DataFrame:
    """Count all unit bigrams. ``tail_units`` holds the individually clustered words that are not in ``common``."""

    def encode_tokens(
        texts: pa.Array,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct words and, per token or boundary, its dictionary index, unit id and needs-join flag."""
        words, word_ids, offsets = _dictionary_encode_words(texts)
        units, counts = common.look_up(words)
        token_ids = np.insert(word_ids, offsets, len(words))
        return (
            words,
            token_ids,
            np.append(units, BOUNDARY_UNIT)[token_ids],
            np.append(counts == 0, False)[token_ids],
        )

    def extract_common_keys(texts: pa.Array) -> np.ndarray:
        _, _, units, needs_join = encode_tokens(texts)
        is_resolved = ~(needs_join[:-1] | needs_join[1:])
        return np.concatenate(
            bigram_keys(units[:-1][is_resolved], units[1:][is_resolved])
        )

    def extract_tail_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit each non-broadcast token with its right bigram, and its left one unless the previous token emits it."""
        for chunk in iter_text_chunks(batches):
            words, token_ids, units, needs_join = encode_tokens(chunk["text"])
            positions = np.flatnonzero(needs_join)
            columns = {
                "place": positions,
                "before": pa.array(
                    units[positions - 1], mask=needs_join[positions - 1]
                ),
                "word": words.take(token_ids[positions]).cast(pa.string()),
                "unit": units[positions],
                "after": units[positions + 1],
                "next_word": words.take(
                    pa.array(token_ids[positions + 1], mask=~needs_join[positions + 1])
                ).cast(pa.string()),
            }
            yield pa.record_batch(columns)

    def resolve_units(tokens: DataFrame, word_col: str, unit_col: str) -> DataFrame:
        """Replace the suffix bucket with the word's own unit id where it has one. Other tokens bypass the shuffle."""
        tokens = materialize(tokens)
        units = tail_units.toDF(word_col, "count", "own")
        with_word = tokens.filter(F.col(word_col).isNotNull())
        without_word = tokens.filter(F.col(word_col).isNull())
        joined = lookup_join(
            prefilter_by_keys(with_word, units, word_col),
            units,
            [word_col],
            "left",
            counted_by="count",
        )
        resolved = joined.withColumn(unit_col, F.coalesce("own", unit_col)).select(
            *tokens.columns
        )
        return (
            resolved.union(prefilter_by_keys(with_word, units, word_col, residue=True))
            .union(without_word)
            .drop(word_col)
        )

    schema = (
        "place long, before long, word string, unit long, after long, next_word string"
    )
    tokens = docs.select("text").mapInArrow(extract_tail_tokens, schema)
    if not tail_units.isEmpty():
        tokens = resolve_units(
            resolve_units(tokens, "word", "unit"), "next_word", "after"
        )
    prev_unit, unit, next_unit = map(F.col, ("before", "unit", "after"))
    keys = F.explode(
        F.array(*bigram_keys(prev_unit, unit), *bigram_keys(unit, next_unit))
    ).alias("key")
    tail_keys = tokens.select(keys, F.lit(1).alias("count")).dropna()
    return merge_partial_counts(
        partial_counts_from_text(docs, extract_common_keys, num_blocks).union(
            partial_counts_from_rows(tail_keys, num_blocks)
        )
    )


def _split_common_words(counts: DataFrame, limit: int) -> tuple[CommonWords, DataFrame]:
    """Split the counts into at most ``limit`` frequent short words to broadcast and the remaining tail words.

    The frequency threshold comes from a histogram, which avoids a global sort.
    """
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    count_bin = F.floor(16 * F.log2("count"))
    histogram = (
        counts.filter(is_short)
        .groupBy(count_bin.alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    bins_over_limit = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    is_common = is_short & (count_bin > int(bins_over_limit.max(initial=-1)))
    common_counts = (
        counts.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words = common_counts["word"].cast(pa.large_string()).combine_chunks()
    totals = common_counts["count"].to_numpy()
    return CommonWords(
        words, totals, int(np.count_nonzero(totals >= MIN_OWN_COUNT))
    ), counts.filter(~is_common)
