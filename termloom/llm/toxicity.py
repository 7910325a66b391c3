"""Toxicity scoring with a weighted lexicon, which can be written by hand or learned from labels.

Text and lexicon are normalised the same way, so homoglyphs, invisible characters and leetspeak cannot evade matching.
Accents are preserved because they distinguish words. A single Aho-Corasick pass finds all terms and exceptions.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import iter_text_chunks
from termloom.llm.labelled import sample_labelled_docs, sigmoid
from termloom.plans.workspace import materialize, temporary_tables

# Maps each ASCII letter to its Cyrillic, Greek and Latin homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Leetspeak substitutions for digits and symbols. "1" can mean "i" or "l", so all three normalise to "i".
DIGIT_LETTERS = {
    "0": "o",
    "1": "i",
    "l": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_LETTERS = {"@": "a", "$": "s", "!": "i"}

# Smoothing constant added to the word count to limit the influence of a single word in a very short text.
LENGTH_OFFSET = 20

# Maximum word length for a learned lexicon, and the prefix lengths used as stems.
MAX_TERM_LENGTH = 40
STEM_LENGTHS = (5, 7)

# Log-likelihood ratio threshold for candidate words. About one word in a thousand passes by chance.
MIN_LOG_LIKELIHOOD_RATIO = 5.0

# Prior scale for the weight of the word most associated with toxicity. Other words get proportionally less variance.
WEIGHT_PRIOR_SCALE = 100.0

_NUMBER_PATTERN = re.compile(r"[0-9](?<![^ ].)[0-9]*(?![^ ])")
_EXCLAMATION_PATTERN = re.compile(r"!(?!\w)")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms that score a text as ``sigmoid(bias + sum of match weights / sqrt(words + LENGTH_OFFSET))``.

    A term is a whole word, a phrase, or a stem such as ``fool*``. Matches inside any of the ``exceptions`` are
    ignored. Dividing by the square root of the length lets a long text with one isolated match pass, while still
    flagging a toxic passage padded with clean text.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


def toxicity_score(text: Column | str, lexicon: Lexicon) -> Column:
    """Score each text from 0 to 1, without truncation. Null and empty texts have no matches.

    The score depends only on the text, so null ids, duplicate rows and other columns have no effect.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(list(lexicon.weights), lexicon.exceptions)
        weights = list(lexicon.weights.values())
        for texts in batches:
            feature_rows = (matcher.evidence(scalar.as_py()) for scalar in texts)
            logits = [
                sum(weights[term_id] * value for term_id, value in features.items())
                for features in feature_rows
            ]
            yield pa.array(sigmoid(lexicon.bias + np.array(logits, float)))

    return score(text)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = (),
    exceptions: Sequence[str] = (),
    max_rows: int = 20_000,
    max_terms: int = 500,
) -> Lexicon:
    """Learn terms, exceptions and weights from the texts of at most ``max_rows`` of the ``(doc_id, label)`` rows.

    Candidates are the given ``terms`` plus the ``max_terms`` words most associated with label 1. A candidate and an
    adjacent word become an exception if the pair occurs in at least three clean texts and no toxic ones. Weights are
    fitted by non-negative logistic regression, with stronger regularisation for weakly associated words.

    Rows with null ids or labels are dropped, texts are deduplicated, and other columns are ignored.
    Unless both labels are present, the lexicon has no terms and every text gets the same score.
    """
    with temporary_tables(docs.sparkSession):
        sample = materialize(
            sample_labelled_docs(docs.select("doc_id", "text"), labels, max_rows)
        )
        num_rows, num_toxic = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if not 0 < num_toxic < num_rows:
            return Lexicon({}, tuple(exceptions))
        words = _count_phrases_by_label(sample, [], TermMatcher.candidates).withColumn(
            "merit", _log_likelihood_ratio(num_toxic / num_rows)
        )
        llr_by_word = _select_top_phrases(
            words.filter(F.col("merit") > MIN_LOG_LIKELIHOOD_RATIO), max_terms
        )
        max_llr = max(llr_by_word.values(), default=1.0)
        prior_scales = {
            word: WEIGHT_PRIOR_SCALE * math.sqrt(llr / max_llr)
            for word, llr in llr_by_word.items()
        }
        prior_scales |= dict.fromkeys(terms, WEIGHT_PRIOR_SCALE)
        terms = list(prior_scales)
        clean_phrases = _count_phrases_by_label(
            sample, terms, TermMatcher.surroundings
        ).filter("toxic = 0 AND clean >= 3")
        learned_exceptions = _select_top_phrases(
            clean_phrases.withColumn("merit", F.col("clean")), 10 * max_terms
        )
        weights, bias = _fit_weights(
            _build_design_matrix(sample, terms, [*exceptions, *learned_exceptions]),
            list(prior_scales.values()),
        )
    term_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight > 0
    }
    return Lexicon(
        term_weights,
        (
            *exceptions,
            *filter(TermMatcher(list(term_weights)).evidence, learned_exceptions),
        ),
        bias,
    )


class _CharFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's normalised form on first lookup."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(self._fold, unicodedata.normalize("NFKC", chr(code_point)))
        )
        return self[code_point]

    @staticmethod
    def _fold(character: str) -> str:
        category = unicodedata.category(character)
        if category in ("Mn", "Me", "Cf"):
            return ""
        if category[0] not in "LMN":
            return character if character in SYMBOL_LETTERS else " "
        return next(
            (
                letter
                for letter, variants in HOMOGLYPHS.items()
                if character in variants
            ),
            character.casefold(),
        )


class TermMatcher:
    """Matches terms outside exception phrases, reporting their indices. For normalised duplicates, the last is used."""

    _EXCEPTION = -1

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()):
        self._folding = _CharFoldingTable()
        self._to_letters = str.maketrans(DIGIT_LETTERS | SYMBOL_LETTERS)
        self._to_spaces = str.maketrans(dict.fromkeys(SYMBOL_LETTERS, " "))
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((self._EXCEPTION, phrase) for phrase in exceptions),
        ]:
            pattern = self.readings(phrase)[-1].removesuffix(
                " " if phrase.endswith("*") else ""
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def readings(self, text: str | None) -> list[str]:
        """Return normalised, space-padded variants: symbols as punctuation and, if any are present, as letters."""
        normalised = _EXCLAMATION_PATTERN.sub(
            " ", unicodedata.normalize("NFC", text or "").translate(self._folding)
        )
        has_symbols = any(symbol in normalised for symbol in SYMBOL_LETTERS)
        variants = (
            [normalised.translate(self._to_spaces), normalised]
            if has_symbols
            else [normalised]
        )
        return [
            f" {' '.join(_NUMBER_PATTERN.sub('#', variant).translate(self._to_letters).split())} "
            for variant in variants
        ]

    def evidence(self, text: str | None) -> dict[int, float]:
        """Return each term's maximum match count across the text's variants, normalised by text length."""
        variants, counts = self.readings(text), Counter()
        for variant in variants:
            counts |= Counter(term_id for _, _, term_id in self._hits(variant))
        scale = math.sqrt(variants[0].count(" ") - 1 + LENGTH_OFFSET)
        return {term_id: count / scale for term_id, count in counts.items()}

    def candidates(self, text: str | None) -> set[str]:
        """Return the distinct normalised words and their stems."""
        words = {
            word
            for word in set(self.readings(text)[0].split())
            if len(word) <= MAX_TERM_LENGTH
        }
        return words | {
            word[:length] + "*"
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        }

    def surroundings(self, text: str | None) -> set[str]:
        """Return the phrases formed by extending each match with either the previous or the next word."""
        normalised = self.readings(text)[0]
        phrases = set()
        for start, end, _ in self._hits(normalised):
            context_start = normalised.rfind(
                " ", max(start - MAX_TERM_LENGTH, 0), start
            )
            context_end = normalised.find(" ", end, end + MAX_TERM_LENGTH)
            if context_start >= 0:
                phrases.add(normalised[context_start:end].strip())
            if context_end >= 0:
                phrases.add(normalised[start:context_end].strip())
        return phrases

    def _hits(self, text: str) -> list[tuple[int, int, int]]:
        if not len(self._automaton):
            return []
        matches = sorted(
            (last + 1 - length, last + 1, term_id)
            for last, (term_id, length) in self._automaton.iter(text)
        )
        exceptions = [span for span in matches if span[2] == self._EXCEPTION]
        starts = [span[0] for span in exceptions]
        max_ends = [0, *accumulate((span[1] for span in exceptions), max)]
        return [
            (start, end, term_id)
            for start, end, term_id in matches
            if end > max_ends[bisect_right(starts, start)]
        ]


def _count_phrases_by_label(
    sample: DataFrame,
    terms: list[str],
    extract_phrases: Callable[[TermMatcher, str], Iterable[str]],
) -> DataFrame:
    """Return ``(phrase, clean, toxic)`` with each phrase's document frequency per label."""
    schema = pa.schema(
        [("phrase", pa.string()), ("label", pa.int64()), ("texts", pa.int64())]
    )

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms)
        for chunk in iter_text_chunks(batches):
            counts_by_label = Counter(), Counter()
            for text, label in zip(
                chunk["text"].to_pylist(), chunk["label"].to_pylist()
            ):
                counts_by_label[label].update(extract_phrases(matcher, text))
            for label, counts in enumerate(counts_by_label):
                yield pa.record_batch(
                    [list(counts), [label] * len(counts), list(counts.values())], schema
                )

    grouped = sample.mapInArrow(
        count_phrases, "phrase string, label long, texts long"
    ).groupBy("phrase")
    return grouped.agg(
        F.expr("sum((1 - label) * texts) AS clean"),
        F.expr("sum(label * texts) AS toxic"),
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio that texts containing a phrase are toxic more often than ``base_rate``."""
    num_texts = F.col("toxic") + F.col("clean")
    expected_counts = {
        "toxic": base_rate * num_texts,
        "clean": (1 - base_rate) * num_texts,
    }
    parts = [
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / expected)
        for name, expected in expected_counts.items()
    ]
    return F.when(F.col("toxic") > base_rate * num_texts, sum(parts))


def _select_top_phrases(scored_phrases: DataFrame, limit: int) -> dict[str, float]:
    return dict(
        scored_phrases.orderBy(F.desc("merit"), "phrase")
        .limit(limit)
        .select("phrase", "merit")
        .collect()
    )


def _build_design_matrix(
    sample: DataFrame, terms: list[str], exceptions: list[str]
) -> pa.Table:
    """Build a sparse design matrix with each row's ``label``, matched ``terms`` and feature values (``amounts``)."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, exceptions)
        for chunk in iter_text_chunks(batches):
            feature_rows = [
                matcher.evidence(text) for text in chunk["text"].to_pylist()
            ]
            term_ids = pa.array(
                [list(features) for features in feature_rows], pa.list_(pa.int64())
            )
            values = pa.array(
                [list(features.values()) for features in feature_rows],
                pa.list_(pa.float64()),
            )
            yield chunk.select(["doc_id", "label"]).append_column(
                "terms", term_ids
            ).append_column("amounts", values)

    schema = "doc_id long, label int, terms array<long>, amounts array<double>"
    return (
        sample.withColumn("doc_id", F.xxhash64("doc_id"))
        .mapInArrow(extract_features, schema)
        .toArrow()
        .sort_by("doc_id")
    )


def _fit_weights(
    design_matrix: pa.Table, prior_scales: list[float], num_sweeps: int = 40
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with half-normal priors, using coordinate descent with clipped Newton steps."""
    labels = design_matrix["label"].to_numpy()
    matched_terms = design_matrix["terms"].combine_chunks()
    row_ids = matched_terms.value_parent_indices().to_numpy()
    term_ids = matched_terms.flatten().to_numpy()
    feature_values = design_matrix["amounts"].combine_chunks().flatten().to_numpy()
    columns = [
        (term_id, row_ids[term_ids == term_id], feature_values[term_ids == term_id])
        for term_id in np.unique(term_ids)
    ]
    weights, bias = np.zeros(len(prior_scales)), 0.0
    logits = np.zeros(len(labels))

    def newton_step(
        rows: np.ndarray, values: np.ndarray, weight: float, prior_scale: float
    ) -> float:
        probabilities = sigmoid(logits[rows])
        gradient = (
            values * (labels[rows] - probabilities)
        ).sum() - weight / prior_scale**2
        step = gradient / (
            (values**2 * probabilities * (1 - probabilities)).sum() + 1 / prior_scale**2
        )
        return float(np.clip(step, -1 / values.mean(), 1 / values.mean()))

    for _ in range(num_sweeps):
        step = newton_step(
            np.arange(len(labels)), np.ones(len(labels)), bias, WEIGHT_PRIOR_SCALE
        )
        bias += step
        logits += step
        for term_id, rows, values in columns:
            step = max(
                newton_step(rows, values, weights[term_id], prior_scales[term_id]),
                -weights[term_id],
            )
            weights[term_id] += step
            logits[rows] += step * values
    return weights, bias
