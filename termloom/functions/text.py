"""Expressions that tokenize text, normalize and match terms, and derive document names."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Only space, tab, LF, CR and form feed separate terms. Vertical tab, no-break space and U+3000 do not.
TERM_PATTERN = r"[^ \t\n\r\f]+"

# Corpus file names end in a suffix of this many code points, such as ".txt.segmented".
SUFFIX_LENGTH = 14


def terms_of(text: Column | str) -> Column:
    """Tokenize text into terms, preserving order, case and punctuation; null for null text."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def term_count(text: Column | str) -> Column:
    """Count the term occurrences in the text; 0 for null text."""
    return F.coalesce(F.array_size(terms_of(text)), F.lit(0))


def has_terms(text: Column | str) -> Column:
    """Return whether the text contains at least one term; false for null text."""
    return F.coalesce(F.regexp_like(text, F.lit(TERM_PATTERN)), F.lit(False))


def has_doc_name(file_name: Column | str, suffix_length: int = SUFFIX_LENGTH) -> Column:
    """Return whether a file name is non-empty after its suffix is stripped."""
    return F.coalesce(F.length(file_name), F.lit(-1)) > suffix_length


def doc_name(file_name: Column | str, suffix_length: int = SUFFIX_LENGTH) -> Column:
    """Strip the last ``suffix_length`` code points of a file name, regardless of content; null if nothing remains."""
    return F.when(
        has_doc_name(file_name, suffix_length),
        F.left(file_name, F.length(file_name) - suffix_length),
    )


def folded(term: Column | str) -> Column:
    """Normalize a term to Unicode NFKC and lowercase it.

    Spark has no normalization function, so this is an Arrow UDF. Apply it to the vocabulary, not to tokens.
    """

    def normalize_terms(terms: pa.Array) -> pa.Array:
        normalized = [
            value and unicodedata.normalize("NFKC", value).lower()
            for value in terms.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return F.arrow_udf(normalize_terms, "string")(term)


def wildcard_regex(pattern: Column | str) -> Column:
    """Convert a wildcard pattern with ``*`` and ``?`` to a regular expression that matches whole terms.

    Each segment between two ``*`` wildcards becomes an atomic group that matches at the earliest position, so a
    pattern with many wildcards cannot cause exponential backtracking.
    """
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()+^$|]", r"\\$0")
    with_any_char = F.replace(escaped, F.lit("?"), F.lit("."))
    with_atomic_groups = F.regexp_replace(
        with_any_char, r"\*([^*]*)(?=\*)", "(?>.{0,}?$1)"
    )
    return F.concat(
        F.lit(r"(?s)\A"),
        F.replace(with_atomic_groups, F.lit("*"), F.lit(".*")),
        F.lit(r"\z"),
    )
