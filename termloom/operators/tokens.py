"""Document naming, tokenization and token filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import SUFFIX_LENGTH, doc_name, has_doc_name, terms_of
from termloom.plans.joins import lookup_join, prefilter_by_keys
from termloom.plans.workspace import materialize
from termloom.sources.quarantine import Quarantine, screen

# Default filters for human-readable reports: terms that start with an ASCII digit or letter, and 29 single kana.
DROP_PATTERN = "^[0-9A-Za-z]"
STOP_WORDS = tuple("ぁぃしずせそちつなにぬねはァィイケゲサザシゼチツヌネハフプ")

# Deduplication key for lines: rows with equal values in these columns are duplicates.
LINE_KEY = ("folder", "file_name", "byte_offset")


def derive_doc_name(
    lines: DataFrame,
    suffix_length: int = SUFFIX_LENGTH,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Add ``doc``, the file name without its suffix. Files with the same resulting name form one document.

    An empty resulting name fails the job, unless a quarantine is provided for the affected lines.
    """
    has_valid_name = has_doc_name("file_name", suffix_length)
    valid_lines = screen(
        lines, has_valid_name, "file_name_too_short", F.col("file_name"), quarantine
    )
    return valid_lines.withColumn("doc", doc_name("file_name", suffix_length))


def select_indexable_lines(
    lines: DataFrame, suffix_length: int = SUFFIX_LENGTH
) -> DataFrame:
    """Return the indexable lines with their ``doc``. Intended for analyses, which do not quarantine invalid rows."""
    valid_lines = lines.filter(has_doc_name("file_name", suffix_length))
    return valid_lines.withColumn("doc", doc_name("file_name", suffix_length))


def docs_from_table(table: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Convert each row of an arbitrary table to ``(doc, text)``. A null id fails the job."""
    docs = table.select(
        F.col(id_column).cast("string").alias("doc"),
        F.col(text_column).cast("string").alias("text"),
    )
    return screen(
        docs,
        F.col("doc").isNotNull(),
        "null_document_id_in_column",
        F.lit(id_column),
        None,
    )


def tokenize(docs: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``term`` occurrence, keeping the other columns."""
    return docs.withColumn("term", F.explode(terms_of("text"))).drop("text")


def tokenize_in_context(docs: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Like :func:`tokenize`, but add each term's ``position`` in its row and the surrounding terms.

    The arrays ``before`` and ``after`` are in reading order, padded with nulls at the row boundaries.
    They are built by zipping shifted copies of the term array, so the cost stays linear in the row's length.
    """
    passthrough_cols = docs.drop("text").columns
    terms = F.col("_terms")
    size = F.array_size("_terms")

    def shift_terms(offset: int) -> Column:
        if offset >= 0:
            return F.slice(terms, offset + 1, size) if offset else terms
        return F.slice(
            F.concat(F.array_repeat(F.lit(None).cast("string"), -offset), terms),
            1,
            size,
        )

    def get_context(offsets: range) -> Column:
        return F.array(*[F.col("_window")[f"at{offset}"] for offset in offsets]).cast(
            "array<string>"
        )

    windows = F.arrays_zip(
        *[
            shift_terms(offset).alias(f"at{offset}")
            for offset in range(-before, after + 1)
        ]
    )
    return (
        docs.withColumn("_terms", terms_of("text"))
        .select(*passthrough_cols, F.posexplode(windows).alias("position", "_window"))
        .select(
            *passthrough_cols,
            "position",
            F.col("_window.at0").alias("term"),
            get_context(range(-before, 0)).alias("before"),
            get_context(range(1, after + 1)).alias("after"),
        )
    )


def find_terms_in_context(
    docs: DataFrame, search_terms: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Return the rows of :func:`tokenize_in_context` whose ``term`` is in ``search_terms``, plus a few false positives.

    A downstream join must drop the false positives. Tokens are prefiltered map-side, and context is looked up only
    for those that pass. This all runs in one generated loop, so a row's term array is shared by its tokens and
    never copied or shuffled.
    """
    passthrough_cols = docs.drop("text").columns
    # posexplode_outer keeps the optimizer from tokenizing a second time just to test for an empty array.
    exploded = F.posexplode_outer("_terms").alias("position", "term")
    tokens = docs.withColumn("_terms", terms_of("text")).select(
        *passthrough_cols, "_terms", exploded
    )

    def get_context(offsets: range) -> Column:
        return F.array(
            *[F.get("_terms", F.col("position") + offset) for offset in offsets]
        ).cast("array<string>")

    return prefilter_by_keys(
        tokens.filter(F.col("term").isNotNull()), search_terms, "term"
    ).select(
        *passthrough_cols,
        "position",
        "term",
        get_context(range(-before, 0)).alias("before"),
        get_context(range(1, after + 1)).alias("after"),
    )


def filter_token_pattern(tokens: DataFrame, pattern: str = DROP_PATTERN) -> DataFrame:
    """Drop the tokens that contain a match for the regular expression ``pattern``."""
    return tokens.filter(~F.col("term").rlike(pattern))


def filter_stopwords(
    tokens: DataFrame,
    stopwords: Iterable[str] | DataFrame = STOP_WORDS,
    column: str = "term",
) -> DataFrame:
    """Drop the rows whose ``column`` equals a stop word, from a literal list or a DataFrame with a ``term`` column."""
    if isinstance(stopwords, DataFrame):
        stopword_keys = stopwords.select(F.col("term").alias(column))
        return lookup_join(tokens, stopword_keys, [column], "left_anti").select(
            *tokens.columns
        )
    return tokens.filter(~F.col(column).isin([word for word in stopwords if word]))


def count_filtered_tokens(
    lines: DataFrame, pattern: str = DROP_PATTERN, stopwords: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Count total tokens, tokens dropped by each filter, and retained tokens and distinct terms per file name."""
    term = F.col("term")
    tokens = lines.select("file_name", F.explode_outer(terms_of("text")).alias("term"))
    status = (
        F.when(term.rlike(pattern), "pattern")
        .when(term.isin(list(stopwords)), "stop")
        .when(term.isNotNull(), "kept")
    )
    counts = (
        tokens.groupBy("file_name", "term")
        .agg(F.count(term).alias("tf"))
        .withColumn("fate", status)
    )

    def count_tokens(target_status: str) -> Column:
        return F.sum(F.when(F.col("fate") == target_status, F.col("tf")).otherwise(0))

    return counts.groupBy("file_name").agg(
        F.sum("tf").alias("tokens"),
        count_tokens("pattern").alias("dropped_pattern"),
        count_tokens("stop").alias("dropped_stop"),
        count_tokens("kept").alias("kept"),
        F.count_if(F.col("fate") == "kept").alias("kept_terms"),
    )


def audit_doc_names(lines: DataFrame, suffix_length: int = SUFFIX_LENGTH) -> DataFrame:
    """Report each file's derived document name, and how many files and suffixes would merge into that document."""
    files = materialize(
        lines.groupBy("folder", "file_name")
        .agg(F.count_distinct("byte_offset").alias("lines"))
        .withColumn("doc", doc_name("file_name", suffix_length))
        .withColumn(
            "suffix",
            F.when(
                F.col("doc").isNotNull(), F.right("file_name", F.lit(suffix_length))
            ),
        )
    )
    docs = files.groupBy("doc").agg(
        F.count("*").alias("doc_files"),
        F.count_distinct("suffix").alias("doc_suffixes"),
    )
    return lookup_join(files, docs, ["doc"], "left").select(
        "folder", "file_name", "doc", "suffix", "lines", "doc_files", "doc_suffixes"
    )
