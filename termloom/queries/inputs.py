"""Shared query inputs, as DataFrames and as SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.postings import (
    count_documents,
    postings_by_document,
    term_frequency,
    term_statistics,
)
from termloom.operators.tokens import derive_doc_name, select_indexable_lines, tokenize
from termloom.plans.partitioning import repartition_text_scan
from termloom.plans.workspace import new_shared_path
from termloom.sources.keyed_table import replace_keyed_table
from termloom.sources.quarantine import Quarantine
from termloom.sources.tables import read_table


class JobWorkspace:
    """Unique output, table and quarantine paths for one query's job, under the shared directory."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = new_shared_path(spark, purpose)
        self.output = f"{self.path}/output"
        self.table = f"{self.path}/table"
        self.quarantine = Quarantine(f"{self.path}/quarantine")


def input_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table(spark, f"{tables}/{name}.parquet", name)


def corpus_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read all lines of the corpus."""
    return repartition_text_scan(input_table(spark, tables, "corpus_lines"))


def corpus_docs(
    spark: SparkSession, tables: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return the lines that belong to a document. Other lines are dropped, or sent to ``quarantine`` if provided."""
    lines = input_table(spark, tables, "corpus_lines")
    return repartition_text_scan(
        derive_doc_name(lines, quarantine=quarantine)
        if quarantine
        else select_indexable_lines(lines)
    )


def corpus_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Return ``(term, doc, tf)`` postings for the whole corpus."""
    return term_frequency(tokenize(corpus_docs(spark, tables)))


def document_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the same rows as :func:`corpus_postings`, partitioned for per-document processing."""
    return postings_by_document(corpus_docs(spark, tables))


def corpus_doc_count(spark: SparkSession, tables: str) -> int:
    """Count the documents that contain at least one term."""
    return count_documents(
        select_indexable_lines(input_table(spark, tables, "corpus_lines"))
    )


def corpus_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return ``(term, df, cf, avg_tf)`` statistics for the whole corpus."""
    return term_statistics(corpus_postings(spark, tables))


def job_with_keyed_table(
    spark: SparkSession, tables: str, purpose: str
) -> JobWorkspace:
    """Create a job workspace with a keyed table initialized from ``term_cells``."""
    workspace = JobWorkspace(spark, purpose)
    replace_keyed_table(input_table(spark, tables, "term_cells"), workspace.table)
    return workspace


def terms_sql(text_col: str) -> str:
    """Return a SQL expression that tokenizes a text column into a list of terms."""
    return rf"regexp_extract_all({text_col}, '[^ \t\n\r\f]+')"


def utc_sql(timestamp_expr: str) -> str:
    """Return a SQL expression that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


TERMS_CTE = """
terms AS (
    SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf, sum(tf)::DOUBLE / count(*) AS avg_tf FROM postings GROUP BY term
)"""

POSTINGS_CTES = f"""
tokens AS (SELECT * EXCLUDE (text), unnest({terms_sql("text")}) AS term FROM docs),
postings AS (SELECT term, doc, count(*) AS tf FROM tokens GROUP BY term, doc),{TERMS_CTE}"""

# Defines the docs, tokens, postings, terms and corpus CTEs. corpus.n counts documents with at least one term.
CORPUS_CTES = f"""
docs AS (
    SELECT *, left(file_name, length(file_name) - 14) AS doc FROM corpus_lines WHERE length(file_name) > 14
),{POSTINGS_CTES},
corpus AS (SELECT count(DISTINCT doc) AS n FROM postings)"""

INDEX_LINES_CTE = """
index_lines AS (
    SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf, printf('%.2f', sum(tf)::DOUBLE / count(*)) AS average,
           term || chr(9) || average || ',' || chr(9) || string_agg(doc || ':' || tf || ';', '' ORDER BY doc) AS line
    FROM postings GROUP BY term
)"""
