"""Queries that run each indexing step individually on the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.layouts import render_template, record_key
from termloom.operators import arrangement, postings, reports, tokens
from termloom.operators.vocabulary import with_token_share
from termloom.plans.workspace import materialize
from termloom.queries.indexing import (
    DEFAULT_DROP_PATTERN_SQL,
    DEFAULT_STOP_WORD_SQL,
    REPORT_RECORD_SQL,
    TOTALS_LINE_SQL,
)
from termloom.queries.inputs import (
    CORPUS_CTES,
    INDEX_LINES_CTE,
    JobWorkspace,
    corpus_docs,
    corpus_lines,
    corpus_postings,
    corpus_terms,
    input_table,
    terms_sql,
)
from termloom.sources import text_output


def document_name_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the file-to-document mapping before indexing, including name collisions and names that are too short."""
    return tokens.audit_doc_names(input_table(spark, tables, "corpus_lines"))


FILE_NAME_AUDIT_SQL = """
WITH files AS (
    SELECT folder, file_name,
           CASE WHEN length(file_name) > 14 THEN left(file_name, length(file_name) - 14) END AS doc,
           CASE WHEN length(file_name) > 14 THEN right(file_name, 14) END AS suffix,
           count(DISTINCT byte_offset) AS lines
    FROM corpus_lines GROUP BY folder, file_name
)
SELECT folder, file_name, doc, suffix, lines, doc_files, doc_suffixes
FROM files LEFT JOIN (
    SELECT doc, count(*) AS doc_files, count(DISTINCT suffix) AS doc_suffixes FROM files GROUP BY doc
) USING (doc)
"""


def derive_doc_name(spark: SparkSession, tables: str) -> DataFrame:
    """Return each line with its document name, quarantining lines whose file name is too short."""
    return corpus_docs(spark, tables, JobWorkspace(spark, "names").quarantine).select(
        "doc", "text"
    )


NAMED_LINES_SQL = f"WITH {CORPUS_CTES} SELECT doc, text FROM docs"


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize the corpus into one row per term occurrence."""
    return tokens.tokenize(corpus_docs(spark, tables).select("doc", "text"))


TOKENS_SQL = f"WITH {CORPUS_CTES} SELECT doc, term FROM tokens"


def filter_token_pattern(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out tokens that start with an ASCII letter or digit."""
    return tokens.filter_token_pattern(tokenize(spark, tables))


TOKENS_PASSING_PATTERN_SQL = f"{TOKENS_SQL} WHERE NOT {DEFAULT_DROP_PATTERN_SQL}"


def filter_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out tokens in the default stop word list."""
    return tokens.filter_stopwords(tokenize(spark, tables))


TOKENS_WITHOUT_STOP_WORDS_SQL = f"{TOKENS_SQL} WHERE NOT {DEFAULT_STOP_WORD_SQL}"


def token_filter_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count total tokens and tokens removed by the two default filters, grouped by file name."""
    return tokens.count_filtered_tokens(corpus_lines(spark, tables))


FILTER_COUNTS_SQL = f"""
WITH tokens AS (
    SELECT *, {DEFAULT_DROP_PATTERN_SQL} AS by_pattern, {DEFAULT_STOP_WORD_SQL} AS by_list
    FROM (SELECT file_name, unnest({terms_sql("text")}) AS term FROM corpus_lines)
)
SELECT file_name, count(term) AS tokens,
       count(term) FILTER (by_pattern) AS dropped_pattern, count(term) FILTER (by_list) AS dropped_stop,
       count(term) FILTER (NOT by_pattern AND NOT by_list) AS kept,
       count(DISTINCT term) FILTER (NOT by_pattern AND NOT by_list) AS kept_terms
FROM (SELECT DISTINCT file_name FROM corpus_lines) LEFT JOIN tokens USING (file_name)
GROUP BY file_name
"""


def index_with_stop_list(spark: SparkSession, tables: str) -> DataFrame:
    """Compute term statistics, excluding terms in the punctuation, particles and latin lists of ``stop_words``."""
    stop_words = input_table(spark, tables, "stop_words").filter(
        F.col("list_name").isin("punctuation", "particles", "latin")
    )
    filtered_tokens = tokens.filter_stopwords(tokenize(spark, tables), stop_words)
    return with_token_share(
        postings.term_statistics(postings.term_frequency(filtered_tokens))
    )


TERMS_NOT_IN_STOP_LISTS_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, df, cf, avg_tf, cf / sum(cf) OVER () AS token_share
FROM terms ANTI JOIN (FROM stop_words WHERE list_name IN ('punctuation', 'particles', 'latin')) USING (term)
"""


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Count the documents that contain each term."""
    return postings.document_frequency(corpus_postings(spark, tables))


DOCUMENT_FREQUENCY_SQL = f"WITH {CORPUS_CTES} SELECT term, df FROM terms"


def collection_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Count each term's occurrences in the whole corpus."""
    return postings.collection_frequency(
        tokenize(spark, tables).withColumn("tf", F.lit(1))
    )


COLLECTION_FREQUENCY_SQL = f"WITH {CORPUS_CTES} SELECT term, cf FROM terms"


def average_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each term's unrounded average frequency across the documents that contain it."""
    return postings.average_frequency(corpus_postings(spark, tables))


AVERAGE_FREQUENCY_SQL = f"WITH {CORPUS_CTES} SELECT term, avg_tf FROM terms"


def posting_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Build the inverted index as typed columns, with each term's frequencies and sorted posting list."""
    return postings.build_posting_lists(corpus_postings(spark, tables))


POSTING_LISTS_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, df, cf, avg_tf, list(struct_pack(doc, tf) ORDER BY doc) AS postings
FROM postings JOIN terms USING (term) GROUP BY term, df, cf, avg_tf
"""


def render_index_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Render a compact index line for each term."""
    return reports.render_index_lines(corpus_postings(spark, tables))


INDEX_LINES_SQL = (
    f"WITH {CORPUS_CTES},{INDEX_LINES_CTE} SELECT term, line FROM index_lines"
)


def render_posting_report(spark: SparkSession, tables: str) -> DataFrame:
    """Render a multi-line report record for each term."""
    return reports.render_posting_report(corpus_postings(spark, tables))


REPORT_RECORDS_SQL = f"WITH {CORPUS_CTES} SELECT term, {REPORT_RECORD_SQL} AS line FROM postings GROUP BY term"


def render_posting_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Render a one-line totals record for each term."""
    return reports.render_posting_totals(corpus_postings(spark, tables))


TOTALS_LINES_SQL = f"WITH {CORPUS_CTES} SELECT term, {TOTALS_LINE_SQL} AS line FROM postings GROUP BY term"


def _vocabulary_lines(spark: SparkSession, tables: str) -> DataFrame:
    line = render_template(
        "{term}\t{df}\t{cf}", term=F.col("term"), df=F.col("df"), cf=F.col("cf")
    )
    return corpus_terms(spark, tables).select("term", line.alias("line"))


def write_text_output(spark: SparkSession, tables: str) -> DataFrame:
    """Write the vocabulary as unquoted lines of term, df and cf, and read the output back."""
    workspace = JobWorkspace(spark, "vocabulary")
    text_output.write_text_output(_vocabulary_lines(spark, tables), workspace.output)
    return text_output.read_text_output(spark, workspace.output)


VOCABULARY_LINES_SQL = (
    f"WITH {CORPUS_CTES} SELECT concat_ws(chr(9), term, df, cf) AS line FROM terms"
)


def sort_by_term(spark: SparkSession, tables: str) -> DataFrame:
    """Write the vocabulary in byte order, and return each term's global line number across the output files."""
    workspace = JobWorkspace(spark, "sorted")
    text_output.write_text_output(
        arrangement.sort_by_term(materialize(_vocabulary_lines(spark, tables))),
        workspace.output,
    )
    return text_output.read_numbered_output(spark, workspace.output).select(
        record_key("line").alias("term"), "position"
    )


TERM_POSITIONS_SQL = f"WITH {CORPUS_CTES} SELECT term, row_number() OVER (ORDER BY term) AS position FROM terms"


def shard_by_term(spark: SparkSession, tables: str) -> DataFrame:
    """Write the vocabulary as eight sorted shards, and return each term's shard and line number within that shard."""
    workspace = JobWorkspace(spark, "shards")
    text_output.write_text_output(
        arrangement.shard_by_term(_vocabulary_lines(spark, tables), 8), workspace.output
    )
    lines = text_output.read_numbered_output(spark, workspace.output, per_shard=True)
    return lines.select(record_key("line").alias("term"), "shard", "position")
