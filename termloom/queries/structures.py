"""Queries that build and store alternative index structures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import structures
from termloom.plans.workspace import materialize
from termloom.queries.inputs import (
    CORPUS_CTES,
    JobWorkspace,
    corpus_docs,
    corpus_postings,
    corpus_terms,
    document_postings,
    terms_sql,
)
from termloom.sources.tables import write_sharded_table, write_table


def term_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Write the flat postings to eight shards by term, each sorted by term and document, and return them."""
    postings = materialize(corpus_postings(spark, tables))
    return write_sharded_table(
        postings, JobWorkspace(spark, "postings").output, 8, ["term", "doc"]
    ).drop("shard")


POSTINGS_SQL = f"WITH {CORPUS_CTES} SELECT term, doc, tf FROM postings"


def term_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the sorted term dictionary, with consecutive term numbers and frequency statistics."""
    numbered_terms = structures.number_terms(materialize(corpus_terms(spark, tables)))
    dictionary = numbered_terms.select(
        "term", "term_no", "df", "cf", "avg_tf", "first_posting"
    )
    return write_table(
        dictionary.orderBy("term"), JobWorkspace(spark, "dictionary").output
    )


DICTIONARY_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_no, df, cf, avg_tf,
       (sum(df) OVER (ORDER BY term) - df)::BIGINT AS first_posting
FROM terms
"""


def balanced_term_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Return split keys that partition the sorted index into at most 16 ranges with similar posting counts."""
    return structures.split_term_ranges(corpus_terms(spark, tables), 16)


TERM_RANGES_SQL = f"""
WITH shares AS (SELECT *, first_posting * 16 // sum(df) OVER () AS share FROM ({DICTIONARY_SQL}))
SELECT (row_number() OVER (ORDER BY share) - 1)::INT AS range_no, min(term) AS first_term, max(term) AS last_term,
       count(*) AS terms, sum(df)::BIGINT AS postings
FROM shares GROUP BY share
"""


def positional_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return every term occurrence with its position in the document, sorted by term."""
    return write_table(
        structures.compute_term_positions(corpus_docs(spark, tables)),
        JobWorkspace(spark, "positions").output,
    )


POSITIONS_SQL = f"""
WITH {CORPUS_CTES},
lines AS (SELECT DISTINCT doc, folder, file_name, byte_offset, {terms_sql("text")} AS words FROM docs),
placed AS (
    SELECT doc, term, row_number() OVER (PARTITION BY doc ORDER BY folder, file_name, byte_offset, nth) - 1 AS position
    FROM (SELECT * EXCLUDE (words), unnest(words) AS term, unnest(range(len(words))) AS nth FROM lines)
)
SELECT doc, position, term, position - lag(position) OVER (PARTITION BY doc, term ORDER BY position) AS gap FROM placed
"""


def posting_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Write the document numbers and gap-encoded blocks of up to 128 postings, and return the blocks."""
    workspace = JobWorkspace(spark, "blocks")
    postings = materialize(document_postings(spark, tables))
    doc_numbers = write_table(
        structures.number_documents(postings), f"{workspace.path}/doc_numbers"
    )
    return write_table(
        structures.encode_posting_blocks(postings, doc_numbers), workspace.output
    )


POSTING_BLOCKS_SQL = f"""
WITH {CORPUS_CTES},
numbered AS (
    SELECT term, tf, dense_rank() OVER (ORDER BY doc) - 1 AS doc_no,
           (row_number() OVER (PARTITION BY term ORDER BY doc) - 1) // 128 AS block_no
    FROM postings
),
spaced AS (
    SELECT *, coalesce(doc_no - lag(doc_no) OVER (PARTITION BY term, block_no ORDER BY doc_no), 0) AS gap FROM numbered
)
SELECT term, block_no, min(doc_no) AS first_doc_no, max(doc_no) AS last_doc_no, max(tf) AS max_tf,
       list(gap ORDER BY doc_no) AS gaps, list(tf ORDER BY doc_no) AS tfs
FROM spaced GROUP BY term, block_no
"""


def folded_index(spark: SparkSession, tables: str) -> DataFrame:
    """Return term statistics after normalizing case and character width, with each term's original spellings."""
    return structures.compute_normalized_term_stats(corpus_postings(spark, tables))


def character_bigram_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return character bigram postings, which support word search in unsegmented text."""
    postings = structures.character_bigram_postings(corpus_docs(spark, tables))
    return write_table(postings, JobWorkspace(spark, "bigrams").output)


BIGRAM_POSTINGS_SQL = f"""
WITH {CORPUS_CTES},
starts AS (SELECT doc, term, unnest(range(1, greatest(length(term), 2))) AS start FROM tokens)
SELECT substr(term, start, 2) AS gram, doc, count(*) AS tf FROM starts GROUP BY gram, doc
"""


def prefix_completions(spark: SparkSession, tables: str) -> DataFrame:
    """Return autocomplete suggestions: the top ten terms by document frequency per prefix of up to three characters."""
    return structures.build_prefix_completions(corpus_terms(spark, tables))


PREFIX_COMPLETIONS_SQL = f"""
WITH {CORPUS_CTES},
prefixed AS (SELECT *, left(term, unnest(range(1, least(length(term), 3) + 1))) AS prefix FROM terms)
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY df DESC, cf DESC, term))::INT AS rank, term, df, cf
FROM prefixed QUALIFY rank <= 10
"""
