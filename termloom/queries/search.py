"""Queries that run the ``saved_searches`` of each kind in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import search
from termloom.operators.postings import term_frequency
from termloom.operators.tokens import tokenize
from termloom.queries.inputs import (
    CORPUS_CTES,
    corpus_docs,
    corpus_lines,
    corpus_terms,
    input_table,
    terms_sql,
)

SEARCH_TERMS_CTE = f"""
sought AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS size
    FROM (SELECT DISTINCT search_id, kind, unnest({terms_sql("wanted")}) AS term FROM saved_searches)
)"""

_LINE_POSITIONS_CTE = f"""
places AS (
    SELECT * EXCLUDE (words), unnest(words) AS term, unnest(range(len(words))) AS nth
    FROM (SELECT DISTINCT folder, file_name, byte_offset, {terms_sql("text")} AS words FROM corpus_lines)
),
doc_places AS (SELECT *, left(file_name, length(file_name) - 14) AS doc FROM places WHERE length(file_name) > 14)"""


def _searches(spark: SparkSession, tables: str, *kinds: str) -> DataFrame:
    return search.filter_by_kind(input_table(spark, tables, "saved_searches"), *kinds)


def boolean_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the documents that match each Boolean (AND, OR, NOT) search."""
    searches = _searches(spark, tables, "all", "any")
    postings = term_frequency(
        search.filter_to_search_terms(tokenize(corpus_docs(spark, tables)), searches)
    )
    return search.match_boolean(postings, searches)


BOOLEAN_MATCHES_SQL = f"""
WITH {CORPUS_CTES},{SEARCH_TERMS_CTE},
ruled_out AS (
    SELECT search_id, doc
    FROM (SELECT search_id, unnest({terms_sql("unwanted")}) AS term FROM saved_searches) JOIN postings USING (term)
)
SELECT search_id, doc, count(*) AS matched_terms, sum(tf)::BIGINT AS hits
FROM sought JOIN postings USING (term) ANTI JOIN ruled_out USING (search_id, doc)
GROUP BY search_id, kind, size, doc HAVING kind = 'any' OR (kind = 'all' AND count(*) = size)
"""


def phrase_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the documents that contain each saved phrase, with hit counts."""
    return search.match_phrases(
        corpus_docs(spark, tables), _searches(spark, tables, "phrase")
    )


PHRASE_MATCHES_SQL = f"""
WITH {_LINE_POSITIONS_CTE},
slots AS (
    SELECT search_id, len(words) AS size, unnest(words) AS term, unnest(range(len(words))) AS slot
    FROM (SELECT search_id, {terms_sql("wanted")} AS words FROM saved_searches WHERE kind = 'phrase')
),
hits AS (
    SELECT search_id, doc, folder, file_name, byte_offset FROM doc_places JOIN slots USING (term)
    GROUP BY search_id, size, doc, folder, file_name, byte_offset, nth - slot HAVING count(*) = size
)
SELECT search_id, doc, count(*) AS hits, count(DISTINCT (folder, file_name, byte_offset)) AS lines
FROM hits GROUP BY search_id, doc
"""


def proximity_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the documents that contain all terms of a search within a ten-token window, in any order."""
    return search.match_proximity(
        corpus_docs(spark, tables), _searches(spark, tables, "near")
    )


NEARBY_MATCHES_SQL = f"""
WITH {_LINE_POSITIONS_CTE},{SEARCH_TERMS_CTE},
found AS (SELECT * FROM doc_places JOIN sought USING (term) WHERE kind = 'near'),
nearest AS (
    SELECT search_id, size, doc, folder, file_name, byte_offset, a.nth AS start, min(b.nth) - a.nth + 1 AS reach
    FROM found a JOIN found b USING (search_id, size, doc, folder, file_name, byte_offset) WHERE b.nth >= a.nth
    GROUP BY search_id, size, doc, folder, file_name, byte_offset, a.nth, b.term
),
stretches AS (
    SELECT search_id, doc, folder, file_name, byte_offset, max(reach) AS span FROM nearest
    GROUP BY search_id, size, doc, folder, file_name, byte_offset, start HAVING count(*) = size AND span <= 10
)
SELECT search_id, doc, count(DISTINCT (folder, file_name, byte_offset)) AS lines, min(span)::INT AS min_span
FROM stretches GROUP BY search_id, doc
"""


def bm25_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 documents by BM25 for each free-text search. Postings are built only for search terms."""
    searches = _searches(spark, tables, "ranked")
    tokens = search.mask_non_search_terms(
        tokenize(corpus_docs(spark, tables)), searches
    )
    return search.rank_bm25(term_frequency(tokens), searches)


BM25_RANKING_SQL = f"""
WITH {CORPUS_CTES},{SEARCH_TERMS_CTE},
lengths AS (SELECT doc, sum(tf) / avg(sum(tf)) OVER () AS ratio FROM postings GROUP BY doc),
scores AS (
    SELECT search_id, doc,
           sum(ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * ratio))) AS score
    FROM sought JOIN postings USING (term) JOIN terms USING (term) JOIN lengths USING (doc), corpus
    WHERE kind = 'ranked' GROUP BY search_id, doc
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc))::INT AS rank,
       doc, score
FROM scores QUALIFY rank <= 20
"""


def keyword_in_context(spark: SparkSession, tables: str) -> DataFrame:
    """Build a concordance of search term occurrences, with positions and five tokens of context on each side."""
    return search.build_concordance(
        corpus_lines(spark, tables), _searches(spark, tables, "context")
    )


CONCORDANCE_SQL = f"""
WITH {_LINE_POSITIONS_CTE},{SEARCH_TERMS_CTE},
framed AS (
    SELECT *, string_agg(term, ' ') OVER (line ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS earlier,
           string_agg(term, ' ') OVER (line ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS later
    FROM places WINDOW line AS (PARTITION BY folder, file_name, byte_offset ORDER BY nth)
)
SELECT search_id, folder, file_name, byte_offset, nth::INT AS position, term,
       coalesce(earlier, '') AS left_context, coalesce(later, '') AS right_context
FROM framed JOIN sought USING (term) WHERE kind = 'context'
"""


def wildcard_term_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the index terms that match each wildcard search."""
    return search.expand_wildcards(
        corpus_terms(spark, tables), _searches(spark, tables, "wildcard")
    )


WILDCARD_MATCHES_SQL = f"""
WITH {CORPUS_CTES},{SEARCH_TERMS_CTE},
patterns AS (
    SELECT search_id, translate(regexp_replace(term, '([!%_])', '!\\1', 'g'), '*?', '%_') AS pattern
    FROM sought WHERE kind = 'wildcard'
)
SELECT DISTINCT search_id, term, df, cf FROM terms JOIN patterns ON term LIKE pattern ESCAPE '!'
"""


def spelling_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest up to three index terms as corrections for each out-of-vocabulary search term."""
    searches = input_table(spark, tables, "saved_searches").filter(
        ~F.col("kind").eqNullSafe("wildcard")
    )
    return search.suggest_spellings(corpus_terms(spark, tables), searches)


SPELLING_SUGGESTIONS_SQL = f"""
WITH {CORPUS_CTES},{SEARCH_TERMS_CTE},
misses AS (
    SELECT DISTINCT term AS miss FROM sought ANTI JOIN terms USING (term) WHERE kind IS DISTINCT FROM 'wildcard'
),
cuts AS (SELECT miss, unnest(range(length(miss) + 1)) AS cut FROM misses),
edits AS (
    SELECT miss, left(miss, cut) AS head, substr(miss, cut + 1 + removed) AS tail, added
    FROM cuts, (VALUES (0, 1), (1, 0), (1, 1)) AS kinds(removed, added) WHERE cut + removed <= length(miss)
),
candidates AS (
    SELECT DISTINCT miss, term AS suggestion, df
    FROM edits JOIN terms ON length(term) = length(head) + added + length(tail)
    WHERE starts_with(term, head) AND ends_with(term, tail)
)
SELECT miss, (row_number() OVER (PARTITION BY miss ORDER BY df DESC, suggestion))::INT AS rank, suggestion, df
FROM candidates QUALIFY rank <= 3
"""
