"""Queries for vocabulary statistics and term weighting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.layouts import render_template
from termloom.functions.numbers import double_text
from termloom.operators import phrases, vocabulary, weights
from termloom.plans.workspace import materialize
from termloom.queries.inputs import (
    CORPUS_CTES,
    JobWorkspace,
    corpus_doc_count,
    corpus_docs,
    corpus_lines,
    corpus_postings,
    corpus_terms,
    document_postings,
    input_table,
    terms_sql,
    utc_sql,
)
from termloom.sources.text_output import write_text_output

_SCORES_CTE = """
scores AS (SELECT doc, term, tf, tf * ln(n / df) AS score FROM postings JOIN terms USING (term), corpus WHERE df < n)"""

# One row per token, with its line number and position within the line.
_TOKEN_POSITIONS_CTE = f"""
places AS (
    SELECT line_no, file_name, unnest(words) AS term, unnest(range(len(words))) AS nth
    FROM (SELECT row_number() OVER () AS line_no, file_name, {terms_sql("text")} AS words FROM corpus_lines)
)"""


def document_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's L2-normalized TF-IDF vector, with one row per term."""
    vectors = weights.unit_vectors(
        document_postings(spark, tables), corpus_doc_count(spark, tables)
    )
    return vectors.select("doc", "term", "tf", "weight")


UNIT_VECTORS_SQL = f"""
WITH {CORPUS_CTES},{_SCORES_CTE}
SELECT doc, term, tf, score / sqrt(sum(score * score) OVER (PARTITION BY doc)) AS weight FROM scores
"""


def document_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 terms by TF-IDF for each document."""
    return weights.top_document_terms(
        document_postings(spark, tables), corpus_doc_count(spark, tables)
    )


DOCUMENT_KEYWORDS_SQL = f"""
WITH {CORPUS_CTES},{_SCORES_CTE}
SELECT doc, (row_number() OVER (PARTITION BY doc ORDER BY round(score, 6) DESC, term))::INT AS rank, term, tf, score
FROM scores QUALIFY rank <= 10
"""


def author_tf_idf(spark: SparkSession, tables: str) -> DataFrame:
    """Compute TF-IDF per author and term, using the author's term frequency and the corpus-wide IDF."""
    catalog = input_table(spark, tables, "doc_catalog")
    return weights.weigh_author_terms(
        document_postings(spark, tables), corpus_doc_count(spark, tables), catalog
    )


AUTHOR_WEIGHTS_SQL = f"""
WITH {CORPUS_CTES}
SELECT author, term, count(*) AS author_docs, sum(tf)::BIGINT AS author_tf, df, sum(tf) * ln(n / df) AS score
FROM postings JOIN doc_catalog USING (doc) JOIN terms USING (term), corpus
WHERE author IS NOT NULL GROUP BY author, term, df, n
"""


def genre_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 50 most discriminative terms for each genre, ranked by chi-square score."""
    return weights.top_genre_terms(
        document_postings(spark, tables), input_table(spark, tables, "doc_catalog")
    )


GENRE_KEYWORDS_SQL = f"""
WITH {CORPUS_CTES},
labelled AS (SELECT term, doc, genre FROM postings JOIN doc_catalog USING (doc) WHERE genre IS NOT NULL),
genres AS (
    SELECT genre, count(DISTINCT doc) AS size, sum(count(DISTINCT doc)) OVER () AS n FROM labelled GROUP BY genre
),
counted AS (
    SELECT genre, term, count(*) AS a, sum(count(*)) OVER (PARTITION BY term) - count(*) AS b
    FROM labelled GROUP BY genre, term
),
tabled AS (SELECT *, size - a AS c, n - size - b AS d FROM counted JOIN genres USING (genre)),
scored AS (
    SELECT *, n * pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
    FROM tabled WHERE a * d > b * c
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY round(chi_square, 6) DESC, term))::INT AS rank,
       term, a AS docs_inside, b::BIGINT AS docs_outside, chi_square
FROM scored QUALIFY rank <= 50
"""


def terms_by_average_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Write the vocabulary as text, sorted by descending average term frequency, and return the ranked terms."""
    ranked = materialize(
        vocabulary.rank_by_average(materialize(corpus_terms(spark, tables)))
    )
    line = render_template(
        "{term}\t{average}", term=F.col("term"), average=double_text(F.col("avg_tf"))
    )
    write_text_output(
        ranked.orderBy("position").select(line.alias("line")),
        JobWorkspace(spark, "ranking").output,
    )
    return ranked


AVERAGE_RANKING_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, df, cf, avg_tf, row_number() OVER (ORDER BY avg_tf DESC, term) AS position FROM terms
"""


def bursty_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Measure burstiness (concentration in few documents) to separate names and topical terms from common words."""
    return vocabulary.measure_burstiness(
        corpus_postings(spark, tables), corpus_doc_count(spark, tables)
    )


BURSTINESS_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, df, cf, max(tf) AS max_tf, first(doc ORDER BY tf DESC, doc) AS peak_doc,
       n * (1 - exp(-cf / n)) AS expected_df, expected_df / df AS burstiness
FROM postings JOIN terms USING (term), corpus GROUP BY term, df, cf, n
"""


def frequency_spectrum(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the rank-frequency curve, with the postings and token share retained at each pruning threshold."""
    return vocabulary.rank_frequency_curve(corpus_terms(spark, tables))


SPECTRUM_SQL = f"""
WITH {CORPUS_CTES}
SELECT cf, count(*) AS terms, (sum(count(*)) OVER w - count(*) + 1)::BIGINT AS first_rank,
       (sum(sum(df)) OVER w)::BIGINT AS postings_kept, sum(sum(cf)) OVER w / sum(sum(cf)) OVER () AS token_share_kept
FROM terms GROUP BY cf WINDOW w AS (ORDER BY cf DESC)
"""


def vocabulary_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily and cumulative counts of tokens, new terms and new postings."""
    return vocabulary.daily_growth(corpus_docs(spark, tables))


DAILY_GROWTH_SQL = f"""
WITH {CORPUS_CTES},
marked AS (
    SELECT {utc_sql("received_at")}::DATE AS day,
           row_number() OVER (PARTITION BY term ORDER BY received_at) = 1 AS new_term,
           row_number() OVER (PARTITION BY term, doc ORDER BY received_at) = 1 AS new_posting
    FROM tokens
),
days AS (
    SELECT day, count(*) AS tokens, count(*) FILTER (new_term) AS new_terms,
           count(*) FILTER (new_posting) AS new_postings
    FROM marked GROUP BY day
)
SELECT *, (sum(tokens) OVER w)::BIGINT AS total_tokens, (sum(new_terms) OVER w)::BIGINT AS total_terms,
       (sum(new_postings) OVER w)::BIGINT AS total_postings
FROM days WINDOW w AS (ORDER BY day)
"""


def stop_word_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Return terms found in at least 20% of documents, with each term's share of postings and stop list count."""
    stop_words = input_table(spark, tables, "stop_words")
    return vocabulary.propose_stop_words(
        corpus_terms(spark, tables), corpus_doc_count(spark, tables), stop_words
    )


STOP_WORD_CANDIDATES_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, df, cf, df / n AS doc_share, df / (SELECT count(*) FROM postings) AS posting_share,
       (SELECT count(DISTINCT list_name) FROM stop_words s WHERE s.term = terms.term) AS lists
FROM terms, corpus WHERE 5 * df >= n
"""


def catalog_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up corpus and index size by genre and author, with subtotals and a grand total."""
    return vocabulary.roll_up_catalog(
        corpus_postings(spark, tables), input_table(spark, tables, "doc_catalog")
    )


CATALOG_ROLLUP_SQL = f"""
WITH {CORPUS_CTES},
labelled AS (SELECT genre, author, term, doc, tf FROM postings LEFT JOIN doc_catalog USING (doc)),
levels AS (
    SELECT 'author' AS level, * FROM labelled
    UNION ALL SELECT 'genre', genre, NULL, term, doc, tf FROM labelled
    UNION ALL SELECT 'all', NULL, NULL, term, doc, tf FROM labelled
)
SELECT level, genre, author, count(DISTINCT doc) AS docs, sum(tf)::BIGINT AS tokens, count(*) AS postings,
       count(DISTINCT term) AS terms, count(*) FILTER (cf = 1) AS single_terms
FROM (SELECT *, sum(tf) OVER (PARTITION BY level, genre, author, term) AS cf FROM levels)
GROUP BY level, genre, author
"""


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Find bigram collocations as candidates for compound index terms."""
    return phrases.find_collocations(corpus_lines(spark, tables))


COLLOCATIONS_SQL = f"""
WITH {_TOKEN_POSITIONS_CTE},
pairs AS (
    SELECT first_term, second_term, count(*) AS pair_count
    FROM (SELECT term AS first_term, lead(term) OVER (PARTITION BY line_no ORDER BY nth) AS second_term FROM places)
    WHERE second_term IS NOT NULL GROUP BY first_term, second_term
)
SELECT *, (sum(pair_count) OVER (PARTITION BY first_term))::BIGINT AS first_count,
       (sum(pair_count) OVER (PARTITION BY second_term))::BIGINT AS second_count,
       pair_count * sum(pair_count) OVER () / (first_count * second_count) AS lift
FROM pairs QUALIFY pair_count >= 5
"""


def term_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Return each term's top 10 co-occurring terms within five tokens on either side."""
    return phrases.top_neighbours(
        corpus_lines(spark, tables), input_table(spark, tables, "stop_words")
    )


TOP_NEIGHBOURS_SQL = f"""
WITH {_TOKEN_POSITIONS_CTE},
kept AS MATERIALIZED (SELECT * FROM places ANTI JOIN stop_words USING (term)),
reach AS (SELECT line_no, term, nth + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS nth FROM kept),
pairs AS (
    SELECT a.term, b.term AS neighbour, count(*) AS together
    FROM reach a JOIN kept b USING (line_no, nth) WHERE a.term <> b.term GROUP BY a.term, b.term
)
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY together DESC, neighbour))::INT AS rank, neighbour, together
FROM pairs QUALIFY rank <= 10
"""


def recurring_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Find all n-grams of two to eight terms that occur in at least five documents, and flag the maximal ones."""
    return phrases.find_recurring_phrases(corpus_docs(spark, tables))


RECURRING_PHRASES_SQL = f"""
WITH {_TOKEN_POSITIONS_CTE},
onward AS (
    SELECT left(file_name, length(file_name) - 14) AS doc,
           list(term) OVER (PARTITION BY line_no ORDER BY nth ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM places WHERE length(file_name) > 14
),
recurring AS (
    SELECT array_to_string(words[1:terms], ' ') AS phrase, terms::INT AS terms,
           count(DISTINCT doc) AS df, count(*) AS cf
    FROM (SELECT *, unnest(range(2, len(words) + 1)) AS terms FROM onward) GROUP BY ALL HAVING df >= 5
),
extended AS (
    SELECT unnest([regexp_replace(phrase, '^[^ ]+ ', ''), regexp_replace(phrase, ' [^ ]+$', '')]) FROM recurring
)
SELECT *, phrase NOT IN (FROM extended) AS maximal FROM recurring
"""
