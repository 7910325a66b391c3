"""Execute a table of search queries in a single batch.

``searches`` has the columns ``search_id``, ``kind``, ``wanted`` and ``unwanted``. Every search is an
equi-join between the search terms and the index or the text, so the cost scales with the number of matches
rather than with searches times documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.text import terms_of, wildcard_regex
from termloom.operators.tokens import (
    LINE_KEY,
    find_terms_in_context,
    tokenize_in_context,
)
from termloom.operators.weights import by_score
from termloom.plans.joins import lookup_join
from termloom.plans.ordering import top_per_group
from termloom.plans.workspace import materialize


def filter_by_kind(searches: DataFrame, *kinds: str) -> DataFrame:
    """Return the searches of the given kinds."""
    return searches.filter(F.col("kind").isin(*kinds))


def explode_search_terms(searches: DataFrame, column: str = "wanted") -> DataFrame:
    """Return ``(search_id, kind, size, term)`` for each distinct term of each search; ``size`` is their count."""
    terms = F.array_distinct(terms_of(column))
    tokenized = searches.select(
        "search_id", "kind", F.array_size(terms).alias("size"), terms.alias("terms")
    )
    return tokenized.withColumn("term", F.explode("terms")).drop("terms")


def min_required_matches() -> Column:
    """Return how many search terms a document must contain: all of them for kind ``all``, otherwise one."""
    return F.when(F.col("kind") == "all", F.col("size")).otherwise(1)


def filter_to_search_terms(tokens: DataFrame, searches: DataFrame) -> DataFrame:
    """Keep the tokens or postings whose term appears in any search. Filtering tokens avoids most of the shuffle."""
    return lookup_join(
        tokens, _extract_all_search_terms(searches), ["term"], "left_semi"
    )


def mask_non_search_terms(tokens: DataFrame, searches: DataFrame) -> DataFrame:
    """Like :func:`filter_to_search_terms`, but keep the other tokens with a null term to preserve document lengths."""
    search_terms = (
        _extract_all_search_terms(searches)
        .distinct()
        .withColumn("sought", F.col("term"))
    )
    return (
        lookup_join(tokens, search_terms, ["term"], "left")
        .drop("term")
        .withColumnRenamed("sought", "term")
    )


def _extract_all_search_terms(searches: DataFrame) -> DataFrame:
    return searches.select(
        F.explode(terms_of(F.concat_ws(" ", "wanted", "unwanted"))).alias("term")
    )


def match_boolean(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the documents that contain all (or any) of a search's ``wanted`` terms and no ``unwanted`` terms."""
    included = explode_search_terms(searches).select(
        "search_id", "term", min_required_matches().alias("needed")
    )
    excluded = explode_search_terms(searches, "unwanted").select(
        "search_id", "term", F.lit(None).alias("needed")
    )
    term_matches = lookup_join(postings, included.unionByName(excluded), ["term"])
    matches = term_matches.groupBy("search_id", "doc").agg(
        F.count("*").alias("matched_terms"),
        F.sum("tf").alias("hits"),
        F.max("needed").alias("needed"),
        F.bool_or(F.col("needed").isNull()).alias("ruled_out"),
    )
    return matches.filter(
        ~F.col("ruled_out") & (F.col("matched_terms") >= F.col("needed"))
    ).drop("needed", "ruled_out")


def match_phrases(docs: DataFrame, searches: DataFrame) -> DataFrame:
    """Count exact phrase matches within a line, and the matching lines, per search and document.

    A phrase is matched by its bigrams, which are far more selective than single terms. Bigram matches are
    grouped by the implied start position of the phrase, and a position where every bigram matches is a hit.
    Duplicate lines count once.
    """
    bigrams = tokenize_in_context(
        searches.select(
            "search_id",
            F.array_size(terms_of("wanted")).alias("size"),
            F.col("wanted").alias("text"),
        ),
        after=1,
    ).select(
        "search_id",
        "size",
        F.col("position").alias("slot"),
        "term",
        F.col("after")[0].alias("following"),
    )
    bigrams = bigrams.filter(F.col("following").isNotNull() | (F.col("size") == 1))
    matches = (
        lookup_join(
            find_terms_in_context(
                docs.select("doc", *LINE_KEY, "text"), bigrams, after=1
            ),
            bigrams,
            ["term"],
        )
        .filter(F.col("following").isNull() | (F.col("following") == F.col("after")[0]))
        .withColumn("start", F.col("position") - F.col("slot"))
    )
    starts = matches.groupBy("search_id", "size", "doc", *LINE_KEY, "start").agg(
        F.count_distinct("slot").alias("votes")
    )
    hits = starts.filter(F.col("votes") == F.greatest(F.col("size") - 1, F.lit(1)))
    return hits.groupBy("search_id", "doc").agg(
        F.count("*").alias("hits"), F.count_distinct(*LINE_KEY).alias("lines")
    )


def match_proximity(
    docs: DataFrame, searches: DataFrame, max_span: int = 10
) -> DataFrame:
    """Count the lines with all ``wanted`` terms within ``max_span`` tokens, per search and document.

    Also returns the minimum span. Each occurrence uses a lookahead window frame of at most ``max_span`` rows.
    Duplicate lines count once.
    """
    tokens = docs.select(
        "doc", *LINE_KEY, F.posexplode(terms_of("text")).alias("position", "term")
    )
    matches = lookup_join(
        tokens, explode_search_terms(searches).drop("kind"), ["term"]
    ).distinct()
    line_window = Window.partitionBy("search_id", *LINE_KEY).orderBy("position")
    lookahead = F.collect_list(F.struct("position", "term")).over(
        line_window.rangeBetween(0, max_span - 1)
    )
    frame_terms = F.array_distinct("ahead.term")
    # The span ends at the first position where every search term has occurred.
    end = F.get(
        "ahead.position",
        (F.array_position("ahead.term", F.element_at(frame_terms, -1)) - 1).cast("int"),
    )
    spans = matches.withColumn("ahead", lookahead).filter(
        F.array_size(frame_terms) == F.col("size")
    )
    return spans.groupBy("search_id", "doc").agg(
        F.count_distinct(*LINE_KEY).alias("lines"),
        F.min(end - F.col("position") + 1).alias("min_span"),
    )


def rank_bm25(
    postings: DataFrame,
    searches: DataFrame,
    limit: int = 20,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top ``limit`` documents for each search by Okapi BM25 score.

    ``postings`` may be the full index, but it is cheaper to build them from :func:`mask_non_search_terms` output.
    """
    postings = materialize(postings)
    term_postings = postings.filter(F.col("term").isNotNull())
    doc_lengths = materialize(postings.groupBy("doc").agg(F.sum("tf").alias("length")))
    doc_count, mean_length = doc_lengths.agg(F.count("*"), F.avg("length")).first()
    df, tf = F.count("*"), F.col("tf")
    term_idf = term_postings.groupBy("term").agg(
        F.log(1 + (doc_count - df + 0.5) / (df + 0.5)).alias("idf")
    )
    weighted_terms = (
        explode_search_terms(searches)
        .join(term_idf, "term")
        .select("search_id", "term", "idf")
    )
    saturation = (k1 + 1) * tf / (tf + k1 * (1 - b + b * F.col("length") / mean_length))
    scores = (
        lookup_join(
            lookup_join(term_postings, doc_lengths, ["doc"]), weighted_terms, ["term"]
        )
        .groupBy("search_id", "doc")
        .agg(F.sum(F.col("idf") * saturation).alias("score"))
    )
    top_docs = top_per_group(scores, ["search_id"], [by_score("score"), "doc"], limit)
    return top_docs.select("search_id", "rank", "doc", "score")


def build_concordance(
    lines: DataFrame, searches: DataFrame, width: int = 5
) -> DataFrame:
    """Return each search term occurrence with its position and up to ``width`` terms on either side in its line."""
    search_terms = explode_search_terms(searches)
    tokens = find_terms_in_context(
        lines.select(*LINE_KEY, "text"), search_terms, before=width, after=width
    )
    matches = lookup_join(tokens, search_terms, ["term"]).select(
        "search_id",
        *LINE_KEY,
        "position",
        "term",
        F.array_join("before", " ").alias("left_context"),
        F.array_join("after", " ").alias("right_context"),
    )
    return matches.distinct()


def expand_wildcards(terms: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the terms that match any of a search's ``*`` and ``?`` patterns, with their statistics.

    A pattern is evaluated only against terms that contain its anchor, the first two code points of its
    longest literal substring. A pattern without literals has an empty anchor, which every term contains.
    """
    parts = F.transform(
        F.split("term", "[*?]"),
        lambda literal: F.struct(F.length(literal), literal.alias("run")),
    )
    patterns = explode_search_terms(searches).select(
        "search_id",
        F.left(F.array_max(parts)["run"], F.lit(2)).alias("anchor"),
        wildcard_regex("term").alias("regex"),
    )
    chars, bigrams = (
        F.regexp_extract_all("term", F.lit(regex), 1)
        for regex in ("(?s)(.)", "(?s)(?=(..)).")
    )
    anchored = terms.withColumn(
        "anchor",
        F.explode(F.array_distinct(F.concat(F.array(F.lit("")), chars, bigrams))),
    )
    matches = lookup_join(anchored, patterns, ["anchor"]).filter(
        F.regexp_like("term", F.col("regex"))
    )
    return matches.select("search_id", "term", "df", "cf").distinct()


def suggest_spellings(
    terms: DataFrame, searches: DataFrame, limit: int = 3
) -> DataFrame:
    """For each out-of-vocabulary search term, return the top ``limit`` terms by ``df`` at edit distance 1.

    Two words are one edit apart only if deleting at most one code point from each makes them equal, so
    candidates come from an equi-join on those deletion variants (the symmetric delete algorithm).
    """

    def with_deletions(words: DataFrame, column: str) -> DataFrame:
        # Deleting one position past the end yields the unchanged word.
        exploded = words.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.length(column) + 1))
        )
        return exploded.select(
            *words.columns,
            F.xxhash64(F.overlay(column, F.lit(""), "cut", 1)).alias("deletion"),
        )

    terms = materialize(terms.select("term", "df"))
    search_terms = explode_search_terms(searches).select("term").distinct()
    known_terms = terms.join(search_terms, "term", "left_semi")
    unknown_terms = materialize(
        search_terms.join(known_terms, "term", "left_anti").withColumnRenamed(
            "term", "miss"
        )
    )
    length_range = F.sequence(F.length("miss") - 1, F.length("miss") + 1)
    lengths = unknown_terms.select(F.explode(length_range).alias("length")).distinct()
    similar_length = lookup_join(
        terms.withColumn("length", F.length("term")), lengths, ["length"], "left_semi"
    )
    candidates = (
        lookup_join(
            with_deletions(similar_length, "term"),
            with_deletions(unknown_terms, "miss"),
            ["deletion"],
        )
        .select("miss", F.col("term").alias("suggestion"), "df")
        .distinct()
        .filter(F.levenshtein("miss", "suggestion") == 1)
    )
    top_suggestions = top_per_group(
        candidates, ["miss"], [F.desc("df"), "suggestion"], limit
    )
    return top_suggestions.select("miss", "rank", "suggestion", "df")
