"""Queries that run a streaming job over all available rows of an input table and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs.stored_index import StoredIndex
from termloom.operators.cells import select_column_cells
from termloom.operators.search import filter_by_kind
from termloom.operators.tokens import select_indexable_lines
from termloom.plans.joins import lookup_join
from termloom.queries.indexing import LAST_CHANGES_CTE
from termloom.queries.inputs import (
    CORPUS_CTES,
    JobWorkspace,
    input_table,
    terms_sql,
    utc_sql,
)
from termloom.queries.keyed import last_writes_sql
from termloom.queries.search import SEARCH_TERMS_CTE
from termloom.sources.keyed_table import scan_keyed_table
from termloom.sources.tables import stream_table
from termloom.streaming import indexing, monitors
from termloom.streaming.runner import StreamRunner


def _stream(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    return stream_table(spark, f"{tables}/{table_name}.parquet", table_name)


def _runner(workspace: JobWorkspace) -> StreamRunner:
    return StreamRunner(f"{workspace.path}/checkpoint", workspace.quarantine.path)


def stream_inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update an index and a keyed table of averages; return each term's counts and average."""
    workspace = JobWorkspace(spark, "stream-index")
    index = StoredIndex(spark, workspace.output)
    indexing.index_lines(
        _stream(spark, tables, "corpus_lines"),
        _runner(workspace),
        index,
        workspace.table,
    )
    average_cells = select_column_cells(scan_keyed_table(spark, workspace.table))
    stored_averages = average_cells.select(
        F.col("row_key").alias("term"), F.col("value").alias("stored")
    )
    return (
        index.terms().select("term", "df", "cf").join(stored_averages, "term", "left")
    )


TERMS_WITH_AVERAGES_SQL = f"WITH {CORPUS_CTES} SELECT term, df, cf, printf('%.2f', avg_tf) AS stored FROM terms"


def stream_cell_writes(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert writes, including late and duplicate ones, into a keyed table (last write wins); return its cells."""
    workspace = JobWorkspace(spark, "stream-cells")
    indexing.apply_cell_writes(
        _stream(spark, tables, "cell_writes"), _runner(workspace), workspace.table
    )
    return scan_keyed_table(spark, workspace.table, with_writes=True)


LAST_WRITES_SQL = f"""
SELECT row_key, family, qualifier, value, write_id, {utc_sql("written_at")} AS written_at FROM {last_writes_sql()}
"""


def stream_document_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Apply document upserts and deletes that arrive in any order; return the postings with their change IDs."""
    workspace = JobWorkspace(spark, "stream-changes")
    index = StoredIndex(spark, workspace.output)
    indexing.apply_document_changes(
        _stream(spark, tables, "document_changes"), _runner(workspace), index
    )
    revisions = index.revisions().select("doc", "change_id")
    return lookup_join(index.postings(), revisions, ["doc"]).select(
        "term", "doc", "tf", "change_id"
    )


REVISED_POSTINGS_SQL = f"""
WITH {LAST_CHANGES_CTE}
SELECT term, doc, count(*) AS tf, change_id
FROM (SELECT doc, change_id, unnest({terms_sql("text")}) AS term FROM last_changes WHERE change_kind = 'put')
GROUP BY term, doc, change_id
"""


def stream_daily_top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequent terms per day by event time, including files that arrive up to a week late."""
    workspace = JobWorkspace(spark, "stream-top-terms")
    stop_words = input_table(spark, tables, "stop_words")
    monitors.track_daily_top_terms(
        _stream(spark, tables, "corpus_lines"),
        _runner(workspace),
        stop_words,
        workspace.output,
    )
    return monitors.read_daily_top_terms(spark, workspace.output)


DAILY_TOP_TERMS_SQL = f"""
WITH tokens AS (
    SELECT {utc_sql("modified_at")}::DATE AS day, unnest({terms_sql("text")}) AS term FROM corpus_lines
    WHERE {utc_sql("received_at")} <= {utc_sql("modified_at")} + INTERVAL 168 HOURS
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, term))::INT AS rank,
       term, count(*) AS occurrences
FROM tokens ANTI JOIN stop_words USING (term) GROUP BY day, term QUALIFY rank <= 20
"""


def stream_new_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return terms missing from ``term_cells``, with the arrival time and document of their first occurrence."""
    workspace = JobWorkspace(spark, "stream-new-terms")
    docs = select_indexable_lines(_stream(spark, tables, "corpus_lines"))
    monitors.track_new_terms(
        docs,
        _runner(workspace),
        input_table(spark, tables, "term_cells"),
        workspace.output,
    )
    return monitors.read_new_terms(spark, workspace.output)


NEW_TERMS_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, {utc_sql("min(received_at)")} AS first_seen, first(doc ORDER BY received_at, doc) AS first_doc
FROM tokens ANTI JOIN term_cells ON term = row_key GROUP BY term
"""


def stream_search_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return one alert per saved search and matching document, timestamped when the document first matched."""
    workspace = JobWorkspace(spark, "stream-alerts")
    docs = select_indexable_lines(_stream(spark, tables, "corpus_lines"))
    searches = filter_by_kind(
        input_table(spark, tables, "saved_searches"), "all", "any"
    )
    monitors.track_search_alerts(docs, _runner(workspace), searches, workspace.output)
    return monitors.read_search_alerts(spark, workspace.output)


SEARCH_ALERTS_SQL = f"""
WITH {CORPUS_CTES},{SEARCH_TERMS_CTE},
sightings AS (SELECT doc, term, {utc_sql("min(received_at)")} AS seen FROM tokens GROUP BY doc, term)
SELECT search_id, doc, CASE kind WHEN 'all' THEN max(seen) ELSE min(seen) END AS matched_at
FROM sought JOIN sightings USING (term)
GROUP BY search_id, kind, size, doc HAVING kind = 'any' OR (kind = 'all' AND count(*) = size)
"""


def stream_ingest_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Count the duplicate, late and invalid lines that would distort the index, per ingestion date."""
    workspace = JobWorkspace(spark, "stream-feed")
    monitors.track_feed_health(
        _stream(spark, tables, "corpus_lines"), _runner(workspace), workspace.output
    )
    return monitors.read_feed_health(spark, workspace.output)


FEED_HEALTH_SQL = f"""
SELECT {utc_sql("received_at")}::DATE AS day, count(*) AS lines, sum(copies - 1)::BIGINT AS repeats,
       count(DISTINCT (folder, file_name)) AS files,
       count(*) FILTER ({utc_sql("received_at")} > {utc_sql("modified_at")} + INTERVAL 24 HOURS) AS late_lines,
       count(*) FILTER (modified_at IS NULL) AS undated_lines,
       count(*) FILTER (coalesce(len({terms_sql("text")}), 0) = 0) AS blank_lines,
       count(*) FILTER (length(file_name) <= 14) AS unnamed_lines
FROM (SELECT *, count(*) AS copies FROM corpus_lines GROUP BY ALL) GROUP BY day
"""
