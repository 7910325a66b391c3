"""Queries that load, validate and merge the archived text output of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.layouts import INDEX_LINES
from termloom.jobs.indexing import write_index_text
from termloom.operators import archives
from termloom.queries.inputs import INDEX_LINES_CTE, JobWorkspace, input_table
from termloom.sources.tables import write_table
from termloom.sources.text_output import read_text_output

_ARCHIVE_CTES = r"""
lines AS (
    SELECT *, coalesce(regexp_full_match(line, '[^\t]+\t[0-9]+\.[0-9]{2},\t([^\t:;]+:[0-9]{1,9};)+'), false) AS ok,
           split_part(line, chr(9), 1) AS term,
           regexp_extract_all(split_part(line, chr(9), 3), '([^:;]+):([0-9]+);', 1) AS docs,
           regexp_extract_all(split_part(line, chr(9), 3), '([^:;]+):([0-9]{1,9});', 2)::BIGINT[] AS tfs
    FROM (SELECT DISTINCT * FROM archived_index)
),
run_postings AS (
    SELECT run_id, term, doc, sum(tf)::BIGINT AS tf
    FROM (SELECT run_id, term, unnest(docs) AS doc, unnest(tfs) AS tf FROM lines WHERE ok) GROUP BY run_id, term, doc
)"""


def load_index_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load archived index text into a postings table, quarantining malformed lines."""
    job = JobWorkspace(spark, "loaded-index")
    postings = archives.parse_index_lines(
        input_table(spark, tables, "archived_index"), job.quarantine
    )
    return write_table(postings, job.output)


ARCHIVED_POSTINGS_SQL = f"WITH {_ARCHIVE_CTES} SELECT * FROM run_postings"


def audit_index_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return archived index lines that are malformed or have a wrong average, unsorted postings or a duplicate term."""
    return archives.find_invalid_index_lines(
        input_table(spark, tables, "archived_index")
    )


INDEX_FAULTS_SQL = f"""
WITH {_ARCHIVE_CTES},
flagged AS (
    SELECT run_id, index_file, byte_offset, NOT ok AS malformed,
           ok AND split_part(line, chr(9), 2) <> printf('%.2f,', list_sum(tfs)::DOUBLE / len(tfs)) AS wrong_average,
           ok AND docs <> list_sort(list_distinct(docs)) AS unsorted,
           ok AND count(*) OVER (PARTITION BY run_id, ok, term) > 1 AS split_term
    FROM lines
)
SELECT * FROM flagged WHERE malformed OR wrong_average OR unsorted OR split_term
"""


def merge_index_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all archived runs into one sorted text index, keeping the latest run for each document."""
    job = JobWorkspace(spark, "merged-index")
    run_postings = archives.parse_index_lines(
        input_table(spark, tables, "archived_index"), job.quarantine
    )
    write_index_text(archives.get_latest_run_postings(run_postings), job.output)
    lines = read_text_output(spark, job.output, INDEX_LINES.ending)
    return archives.with_index_line_counts(lines).select("term", "df", "cf", "line")


MERGED_INDEX_SQL = f"""
WITH {_ARCHIVE_CTES},
postings AS (SELECT * FROM run_postings QUALIFY run_id = max(run_id) OVER (PARTITION BY doc)),{INDEX_LINES_CTE}
SELECT term, df, cf, line FROM index_lines
"""


def diff_index_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Write a change log of the postings that each archived run added, removed or changed."""
    job = JobWorkspace(spark, "run-changes")
    run_postings = archives.parse_index_lines(
        input_table(spark, tables, "archived_index"), job.quarantine
    )
    return write_table(archives.diff_runs(run_postings), job.output)


RUN_CHANGES_SQL = f"""
WITH {_ARCHIVE_CTES},
visits AS (
    SELECT *, lag(run_id) OVER (PARTITION BY doc ORDER BY run_id) AS previous_run
    FROM (SELECT DISTINCT run_id, doc FROM run_postings)
),
old AS (SELECT v.run_id, v.doc, term, tf FROM visits v JOIN run_postings p ON p.doc = v.doc AND p.run_id = previous_run)
SELECT run_id, doc, term, previous_run, old.tf AS old_tf, new.tf AS new_tf,
       CASE WHEN old.tf IS NULL THEN 'added' WHEN new.tf IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old FULL JOIN run_postings new USING (run_id, doc, term) JOIN visits USING (run_id, doc)
WHERE old.tf IS DISTINCT FROM new.tf
"""


def load_posting_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Load archived report records whose totals reconcile into a postings table, quarantining all other lines."""
    job = JobWorkspace(spark, "loaded-reports")
    postings = archives.parse_posting_reports(
        input_table(spark, tables, "archived_reports"), job.quarantine
    )
    return write_table(postings, job.output)


REPORT_POSTINGS_SQL = r"""
WITH lines AS (
    SELECT *, sum((NOT starts_with(line, chr(9)))::INT) OVER (PARTITION BY path ORDER BY byte_offset) AS record_no
    FROM (SELECT DISTINCT * FROM archived_reports WHERE line IS NOT NULL)
),
records AS (
    SELECT path, string_agg(line, chr(1) ORDER BY byte_offset) AS record FROM lines GROUP BY path, record_no
),
parsed AS (
    SELECT path, record, split_part(record, chr(9), 1) AS term, substr(record, length(term) + 1) AS body,
           regexp_extract_all(body, '<([^\t;]+),([0-9]{1,9})>;', 1) AS docs,
           regexp_extract_all(body, '<([^\t;]+),([0-9]{1,9})>;', 2)::BIGINT[] AS tfs
    FROM records
)
SELECT path, term, unnest(docs) AS doc, unnest(tfs) AS tf FROM parsed
WHERE (
    regexp_full_match(record, '[^\t\x01]+\t(\x01\t<[^\t;]+,[0-9]{1,9}>;)+'
                           || '\x01\t\[total=[0-9]{1,9}/[0-9]{1,9},average=[0-9]+\.[0-9]{2}\]\.')
    AND try_cast(regexp_extract(body, '\t\[total=([0-9]+)/', 1) AS BIGINT) = list_sum(tfs)
    AND try_cast(regexp_extract(body, '\t\[total=[0-9]+/([0-9]+)', 1) AS BIGINT) = len(tfs)
) OR (
    regexp_full_match(record, '[^\t\x01]+\t(<[^\t;]+,[0-9]{1,9}>;)+<total,[0-9]{1,9}>\.')
    AND try_cast(regexp_extract(body, '([0-9]+)>\.$', 1) AS BIGINT) = list_sum(tfs)
)
"""
