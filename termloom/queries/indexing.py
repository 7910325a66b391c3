"""Queries that run the indexing jobs end to end and read their outputs back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.layouts import (
    INDEX_LINES,
    POSTING_REPORT,
    POSTING_TOTALS,
    record_key,
)
from termloom.jobs import indexing, keyed
from termloom.jobs.stored_index import StoredIndex, compare_term_stats
from termloom.operators.archives import with_index_line_counts
from termloom.operators.cells import (
    decode_binary_numeric_cells,
    parse_numeric_cells,
    select_column_cells,
    unnest_cells,
)
from termloom.operators.postings import term_frequency
from termloom.operators.split_lines import parse_split_lines
from termloom.operators.tokens import docs_from_table, tokenize
from termloom.plans.partitioning import repartition_small_scan
from termloom.plans.unions import union_all
from termloom.queries.inputs import (
    CORPUS_CTES,
    INDEX_LINES_CTE,
    POSTINGS_CTES,
    JobWorkspace,
    corpus_docs,
    corpus_lines,
    input_table,
    job_with_keyed_table,
    terms_sql,
    utc_sql,
)
from termloom.sources.keyed_table import CELL_KEY, scan_binary_table, scan_keyed_table
from termloom.sources.text_output import read_numbered_output, read_text_output

# Lines received at or after this timestamp form the new batch of the incremental update.
DELIVERY_START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def build_inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index the corpus as sorted text and upsert the averages into a keyed table seeded from ``term_cells``.

    Returns every stored average with the term's index line, which is null for terms not in the corpus.
    """
    job = job_with_keyed_table(spark, tables, "index")
    indexing.build_inverted_index(
        corpus_docs(spark, tables, job.quarantine), job.output, job.table
    )
    lines = read_text_output(spark, job.output, INDEX_LINES.ending).withColumn(
        "term", record_key("line")
    )
    averages = select_column_cells(scan_keyed_table(spark, job.table))
    return averages.select(
        F.col("row_key").alias("term"), F.col("value").alias("stored")
    ).join(lines, "term", "left")


STORED_AVERAGES_AND_LINES_SQL = f"""
WITH {CORPUS_CTES},{INDEX_LINES_CTE},
old AS (SELECT row_key AS term, value FROM term_cells WHERE family = 'value' AND qualifier = 'num')
SELECT term, coalesce(average, value) AS stored, line FROM index_lines FULL JOIN old USING (term)
"""


def split_index_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the index as numbered lines of at most 100 postings with full per-term totals, and parse it back."""
    job = JobWorkspace(spark, "split-index")
    indexing.write_split_index(
        corpus_docs(spark, tables, job.quarantine), job.output, per_line=100
    )
    return parse_split_lines(read_text_output(spark, job.output))


SPLIT_LINES_SQL = f"""
WITH {CORPUS_CTES},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc) + 99) // 100 AS part_no,
           doc.replace('%', '%25').replace(':', '%3A').replace(';', '%3B')
              .replace(chr(9), '%09').replace(chr(10), '%0A').replace(chr(13), '%0D') AS escaped
    FROM postings
)
SELECT term, part_no,
       concat_ws(chr(9), term, part_no || '/' || (df + 99) // 100, df, cf, printf('%.2f', avg_tf),
                 string_agg(escaped || ':' || tf || ';', '' ORDER BY doc)) AS line,
       list(struct_pack(doc, tf) ORDER BY doc) AS postings
FROM numbered JOIN terms USING (term) GROUP BY term, part_no, df, cf, avg_tf
"""


def write_binary_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Store each term's unrounded average as an 8-byte double in a nested cell; return the hex and decoded values."""
    job = JobWorkspace(spark, "binary-frequencies")
    indexing.write_binary_frequencies(
        corpus_docs(spark, tables, job.quarantine), job.table
    )
    cells = unnest_cells(scan_binary_table(spark, job.table)).withColumn(
        "value_hex", F.hex("value")
    )
    return decode_binary_numeric_cells(cells).select(
        *CELL_KEY, "value_hex", F.col("value").alias("average")
    )


BINARY_FREQUENCIES_SQL = f"""
WITH {CORPUS_CTES}
SELECT term AS row_key, 'properties' AS family, 'frequent' AS qualifier, hex(avg_tf::BIT::BLOB) AS value_hex,
       avg_tf AS average
FROM terms
"""


def rebuild_frequency_table(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite a table seeded from ``frequency_rows`` with each term's unrounded average, and return its cells."""
    job = JobWorkspace(spark, "frequencies")
    keyed.import_binary_rows(input_table(spark, tables, "frequency_rows"), job.table)
    indexing.rebuild_frequency_table(
        corpus_docs(spark, tables, job.quarantine), job.table
    )
    return parse_numeric_cells(scan_keyed_table(spark, job.table)).withColumnRenamed(
        "value", "average"
    )


FREQUENCY_CELLS_SQL = f"""
WITH {CORPUS_CTES}
SELECT term AS row_key, 'properties' AS family, 'frequent' AS qualifier, avg_tf AS average FROM terms
"""


def _whole_name_docs(spark: SparkSession, tables: str) -> DataFrame:
    return corpus_lines(spark, tables).withColumnRenamed("file_name", "doc")


def filtered_index_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the multi-line report of the terms that pass the default filters, and return its records."""
    job = JobWorkspace(spark, "report")
    indexing.write_filtered_index_report(_whole_name_docs(spark, tables), job.output)
    records = read_text_output(spark, job.output, POSTING_REPORT.ending)
    return records.select(
        record_key("line").alias("term"), F.col("line").alias("record")
    )


DEFAULT_STOP_WORD_SQL = "regexp_full_match(term, '[ぁぃしずせそちつなにぬねはァィイケゲサザシゼチツヌネハフプ]')"
DEFAULT_DROP_PATTERN_SQL = "regexp_matches(term, '^[0-9A-Za-z]')"

_FILTERED_POSTINGS_CTE = f"""
postings AS (
    SELECT term, doc, count(*) AS tf
    FROM (SELECT file_name AS doc, unnest({terms_sql("text")}) AS term FROM corpus_lines)
    WHERE NOT {DEFAULT_DROP_PATTERN_SQL} AND NOT {DEFAULT_STOP_WORD_SQL}
    GROUP BY term, doc
)"""

REPORT_RECORD_SQL = """
term || chr(9) || string_agg(chr(10) || chr(9) || '<' || doc || ',' || tf || '>;', '' ORDER BY doc)
|| chr(10) || chr(9) || '[total=' || sum(tf) || '/' || count(*)
|| ',average=' || printf('%.2f', ((200 * sum(tf) + count(*)) // (2 * count(*))) / 100) || '].'"""

TOTALS_LINE_SQL = """
term || chr(9) || string_agg('<' || doc || ',' || tf || '>;', '' ORDER BY doc) || '<total,' || sum(tf) || '>.'"""

FILTERED_REPORT_SQL = f"""
WITH {_FILTERED_POSTINGS_CTE}
SELECT term, {REPORT_RECORD_SQL} AS record FROM postings GROUP BY term
"""


def publish_compressed_report(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the text report as gzip files with a term directory, and return each record with its file and offset."""
    job = JobWorkspace(spark, "published-report")
    indexing.publish_report(
        _whole_name_docs(spark, tables), job.output, compression="gzip"
    )
    records = read_text_output(spark, f"{job.output}/records", POSTING_REPORT.ending)
    directory = spark.read.parquet(f"{job.output}/directory")
    return records.select(
        record_key("line").alias("term"), F.col("line").alias("record")
    ).join(directory, "term")


def filtered_totals_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write the filtered index as eight sorted shards of one-line totals; return each line, its shard and position."""
    job = JobWorkspace(spark, "totals")
    indexing.write_filtered_index_report(
        _whole_name_docs(spark, tables), job.output, layout=POSTING_TOTALS, shards=8
    )
    lines = read_numbered_output(
        spark, job.output, POSTING_TOTALS.ending, per_shard=True
    )
    return lines.select(record_key("line").alias("term"), "line", "shard", "position")


# Covers only the lines, because shard assignment depends on Spark's hash function.
FILTERED_TOTALS_LINES_SQL = f"""
WITH {_FILTERED_POSTINGS_CTE}
SELECT term, {TOTALS_LINE_SQL} AS line FROM postings GROUP BY term
"""


def monthly_index_then_export(spark: SparkSession, tables: str) -> DataFrame:
    """Index the corpus by arrival month into one keyed table, export the table, and return the exported lines.

    A term's average comes from ``last_month``, the latest month whose index text contains the term.
    """
    job = JobWorkspace(spark, "monthly")
    folders = indexing.index_by_month(
        corpus_docs(spark, tables, job.quarantine), f"{job.path}/months", job.table
    )
    keyed.export_keyed_table(spark, job.table, "value", job.output)
    term = record_key("line").alias("term")
    outputs = [
        read_text_output(spark, job.output).select(
            term, F.lit(None).cast("date").alias("month"), "line"
        )
    ]
    for month, folder in folders.items():
        outputs.append(
            read_text_output(spark, folder, INDEX_LINES.ending).select(
                term, F.lit(month).alias("month")
            )
        )
    return (
        union_all(outputs)
        .groupBy("term")
        .agg(F.max("month").alias("last_month"), F.max("line").alias("line"))
    )


LATEST_MONTH_AVERAGES_SQL = f"""
WITH {CORPUS_CTES},
monthly AS (
    SELECT term, date_trunc('month', {utc_sql("received_at")})::DATE AS month,
           printf('%.2f', count(*) / count(DISTINCT doc)) AS average
    FROM tokens GROUP BY term, month
)
SELECT term, max(month) AS last_month, term || chr(9) || arg_max(average, month)::DOUBLE AS line
FROM monthly GROUP BY term
"""


def index_text_table(spark: SparkSession, tables: str) -> DataFrame:
    """Index the ``documents`` table, one document per row, and return the written lines with their counts."""
    job = JobWorkspace(spark, "table-index")
    docs = docs_from_table(
        repartition_small_scan(input_table(spark, tables, "documents")),
        "doc_id",
        "text",
    )
    indexing.write_index_text(term_frequency(tokenize(docs)), job.output)
    lines = read_text_output(spark, job.output, INDEX_LINES.ending)
    return with_index_line_counts(lines).select("term", "df", "cf", "line")


DOCUMENTS_INDEX_SQL = f"""
WITH docs AS (SELECT doc_id::VARCHAR AS doc, text FROM documents),{POSTINGS_CTES},{INDEX_LINES_CTE}
SELECT term, df, cf, line FROM index_lines
"""


def incremental_index_update(spark: SparkSession, tables: str) -> DataFrame:
    """Store an index of the earlier lines, add the latest batch, and return term statistics before and after."""
    job = JobWorkspace(spark, "incremental")
    index = StoredIndex(spark, job.output)
    docs = corpus_docs(spark, tables, job.quarantine)
    is_before_cutoff = F.col("received_at") < DELIVERY_START
    index.add(term_frequency(tokenize(docs.filter(is_before_cutoff))), "earlier")
    terms_before = index.terms()
    index.add(term_frequency(tokenize(docs.filter(~is_before_cutoff))), "latest")
    return compare_term_stats(terms_before, index.terms())


TERMS_AROUND_DELIVERY_SQL = f"""
WITH {CORPUS_CTES}
SELECT term,
       count(DISTINCT doc) FILTER ({utc_sql("received_at")} < '2024-03-01') AS old_df,
       count(*) FILTER ({utc_sql("received_at")} < '2024-03-01') AS old_cf,
       count(DISTINCT doc) AS df, count(*) AS cf, count(*) / count(DISTINCT doc) AS avg_tf
FROM tokens GROUP BY term
"""


def apply_document_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Index the corpus, apply the change feed of puts and deletes, and return term statistics before and after."""
    job = JobWorkspace(spark, "changes")
    index = StoredIndex(spark, job.output)
    index.add(
        term_frequency(tokenize(corpus_docs(spark, tables, job.quarantine))), "corpus"
    )
    terms_before = index.terms()
    index.apply_changes(input_table(spark, tables, "document_changes"), job.quarantine)
    return compare_term_stats(terms_before, index.terms())


LAST_CHANGES_CTE = """
last_changes AS (
    SELECT * FROM document_changes WHERE doc <> '' AND change_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY changed_at DESC, change_id DESC) = 1
)"""

TERMS_AROUND_CHANGES_SQL = f"""
WITH {CORPUS_CTES},{LAST_CHANGES_CTE},
revised AS (
    SELECT doc, text FROM docs ANTI JOIN last_changes USING (doc)
    UNION ALL SELECT doc, text FROM last_changes WHERE change_kind = 'put'
),
afterwards AS (
    SELECT term, count(DISTINCT doc) AS df, count(*) AS cf
    FROM (SELECT doc, unnest({terms_sql("text")}) AS term FROM revised) GROUP BY term
)
SELECT term, coalesce(b.df, 0) AS old_df, coalesce(b.cf, 0) AS old_cf,
       coalesce(a.df, 0) AS df, coalesce(a.cf, 0) AS cf, a.cf / a.df AS avg_tf
FROM terms b FULL JOIN afterwards a USING (term)
"""
