"""Jobs that index a corpus from scratch.

``docs`` is any DataFrame with ``doc`` and ``text`` columns. One document may span many rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.dates import utc_month
from termloom.functions.layouts import INDEX_LINES, POSTING_REPORT, Layout, record_key
from termloom.operators.cells import (
    average_cells,
    binary_frequency_rows,
    frequency_cells,
)
from termloom.operators.postings import (
    postings_by_document,
    term_frequency,
    term_statistics,
)
from termloom.operators.reports import render_records
from termloom.operators.split_lines import render_split_lines
from termloom.operators.tokens import (
    DROP_PATTERN,
    STOP_WORDS,
    filter_stopwords,
    filter_token_pattern,
    tokenize,
)
from termloom.plans.partitioning import tune_shuffle_partitions
from termloom.plans.workspace import materialize, temporary_tables
from termloom.sources import filesystem
from termloom.sources.keyed_table import (
    create_keyed_table,
    replace_binary_table,
    replace_keyed_table,
    upsert_keyed_table,
)
from termloom.sources.staging import (
    require_output_absent,
    staged_output,
    staging_prefix,
)
from termloom.sources.text_output import (
    read_records_with_offsets,
    require_compression,
    write_text_output,
)


def write_index_text(
    postings: DataFrame,
    output: str,
    layout: Layout = INDEX_LINES,
    shards: int | None = None,
    compression: str = "none",
) -> None:
    """Write postings as text records: sorted by term across all files, or one sorted file per shard."""
    require_output_absent(postings.sparkSession, output)
    require_compression(compression)
    with temporary_tables(postings.sparkSession):
        write_text_output(
            render_records(postings, layout, shards), output, compression=compression
        )


def write_split_index(
    docs: DataFrame, output: str, per_line: int = 100, compression: str = "none"
) -> None:
    """Write the index as sorted lines of at most ``per_line`` postings, which supports posting lists of any length."""
    require_output_absent(docs.sparkSession, output)
    require_compression(compression)
    with temporary_tables(docs.sparkSession):
        write_text_output(
            render_split_lines(postings_by_document(docs), per_line),
            output,
            compression=compression,
        )


def build_inverted_index(
    docs: DataFrame,
    output: str,
    table: str,
    shards: int | None = None,
    compression: str = "none",
) -> None:
    """Write the index as text and upsert each term's two-decimal average into a keyed table.

    The text is written to a staging directory next to ``output`` and renamed only after the table is updated,
    so the output directory exists only if the whole job completed.

    Rerun the job to complete an interrupted run. The staging path includes the options and a fingerprint of
    all postings, so staged text is reused only if it is exactly what this run would write.

    ``docs`` is scanned once up front to tune the shuffle partition count for the aggregations and sorts.
    """
    spark = docs.sparkSession
    require_output_absent(spark, output)
    require_compression(compression)
    tune_shuffle_partitions(
        spark, docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    with temporary_tables(spark):
        postings = materialize(term_frequency(tokenize(docs)))
        stats = materialize(
            term_statistics(
                postings, fingerprint=F.bit_xor(F.xxhash64("term", "doc", "tf"))
            )
        )
        fingerprint = stats.agg(F.hex(F.bit_xor("fingerprint"))).first()[0] or "empty"
        staging_dir = (
            f"{staging_prefix(output)}{fingerprint}-{shards or 'sorted'}-{compression}"
        )
        if not filesystem.exists(spark, staging_dir):
            write_text_output(
                render_records(postings, INDEX_LINES, shards, stats),
                staging_dir,
                compression=compression,
            )
        upsert_keyed_table(average_cells(stats), table, check=False)
    filesystem.rename(spark, staging_dir, output)


def rebuild_frequency_table(docs: DataFrame, table: str) -> None:
    """Replace a keyed table with each term's unrounded average. No posting list is built and no text is written."""
    replace_keyed_table(
        frequency_cells(term_statistics(term_frequency(tokenize(docs)))),
        table,
        check=False,
    )


def write_binary_frequencies(docs: DataFrame, table: str) -> None:
    """Like :func:`rebuild_frequency_table`, in the legacy format: one row per term with a single 8-byte double cell."""
    replace_binary_table(
        binary_frequency_rows(term_statistics(term_frequency(tokenize(docs)))), table
    )


def write_filtered_index_report(
    docs: DataFrame,
    output: str,
    drop: str = DROP_PATTERN,
    stopwords: Iterable[str] | DataFrame = STOP_WORDS,
    layout: Layout = POSTING_REPORT,
    shards: int | None = None,
    compression: str = "none",
) -> None:
    """Index only the terms that pass the pattern and stop-word filters, and write them in a readable layout."""
    tokens = filter_stopwords(
        filter_token_pattern(tokenize(docs.select("doc", "text")), drop), stopwords
    )
    write_index_text(term_frequency(tokens), output, layout, shards, compression)


def publish_report(
    docs: DataFrame,
    output: str,
    compression: str = "none",
    drop: str = DROP_PATTERN,
    stopwords: Iterable[str] | DataFrame = STOP_WORDS,
) -> None:
    """Write the readable report to ``output/records`` and a lookup table of record offsets to ``output/directory``.

    The table has ``(term, file_no, byte_offset)``, so a reader decompresses only one file. Both commit atomically.
    """
    spark = docs.sparkSession
    require_compression(compression)
    with staged_output(spark, output) as staging_dir, temporary_tables(spark):
        write_filtered_index_report(
            docs, f"{staging_dir}/records", drop, stopwords, compression=compression
        )
        offsets = read_records_with_offsets(
            spark, f"{staging_dir}/records", POSTING_REPORT.ending, keep=record_key
        )
        offsets.select(
            F.col("line").alias("term"), "file_no", "byte_offset"
        ).write.parquet(f"{staging_dir}/directory")


def index_by_month(docs: DataFrame, output: str, table: str) -> dict[date, str]:
    """Run :func:`build_inverted_index` on each UTC month of ``received_at``, oldest first, against one table.

    Each month's text is written to ``output/YYYY-MM``. That directory marks the month as complete, so an
    interrupted job resumes at the first month without one. Returns the output directory of every month.
    """
    spark = docs.sparkSession
    months = sorted(
        month for (month,) in docs.select(utc_month("received_at")).distinct().collect()
    )
    month_dirs = {month: f"{output}/{month:%Y-%m}" for month in months}
    pending = [
        month for month in months if not filesystem.exists(spark, month_dirs[month])
    ]
    if pending != months[len(months) - len(pending) :]:
        raise ValueError(
            f"{pending[0]:%Y-%m} is older than a finished month, whose averages it would overwrite"
        )
    create_keyed_table(spark, table)
    for month in pending:
        build_inverted_index(
            docs.filter(_received_in_month(month)), month_dirs[month], table
        )
    return month_dirs


def _received_in_month(month: date) -> Column:
    """Build a range predicate on ``received_at`` that can be pushed down to skip other months' Parquet row groups."""
    start = datetime.combine(month, time(), timezone.utc)
    end = (start + timedelta(days=31)).replace(day=1)
    return (F.col("received_at") >= start) & (F.col("received_at") < end)
