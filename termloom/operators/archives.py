"""Parse archived index text and reports from earlier runs back into postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.layouts import record_key
from termloom.functions.numbers import average_half_even
from termloom.plans.joins import lookup_join
from termloom.plans.ordering import top_per_group, with_preceding_aggregates
from termloom.plans.workspace import materialize
from termloom.sources.quarantine import Quarantine, screen

INDEX_LINE_KEY = ("run_id", "index_file", "byte_offset")
REPORT_LINE_KEY = ("path", "byte_offset")

# Patterns for valid lines in the three layouts. The possessive "++" keeps Java from recursing once per posting.
_COUNT_PATTERN = "[0-9]{1,9}"
_AVERAGE_PATTERN = r"[0-9]+\.[0-9]{2}"
_REPORT_POSTING_PATTERN = rf"<[^\t;]+,{_COUNT_PATTERN}>;"
INDEX_LINE_PATTERN = (
    rf"\A[^\t]+\t{_AVERAGE_PATTERN},\t(?:[^\t:;]+:{_COUNT_PATTERN};)++\z"
)
REPORT_HEADER_LINE_PATTERN = r"\A[^\t]+\t\z"
REPORT_POSTING_LINE_PATTERN = rf"\A\t{_REPORT_POSTING_PATTERN}\z"
REPORT_TOTAL_LINE_PATTERN = rf"\A\t\[total=({_COUNT_PATTERN})/({_COUNT_PATTERN}),average={_AVERAGE_PATTERN}\]\.\z"
TOTALS_LINE_PATTERN = (
    rf"\A[^\t]+\t(?:{_REPORT_POSTING_PATTERN})++<total,({_COUNT_PATTERN})>\.\z"
)

# Splits a frequent term's line into chunks of up to 10,000 postings so that multiple tasks can parse it.
_ENTRY_CHUNK_PATTERN = "(?:[^;]++;){1,10000}+"


def _split_entries(line: Column) -> Column:
    """Return the semicolon-terminated entries after the line's last tab."""
    parts = F.split(F.substring_index(line, "\t", -1), ";")
    return F.slice(parts, 1, F.array_size(parts) - 1)


def _parse_index_doc(entry: Column) -> Column:
    return F.substring_index(entry, ":", 1)


def _parse_index_tf(entry: Column) -> Column:
    return F.substring_index(entry, ":", -1).try_cast("long")


def _parse_report_doc(entry: Column) -> Column:
    return F.regexp_extract(entry, r"(?s)\A<(.*),", 1)


def _parse_report_tf(entry: Column) -> Column:
    return F.rtrim(F.substring_index(entry, ",", -1), F.lit(">")).try_cast("long")


def _sum_counts(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _deduplicate_lines(archive: DataFrame) -> DataFrame:
    """Deduplicate by ``INDEX_LINE_KEY``. Rows with the same key are identical, so long lines are never compared."""
    return top_per_group(archive, INDEX_LINE_KEY, ["byte_offset"], 1).drop("rank")


def with_index_line_counts(lines: DataFrame) -> DataFrame:
    """Add ``term``, ``df`` and ``cf`` columns derived from each well-formed index ``line``."""
    entries = _split_entries(F.col("line"))
    return lines.withColumns(
        {
            "term": record_key("line"),
            "df": F.array_size(entries).cast("long"),
            "cf": _sum_counts(F.transform(entries, _parse_index_tf)),
        }
    )


def parse_index_lines(
    archive: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Parse index lines into ``(run_id, term, doc, tf)``, summing ``tf`` over repeated term-document pairs in a run.

    A malformed line produces no postings: it either fails the job or is quarantined with its source location.
    """
    lines = materialize(
        _deduplicate_lines(archive).withColumn(
            "well_formed", F.col("line").rlike(INDEX_LINE_PATTERN)
        )
    )
    valid = screen(
        lines,
        F.col("well_formed"),
        "malformed_index_line",
        F.struct(*INDEX_LINE_KEY),
        quarantine,
    )
    chunks = F.regexp_extract_all(
        F.substring_index("line", "\t", -1), F.lit(_ENTRY_CHUNK_PATTERN), 0
    )
    chunked = valid.withColumn("term", record_key("line")).select(
        "run_id", "term", F.explode(chunks).alias("stretch")
    )
    entries = chunked.repartition("term", "stretch").withColumn(
        "entry", F.explode(_split_entries(F.col("stretch")))
    )
    return entries.groupBy(
        "run_id", "term", _parse_index_doc(F.col("entry")).alias("doc")
    ).agg(F.sum(_parse_index_tf(F.col("entry"))).alias("tf"))


def get_latest_run_postings(run_postings: DataFrame) -> DataFrame:
    """Return each document's postings from the latest run that contains it."""
    run_postings = materialize(run_postings)
    latest_runs = run_postings.groupBy("doc").agg(F.max("run_id").alias("run_id"))
    return lookup_join(
        run_postings, latest_runs, ["doc", "run_id"], "left_semi"
    ).select("term", "doc", "tf")


def diff_runs(run_postings: DataFrame) -> DataFrame:
    """Return the postings each run added, removed or changed since the previous run containing the document.

    Each posting is emitted twice: as the new value for its own run and as the old value for the document's next run.
    The two are compared in an aggregation, which distributes very large documents across tasks.
    """
    run_postings = materialize(run_postings)
    window = Window.partitionBy("doc").orderBy("run_id")
    doc_runs = run_postings.groupBy("doc", "run_id").agg(F.count("*").alias("postings"))
    doc_runs = doc_runs.withColumns(
        {
            "earlier": F.lag("run_id").over(window),
            "later": F.lead("run_id").over(window),
        }
    )
    joined = lookup_join(
        run_postings,
        doc_runs,
        ["doc", "run_id"],
        salt_from=["term"],
        counted_by="postings",
    )
    new_fields = "run_id, earlier, NULL, tf"
    old_fields = "later, run_id, tf, NULL"
    stack_expr = f"stack(2, {new_fields}, {old_fields}) AS (run_id, previous_run, old_tf, new_tf)"
    stacked = joined.selectExpr("doc", "term", stack_expr).filter(
        F.col("run_id").isNotNull()
    )
    old_tf, new_tf = F.max("old_tf"), F.max("new_tf")
    change = (
        F.when(old_tf.isNull(), "added")
        .when(new_tf.isNull(), "removed")
        .when(old_tf != new_tf, "changed")
    )
    grouped = stacked.groupBy("run_id", "doc", "term", "previous_run")
    return grouped.agg(
        old_tf.alias("old_tf"), new_tf.alias("new_tf"), change.alias("change")
    ).dropna(subset="change")


def find_invalid_index_lines(archive: DataFrame) -> DataFrame:
    """Return the source location and error flags of each invalid index line.

    A line is invalid if it is malformed, has an incorrect average, is unsorted, or its term is duplicated in the run.
    """
    is_malformed = ~F.coalesce(F.col("line").rlike(INDEX_LINE_PATTERN), F.lit(False))
    lines = _deduplicate_lines(archive).withColumn("malformed", is_malformed)
    with_counts = with_index_line_counts(
        lines.withColumn("line", F.when(~F.col("malformed"), F.col("line")))
    )
    docs = F.col("docs")
    reported_average = F.split_part("line", F.lit("\t"), F.lit(2))
    expected_average = F.concat(average_half_even(F.col("cf"), F.col("df")), F.lit(","))
    out_of_order = F.zip_with(
        docs,
        F.slice(docs, 2, F.array_size(docs)),
        lambda doc, next_doc: doc >= next_doc,
    )
    checked = materialize(
        with_counts.withColumn(
            "docs", F.transform(_split_entries(F.col("line")), _parse_index_doc)
        ).select(
            *INDEX_LINE_KEY,
            "term",
            "malformed",
            (reported_average != expected_average).alias("wrong_average"),
            F.array_contains(out_of_order, True).alias("unsorted"),
        )
    )
    line_counts = checked.filter(~F.col("malformed")).groupBy("run_id", "term").count()
    split_terms = line_counts.filter(F.col("count") > 1).select(
        "run_id", "term", F.lit(True).alias("split_term")
    )
    flags = ["malformed", "wrong_average", "unsorted", "split_term"]
    flagged = lookup_join(checked, split_terms, ["run_id", "term"], "left").fillna(
        False, flags
    )
    return flagged.filter(F.greatest(*flags)).select(*INDEX_LINE_KEY, *flags)


def parse_posting_reports(
    reports: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Parse raw report lines, in the multi-line or single-line layout, into ``(path, term, doc, tf)``.

    A record is valid only if it is well-formed and its totals match its postings. Lines of invalid records,
    and lines before a file's first record, either fail the job or are quarantined.

    Records are never assembled in memory. Each line is tagged with its record's start offset, the record is
    validated by aggregating over its lines, and the result is joined back to those lines.
    """
    lines = materialize(_classify_report_lines(reports))
    joined = lookup_join(
        lines, _find_valid_report_records(lines), ["path", "record"], "left"
    )
    term_lines = joined.select(*REPORT_LINE_KEY, "line", "term")
    valid = screen(
        term_lines,
        F.col("term").isNotNull(),
        "invalid_report_line",
        F.struct(*REPORT_LINE_KEY),
        quarantine,
    )
    entries = valid.select(
        "path", "term", F.explode(_split_entries(F.col("line"))).alias("entry")
    )
    return entries.withColumns(
        {
            "doc": _parse_report_doc(F.col("entry")),
            "tf": _parse_report_tf(F.col("entry")),
        }
    ).drop("entry")


def _classify_report_lines(reports: DataFrame) -> DataFrame:
    """Deduplicate report lines and add each line's ``kind`` and the start offset of its ``record``."""
    line = F.col("line")
    record_start = F.when(~line.startswith("\t"), F.col("byte_offset"))
    distinct_lines = (
        reports.filter(line.isNotNull()).select(*REPORT_LINE_KEY, "line").distinct()
    )
    with_record = with_preceding_aggregates(
        distinct_lines, ["path"], ["byte_offset"], lasts={"record": record_start}
    )
    kind = (
        F.when(line.rlike(REPORT_POSTING_LINE_PATTERN), "posting")
        .when(line.rlike(REPORT_HEADER_LINE_PATTERN), "head")
        .when(line.rlike(REPORT_TOTAL_LINE_PATTERN), "total")
        .when(line.rlike(TOTALS_LINE_PATTERN), "whole")
    )
    return with_record.withColumns(
        {"record": F.coalesce(record_start, "record"), "kind": kind}
    )


def _find_valid_report_records(lines: DataFrame) -> DataFrame:
    """Return ``(path, record, term)`` for well-formed records whose totals match their postings."""
    line, kind = F.col("line"), F.col("kind")

    def extract_reported_count(line_kind: str, pattern: str, group: int) -> Column:
        return F.max(
            F.when(
                kind == line_kind,
                F.regexp_extract(line, pattern, group).try_cast("long"),
            )
        )

    records = lines.groupBy("path", "record").agg(
        F.max(F.when(kind.isin("head", "whole"), record_key(line))).alias("term"),
        F.count("*").alias("lines"),
        F.count_if(kind == "head").alias("heads"),
        F.count_if(kind == "posting").alias("df"),
        F.sum(
            F.when(
                kind.isin("posting", "whole"),
                _sum_counts(F.transform(_split_entries(line), _parse_report_tf)),
            )
        ).alias("cf"),
        F.max_by(kind, "byte_offset").alias("last_kind"),
        extract_reported_count("total", REPORT_TOTAL_LINE_PATTERN, 1).alias(
            "report_cf"
        ),
        extract_reported_count("total", REPORT_TOTAL_LINE_PATTERN, 2).alias(
            "report_df"
        ),
        extract_reported_count("whole", TOTALS_LINE_PATTERN, 1).alias("totals_cf"),
    )
    is_valid_single_line = (F.col("lines") == 1) & (F.col("cf") == F.col("totals_cf"))
    is_well_formed = (
        (F.col("heads") == 1)
        & (F.col("last_kind") == "total")
        & (F.col("lines") == F.col("df") + 2)
    )
    totals_match = (
        (F.col("df") > 0)
        & (F.col("df") == F.col("report_df"))
        & (F.col("cf") == F.col("report_cf"))
    )
    return records.filter(
        is_valid_single_line | (is_well_formed & totals_match)
    ).select("path", "record", "term")
