r"""A text index format that bounds line length by splitting long posting lists into numbered parts.

A line such as ``term\t2/3\t250\t400\t1.60\td1:2;d2:1;`` contains the part number and part count, the term's overall
``df``, ``cf`` and average, and the part's postings. Every term uses this layout, regardless of its posting count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.layouts import INDEX_LINES, render_template
from termloom.functions.numbers import average_half_even, integer_divide
from termloom.operators.postings import BLOCK_POSTINGS
from termloom.operators.runs import split_posting_lists
from termloom.sources.quarantine import screen

# The characters that are percent-encoded in document names, with the percent sign itself first.
ESCAPED_CHARS = "%:;\t\n\r"

_NUMBER_PATTERN = "[0-9]{1,18}"
SPLIT_LINE_PATTERN = rf"\A[^\t]+\t{_NUMBER_PATTERN}/{_NUMBER_PATTERN}\t{_NUMBER_PATTERN}\t{_NUMBER_PATTERN}\t[0-9]+\.[0-9]{{2}}\t(?:[^\t:;]*:{_NUMBER_PATTERN};)++\z"


def render_split_lines(
    postings: DataFrame, per_line: int = 100, block_postings: int = BLOCK_POSTINGS
) -> DataFrame:
    """Return sorted ``(term, part_no, line)`` rows. Each task collects at most ``block_postings`` postings per term."""
    if per_line < 1:
        raise ValueError("a line must hold at least one posting")
    entry = INDEX_LINES.posting(_escape_doc_name(F.col("doc")), F.col("tf"))
    parts = split_posting_lists(
        postings, entry, per_line, block_postings, in_ranges=True
    ).withColumns(
        {
            "part_no": F.col("part") + 1,
            "parts": integer_divide(F.col("df") - 1, per_line) + 1,
            "entries": F.array_join("entries", ""),
        }
    )
    fields = {name: F.col(name) for name in parts.columns} | {
        "average": average_half_even(F.col("cf"), F.col("df"))
    }
    line = render_template(
        "{term}\t{part_no}/{parts}\t{df}\t{cf}\t{average}\t{entries}", **fields
    )
    return parts.select("term", "part_no", line.alias("line")).sortWithinPartitions(
        "term", "part_no"
    )


def parse_split_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into ``(term, part_no, line, postings)``, unescaping the document names.

    The load fails if a line is malformed, a term has a missing or duplicate part, or a term's postings
    do not match the totals declared in its lines.
    """
    valid = screen(
        lines,
        F.col("line").rlike(SPLIT_LINE_PATTERN),
        "malformed_split_line",
        F.left("line", F.lit(200)),
        None,
    )
    fields = F.col("fields")

    def parse_posting(entry: Column) -> Column:
        doc = _unescape_doc_name(F.substring_index(entry, ":", 1))
        tf = F.substring_index(entry, ":", -1).cast("long")
        return F.struct(doc.alias("doc"), tf.alias("tf"))

    parts = valid.withColumn("fields", F.split("line", "\t")).select(
        fields[0].alias("term"),
        F.substring_index(fields[1], "/", 1).cast("long").alias("part_no"),
        "line",
        F.transform(
            F.regexp_extract_all(fields[5], F.lit("[^;]+"), 0), parse_posting
        ).alias("postings"),
        F.array(F.substring_index(fields[1], "/", -1), fields[2], fields[3])
        .cast("array<bigint>")
        .alias("stated"),
    )
    occurrences = F.aggregate(
        "postings.tf", F.lit(0).cast("long"), lambda total, tf: total + tf
    )
    actual = F.array(F.count("*"), F.sum(F.size("postings")), F.sum(occurrences))
    totals_match = (F.min("stated") == actual) & (F.max("stated") == actual)
    contiguous = (
        (F.min("part_no") == 1)
        & (F.max("part_no") == actual[0])
        & (F.count_distinct("part_no") == actual[0])
    )
    invalid_row = (
        parts.groupBy("term")
        .agg((totals_match & contiguous).alias("whole"))
        .filter("NOT whole")
        .first()
    )
    if invalid_row:
        raise ValueError(
            f"the parts of term {invalid_row.term!r} are missing, repeated or at odds with its totals"
        )
    return parts.drop("stated")


def _escape_doc_name(doc: Column) -> Column:
    for character in ESCAPED_CHARS:
        doc = F.replace(doc, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return doc


def _unescape_doc_name(doc: Column) -> Column:
    for character in reversed(ESCAPED_CHARS):
        doc = F.replace(doc, F.lit(f"%{ord(character):02X}"), F.lit(character))
    return doc
