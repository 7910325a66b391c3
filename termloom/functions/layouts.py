"""The three text layouts of an index."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.numbers import average_half_even, average_half_up


def render_template(template: str, **fields: Column) -> Column:
    """Fill a template's ``{placeholders}`` with the matching columns. Values are not escaped."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(fields[name].cast("string"))
    return F.concat(*parts)


@dataclass(frozen=True)
class Layout:
    """Text output format for a term and its postings."""

    posting_template: str
    record_template: str
    average: Callable[[Column, Column], Column]
    ending: str
    """Suffix of every record. Together with the following line feed, it forms the record delimiter."""

    def posting(self, doc: Column, tf: Column) -> Column:
        """Render one posting as text."""
        return render_template(self.posting_template, doc=doc, tf=tf)

    def record(self, term: Column, df: Column, cf: Column, postings: Column) -> Column:
        """Render one record, given the concatenated text of its postings."""
        return render_template(
            self.record_template,
            term=term,
            df=df,
            cf=cf,
            average=self.average(cf, df),
            postings=postings,
        )


# The file formats: a compact index line, a readable multi-line report, and the report's one-line form.
INDEX_LINES = Layout(
    "{doc}:{tf};", "{term}\t{average},\t{postings}", average_half_even, ";"
)
POSTING_REPORT = Layout(
    "\n\t<{doc},{tf}>;",
    "{term}\t{postings}\n\t[total={cf}/{df},average={average}].",
    average_half_up,
    "].",
)
POSTING_TOTALS = Layout(
    "<{doc},{tf}>;", "{term}\t{postings}<total,{cf}>.", average_half_up, ">."
)


def record_key(record: Column | str) -> Column:
    """Extract a record's term or row key: the text before the first tab."""
    return F.substring_index(record, "\t", 1)
