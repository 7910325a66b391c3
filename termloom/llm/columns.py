"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it per reference in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 up to but not including ``count``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent nonempty spans into sorted ``(start, end)`` spans. Ends are exclusive."""
    positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )

    def to_spans(covered: Column) -> Column:
        firsts = F.filter(
            covered, lambda position, i: ~F.get(covered, i - 1).eqNullSafe(position - 1)
        )
        lasts = F.filter(
            covered, lambda position, i: ~F.get(covered, i + 1).eqNullSafe(position + 1)
        )
        return F.zip_with(
            firsts,
            lasts,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    return bind_once(F.sort_array(F.array_distinct(positions)), to_spans)


def covered_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def document_key() -> Column:
    """Return a join key that sorts by ``doc_id`` and distinguishes different texts with duplicate or null IDs."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null IDs always match."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )


def unpack_row(input_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct into columns and add ``results``, replacing any fields of the same name.

    Operators wrap their input in this struct to avoid name collisions with their intermediate columns.
    """
    fields = input_df.schema["row"].dataType.fieldNames()
    row_cols = [
        results.pop(name.lower(), F.col("row")[name]).alias(name) for name in fields
    ]
    return input_df.select(
        *row_cols, *[result.alias(name) for name, result in results.items()]
    )
