"""Split unsegmented text into likely words, using the corpus vocabulary as the dictionary."""

from __future__ import annotations

import io
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import lookup_join
from termloom.plans.partitioning import repartition_small_scan
from termloom.plans.workspace import materialize

# Approximate number of characters per output record batch.
_BATCH_CHARACTERS = 1 << 20


def segment_long_terms(tokens: DataFrame, max_word_length: int = 16) -> DataFrame:
    """Find the most likely segmentation of each term longer than ``max_word_length``.

    Returns ``(term, occurrences, cost, pieces)``. The remaining terms form the dictionary. A segment costs
    ``ln(T / cf)``, where T is their total occurrence count, and an unknown single character has ``cf = 1``.
    The dictionary stays distributed: each long term's substrings are joined to it. The matches are sorted by
    Spark, which can spill to disk, and streamed in order, so a task holds little more than one term in memory.
    """
    counts = materialize(tokens.groupBy("term").agg(F.count("*").alias("occurrences")))
    is_word = F.length("term") <= max_word_length
    dictionary = counts.filter(is_word).toDF("piece", "cf")
    total_cf = max(dictionary.agg(F.sum("cf")).first()[0] or 0, 1)
    long_terms = materialize(
        counts.filter(~is_word).withColumn("term_id", F.monotonically_increasing_id())
    )

    lookaheads = F.regexp_extract_all(
        "term", F.lit(f"(?s)(?=(.{{1,{max_word_length}}}))."), 1
    )
    substrings = (
        repartition_small_scan(long_terms)
        .select("term_id", F.posexplode(lookaheads).alias("start", "onward"))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.length("onward"))))
        .select("term_id", "start", "size", F.left("onward", "size").alias("piece"))
    )
    with_cf = lookup_join(
        substrings, dictionary, ["piece"], "left", salt_from=["term_id", "start"]
    )
    candidates = with_cf.filter(F.col("cf").isNotNull() | (F.col("size") == 1))
    edges = candidates.select(
        "term_id",
        "start",
        "piece",
        F.log(total_cf / F.coalesce("cf", F.lit(1))).alias("cost"),
    )
    sorted_edges = edges.repartition("term_id").sortWithinPartitions(
        "term_id", "start", "piece"
    )
    segmentations = sorted_edges.mapInArrow(
        _segment_batches, "term_id long, cost double, pieces string"
    )
    return long_terms.join(segmentations, "term_id").select(
        "term", "occurrences", "cost", "pieces"
    )


def _segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    buffer, buffered_chars = [], 0
    for term_id, term_edges in groupby(edges, itemgetter(0)):
        cost, segmented_term = _find_min_cost_split(term_edges)
        buffer.append({"term_id": term_id, "cost": cost, "pieces": segmented_term})
        buffered_chars += len(segmented_term)
        if buffered_chars >= _BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _find_min_cost_split(
    edges: Iterable[tuple[int, int, str, float]],
) -> tuple[float, str]:
    """Find the minimum-cost path through one term's lattice of candidate segments (Viterbi).

    ``edges`` must be sorted by start position, with the single character first at each position. Costs are kept
    only for the next few positions; every position stores the length of its best final segment as a backpointer.
    """
    characters = io.StringIO()
    backpointers = array("I")
    frontier = {0: (0.0, 0)}
    for _, start, segment, cost in edges:
        if len(segment) == 1:
            prefix_cost, last_size = frontier.pop(start)
            characters.write(segment)
            backpointers.append(last_size)
        end = start + len(segment)
        if end not in frontier or prefix_cost + cost < frontier[end][0]:
            frontier[end] = prefix_cost + cost, len(segment)
    term = characters.getvalue()
    total_cost, last_size = frontier[len(term)]
    backpointers.append(last_size)
    segments, end = [], len(term)
    while end:
        segments.append(term[end - backpointers[end] : end])
        end -= backpointers[end]
    return total_cost, " ".join(reversed(segments))
