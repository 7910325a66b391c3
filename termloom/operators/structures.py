"""Auxiliary index structures: term dictionary, positional index, compressed blocks and alternative index keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.numbers import integer_divide
from termloom.functions.text import folded, has_terms, term_count, terms_of
from termloom.operators.postings import BLOCK_POSTINGS, join_documents, with_average
from termloom.operators.runs import split_posting_lists
from termloom.operators.tokens import LINE_KEY
from termloom.plans.joins import lookup_join
from termloom.plans.ordering import top_per_group, with_preceding_aggregates
from termloom.plans.partitioning import repartition_small_scan
from termloom.plans.workspace import materialize

# Long documents are split into chunks of this many positions, which can be processed by separate tasks.
CHUNK_POSITIONS = 1 << 20


def number_terms(terms: DataFrame) -> DataFrame:
    """Add a dense ``term_no`` in byte order and ``first_posting``, the sum of preceding ``df``, to term statistics."""
    return with_preceding_aggregates(
        terms, [], ["term"], sums={"term_no": F.lit(1), "first_posting": F.col("df")}
    )


def number_documents(postings: DataFrame) -> DataFrame:
    """Return ``(doc, doc_no)``, numbered from 0 in byte order."""
    return with_preceding_aggregates(
        postings.select("doc").distinct(), [], ["doc"], sums={"doc_no": F.lit(1)}
    )


def split_term_ranges(terms: DataFrame, num_ranges: int) -> DataFrame:
    """Partition the sorted vocabulary into at most ``num_ranges`` ranges with roughly equal posting counts.

    A term is assigned to the range of its first posting, so a range exceeds its target size by less than one term.
    """
    terms = materialize(terms.select("term", "df"))
    bucket = integer_divide(
        F.col("first_posting") * num_ranges, terms.agg(F.sum("df")).scalar()
    )
    ranges = (
        number_terms(terms)
        .withColumn("share", bucket)
        .groupBy("share")
        .agg(
            F.min("term").alias("first_term"),
            F.max("term").alias("last_term"),
            F.count("*").alias("terms"),
            F.sum("df").alias("postings"),
        )
    )
    range_no = F.row_number().over(Window.orderBy("share")) - 1
    return ranges.select(
        range_no.alias("range_no"), "first_term", "last_term", "terms", "postings"
    )


def compute_term_positions(
    docs: DataFrame, chunk_positions: int = CHUNK_POSITIONS
) -> DataFrame:
    """Return every occurrence as ``(doc, position, term, gap)``, sorted by term, doc and position.

    ``position`` is relative to the whole document, whose lines are deduplicated and ordered by folder, file name
    and offset. ``gap`` is the distance to the term's previous position in that document.

    Occurrences are shuffled once. Gaps are computed per document chunk, so even the most frequent term of a
    huge document is spread across tasks; a few helper rows carry positions over chunk boundaries.
    """
    lines = docs.filter(has_terms("text")).select("doc", *LINE_KEY, "text").distinct()
    with_lengths = lines.withColumn("length", term_count("text"))
    with_offsets = with_preceding_aggregates(
        with_lengths, ["doc"], LINE_KEY, sums={"start": F.col("length")}
    )
    with_offsets = materialize(with_offsets.select("doc", "start", "length", "text"))

    def explode_occurrences(rows: DataFrame) -> DataFrame:
        exploded = rows.select(
            "doc", "start", F.posexplode(terms_of("text")).alias("offset", "term")
        )
        positions = exploded.select(
            "term", "doc", (F.col("start") + F.col("offset")).alias("position")
        )
        return positions.withColumn(
            "stretch", integer_divide(F.col("position"), chunk_positions)
        )

    rows = explode_occurrences(repartition_small_scan(with_offsets))
    long_docs = with_offsets.filter(
        F.col("start") + F.col("length") > chunk_positions
    ).select("doc")
    if not long_docs.isEmpty():
        # Copy a term's last position in each chunk to the start of the next chunk that contains the term.
        long_doc_rows = explode_occurrences(
            lookup_join(with_offsets, long_docs.distinct(), ["doc"], "left_semi")
        )
        last_positions = long_doc_rows.groupBy("term", "doc", "stretch").agg(
            F.max("position").alias("position")
        )
        next_chunk = F.lead("stretch").over(
            Window.partitionBy("term", "doc").orderBy("stretch")
        )
        rows = rows.unionByName(
            last_positions.withColumn("stretch", next_chunk).dropna(subset="stretch")
        )

    chunk_key = ["term", "doc", "stretch"]
    gap = F.col("position") - F.lag("position").over(
        Window.partitionBy(*chunk_key).orderBy("position")
    )
    return (
        rows.repartitionByRange(*chunk_key)
        .withColumn("gap", gap)
        .filter(F.col("stretch") == integer_divide(F.col("position"), chunk_positions))
        .sortWithinPartitions(*chunk_key, "position")
        .select("doc", "position", "term", "gap")
    )


def encode_posting_blocks(
    postings: DataFrame,
    doc_numbers: DataFrame,
    size: int = 128,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Split each term's postings into blocks of ``size``, storing term frequencies and delta-encoded document numbers.

    ``first_doc_no``, ``last_doc_no`` and ``max_tf`` let a reader skip a block without decoding it. Terms with more
    than ``block_postings`` postings are spread across multiple tasks.
    """
    numbered = join_documents(materialize(postings), doc_numbers).select(
        "term", F.col("doc_no").alias("doc"), "tf"
    )
    entry = F.struct(F.col("doc").alias("doc_no"), "tf")
    blocks = split_posting_lists(
        numbered, entry, size, block_postings
    ).withColumnRenamed("part", "block_no")

    block = F.col("entries")
    gaps = F.transform(
        block,
        lambda posting, i: posting["doc_no"]
        - block[F.greatest(i - 1, F.lit(0))]["doc_no"],
    )
    return blocks.select(
        "term",
        "block_no",
        block[0]["doc_no"].alias("first_doc_no"),
        F.element_at(block, -1)["doc_no"].alias("last_doc_no"),
        F.array_max(block["tf"]).alias("max_tf"),
        gaps.alias("gaps"),
        block["tf"].alias("tfs"),
    )


def decode_posting_blocks(blocks: DataFrame, doc_numbers: DataFrame) -> DataFrame:
    """Decode the output of :func:`encode_posting_blocks` into the original postings."""
    doc_nos = F.aggregate(
        F.slice("gaps", 2, F.array_size("gaps")),
        F.array("first_doc_no"),
        lambda acc, gap: F.array_append(acc, F.element_at(acc, -1) + gap),
    )
    numbered = blocks.select(
        "term", F.inline(F.arrays_zip(doc_nos, "tfs")).alias("doc_no", "tf")
    )
    return lookup_join(numbered, doc_numbers, ["doc_no"]).select("term", "doc", "tf")


def compute_normalized_term_stats(postings: DataFrame) -> DataFrame:
    """Compute term statistics after normalizing case and character width, summarizing each form's spelling variants.

    Only the vocabulary is processed in Python. Postings are re-aggregated only for forms with multiple
    spellings, since a form with one spelling has that spelling's ``df``.
    """
    postings = materialize(postings)
    terms = postings.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("cf")
    )
    terms = materialize(terms.withColumn("folded", folded("term")))
    forms = materialize(
        terms.groupBy("folded").agg(
            F.count("*").alias("spellings"),
            F.min(F.struct(-F.col("cf"), "term"))["term"].alias("top_spelling"),
            F.max("df").alias("single_df"),
            F.sum("cf").alias("cf"),
        )
    )
    variants = terms.join(
        forms.filter(F.col("spellings") > 1), "folded", "left_semi"
    ).select("term", "folded")
    merged = (
        lookup_join(postings, variants, ["term"])
        .groupBy("folded")
        .agg(F.count_distinct("doc").alias("merged_df"))
    )
    stats = forms.join(merged, "folded", "left").withColumn(
        "df", F.coalesce("merged_df", "single_df")
    )
    return with_average(stats.select("folded", "spellings", "top_spelling", "df", "cf"))


def character_bigram_postings(docs: DataFrame) -> DataFrame:
    """Return ``(gram, doc, tf)`` for each term's overlapping code point bigrams, or its only code point."""
    term_char = r"[^ \t\n\r\f]"
    # Capture in a lookahead, then consume one code point, so that bigrams overlap and surrogate pairs stay intact.
    pattern = (
        rf"(?=({term_char}{term_char}?)){term_char}(?:{term_char}(?!{term_char}))?"
    )
    grams = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 1)).alias("gram"), "doc"
    )
    return grams.groupBy("gram", "doc").agg(F.count("*").alias("tf"))


def build_prefix_completions(
    terms: DataFrame, max_prefix_length: int = 3, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` terms by ``df`` for every prefix of up to ``max_prefix_length`` code points."""
    lengths = F.sequence(F.lit(1), F.least(F.length("term"), F.lit(max_prefix_length)))
    prefixed = terms.withColumn("length", F.explode(lengths)).withColumn(
        "prefix", F.left("term", "length")
    )
    completions = top_per_group(
        prefixed, ["prefix"], [F.desc("df"), F.desc("cf"), "term"], limit
    )
    return completions.select("prefix", "rank", "term", "df", "cf")
