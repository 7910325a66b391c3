"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Under a global token ordering, two similar sets must share a token in their prefixes. If both prefixes are extended
by ``m - 1`` tokens, they must share ``m``. Each document picks the ``m`` with the lowest estimated cost: longer
prefixes mean more postings to scan, but fewer candidates to verify. A pair uses the smaller of its two values.

A *posting* is one prefix token of one document, and a *posting list* holds all postings for one token.

The global ordering uses approximate frequencies, so documents in a near-duplicate cluster keep frequent tokens in
their prefixes and would all become candidates for each other. These *crowded* documents are self-joined under a second
ordering, based on exact counts, which puts each one's edits in its prefix. All other pairs use the global ordering.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.batches import iter_text_chunks
from termloom.llm.components import find_linked_components
from termloom.llm.shingles import HASH_BITS, frequency_classes, iter_shingle_sets
from termloom.plans.joins import SALT, SaltedRows, lookup_join, prefilter_by_keys
from termloom.plans.ordering import top_per_group
from termloom.plans.workspace import materialize, replace_materialized, temporary_tables

# Posting lists are expanded into pairs once that yields at most this many rows per initial posting.
PAIRS_PER_POSTING = 2

_POSTING_COLUMNS = ("token", "doc_id", "size", "place", "matches", "usable", "postings")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each row.

    ``component_id`` is the minimum id in the row's connected component. See :class:`JaccardJoin`.
    """
    with temporary_tables(docs.sparkSession) as keep:
        return keep(JaccardJoin(docs, shingle_words, percent).groups())


class JaccardJoin:
    """Find pairs of ``(doc_id, text)`` rows whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text's shingle set holds all its n-grams of
    ``shingle_words`` words, without truncation; a shorter text is a single shingle. A null or blank text has an empty
    set and never matches. A row with a null id never matches either, and gets a null component. Rows that share an id
    form one node, connected through any of their texts. Other columns are ignored, and empty input gives empty results.
    Prefixes are extended to require at most ``max_matches`` shared tokens, which only affects performance.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        max_matches: int = 8,
    ):
        if shingle_words < 1 or max_matches < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles and matches must be positive, and the similarity from 1 to 100 percent"
            )
        self._shingle_words = shingle_words
        self._percent = percent
        self._max_matches = max_matches
        self._texts = docs.select(F.col("doc_id").cast("long"), "text")
        self._sets = materialize(self._prefixes())
        self._linkable = self._sets.filter("size > 0 AND doc_id IS NOT NULL")
        by_digest = self._linkable.groupBy("digest").agg(
            F.min("doc_id").alias("other_id"), F.count("*").alias("rows")
        )
        self._repeated = materialize(by_digest.filter("rows > 1"))

    def copies(self) -> DataFrame:
        """Return ``(doc_id, other_id)``: each duplicate and its representative, the minimum id with the same set."""
        digests = self._linkable.select("digest", "doc_id")
        duplicates = lookup_join(digests, self._repeated, ["digest"], counted_by="rows")
        return duplicates.filter("doc_id != other_id").select("doc_id", "other_id")

    def pairs(self) -> DataFrame:
        """Return ``(doc_id, other_id, similarity)`` for every similar pair of representatives, larger id first.

        The output is quadratic in the size of a near-duplicate cluster; :meth:`groups` avoids enumerating it.
        """
        postings = self._adapted_postings()
        crowded = self._crowd_postings(postings).withColumns(
            {"group": F.col("doc_id"), "in_main": F.lit(False)}
        )
        return self._verified(self._all_candidates(postings, crowded))

    def groups(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for each input row.

        Edges within a group are redundant, so those pairs are never generated. Each crowded document is first compared
        with a single hub, which clusters near-duplicates in linear time. This repeats while the pair count is large
        and at least halves each round. The exact join then runs on the remaining cross-group pairs.
        """
        postings = self._adapted_postings()
        crowded = self._crowd_postings(postings)
        grouped = crowded.withColumn("group", F.col("doc_id"))
        edges = materialize(self.copies())
        pair_budget = PAIRS_PER_POSTING * crowded.count()
        prev_num_pairs = None
        while True:
            list_stats = materialize(
                _find_cross_group_lists(grouped, self._may_be_smaller())
            )
            with_stats = lookup_join(
                grouped,
                list_stats,
                ["token"],
                salt_from=["doc_id"],
                counted_by="entries",
            )
            eligible = with_stats.filter(self._overlap("smallest") <= F.col("usable"))
            cross_group = materialize(
                eligible.select(
                    *_POSTING_COLUMNS, "group", "hub", F.expr("group = main AS in_main")
                )
            )
            num_pairs = list_stats.agg(F.sum("pairs")).first()[0] or 0
            use_hubs = (
                num_pairs > 0
                if prev_num_pairs is None
                else pair_budget < num_pairs <= prev_num_pairs / 2
            )
            if not use_hubs:
                break
            edges = edges.union(
                materialize(
                    self._verified(self._hub_candidates(cross_group)).drop("similarity")
                )
            )
            grouped = materialize(
                _with_groups(cross_group.select(*_POSTING_COLUMNS), edges)
            )
            prev_num_pairs = num_pairs
        edges = edges.union(
            materialize(
                self._verified(self._all_candidates(postings, cross_group)).drop(
                    "similarity"
                )
            )
        )
        return _with_groups(self._sets.select("doc_id", "size"), edges).toDF(
            "doc_id", "n_shingles", "component_id"
        )

    def _prefixes(self) -> DataFrame:
        """Compute each row's shingle set size, set digest and maximum-length prefix."""
        return self._described(
            self._texts,
            100 - self._percent,
            frequency_classes(self._texts, self._shingle_words),
        )

    def _described(
        self, texts: DataFrame, prefix_percent: int, classes: np.ndarray | None = None
    ) -> DataFrame:
        """Compute each row's set size, digest and prefix: ``prefix_percent`` of the set plus ``max_matches`` tokens."""
        shingle_words = self._shingle_words
        max_matches = self._max_matches

        def summarize_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                sets = list(iter_shingle_sets(chunk["text"], shingle_words, classes))
                columns = {
                    "doc_id": chunk["doc_id"],
                    "size": [len(tokens) for tokens in sets],
                    "digest": [hashlib.sha256(tokens).digest()[:16] for tokens in sets],
                    "prefix": [
                        tokens[: len(tokens) * prefix_percent // 100 + max_matches]
                        for tokens in sets
                    ],
                }
                yield pa.record_batch(columns)

        return texts.mapInArrow(
            summarize_sets, "doc_id long, size long, digest binary, prefix array<long>"
        )

    def _representatives(self) -> DataFrame:
        """Deduplicate rows by shingle set, keeping the minimum id. Prefixes of unique sets are not shuffled."""
        unique, maybe_duplicates = (
            prefilter_by_keys(self._linkable, self._repeated, "digest", residue)
            for residue in (True, False)
        )
        return unique.unionByName(
            top_per_group(maybe_duplicates, ["digest"], ["doc_id"], 1).drop("rank")
        )

    def _adapted_postings(self) -> DataFrame:
        """Build the representatives' postings under the global ordering, flagging ``crowded`` documents.

        A document is crowded if its posting lists hold more than ``PAIRS_PER_POSTING`` other entries per prefix token.
        Rare tokens count only if it shares enough tokens to be a near-duplicate, since any text has some chance matches.
        ``crowd_only`` marks posting lists too long to contain an uncrowded match of a compatible size.
        """
        postings = self._representatives().select(
            "doc_id", "size", F.posexplode("prefix").alias("place", "token")
        )
        # Most posting lists are singletons, and one shuffle drops them. Frequent tokens are always kept, and are also
        # partitioned by document to avoid skew.
        is_frequent = F.shiftright("token", HASH_BITS) > 0
        list_size = F.count("*").over(
            Window.partitionBy("token", F.when(is_frequent, F.col("doc_id")))
        )
        shared = materialize(
            postings.withColumn("shared", is_frequent | (list_size > 1))
            .filter("shared")
            .drop("shared")
        )

        doc_window = Window.partitionBy("doc_id", "size")
        other_entries = F.col("entries") - 1
        frequent_entries = F.when(is_frequent, other_entries).otherwise(0)
        may_be_duplicate = F.col("postings") >= self._overlap("size") - F.col(
            "size"
        ) + self._longest_prefix("size")
        num_hits = F.when(
            may_be_duplicate, F.sum(other_entries).over(doc_window)
        ).otherwise(F.sum(frequent_entries).over(doc_window))
        max_other_size = f"(100 * size div {self._percent})"
        crowded = (num_hits > PAIRS_PER_POSTING * self._longest_prefix("size")).alias(
            "crowded"
        )
        crowd_only = (
            frequent_entries > PAIRS_PER_POSTING * self._longest_prefix(max_other_size)
        ).alias("crowd_only")
        return self._adapted(shared, crowded, crowd_only)

    def _crowd_postings(self, postings: DataFrame) -> DataFrame:
        """Build postings for the crowded documents, ordering their full sets by document frequency among them.

        Tokens are mapped to negative values so they cannot collide with posting lists from the global ordering.
        """
        crowded = materialize(
            postings.filter("crowded").select("doc_id", "size").distinct()
        )
        sets = self._described(
            prefilter_by_keys(
                self._texts.filter("doc_id IS NOT NULL"), crowded, "doc_id"
            ),
            100,
        )
        sets = materialize(
            top_per_group(sets, ["digest"], ["doc_id"], 1).join(
                crowded, crowded.columns, "left_semi"
            )
        )
        tokens = sets.select("doc_id", "size", F.explode("prefix").alias("token"))
        doc_freqs = (
            tokens.groupBy("token")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        shared = lookup_join(
            tokens, doc_freqs, ["token"], salt_from=["doc_id"], counted_by="holders"
        )
        # Count positions from the end, because tokens unique to a document sort first and have been filtered out.
        reverse_window = Window.partitionBy("doc_id", "size").orderBy(
            F.desc("holders"), "token"
        )
        position = F.col("size") - F.row_number().over(reverse_window)
        ranked = shared.select(
            "doc_id",
            "size",
            position.alias("place"),
            F.bitwise_not("token").alias("token"),
        )
        return self._adapted(
            replace_materialized(
                sets, ranked.filter(F.col("place") < self._longest_prefix("size"))
            )
        )

    def _adapted(self, shared: DataFrame, *extra_cols: Column) -> DataFrame:
        """Choose each document's lowest-cost ``matches`` and return its prefix postings, with any ``extra_cols``.

        Only posting lists with two or more ``entries`` are kept. ``usable`` counts a document's tokens from its first
        such posting on, an upper bound on its overlap with any match. ``postings`` counts such postings in its
        maximum-length prefix.
        """
        list_stats = shared.groupBy("token").agg(
            F.count("*").alias("entries"),
            F.floor(F.avg("size")).alias("usual_size"),
            (100 * F.min("size") >= self._percent * F.max("size")).alias("sizes_fit"),
        )
        list_stats = list_stats.filter(
            "entries > 2 OR (entries = 2 AND sizes_fit)"
        ).drop("sizes_fit")
        with_stats = lookup_join(
            shared, list_stats, ["token"], salt_from=["doc_id"], counted_by="entries"
        )
        # Offset of the posting past the unextended prefix, assuming the other set has the posting list's average size.
        with_stats = with_stats.withColumn(
            "beyond", F.col("place") + self._overlap("usual_size") - F.col("size")
        )
        doc_window = Window.partitionBy("doc_id", "size")

        def score_prefix(matches: int) -> Column:
            other_entries = F.when(
                F.col("beyond") < matches, F.col("entries") - 1
            ).otherwise(0)
            scanned = F.sum(other_entries).over(doc_window)
            # Each candidate accounts for ``matches`` scanned entries, and verifying it costs one pass over the set.
            cost = scanned + F.floor(scanned / matches).cast("double") * F.col("size")
            return F.struct((-cost).alias("saving"), F.lit(matches).alias("matches"))

        adapted = with_stats.withColumns(
            {
                "matches": F.array_max(
                    F.array(*map(score_prefix, range(1, self._max_matches + 1)))
                )["matches"],
                "usable": F.col("size") - F.min("place").over(doc_window),
                "postings": F.count("*").over(doc_window),
            }
        )
        may_match = f"postings >= {self._max_matches} OR 100 * postings >= {self._percent} * size"
        in_prefix = f"place < size * {100 - self._percent} div 100 + matches"
        return materialize(
            adapted.select(*_POSTING_COLUMNS, *extra_cols)
            .filter(may_match)
            .filter(in_prefix)
        )

    def _longest_prefix(self, size: str) -> Column:
        """Return the prefix length at ``max_matches`` for a set of the given size."""
        return F.expr(f"{size} * {100 - self._percent} div 100 + {self._max_matches}")

    def _overlap(self, other_size: str) -> Column:
        """Return the minimum overlap needed to reach the similarity threshold with a set of ``other_size``."""
        return F.expr(
            f"({self._percent} * (size + {other_size}) + {99 + self._percent}) div {100 + self._percent}"
        )

    def _may_be_smaller(self) -> Column:
        """Check whether a document has enough usable tokens to match a set of equal or larger size."""
        return self._overlap("size") <= F.col("usable")

    def _has_enough_postings(self) -> Column:
        """Check that a document and ``other`` each have as many postings as their maximum-length prefixes must share.

        That bound is the required overlap minus the larger set's suffix length. It prunes pairs whose prefixes are
        mostly unique and that only share boilerplate or a quoted passage.
        """
        max_size = "greatest(size, other.size)"
        suffix_length = F.expr(
            f"greatest({max_size} - {max_size} * {100 - self._percent} div 100 - {self._max_matches}, 0)"
        )
        return (
            F.least("postings", "other.postings")
            >= self._overlap("other.size") - suffix_length
        )

    def _with_enough_matches(self, posting_pairs: DataFrame) -> DataFrame:
        """Aggregate pairs of postings on the same token into the document pairs that share enough prefix tokens."""
        min_overlap = self._overlap("other.size")
        sizes_compatible = min_overlap <= F.least("usable", "other.usable")
        tokens_left = F.least(
            F.col("size") - F.col("place"), F.col("other.size") - F.col("other.place")
        )
        matches = F.least("matches", "other.matches")
        prefix_hits = posting_pairs.filter(
            sizes_compatible
            & (tokens_left > min_overlap - matches)
            & self._has_enough_postings()
        )
        pairs = prefix_hits.groupBy("doc_id", F.col("other.doc_id").alias("other_id"))
        match_counts = pairs.agg(
            F.count("*").alias("shared"),
            F.min(F.least(matches, min_overlap)).alias("required"),
        )
        return match_counts.filter("shared >= required")

    def _hub_candidates(self, postings: DataFrame) -> DataFrame:
        """Pair each document with at most one hub from another group: the one it matches on the most tokens."""
        pairs = self._with_enough_matches(
            postings.filter("NOT in_main").withColumnRenamed("hub", "other")
        )
        return top_per_group(pairs, ["doc_id"], [F.desc("shared"), "other_id"], 1)

    def _all_candidates(
        self, postings: DataFrame, crowded_postings: DataFrame
    ) -> DataFrame:
        """Generate candidates for both orderings. In the global one, crowded documents form each list's main group."""
        global_postings = postings.filter("NOT crowd_only").withColumns(
            {"group": F.col("doc_id"), "in_main": F.col("crowded")}
        )
        columns = [*_POSTING_COLUMNS, "group", "in_main"]
        return self._candidates(
            global_postings.select(columns).union(crowded_postings.select(columns))
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Generate all cross-group pairs that pass the prefix filter, skipping pairs within a list's main group.

        The larger set is the probe side. The smaller one only indexes the shorter prefix needed for an equal-size match.
        """
        sides = F.when(F.col("in_main"), F.lit([False])).otherwise(F.lit([False, True]))
        probes = postings.select(
            *_POSTING_COLUMNS, "group", F.explode(sides).alias("side")
        )
        index_prefix_length = F.expr(
            f"size * {100 - self._percent} div {100 + self._percent} + matches"
        )
        indexed = postings.filter(F.col("place") < index_prefix_length)
        other = F.struct(
            "size", "doc_id", "place", "matches", "usable", "postings", "group"
        ).alias("other")
        index = indexed.filter(self._may_be_smaller()).select(
            "token", F.col("in_main").alias("side"), other
        )
        salted = SaltedRows(probes, ["token", "side"], salt_from=["doc_id"])
        posting_pairs = salted.rows.join(
            salted.replicate(index).hint("merge"), salted.keys
        )
        other_is_smaller = (
            "other.size < size OR (other.size = size AND other.doc_id < doc_id)"
        )
        return self._with_enough_matches(
            posting_pairs.filter("other.group != group").filter(other_is_smaller)
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose exact Jaccard similarity meets the threshold.

        Shingle sets are recomputed from the texts, which are smaller than the sets.
        """
        shingle_words = self._shingle_words
        percent = self._percent
        candidates = materialize(candidates.select("doc_id", "other_id"))

        def join_text(pairs: DataFrame, id_col: str) -> DataFrame:
            """Join texts on ``doc_id``, which holds the candidates' ``id_col``. Only those texts are shuffled, once."""
            degrees = materialize(
                candidates.groupBy(F.col(id_col).alias("doc_id")).agg(
                    F.count("*").alias("_rows")
                )
            )
            salted = SaltedRows(pairs, ["doc_id"], ["other_id"], degrees)
            texts = salted.replicate(prefilter_by_keys(self._texts, degrees, "doc_id"))
            return salted.rows.join(texts.hint("merge"), salted.keys).drop(SALT)

        def filter_by_similarity(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                set_pairs = zip(
                    iter_shingle_sets(chunk["text"], shingle_words),
                    iter_shingle_sets(chunk["other_text"], shingle_words),
                )
                sizes = [
                    (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                    for a, b in set_pairs
                ]
                overlap, total = np.array(sizes).T
                scored = chunk.select(["doc_id", "other_id"]).append_column(
                    "similarity", overlap / (total - overlap)
                )
                yield scored.filter(100 * overlap >= percent * (total - overlap))

        text_pairs = join_text(
            join_text(candidates, "doc_id").toDF("other_id", "doc_id", "other_text"),
            "other_id",
        )
        edges = text_pairs.mapInArrow(
            filter_by_similarity, "doc_id long, other_id long, similarity double"
        )
        id_cols = [
            F.greatest("doc_id", "other_id").alias("doc_id"),
            F.least("doc_id", "other_id").alias("other_id"),
        ]
        return edges.select(*id_cols, "similarity")


def _find_cross_group_lists(postings: DataFrame, may_be_smaller: Column) -> DataFrame:
    """Compute ``entries``, cross-group ``pairs``, ``main`` group and ``hub`` per posting list that may connect groups.

    The main group has the most entries. Its hub is the member with the lowest fraction of rarer tokens, which among
    near-duplicates is the least edited one. ``smallest`` is the minimum size of the smaller set in any matching pair.
    """
    group_stats = postings.groupBy("token", "group").agg(
        F.count("*").cast("double").alias("members"),
        F.min(F.struct(F.expr("place / size AS rarer"), *_POSTING_COLUMNS[1:])).alias(
            "hub"
        ),
        F.min(F.when(may_be_smaller, F.col("size"))).alias("smallest"),
    )
    group_size = F.col("members")
    list_stats = group_stats.groupBy("token").agg(
        F.sum(group_size).alias("entries"),
        ((F.sum(group_size) ** 2 - F.sum(group_size**2)) / 2).alias("pairs"),
        F.min("smallest").alias("smallest"),
        F.min(F.struct(-group_size, "hub", F.col("group").alias("main"))).alias(
            "largest"
        ),
    )
    cross_group_lists = list_stats.filter("pairs > 0 AND smallest IS NOT NULL")
    return cross_group_lists.select(
        "token", "entries", "pairs", "smallest", "largest.hub", "largest.main"
    )


def _with_groups(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = df.join(find_linked_components(edges), "doc_id", "left")
    return joined.select(*df.columns, F.coalesce("group", "doc_id").alias("group"))
