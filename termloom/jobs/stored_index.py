"""A persisted inverted index, updated incrementally without rescanning previously indexed text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.postings import term_frequency, term_statistics, with_average
from termloom.operators.tokens import tokenize
from termloom.plans.partitioning import repartition_text_scan
from termloom.plans.workspace import materialize, temporary_tables
from termloom.sources.quarantine import Quarantine, screen
from termloom.sources.versioned import CounterTable, Table, UpsertTable, VersionedStore

_POSTINGS = CounterTable(
    "postings",
    "term string, doc string, tf bigint",
    keys=("doc", "term"),
    bucket_by="doc",
)
_TERMS = CounterTable(
    "terms", "term string, df bigint, cf bigint", keys=("term",), bucket_by="term"
)
_SEEN_DOCS = Table("seen_docs", "doc string", keys=("doc",))
_REVISIONS = UpsertTable(
    "revisions", "doc string, changed_at timestamp, change_id bigint", keys=("doc",)
)


class StoredIndex:
    """Persisted postings and term statistics that stay consistent with each other.

    Each update writes only its deltas and commits them atomically, so an interrupted update leaves the
    previous version readable. An update containing only new documents never reads the stored postings.
    Postings are bucketed by document, so other updates read only the buckets of the existing documents they touch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.store = VersionedStore(
            spark, path, _POSTINGS, _TERMS, _SEEN_DOCS, _REVISIONS
        )

    def postings(self) -> DataFrame:
        """Return the current postings as ``(term, doc, tf)``."""
        return self.store.read(_POSTINGS.name)

    def terms(self, term_filter: DataFrame | None = None) -> DataFrame:
        """Return the current ``(term, df, cf, avg_tf)``, optionally restricted to the terms in ``term_filter``."""
        if term_filter is None:
            return with_average(self.store.read(_TERMS.name))
        return with_average(
            _TERMS.combine(
                self.store.read_uncombined(
                    _TERMS.name, term_filter.select("term").distinct()
                )
            )
        )

    def revisions(self) -> DataFrame:
        """Return ``(doc, changed_at, change_id)`` for each document's last applied change, including deletes."""
        return self.store.read(_REVISIONS.name)

    def add(self, postings: DataFrame, batch_id: str) -> None:
        """Add a batch of postings, which may extend already indexed documents. Idempotent per ``batch_id``."""
        if not batch_id:
            raise ValueError("a delivery needs a name")
        if self.store.has(batch_id):
            return
        with temporary_tables(self._spark):
            added = materialize(postings)
            new_docs, existing = self._look_up(added.select("doc").distinct())
            # A posting that matches a stored one increases collection frequency but not document frequency.
            corrections = existing.join(added, ["term", "doc"], "left_semi").select(
                "term", F.lit(-1).alias("df")
            )
            term_deltas = _TERMS.combine(
                term_statistics(added).drop("avg_tf"), corrections
            )
            self.store.update(
                {
                    _POSTINGS.name: added,
                    _TERMS.name: term_deltas,
                    _SEEN_DOCS.name: new_docs,
                },
                batch_id,
            )

    def apply_changes(
        self, changes: DataFrame, quarantine: Quarantine | None = None
    ) -> None:
        """Apply a change feed in which ``put`` upserts a document's full text and ``delete`` removes the document.

        Only each document's latest change applies, by ``changed_at`` and then ``change_id``, regardless of arrival
        order. Replaying a feed is therefore idempotent, and a late-arriving put does not undo a newer delete.
        """
        is_valid = (F.col("doc") != "") & F.col("change_kind").isin("put", "delete")
        valid_changes = screen(
            changes, is_valid, "invalid_document_change", F.col("change_id"), quarantine
        )
        with temporary_tables(self._spark):
            pending_changes = materialize(self._newer_than_applied(valid_changes))
            new_docs, old_postings = self._look_up(pending_changes.select("doc"))
            new_postings = term_frequency(
                tokenize(repartition_text_scan(pending_changes))
            )
            added = new_postings.withColumn("df", F.lit(1))
            retracted = old_postings.withColumns({"tf": -F.col("tf"), "df": F.lit(-1)})
            deltas = materialize(_POSTINGS.combine(added, retracted))
            self.store.update(
                {
                    _POSTINGS.name: deltas,
                    _TERMS.name: _TERMS.combine(
                        deltas.select("term", "df", F.col("tf").alias("cf"))
                    ),
                    _SEEN_DOCS.name: new_docs,
                    _REVISIONS.name: pending_changes,
                }
            )

    def _look_up(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the never-indexed documents and the stored postings of the rest. ``docs`` must be distinct."""
        empty_postings = self.postings().limit(0)
        if not self.store.exists():
            return docs, empty_postings
        seen_docs = self.store.read(_SEEN_DOCS.name).withColumn("seen", F.lit(True))
        flagged = materialize(docs.join(seen_docs, "doc", "left"))
        new_docs = flagged.filter(F.col("seen").isNull())
        existing_docs = flagged.filter("seen").select("doc")
        if existing_docs.isEmpty():
            return new_docs, empty_postings
        return new_docs, _POSTINGS.combine(
            self.store.read_uncombined(_POSTINGS.name, existing_docs)
        )

    def _newer_than_applied(self, changes: DataFrame) -> DataFrame:
        """Return each document's latest change if it is newer than the last applied one. Deletes have null text."""
        order_cols = ["changed_at", "change_id"]
        text = F.when(F.col("change_kind") == "put", F.col("text")).alias("text")
        latest = (
            changes.groupBy("doc")
            .agg(F.max(F.struct(*order_cols, text)).alias("last"))
            .select("doc", "last.*")
        )
        applied = self.revisions().select("doc", F.struct(*order_cols).alias("applied"))
        is_newer = F.col("applied").isNull() | (
            F.struct(*order_cols) > F.col("applied")
        )
        return latest.join(applied, "doc", "left").filter(is_newer).drop("applied")


def compare_term_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two snapshots of the term statistics, filling in 0 where a term is missing."""
    old_stats = before.select(
        "term", F.col("df").alias("old_df"), F.col("cf").alias("old_cf")
    )
    return with_average(
        old_stats.join(after.select("term", "df", "cf"), "term", "full").fillna(0)
    )
