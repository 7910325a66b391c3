"""Train a classifier that predicts a label, such as genre or author, from a document's terms.

The model is multinomial naive Bayes stored in DataFrames. MLlib's classifiers keep a dense label-by-term
matrix in one process, which does not scale when the number of authors grows with the corpus. This module also
scores every label for every document, but in document-by-label tiles. Each task reduces its tile to the best
label per document, so the full score matrix is never shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.numbers import integer_divide
from termloom.functions.products import SparseVectors, dot_products
from termloom.operators.postings import join_documents, term_statistics
from termloom.plans.joins import lookup_join, prefilter_by_keys, split_lookup_join
from termloom.plans.ordering import with_preceding_aggregates
from termloom.plans.unions import union_all
from termloom.plans.workspace import materialize
from termloom.sources.staging import staged_output

# Each label's term counts are smoothed with this fraction of the counts over the whole training set.
_BLEND_SHARE = 0.02

# A term is a signature of a label if most training documents with the term have that label and repeat the term.
# Each signature that a document repeats adds this much to the label's log-odds.
_SIGNATURE_LOG_ODDS = 3.0

# Synthetic features: bias, document length and the repeated-term prefix. Terms have no spaces, so these cannot collide.
_ALWAYS = " always"
_LENGTH = " length"
_REPEATS = " repeats "

# Approximate number of weight rows per tile. A tile holds four times as many of the narrower document feature rows.
TILE_ROWS = 1 << 18

_TILE_WINNERS_SCHEMA = pa.schema(
    {
        "doc": pa.string(),
        "best": pa.float64(),
        "label_no": pa.int64(),
        "mass": pa.float64(),
    }
)


@dataclass(frozen=True)
class LabelModel:
    """A trained classifier. A label's score is the dot product of its weights and a document's feature values."""

    labels: DataFrame
    """``(label, label_no)``, numbered from 0."""
    features: DataFrame
    """``(term, df)``: the terms used as count features."""
    weights: DataFrame
    """``(input, block, weights)``, with one entry per label in a block. Missing weights are treated as 0."""

    def save(self, output_path: str) -> None:
        """Write the model to a new directory."""
        with staged_output(self.labels.sparkSession, output_path) as staging_dir:
            for field in fields(self):
                getattr(self, field.name).write.parquet(f"{staging_dir}/{field.name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelModel:
        """Read a saved model."""
        return cls(
            *[spark.read.parquet(f"{path}/{field.name}") for field in fields(cls)]
        )

    def predict(self, postings: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
        """Return ``(doc, label, confidence)`` for every document. Predictions are null if the training set was empty.

        ``confidence`` is the predicted label's posterior probability, normalized over all labels.
        """
        postings = materialize(postings)
        joined = split_lookup_join(postings, self.features, ["term"], "df", "left")
        docs = materialize(
            joined.groupBy("doc").agg(
                F.sum(F.nvl2("df", "tf", F.lit(0))).alias("length")
            )
        )
        inputs = [
            postings.select("doc", "term", "tf"),
            postings.filter(F.col("tf") > 1).select(
                "doc", F.concat(F.lit(_REPEATS), "term"), F.lit(1)
            ),
            docs.select("doc", F.lit(_LENGTH), "length"),
            docs.select("doc", F.lit(_ALWAYS), F.lit(1)),
        ]
        feature_values = union_all(
            rows.toDF("doc", "input", "amount") for rows in inputs
        )
        by_doc = _find_best_label_per_tile(
            feature_values, materialize(self.weights), tile_rows
        ).groupBy("doc")
        merged = by_doc.agg(
            F.collect_list(F.struct("best", "label_no", "mass")).alias("tiles")
        )
        best = F.col("best")
        normalizer = F.aggregate(
            "tiles",
            F.lit(0.0),
            lambda acc, tile: acc + tile["mass"] * F.exp(tile["best"] - best),
        )
        best_labels = merged.withColumn("winner", F.array_max("tiles")).select(
            "doc", "tiles", "winner.*"
        )
        predictions = materialize(
            best_labels.select("doc", "label_no", (1 / normalizer).alias("confidence"))
        )
        labelled_predictions = lookup_join(predictions, self.labels, ["label_no"])
        return docs.join(labelled_predictions, "doc", "left").select(
            "doc", "label", "confidence"
        )


def _find_best_label_per_tile(
    amounts: DataFrame, weights: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the ``best`` score, its ``label_no`` and ``mass = sum(exp(score - best))`` per document and tile."""
    amounts = materialize(prefilter_by_keys(amounts, weights, "input"))
    doc_parts = max(
        amounts.count() // (4 * tile_rows),
        amounts.sparkSession.sparkContext.defaultParallelism,
    )
    num_weight_rows, num_blocks = weights.agg(
        F.count("*"), F.coalesce(F.max("block"), F.lit(0)) + 1
    ).first()
    label_parts = min(num_weight_rows // tile_rows + 1, num_blocks)

    amounts = amounts.withColumn(
        "doc_part", F.pmod(F.xxhash64("doc"), F.lit(doc_parts))
    )
    matched_weights = weights.hint("merge").join(
        amounts.select("input", "doc_part").distinct(), "input"
    )
    doc_side = amounts.withColumn(
        "label_part", F.explode(F.sequence(F.lit(0), F.lit(label_parts - 1)))
    )
    label_side = matched_weights.withColumn(
        "label_part", (F.col("block") % label_parts).cast("int")
    )
    # Use one partition per tile. With hash partitioning and coalescing, one task would sort several tiles together.
    tile_id = (F.col("doc_part") * label_parts + F.col("label_part")).cast("int")
    num_tiles = doc_parts * label_parts
    sides = [
        side.withColumn("tile", tile_id).drop("doc_part", "label_part")
        for side in (doc_side, label_side)
    ]
    left, right = (
        side.toDF(*side.columns).repartitionById(num_tiles, "tile").groupBy("tile")
        for side in sides
    )
    return left.cogroup(right).applyInArrow(
        _score_tile, "doc string, best double, label_no long, mass double"
    )


def _score_tile(amounts: pa.Table, weights: pa.Table) -> pa.Table:
    if not len(amounts) or not len(weights):
        return _TILE_WINNERS_SCHEMA.empty_table()
    inputs = weights["input"].combine_chunks().dictionary_encode()
    blocks, block_indices = np.unique(weights["block"].to_numpy(), return_inverse=True)
    weight_matrix = (
        pc.list_flatten(weights["weights"]).to_numpy().reshape(len(weights), -1)
    )
    width, (row, slot) = weight_matrix.shape[1], np.nonzero(~np.isnan(weight_matrix))
    label_indices = block_indices[row] * width + slot
    labels = SparseVectors(
        len(blocks) * width,
        label_indices,
        inputs.indices.to_numpy()[row],
        weight_matrix[row, slot],
    )
    unused_slots = np.flatnonzero(
        np.bincount(label_indices, minlength=labels.size) == 0
    )

    amounts = amounts.append_column(
        "key", pc.index_in(amounts["input"], inputs.dictionary)
    ).drop_null()
    doc_names = amounts["doc"].combine_chunks().dictionary_encode()
    values = amounts["amount"].to_numpy().astype(float)
    docs = SparseVectors(
        len(doc_names.dictionary),
        doc_names.indices.to_numpy(),
        amounts["key"].to_numpy(),
        values,
    )
    batches = []
    for offset, scores in dot_products(docs, labels):
        scores[:, unused_slots] = -np.inf
        block_scores = scores.reshape(len(scores), len(blocks), width)
        best = scores.max(axis=1)
        # Break ties in favour of the last block, consistent with tie-breaking between tiles.
        best_block = len(blocks) - 1 - block_scores.max(axis=2)[:, ::-1].argmax(axis=1)
        label_no = blocks[best_block] * width + block_scores[
            np.arange(len(scores)), best_block
        ].argmax(axis=1)
        normalizer = np.exp(scores - best[:, None]).sum(axis=1)
        columns = [
            doc_names.dictionary.slice(offset, len(scores)),
            best,
            label_no,
            normalizer,
        ]
        batches.append(pa.record_batch(columns, schema=_TILE_WINNERS_SCHEMA))
    return pa.Table.from_batches(batches, _TILE_WINNERS_SCHEMA)


def train_label_model(
    postings: DataFrame,
    doc_labels: DataFrame,
    min_doc_share: float = 0.0,
    block_labels: int = 32,
) -> LabelModel:
    """Train a model on the documents in ``doc_labels``, a DataFrame of ``(doc, label)``.

    By default all terms are count features, since topic words distinguish genres. A large ``min_doc_share`` keeps only
    the function words in at least that fraction of documents, which distinguish authors. Any term can be a signature.
    """
    training = materialize(join_documents(materialize(postings), doc_labels))
    docs_per_label = materialize(
        training.groupBy("label").agg(F.count_distinct("doc").alias("docs"))
    )
    labels = materialize(
        with_preceding_aggregates(
            docs_per_label, [], ["label"], sums={"label_no": F.lit(1)}
        )
    )
    num_labels, num_docs = labels.agg(
        F.count("*"), F.coalesce(F.sum("docs"), F.lit(0))
    ).first()
    terms = materialize(term_statistics(training).drop("avg_tf"))
    is_feature = F.col("df") >= min_doc_share * num_docs
    is_signature = (F.col("repeaters") > 1) & (2 * F.col("repeaters") > F.col("df"))
    features = terms.filter(is_feature)

    aggregates = [
        F.sum("tf").alias("uses"),
        F.count_if(F.col("tf") > 1).alias("repeaters"),
    ]
    counts = training.groupBy("label", "term").agg(*aggregates)
    counts = materialize(
        split_lookup_join(materialize(counts), terms, ["term"], "df").filter(
            is_feature | is_signature
        )
    )
    feature_counts = counts.filter(is_feature)
    signatures = counts.filter(is_signature)
    pseudocount = _BLEND_SHARE * F.col("cf") + 1
    length_penalty = F.log1p(
        F.sum("uses") / features.agg(F.sum(pseudocount)).first()[0]
    )
    entries = [
        feature_counts.select("label", "term", F.log1p(F.col("uses") / pseudocount)),
        feature_counts.groupBy("label").agg(F.lit(_LENGTH), -length_penalty),
        signatures.select(
            "label", F.concat(F.lit(_REPEATS), "term"), F.lit(_SIGNATURE_LOG_ODDS)
        ),
        labels.select("label", F.lit(_ALWAYS), F.log(F.col("docs") / num_docs)),
    ]
    indexed = lookup_join(
        union_all(rows.toDF("label", "input", "weight") for rows in entries),
        labels,
        ["label"],
    )
    width = max(min(block_labels, num_labels), 1)
    slots = [
        F.max(F.when(F.col("label_no") % width == slot, F.col("weight")))
        for slot in range(width)
    ]
    blocks = indexed.groupBy(
        "input", integer_divide(F.col("label_no"), width).alias("block")
    )
    weights = blocks.agg(F.array(*slots).alias("weights"))
    return LabelModel(labels.drop("docs"), features.select("term", "df"), weights)
