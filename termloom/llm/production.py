"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.columns import in_fold
from termloom.llm.inputs import read_input, read_training_labels
from termloom.llm.packing import tokenize_into_pieces, pack_pieces
from termloom.llm.toxicity import Lexicon, learn_lexicon

# (number of folds, held-out fold index) for the toxicity labels.
TOXICITY_FOLD = (5, 0)
TOXICITY_THRESHOLD = 0.5

TOKENIZER_NAME = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048


def train_production_lexicon(spark: SparkSession, tables: str) -> Lexicon:
    """Train the toxicity lexicon on the ``documents`` and ``labels`` tables, excluding the held-out fold."""
    labels = read_training_labels(spark, tables, "toxic", in_fold(*TOXICITY_FOLD))
    return learn_lexicon(read_input(spark, tables, "documents"), labels)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's document id, token range, checksum and position in the packed sequences.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
