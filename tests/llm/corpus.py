"""Small test corpora and pure-Python reference tokenization. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = tuple(
    "row document hash bucket blob size token label start words rank a.b".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def blank_separated(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_text(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def hash_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


# Null, empty, whitespace-only, unspaced and very long texts, null ids, a duplicate row, and an id with two texts.
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\r\f\v"),
    (-4, "É 𠮟 x\u2028y\x00z"),
    (-5, "x" * 100_000),
    (-6, random_text(40_000, seed=-6)),
    (None, "no id at all here"),
    (None, None),
    (-7, "a row that comes twice"),
    (-7, "a row that comes twice"),
    (-8, "one text"),
    (-8, "and another one under the same id"),
]


def make_docs_df(
    spark: SparkSession, docs: list[tuple], clashing: bool = True
) -> DataFrame:
    """Build a three-partition ``(doc_id, text)`` DataFrame, by default with an extra column per conflicting name."""
    df = spark.createDataFrame(
        make_arrow_table("documents", docs).select(["doc_id", "text"])
    ).repartition(3)
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES * clashing]
    )


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[name]),
    )


def write_tables(tables_dir: Path, **rows: list[tuple]) -> str:
    """Write all input tables, empty unless rows are given. Rows may omit trailing columns."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def read_rows(tables_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{tables_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
