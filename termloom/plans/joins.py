"""Skew-resistant joins of large DataFrames to lookup tables, such as postings to term statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from termloom.plans.partitioning import partitions_for, shuffle_partitions
from termloom.plans.workspace import materialize

SALT = "_salt"

# Hot keys are salted into groups this many times smaller than an average task, to smooth out uneven hashing.
SALTS_PER_TASK = 16

# Hash buckets per task for counting keys. With far more buckets than salts, few keys collide with a hot key.
HASH_BUCKETS_PER_TASK = 1024

# Maximum number of 64-bit words in the prefilter bitmap.
PREFILTER_BITMAP_WORDS = 1 << 20

_FIELD_BYTES = 8
_LEVELS_PER_DOUBLING = 8


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_from: Sequence[str] = (),
    counted_by: str | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per join key.

    The lookup is materialized and measured. If it fits under ``spark.sql.autoBroadcastJoinThreshold``
    it is broadcast and ``df`` is not shuffled. Otherwise both sides are shuffled, with the hot keys
    salted as described in :class:`SaltedRows`. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    ``df`` is never materialized. If ``counted_by`` names a lookup column holding each key's approximate
    row count in ``df``, then ``df`` is evaluated only once; otherwise counting takes an extra pass.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    counts = (
        lookup.select(*keys, F.col(counted_by).alias("_rows")) if counted_by else None
    )
    salted = SaltedRows(df, keys, salt_from, counts)
    return salted.rows.join(
        salted.replicate(lookup).hint("merge"), salted.keys, how
    ).drop(SALT)


def split_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    counted_by: str,
    how: str = "inner",
    salt_from: Sequence[str] = (),
) -> DataFrame:
    """Run an ``inner`` or ``left`` :func:`lookup_join` on a ``df`` that is cheap to scan twice, such as a stored table.

    The most frequent keys are broadcast, up to the broadcast threshold. Only rows with the other keys are shuffled.
    ``counted_by`` must be the same in all lookup rows of a key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a split lookup join cannot be of type {how!r}")
    lookup, keys, remaining_bytes = (
        materialize(lookup),
        list(keys),
        _broadcast_limit(lookup),
    )
    if remaining_bytes < 0:
        return lookup_join(df, lookup, keys, how, salt_from, counted_by)
    freq_bin = F.floor(_LEVELS_PER_DOUBLING * F.log2(F.greatest(counted_by, F.lit(1))))
    for cutoff, bin_bytes in sorted(
        lookup.groupBy(freq_bin).agg(F.sum(_row_bytes(lookup))).collect(), reverse=True
    ):
        remaining_bytes -= bin_bytes
        if remaining_bytes < 0:
            hot_keys = F.broadcast(lookup.filter(freq_bin > cutoff))
            cold_keys = lookup.filter(freq_bin <= cutoff)
            shuffled = lookup_join(
                df.join(hot_keys, keys, "left_anti"),
                cold_keys,
                keys,
                how,
                salt_from,
                counted_by,
            )
            return df.join(hot_keys, keys).unionByName(shuffled)
    return df.join(F.broadcast(lookup), keys, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, residue: bool = False
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``df``. Matching rows are always kept.

    Use this before an exact join to avoid shuffling wide rows that cannot match. The keys are hashed into
    a bitmap of at most ``PREFILTER_BITMAP_WORDS`` words, which is therefore safe to broadcast. The false
    positive rate grows with the number of keys. The key must have the same type in both DataFrames.
    If ``residue`` is true, return the dropped rows instead.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(PREFILTER_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(bit_mask).alias("_sieve_bits")
    )
    is_set = (word_index == F.col("_sieve_word")) & (
        F.col("_sieve_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, "left_anti" if residue else "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured, uncompressed size is within the session's broadcast threshold."""
    limit = _broadcast_limit(df)
    return limit >= 0 and (df.agg(F.sum(_row_bytes(df))).first()[0] or 0) <= limit


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _row_bytes(df: DataFrame) -> Column:
    return sum(
        _FIELD_BYTES + F.coalesce(_variable_bytes(field), F.lit(0)).cast("long")
        for field in df.schema
    )


def _variable_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, NumericType):
        return F.lit(0)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(value)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return _FIELD_BYTES * F.array_size(value)
    return F.octet_length(value.cast("string"))


class SaltedRows:
    """A DataFrame with its hot keys salted, ready to be joined on ``keys`` to a replicated lookup.

    Rows are counted per hash bucket, from ``counts`` (the keys and ``_rows``) if given and otherwise from ``df``.
    A hot bucket holds more than ``1 / (SALTS_PER_TASK * tasks)`` of the rows, so there are always fewer than
    ``SALTS_PER_TASK * tasks`` hot buckets and their IDs can be inlined in the query plan.
    Keys that share a bucket with a hot key are also salted, which is harmless.

    A row's salt is a hash of its ``salt_from`` columns (default: all), so it is deterministic across task retries.
    Rows equal in those columns get the same salt: pre-aggregate duplicates, or include a position column.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        salt_from: Sequence[str] = (),
        counts: DataFrame | None = None,
    ):
        spark = df.sparkSession
        self.rows, self.keys = df, list(keys)
        num_buckets = HASH_BUCKETS_PER_TASK * shuffle_partitions(spark)
        self._cell = F.pmod(
            F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys]),
            F.lit(num_buckets),
        )
        counts = df.withColumn("_rows", F.lit(1)) if counts is None else counts
        bucket_sizes = materialize(
            counts.groupBy(self._cell.alias("_cell")).agg(F.sum("_rows").alias("_rows"))
        )
        total_rows, max_rows = (
            int(size or 0)
            for size in bucket_sizes.agg(F.sum("_rows"), F.max("_rows")).first()
        )
        self.tasks = partitions_for(spark, total_rows)
        rows_per_salt = max(total_rows / (SALTS_PER_TASK * self.tasks), 1)
        if max_rows > rows_per_salt:
            self._pieces = self._pieces_by_cell(
                bucket_sizes.filter(F.col("_rows") > rows_per_salt), rows_per_salt
            )
            self.rows = df.withColumn(
                SALT, F.pmod(F.xxhash64(*(salt_from or df.columns)), self._pieces)
            )
            self.keys.append(SALT)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt value."""
        if SALT not in self.keys:
            return lookup
        return lookup.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._pieces - 1))
        )

    def _pieces_by_cell(self, hot_buckets: DataFrame, rows_per_salt: float) -> Column:
        """Return each key's salt count, rounded up to a power of two so that only a few ``isin`` checks are needed."""
        log2_salts = F.ceil(F.log2(F.col("_rows") / rows_per_salt))
        num_salts = F.lit(1).cast("long")
        for exponent, bucket_ids in sorted(
            hot_buckets.groupBy(log2_salts).agg(F.collect_list("_cell")).collect()
        ):
            num_salts = F.when(self._cell.isin(bucket_ids), 1 << exponent).otherwise(
                num_salts
            )
        return num_salts
