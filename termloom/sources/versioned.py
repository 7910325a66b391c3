"""Versioned, merge-on-read Parquet tables that can be updated while they are being read.

Plain Parquet has no ``MERGE``, and overwriting a directory deletes it before the new data is committed.
Each change is therefore written to a new version directory that becomes visible once its commit marker
exists, and readers merge the versions with a join or aggregation. Write cost scales with the size of
the change rather than the size of the table. Assumes a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.plans.joins import lookup_join
from termloom.plans.ordering import top_per_group
from termloom.plans.unions import union_all
from termloom.plans.workspace import materialize, temporary_tables
from termloom.sources import filesystem
from termloom.sources.filesystem import OwnedFolder

COMMIT_MARKER = "_COMMITTED"

# Maximum number of versions a reader has to merge. Exceeding it triggers compaction.
MAX_LIVE_VERSIONS = 8

# Each version of a bucketed table targets about BUCKET_ROWS rows per bucket, with at most 2 ** BUCKET_BITS buckets.
BUCKET_ROWS = 2_000_000
BUCKET_BITS = 16

_owned_version_folders: WeakKeyDictionary[SparkContext, dict[str, OwnedFolder]] = (
    WeakKeyDictionary()
)

_LABEL = r"[A-Za-z0-9_.-]*"
_FOLDER_NAME = re.compile(
    rf"v(?P<number>[0-9]+)-from(?P<start>[0-9]+)-(?P<label>{_LABEL})-[0-9a-f]+"
)


@dataclass(frozen=True)
class Table:
    """An append-only table in which each version adds rows."""

    name: str
    schema: str
    keys: Sequence[str] = ()
    """Files are sorted by these columns, so filters on the leading ones skip row groups."""
    bucket_by: str | None = None
    """Rows are partitioned by a hash of this column, so lookups on it read only the matching buckets."""

    def combine(self, *versions: DataFrame) -> DataFrame:
        """Merge the given versions, ordered oldest to newest, into the table's contents."""
        return union_all(versions)


class UpsertTable(Table):
    """A table with one row per key, taken from the latest version that contains the key."""

    def combine(self, *versions: DataFrame) -> DataFrame:
        base, *deltas = versions
        if not deltas:
            return base
        changes = union_all(
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(deltas)
        )
        latest = (
            top_per_group(changes, self.keys, ["_age"], 1)
            if len(deltas) > 1
            else changes
        )
        unchanged = base.join(changes.select(*self.keys), list(self.keys), "left_anti")
        return latest.select(*base.columns).unionByName(unchanged)


class CounterTable(Table):
    """A table of counts whose versions hold signed deltas. Keys whose counts all sum to 0 are dropped."""

    def combine(self, *versions: DataFrame) -> DataFrame:
        deltas = union_all(versions)
        count_cols = [name for name in deltas.columns if name not in self.keys]
        totals = deltas.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
        return totals.filter(sum(F.abs(name) for name in count_cols) > 0).select(
            *deltas.columns
        )


@dataclass(frozen=True, order=True)
class Version:
    """A version directory. Once committed, it covers all versions from ``start`` to ``number``."""

    number: int
    start: int
    label: str
    path: str


class VersionedStore:
    """A directory of one or more tables that are committed atomically. A missing directory is an empty store."""

    def __init__(self, spark: SparkSession, path: str, *tables: Table):
        self._spark = spark
        self._path = path.rstrip("/")
        self._tables = {table.name: table for table in tables}

    def exists(self) -> bool:
        """Return whether the store has any committed version."""
        return bool(self._live_versions())

    def has(self, label: str) -> bool:
        """Return whether a change with this label was committed. Callers use this to make retries idempotent."""
        return any(
            version.label == label and self._is_committed(version)
            for version in self._attempts()
        )

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the named table. Later commits do not affect the returned DataFrame."""
        return self._combined(name, self._live_versions())

    def read_uncombined(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Return the unmerged rows of all live versions, optionally semi-joined with ``among`` on all its columns.

        Intended for callers that filter rows before merging them.
        """
        table = self._tables[name]
        live_versions = self._live_versions()
        if among is None:
            return union_all(self._scans(name, live_versions))
        among, buckets = materialize(among), None
        if table.bucket_by in among.columns:
            finest_buckets = (
                among.select(_bucket(table.bucket_by, BUCKET_BITS)).distinct().collect()
            )
            buckets = {
                bucket >> shift
                for (bucket,) in finest_buckets
                for shift in range(BUCKET_BITS + 1)
            } | {1}
        df = union_all(self._scans(name, live_versions, buckets))
        return lookup_join(df, among, among.columns, "left_semi", salt_from=table.keys)

    def update(self, changes: Mapping[str, DataFrame], label: str = "") -> None:
        """Commit changes to the given tables, compacting if there are too many live versions."""
        live_versions = self._live_versions()
        next_number = live_versions[-1].number + 1 if live_versions else 1
        live_versions.append(self._commit(changes, next_number, next_number, label))
        if len(live_versions) > MAX_LIVE_VERSIONS:
            self._merge(self._worth_merging(live_versions))

    def replace(self, contents: Mapping[str, DataFrame], label: str = "") -> None:
        """Commit a version that replaces the entire contents of the store."""
        self._commit(contents, self._next_number(), 0, label)

    def compact(self) -> None:
        """Merge all live versions into one, so that reading is a plain scan."""
        live_versions = self._live_versions()
        if len(live_versions) > 1:
            self._merge(live_versions)

    def superseded_folders(self) -> list[str]:
        """Return the data directories that new readers no longer need. These may be deleted manually."""
        superseded = sorted(
            set(filter(self._is_committed, self._attempts()))
            - set(self._live_versions())
        )
        return [
            folder
            for name in self._tables
            for folder in self._folders(name, superseded)
        ]

    def remove_superseded(self) -> None:
        """Delete superseded data directories written by this application, invalidating DataFrames that read them.

        Commit markers are kept to preserve labels. Data written by earlier runs is never deleted.
        """
        owned_folders = _owned_version_folders.get(self._spark.sparkContext, {})
        for folder in self.superseded_folders():
            if folder in owned_folders:
                owned_folders.pop(folder).remove()

    def _commit(
        self, table_dfs: Mapping[str, DataFrame], number: int, start: int, label: str
    ) -> Version:
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"label {label!r} may hold only ASCII letters, digits, '_', '.' and '-'"
            )
        path = f"{self._path}/v{number:08d}-from{start:08d}-{label}-{uuid.uuid4().hex[:12]}"
        for name, df in table_dfs.items():
            folder = OwnedFolder(self._spark, f"{path}/{name}")
            _owned_version_folders.setdefault(self._spark.sparkContext, {})[
                folder.address()
            ] = folder
            self._write(self._tables[name], df, folder.path)
        filesystem.create_marker(self._spark, f"{path}/{COMMIT_MARKER}")
        return Version(number, start, label, path)

    def _write(self, table: Table, df: DataFrame, path: str) -> None:
        columns = [
            F.col(field.name).cast(field.dataType) for field in self._schema(table.name)
        ]
        if not table.bucket_by:
            rows = df.select(*columns)
            (rows.sortWithinPartitions(*table.keys) if table.keys else rows).write.mode(
                "append"
            ).parquet(path)
            return
        with temporary_tables(self._spark):
            df = materialize(df)
            bits = min((df.count() // BUCKET_ROWS).bit_length(), BUCKET_BITS)
            rows = df.select(*columns, _bucket(table.bucket_by, bits).alias("bucket"))
            rows = (
                rows.hint("rebalance", "bucket") if bits else rows
            ).sortWithinPartitions("bucket", *table.keys)
            rows.write.mode("append").partitionBy("bucket").parquet(path)

    def _worth_merging(self, live_versions: list[Version]) -> list[Version]:
        """Select the newest versions to compact, stopping before a much larger one to limit write amplification."""
        sizes = [
            filesystem.size_in_bytes(self._spark, version.path)
            for version in live_versions
        ]
        start_index = len(live_versions) - 2
        while start_index > 0 and sizes[start_index - 1] <= 2 * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        return live_versions[start_index:]

    def _merge(self, versions: list[Version]) -> None:
        merged = {name: self._combined(name, versions) for name in self._tables}
        self._commit(merged, versions[-1].number + 1, versions[0].start, "")

    def _combined(self, name: str, versions: list[Version]) -> DataFrame:
        scans = self._scans(name, versions)
        return self._tables[name].combine(*scans) if len(scans) > 1 else scans[0]

    def _scans(
        self, name: str, versions: list[Version], buckets: set[int] | None = None
    ) -> list[DataFrame]:
        schema = self._schema(name)
        columns = schema.fieldNames()
        reader = self._spark.read.schema(
            schema.add("bucket", "integer") if self._tables[name].bucket_by else schema
        )
        scans = [
            reader.parquet(folder) for folder in self._folders(name, versions)
        ] or [reader.parquet().limit(0)]
        bucket_filter = (
            f"bucket IS NULL OR bucket IN ({', '.join(map(str, sorted(buckets)))})"
            if buckets
            else "true"
        )
        return [scan.filter(bucket_filter).select(*columns) for scan in scans]

    def _schema(self, name: str) -> StructType:
        return StructType.fromDDL(self._tables[name].schema)

    def _folders(self, name: str, versions: list[Version]) -> list[str]:
        folders = [f"{version.path}/{name}" for version in versions]
        return [folder for folder in folders if filesystem.exists(self._spark, folder)]

    def _attempts(self) -> list[Version]:
        """Return all versions, committed or not, from a single listing that does not open their directories."""
        paths = filesystem.glob_paths(self._spark, f"{self._path}/v*")
        matches = [
            (path, _FOLDER_NAME.fullmatch(path.rpartition("/")[2])) for path in paths
        ]
        return sorted(
            Version(int(match["number"]), int(match["start"]), match["label"], path)
            for path, match in matches
            if match
        )

    def _is_committed(self, version: Version) -> bool:
        return filesystem.exists(self._spark, f"{version.path}/{COMMIT_MARKER}")

    def _live_versions(self) -> list[Version]:
        """Return the versions in the current snapshot. Superseded ones are never opened, so a long history is cheap."""
        live_versions: list[Version] = []
        for version in reversed(self._attempts()):
            if (
                not live_versions or version.number < live_versions[0].start
            ) and self._is_committed(version):
                live_versions.insert(0, version)
        return live_versions

    def _next_number(self) -> int:
        return max((version.number for version in self._live_versions()), default=0) + 1


def _bucket(column: str, bits: int) -> Column:
    """Return a bucket ID: a 1 bit, then a hash's leading ``bits``. Shift right for versions with fewer buckets."""
    return F.shiftright(
        F.pmod(F.hash(column), F.lit(1 << BUCKET_BITS)) + (1 << BUCKET_BITS),
        BUCKET_BITS - bits,
    )
