"""An output folder of versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job leaves a partial table. Here each
write goes to a new folder and takes effect when a small commit file is renamed into place::

    <table>/rows/version=3/bucket=17/part-*.parquet
    <table>/keys/version=3/part-*.parquet       patches only: the keys that the patch replaces
    <table>/commits/000000003.json              lists the versions that make up the table
    transactions/<id>                           marker that commits several tables atomically

Nothing is ever deleted. Versions that the latest commit does not list can be expired by the
storage's own retention rules. A table supports one writer at a time, and the column names
``version`` and ``bucket`` are reserved.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fenscope.operators.frames import null_safe_join
from fenscope.runtime import (
    resolve_hadoop_path,
    path_exists,
    new_scratch_folder,
    get_table_buckets,
)

# Patches are merged on read, so a table is compacted once it has this many.
MAX_PATCHES = 100

# Patches are usually small, so they are written without a shuffle to one extra bucket that every lookup reads.
_PATCH_BUCKET = -1

# The CSV options preserve leading and trailing whitespace, line breaks, and empty strings as distinct from null.
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_WRITE_OPTIONS["csv"], "multiLine": True, "nullValue": "\0"},
}


@dataclass(frozen=True)
class _Commit:
    """A table's state: a full snapshot at version ``base``, followed by ``patches`` of (version, key columns)."""

    schema: dict
    file_format: str
    by: Sequence[str]
    buckets: int
    base: int
    patches: list[tuple[int, list[str]]] = field(default_factory=list)
    transaction: str | None = None

    @property
    def versions(self) -> list[int]:
        return [self.base, *(version for version, _ in self.patches)]


class Store:
    """Reads and writes the tables under one folder, which defaults to a new folder in shared scratch storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_folder(spark)
        self.buckets = get_table_buckets(spark)
        self._transaction: str | None = None

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """Yield a store on the same folder whose writes become visible to others only once the block succeeds."""
        txn_store = Store(self.spark, self.folder)
        txn_store._transaction = f"transactions/{uuid.uuid4().hex}"
        yield txn_store
        fs, marker_path = resolve_hadoop_path(
            self.spark, self.path(txn_store._transaction)
        )
        fs.create(marker_path, False).close()

    def path(self, name: str) -> str:
        """Return the path of a table or other output."""
        return f"{self.folder}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return self._newest_commit(name) is not None

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot of the table. Later writes do not affect the result."""
        return self._read(name, self._require_commit(name)).drop("bucket")

    def lookup(self, name: str, value: str) -> DataFrame:
        """Return the rows of one region or outline in stored order, scanning only its bucket and the patches."""
        commit = self._require_commit(name)
        if not commit.by:
            raise ValueError(f"{name} was not written for lookups")
        bucket = F.pmod(F.xxhash64(F.lit(value)), F.lit(commit.buckets))
        predicate = F.col("bucket").isin(bucket, _PATCH_BUCKET) & (
            F.col(commit.by[0]) == value
        )
        return (
            self._read(name, commit)
            .filter(predicate)
            .drop("bucket")
            .orderBy(*commit.by)
        )

    def bucket_of(self, key: str) -> Column:
        """Return the bucket expression for ``key``. Input that already has it as ``bucket`` is not shuffled again."""
        return F.expr(f"pmod(xxhash64({key}), {self.buckets})")

    def bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Apply the shuffle of a ``write`` bucketed by ``key``, so callers can run it before exploding rows.

        Rebalancing coalesces small buckets into one task and splits a skewed bucket across several.
        """
        return df.withColumn("bucket", self.bucket_of(key)).hint("rebalance", "bucket")

    def write(
        self,
        name: str,
        df: DataFrame,
        by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``by`` is the sort order within files. Its first column is also hashed into bucket partitions,
        which lets :meth:`lookup` prune the scan without needing a partition for every region.
        """
        if file_format not in _WRITE_OPTIONS:
            raise ValueError(f"file_format must be one of {sorted(_WRITE_OPTIONS)}")
        version = self._unused_version(name, self._newest_commit(name))
        schema = df.drop("bucket").schema.jsonValue()
        commit = _Commit(schema, file_format, list(by), self.buckets, version)
        self._write_rows(name, df, commit, version)
        return self._publish(name, commit)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: DataFrame | Sequence[str],
        by: Sequence[str] = (),
        start: DataFrame | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replace the stored rows that match ``keys`` with ``df`` and return the whole table.

        ``keys`` is either the key column names of ``df`` or a DataFrame of keys, in which a key without
        new rows is a deletion. Only the delta is written, and the operation is idempotent. A
        table that does not exist yet is created using ``by`` and ``file_format``, with
        ``start`` treated as its initial contents.
        """
        commit = self._newest_commit(name)
        if commit is None:
            if start is not None:
                keys = (
                    keys if isinstance(keys, DataFrame) else df.select(*keys).distinct()
                )
                df = null_safe_join(start, keys, keys.columns, "left_anti").unionByName(
                    df
                )
            return self.write(name, df, by, file_format)

        schema = StructType.fromJson(commit.schema)
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(f"new rows for {name} do not have the table's columns")
        version = self._unused_version(name, commit)
        self._write_rows(name, df.select(*schema.names), commit, version)
        if not isinstance(keys, DataFrame):
            patch_df = self._scan(name, "rows", [version], schema, commit.file_format)
            keys = patch_df.select(*keys).distinct()
        keys.write.parquet(self._part(name, "keys", version))

        commit = replace(commit, patches=[*commit.patches, (version, keys.columns)])
        table_df = self._publish(name, commit)
        if len(commit.patches) < MAX_PATCHES:
            return table_df
        return self.write(name, table_df, commit.by, commit.file_format)

    def _part(self, name: str, kind: str, version: int) -> str:
        return f"{self.path(name)}/{kind}/version={version}"

    def _unused_version(self, name: str, commit: _Commit | None) -> int:
        version = commit.versions[-1] + 1 if commit else 1
        while any(
            path_exists(self.spark, self._part(name, k, version))
            for k in ("rows", "keys")
        ):
            version += 1
        return version

    def _write_rows(
        self, name: str, df: DataFrame, commit: _Commit, version: int
    ) -> None:
        writer = df.write
        if commit.by:
            if version != commit.base:
                df = df.withColumn("bucket", F.lit(_PATCH_BUCKET))
            elif "bucket" not in df.columns:
                df = self.bucketed(df, commit.by[0])
            writer = df.sortWithinPartitions("bucket", *commit.by).write.partitionBy(
                "bucket"
            )
        options = _WRITE_OPTIONS[commit.file_format]
        writer.save(self._part(name, "rows", version), commit.file_format, **options)

    def _scan(
        self,
        name: str,
        kind: str,
        versions: Sequence[int],
        schema: StructType,
        file_format: str,
    ) -> DataFrame:
        return self.spark.read.load(
            [self._part(name, kind, version) for version in versions],
            file_format,
            StructType(list(schema)).add("version", "integer"),
            basePath=f"{self.path(name)}/{kind}",
            **_READ_OPTIONS[file_format],
        )

    def _read(self, name: str, commit: _Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if commit.by:
            schema.add("bucket", "long")
        df = self._scan(name, "rows", commit.versions, schema, commit.file_format)
        for key_cols in sorted({tuple(patch_cols) for _, patch_cols in commit.patches}):
            versions = [
                version
                for version, patch_cols in commit.patches
                if tuple(patch_cols) == key_cols
            ]
            key_schema = StructType([schema[column] for column in key_cols])
            patch_keys_df = self._scan(
                name, "keys", versions, key_schema, "parquet"
            ).alias("newer")
            key_conditions = [
                f"stored.{column} <=> newer.{column}" for column in key_cols
            ]
            is_superseded = F.expr(
                " AND ".join([*key_conditions, "stored.version < newer.version"])
            )
            df = df.alias("stored").join(patch_keys_df, is_superseded, "left_anti")
        return df.drop("version")

    def _publish(self, name: str, commit: _Commit) -> DataFrame:
        location = f"{self.path(name)}/commits/{commit.versions[-1]:09d}.json"
        fs, commit_path = resolve_hadoop_path(self.spark, location)
        temp_path = commit_path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(
                json.dumps(
                    asdict(replace(commit, transaction=self._transaction))
                ).encode()
            )
        finally:
            stream.close()
        if not fs.rename(temp_path, commit_path):
            raise OSError(f"could not commit {location}")
        return self._read(name, commit).drop("bucket")

    def _newest_commit(self, name: str) -> _Commit | None:
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{self.path(name)}/commits/*.json"
        )
        sorted_commit_files = fs.globStatus(pattern) or []
        for idx in reversed(range(len(sorted_commit_files))):
            stream = fs.open(sorted_commit_files[idx].getPath())
            try:
                commit = _Commit(**json.loads(stream.readAllBytes()))
            finally:
                stream.close()
            txn_marker = commit.transaction
            if txn_marker in (None, self._transaction) or path_exists(
                self.spark, self.path(txn_marker)
            ):
                return commit
        return None

    def _require_commit(self, name: str) -> _Commit:
        commit = self._newest_commit(name)
        if commit is None:
            raise FileNotFoundError(f"no table at {self.path(name)}")
        return commit
