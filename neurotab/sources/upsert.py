"""Upserts on plain Parquet whose cost scales with the size of the change rather than the table."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from neurotab.operators.joins import salted_join
from neurotab.sources import folders
from neurotab.sources.tables import create_small_df

VERSION_COLUMN = "table_version"
BUCKET_COLUMN = "table_bucket"
COMMIT_MARKER = "_COMMITTED"


class UpsertTable:
    """A table with versions numbered from 0. Each version replaces all earlier rows for the keys it contains.

    A version is committed once its marker exists, and writing it again is a no-op, so loads are idempotent. Every
    `merge_every`-th version also compacts the versions since the last compaction, and likewise at each power of
    `merge_every`. Readers therefore open few folders and each row is rewritten only a logarithmic number of times.
    Keys must not be null.

    `bucket` is a SQL expression for a small integer that is constant per key. If set, versions are partitioned by
    bucket so readers can prune partitions. For skewed keys, set `salt_by` to a column that varies within a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge_every: int = 16,
        bucket: str | None = None,
        salt_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.merge_every = merge_every
        self.bucket = bucket
        self.salt_by = salt_by

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "UpsertTable":
        """Open an existing table, which another job may still be writing to."""
        marker_path = f"{folder}/{_format_version(0)}/{COMMIT_MARKER}"
        folders.require_path(spark, marker_path, "a committed table")
        metadata = json.loads(folders.read_bytes(spark, marker_path))
        return cls(
            spark, folder, StructType.fromJson(metadata.pop("schema")), **metadata
        )

    def has(self, version: int) -> bool:
        """Return whether `version` is committed."""
        return folders.exists(self.spark, f"{self._path(version)}/{COMMIT_MARKER}")

    def latest(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        version_dirs = folders.list_names(self.spark, self.folder, "v[0-9]*")
        return next(
            (
                int(name[1:])
                for name in reversed(version_dirs)
                if self.has(int(name[1:]))
            ),
            -1,
        )

    def write(self, df: DataFrame, version: int) -> None:
        """Commit `df` as `version`, unless that version is already committed."""
        if self.has(version):
            return
        df = df.select(
            *self.schema.names, F.lit(version).cast("long").alias(VERSION_COLUMN)
        )
        to_compact = self._covering(
            version - 1, first=version + 1 - self._span(version)
        )
        if to_compact:
            df = self._without_replaced(
                self._scan(to_compact).union(df), self._scan(to_compact[:-1]).union(df)
            )
        writer = (
            df.withColumn(BUCKET_COLUMN, F.expr(self.bucket)).write.partitionBy(
                BUCKET_COLUMN
            )
            if self.bucket
            else df.write
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._path(version)
        )
        metadata = {
            name: getattr(self, name)
            for name in ("keys", "merge_every", "bucket", "salt_by")
        }
        content = json.dumps({"schema": self.schema.jsonValue(), **metadata}).encode()
        folders.write_atomically(
            self.spark, f"{self._path(version)}/{COMMIT_MARKER}", content
        )

    def read(
        self,
        version: int | None = None,
        among: Callable[[DataFrame], DataFrame] | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the table as of `version` (the latest by default), optionally restricted to `buckets`.

        `among` filters the stored rows before versions are resolved, so it must keep all versions of a key or none.
        """
        versions = self._covering(self.latest() if version is None else version)
        prefilter = among or (lambda df: df)
        df = prefilter(self._scan(versions, buckets))
        if len(versions) > 1:
            df = self._without_replaced(
                df, prefilter(self._scan(versions[:-1], buckets))
            )
        return df.select(*self.schema.names)

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by `version`."""
        return (
            self._scan([version])
            .filter(F.col(VERSION_COLUMN) == version)
            .drop(VERSION_COLUMN)
        )

    def _without_replaced(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        latest_versions = updates_df.groupBy(*self.keys).agg(
            F.max(VERSION_COLUMN).alias("newest")
        )
        if self.salt_by:
            df = salted_join(df, latest_versions, self.keys, self.salt_by, "left")
        else:
            df = df.join(latest_versions, self.keys, "left")
        return df.filter(f"newest IS NULL OR newest = {VERSION_COLUMN}").drop("newest")

    def _span(self, version: int) -> int:
        """Return the number of versions stored in the folder for `version`, including itself."""
        span = 1
        while (version + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _covering(self, last: int, first: int = 0) -> list[int]:
        """Return the fewest versions whose folders cover `first` through `last`, newest first."""
        versions = []
        while last >= first:
            versions.append(last)
            last -= self._span(last)
        return versions

    def _scan(
        self, versions: Sequence[int], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        file_schema, paths = StructType(list(self.schema)).add(
            VERSION_COLUMN, "long"
        ), list(map(self._path, versions))
        if buckets is not None:
            bucket_glob = f"{BUCKET_COLUMN}={{{','.join(map(str, buckets))}}}"
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in folders.list_names(self.spark, path, bucket_glob)
            ]
        if not paths:
            return create_small_df(self.spark, [], file_schema)
        return self.spark.read.schema(file_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{_format_version(version)}"


def _format_version(version: int) -> str:
    return f"v{version:010d}"
