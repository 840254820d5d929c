"""File utilities for any Hadoop-compatible file system the cluster is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from neurotab.functions.columns import checksum


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise `FileNotFoundError` if `path` does not exist. `what` describes the expected data in the error message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot find {what} at {path}.")


def full_address(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of `path` below the root of its file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in `folder` that match a glob, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def input_files(rows: DataFrame) -> DataFrame:
    """Return the URIs in Spark's file index for `rows` as an `address` column, without copying them out of the JVM."""
    spark = rows.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("address")


def glob_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the URIs of the files that match a glob in `folder` and its nested `key=value` partition folders."""
    fs, _ = _resolve_hadoop_path(spark, folder)
    uris = []
    while fs.globStatus(_resolve_hadoop_path(spark, folder)[1]):
        statuses = fs.globStatus(_resolve_hadoop_path(spark, f"{folder}/{pattern}")[1])
        uris += (
            status.getPath().toUri().toString()
            for status in statuses
            if status.isFile()
        )
        folder += "/*=*"
    return uris


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata-only checksum that changes when a file at or under `path` is added, removed, moved or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return checksum(files_df.select("path", "length", "modificationTime"))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire content of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_atomically(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file to a hidden staging path and rename it, so that readers never see a partial write."""
    with drafted(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to `path`, and rename it to `path` if the `with` block succeeds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    staging_path = (
        f"{fs.makeQualified(hadoop_path).getParent().toString()}/.{uuid.uuid4().hex}"
    )
    yield staging_path
    if fs.isDirectory(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(
            f"Cannot create {path}. Is another run writing to the same folder?"
        )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
