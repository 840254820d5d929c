"""Upsert resent files into the processed table. A file's latest version replaces all of its earlier rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from neurotab.session import materialize
from neurotab.snapshot_files import REQUIRED_COLUMNS, validate_lines
from neurotab.sources.processed import CSV_SCHEMA
from neurotab.sources.raw_csv import parse_delivered_files
from neurotab.sources.upsert import UpsertTable

_FILE_VERSION_COLUMNS = ("file_id", "file_name", "exported_at")
_LINE_METADATA_SCHEMA = (
    "file_name string, line_no int, file_id long, exported_at timestamp_ntz"
)


def upsert_deliveries(deliveries_df: DataFrame, table_dir: str) -> None:
    """Upsert a batch of deliveries in one commit. Only versions newer than the stored ones are parsed.

    Every stored version keeps its header as line 1, so a version with no valid rows still replaces its predecessor and
    prevents older versions from being loaded. This makes the upsert idempotent.
    """
    table = _open_table(deliveries_df.sparkSession, table_dir)
    latest_commit = table.latest()
    file_version = F.struct("exported_at", "file_id")
    stored_versions_df = table.read(
        latest_commit, among=lambda df: df.filter("line_no = 1")
    ).select("file_name", file_version.alias("stored"))
    newer_files_df = (
        deliveries_df.groupBy("file_name")
        .agg(F.max(file_version).alias("offered"))
        .join(stored_versions_df, "file_name", "left")
        .filter("stored IS NULL OR offered > stored")
        .select("offered.file_id")
    )
    updates_df = deliveries_df.select(*_FILE_VERSION_COLUMNS, "csv_text").join(
        materialize(newer_files_df, "newer-files"), "file_id", "semi"
    )
    validated_df = validate_lines(
        parse_delivered_files(updates_df, list(REQUIRED_COLUMNS)), _FILE_VERSION_COLUMNS
    )
    table.write(validated_df.filter("outcome IN ('header', 'kept')"), latest_commit + 1)


def upsert_backlog(deliveries_df: DataFrame, table_dir: str, loads: int) -> None:
    """Upsert deliveries in arrival order, in `loads` commits of similar size, to limit the work lost on failure."""
    boundaries = (
        deliveries_df.agg(
            F.percentile_approx("file_id", [load / loads for load in range(loads)])
        ).first()[0]
        or []
    )
    for boundary in sorted(set(boundaries[1:])):
        upsert_deliveries(deliveries_df.filter(F.col("file_id") <= boundary), table_dir)
        deliveries_df = deliveries_df.filter(F.col("file_id") > boundary)
    upsert_deliveries(deliveries_df, table_dir)


def read_current_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the processed rows of each file's latest version, keyed by `file_name` and `line_no`."""
    return (
        _open_table(spark, table_dir).read().filter("line_no > 1").drop("exported_at")
    )


def _open_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    schema = StructType([*StructType.fromDDL(_LINE_METADATA_SCHEMA), *CSV_SCHEMA])
    return UpsertTable(spark, table_dir, schema, ["file_name"], salt_by="line_no")
