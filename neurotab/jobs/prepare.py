"""Turning raw snapshots into the processed data: eight features and a label."""

from pyspark.sql import DataFrame, SparkSession

from neurotab import snapshot_files, snapshots
from neurotab.session import materialize
from neurotab.sources.processed import write_csv
from neurotab.sources.raw_csv import (
    parse_delivered_files,
    read_folder_lines,
    list_hidden_files,
)
from neurotab.sources.tables import write_table

PROCESSED_TABLE = "processed"


def prepare_files(
    spark: SparkSession, raw_dir: str, output_dir: str, drop_full_health: bool = True
) -> DataFrame:
    """Validate a folder of raw CSV files and return the usable rows as written to `processed.csv`.

    Rejected files and lines go to the table `rejected` with their reason.
    """
    lines_df = read_folder_lines(spark, raw_dir, list(snapshot_files.REQUIRED_COLUMNS))
    validated_df = _materialize_parsed_lines(
        snapshot_files.validate_lines(lines_df, ["file_name"])
    )
    hidden_files_df = list_hidden_files(spark, raw_dir).selectExpr(
        "file_name", "1", "'hidden_name'", "NULL"
    )
    write_table(
        snapshot_files.select_rejected_rows(
            validated_df.filter("faulty"), ["file_name"]
        ).union(hidden_files_df),
        output_dir,
        "rejected",
    )
    valid_df = snapshot_files.select_valid_rows(
        validated_df.filter("NOT faulty"), drop_full_health=drop_full_health
    )
    return write_csv(valid_df, output_dir, PROCESSED_TABLE)


def prepare_table(
    archive_df: DataFrame,
    output_dir: str,
    drop_full_health: bool = True,
    as_csv: bool = False,
    all_measures: bool = False,
) -> DataFrame:
    """Encode, project and filter archived snapshots, and return the rows as written.

    `processed.parquet` keeps each row's id; `processed.csv` has only the features and the label. With `all_measures`,
    scores, armor and equipment are also included as features.
    """
    df = snapshots.preprocess_snapshots(
        archive_df, () if as_csv else [snapshots.ROW_ID], drop_full_health, all_measures
    )
    return (write_csv if as_csv else write_table)(df, output_dir, PROCESSED_TABLE)


def load_typed(deliveries_df: DataFrame, output_dir: str) -> DataFrame:
    """Load delivered files into the `typed` table, one column per measure, and write invalid lines to `malformed`."""
    lines_df = parse_delivered_files(
        deliveries_df.select("file_id", "csv_text"), list(snapshot_files.ALL_COLUMNS)
    )
    typed_df = _materialize_parsed_lines(
        snapshot_files.parse_typed_lines(lines_df, ["file_id"])
    )
    write_table(
        snapshot_files.select_rejected_rows(typed_df.filter("faulty"), ["file_id"]),
        output_dir,
        "malformed",
    )
    return write_table(
        typed_df.filter("NOT faulty").drop("reason", "line", "faulty"),
        output_dir,
        "typed",
    )


def _materialize_parsed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse once into shared storage, partitioned by `faulty` so that each output reads only its own partition."""
    return materialize(
        lines_df.selectExpr("*", "reason IS NOT NULL AS faulty"),
        "parsed-lines",
        ["faulty"],
    )
