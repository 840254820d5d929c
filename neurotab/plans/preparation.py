"""Query plans that validate and encode raw files and archived snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.functions.columns import finite_or_null
from neurotab.jobs import resent_files
from neurotab.jobs.prepare import load_typed, prepare_table
from neurotab.operators.csv_lines import infer_types
from neurotab.operators.prepare import assemble, numeric_features, preview
from neurotab.session import run_folder
from neurotab.snapshot_files import (
    MEASURES,
    REQUIRED_COLUMNS,
    validate_lines,
    build_file_report,
    read_deliveries,
)
from neurotab.snapshots import (
    BOMB,
    FEATURES,
    IDENTIFIERS,
    PROCESSED_LABEL,
    ROW_ID,
    WINNER,
    preprocess_snapshots,
    read_archive,
)
from neurotab.sources.raw_csv import parse_delivered_files


def prepare_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ID, eight features and label of the archived snapshots, excluding full-health rows."""
    return prepare_table(read_archive(spark, data_dir), run_folder(spark, "processed"))


def prepare_snapshots_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features and label of every archived snapshot to CSV and read them back losslessly."""
    archive_df = read_archive(spark, data_dir)
    return prepare_table(
        archive_df, run_folder(spark, "processed"), drop_full_health=False, as_csv=True
    )


def csv_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed lines of all delivered files into a typed table, with a measures array in archive order."""
    typed_df = load_typed(read_deliveries(spark, data_dir), run_folder(spark, "typed"))
    return typed_df.selectExpr(
        "file_id",
        "line_no",
        "map_name",
        BOMB,
        WINNER,
        f"array({', '.join(MEASURES)}) AS measures",
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type from all of its values and count the missing values."""
    return infer_types(
        parse_delivered_files(
            read_deliveries(spark, data_dir).select("file_id", "csv_text"), []
        )
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's validation status and its counts of rejected, filtered and kept lines."""
    file_columns = ["file_id", "file_name"]
    lines_df = parse_delivered_files(
        read_deliveries(spark, data_dir).select(*file_columns, "csv_text"),
        list(REQUIRED_COLUMNS),
    )
    return build_file_report(validate_lines(lines_df, file_columns), file_columns)


def upsert_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries in three batches and return the processed rows of each file's latest version."""
    folder = run_folder(spark, "current-files")
    resent_files.upsert_backlog(read_deliveries(spark, data_dir), folder, loads=3)
    return resent_files.read_current_rows(spark, folder)


def table_preview_and_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five processed rows, with the processed table's row and column counts."""
    return preview(preprocess_snapshots(read_archive(spark, data_dir)), ROW_ID)


def select_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each snapshot's numeric measures into a feature vector, with the winner as the label."""
    archive_df = read_archive(spark, data_dir)
    vectors_df = assemble(
        archive_df,
        numeric_features(archive_df, WINNER, IDENTIFIERS),
        WINNER,
        keep=[ROW_ID],
    )
    return vectors_df.selectExpr(
        ROW_ID, "features", "size(features) AS n_features", "label"
    )


def apply_row_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply custom transforms to the processed rows: log-scale the money features and map the label to -1 or 1."""
    money_indices = [FEATURES.index("ct_money"), FEATURES.index("t_money")]

    def log_scale_money(value: Column, index: Column) -> Column:
        return finite_or_null(
            F.when(~index.isin(money_indices), value).when(value >= 0, F.log1p(value))
        )

    return assemble(
        preprocess_snapshots(read_archive(spark, data_dir)),
        FEATURES,
        PROCESSED_LABEL,
        keep=[ROW_ID],
        transform=lambda features: F.transform(features, log_scale_money),
        label_transform=lambda label: 2.0 * label - 1,
    ).withColumnRenamed("label", "target")
