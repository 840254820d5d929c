"""Query plans that split, batch and standardize the archive."""

from pyspark.sql import DataFrame, SparkSession

from neurotab.functions.columns import with_columns_evaluated_once
from neurotab.operators import splits
from neurotab.operators.ordering import ordered_batches, shuffled_batches
from neurotab.operators.scaling import fit_scaler
from neurotab.snapshots import (
    FEATURES,
    ROW_ID,
    complete,
    double_columns,
    labelled,
    read_archive,
)


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled snapshots into training, validation and test sets of exactly 80, 10 and 10 percent."""
    return splits.split_exact(
        labelled(read_archive(spark, data_dir)).select(ROW_ID, "label"), ROW_ID
    ).rows


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled snapshots with exactly 30 percent held out, stratified by label."""
    labelled_df = labelled(read_archive(spark, data_dir)).select(ROW_ID, "label")
    return splits.split_stratified(labelled_df, ROW_ID, "label").rows


def assign_batches_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete snapshot a position and mini-batch in two independently shuffled epochs."""
    return shuffled_batches(
        complete(read_archive(spark, data_dir)).select(ROW_ID), ROW_ID, epochs=2
    )


def assign_batches_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete snapshot a position and evaluation batch in load order."""
    return ordered_batches(
        complete(read_archive(spark, data_dir)).select(ROW_ID), ROW_ID
    )


def standardize_by_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all three sets of an exact split with a scaler fitted on the training set only."""
    split = splits.split_exact(labelled(read_archive(spark, data_dir)), ROW_ID)
    return (
        fit_scaler(split.part("train"), FEATURES)
        .apply(split.rows)
        .select(ROW_ID, splits.SPLIT_COLUMN, "label", *FEATURES)
    )


def standardize_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the eight features with whole-table sample statistics for self-organizing map (SOM) training."""
    complete_df = complete(read_archive(spark, data_dir))
    return (
        fit_scaler(complete_df, FEATURES)
        .apply(complete_df)
        .select(ROW_ID, *FEATURES, "label")
    )


def standardize_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all double columns with population statistics and assemble them into a vector for PCA."""
    archive_df = read_archive(spark, data_dir)
    columns = double_columns(archive_df)
    complete_df = complete(archive_df, columns)
    scaler = fit_scaler(complete_df, columns, population=True)
    return with_columns_evaluated_once(
        complete_df, {"features": scaler.vector()}
    ).select(ROW_ID, "features", "label")
