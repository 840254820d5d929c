"""Snapshot assignments and reports for saved self-organizing maps (SOMs). Each unit groups similar game states."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.jobs.features import impute_missing_features
from neurotab.jobs.scoring import assign_map_units, with_prediction
from neurotab.operators import metrics, som, som_maps
from neurotab.operators.ordering import with_previous_value, top_per_group
from neurotab.operators.profiling import distinct_estimate, quantile_estimates
from neurotab.operators.som_training import (
    ERRORS_SCHEMA,
    MINI_BATCH,
    compute_map_errors,
)
from neurotab.session import run_folder
from neurotab.snapshots import (
    BOMB,
    ROUND_KEY,
    ROW_ID,
    complete,
    labelled,
    measure_columns,
    preprocess_snapshots,
    read_archive,
)
from neurotab.sources.models import (
    CODEBOOKS_TABLE,
    SCALES_TABLE,
    load_codebooks,
    load_scaler,
    read_model_table,
)
from neurotab.sources.tables import create_small_df

TINY = "grid_3x2"
SMALL = "grid_5x5"
MAIN = "grid_20x20"
LARGE = "grid_40x30"
MAX_REGION_GAP = 0.35
OUTLIERS_PER_TOURNAMENT = 10
HOLDOUT_START = "2025-07-01 00:00:00"


def som_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived snapshot to its best matching unit (BMU), or null if any feature is not finite."""
    assigned_df, _ = assign_map_units(read_archive(spark, data_dir), data_dir, MAIN)
    return assigned_df.select(ROW_ID, "unit", "grid_x", "grid_y", "distance")


def som_fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each archived snapshot's missing features from the unit that best matches its observed features."""
    snapshots_df = preprocess_snapshots(
        read_archive(spark, data_dir), drop_full_health=False
    )
    return impute_missing_features(
        snapshots_df, data_dir, run_folder(spark, "completed"), MAIN, flags=[BOMB]
    )


def som_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each complete snapshot to every unit of the 3x2 SOM."""
    distances_df, _ = assign_map_units(
        complete(read_archive(spark, data_dir)), data_dir, TINY, som.unit_distances
    )
    return distances_df.select(
        ROW_ID, "unit", "grid_x", "grid_y", "squared_distance", "distance"
    )


def som_top2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two nearest units for each complete snapshot and whether they are adjacent on the grid."""
    snapshots_df = complete(read_archive(spark, data_dir))
    assigned_df, _ = assign_map_units(snapshots_df, data_dir, LARGE, som.assign_two)
    return assigned_df.select(ROW_ID, *assigned_df.columns[len(snapshots_df.columns) :])


def approx_som_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete snapshot to an approximate BMU on the large SOM, within 10% of the minimum distance."""
    assigned_df, _ = assign_map_units(
        complete(read_archive(spark, data_dir)),
        data_dir,
        LARGE,
        partial(som.assign, exact=False),
    )
    return assigned_df.select(ROW_ID, "unit", "distance")


def som_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantization and topographic errors of each saved SOM."""
    scaler = load_scaler(spark, data_dir)
    scaled_df = scaler.apply(complete(read_archive(spark, data_dir)))
    errors_by_codebook = compute_map_errors(
        scaled_df, scaler.columns, load_codebooks(spark, data_dir)
    )
    errors_df = create_small_df(
        spark,
        ((name, *errors) for name, errors in errors_by_codebook.items()),
        f"codebook string, {ERRORS_SCHEMA}",
    )
    return errors_df.drop("empty_units")


def som_hit_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshots assigned to each unit."""
    return som_maps.hit_map(
        *assign_map_units(complete(read_archive(spark, data_dir)), data_dir, LARGE)
    )


def som_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CT win count and win rate for each unit."""
    unit_stats_df = som_maps.label_map(
        *assign_map_units(labelled(read_archive(spark, data_dir)), data_dir, MAIN),
        "label",
    )
    return unit_stats_df.withColumnsRenamed(
        {"positives": "ct_wins", "label_mean": "win_rate"}
    )


def som_u_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved SOM's U-matrix (mean distance to neighbouring units) to show cluster boundaries."""
    return som_maps.u_matrix(
        read_model_table(spark, data_dir, CODEBOOKS_TABLE), by=["codebook"]
    )


def som_component_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one named component plane per feature for each saved SOM, with scaled and unscaled values."""
    units_df, scales_df = (
        read_model_table(spark, data_dir, table)
        for table in (CODEBOOKS_TABLE, SCALES_TABLE)
    )
    return som_maps.component_planes(units_df, scales_df, by=["codebook"])


def som_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighbourhood influence of each BMU and its assigned rows on every unit as the radius decays."""
    assigned_df, codebook = assign_map_units(
        complete(read_archive(spark, data_dir)), data_dir, SMALL
    )
    return som_maps.neighbourhood(assigned_df, codebook, MINI_BATCH, epochs=[0, 5, 10])


def som_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar adjacent units into regions and report each region's size and CT win rate."""
    assigned_df, codebook = assign_map_units(
        labelled(read_archive(spark, data_dir)), data_dir, MAIN
    )
    return som_maps.regions(
        assigned_df, codebook, "label", MAX_REGION_GAP
    ).withColumnRenamed("label_mean", "win_rate")


def som_cell_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each non-empty unit using unscaled measures, including those not used to train the SOM."""
    archive_df = read_archive(spark, data_dir)
    assigned_df, _ = assign_map_units(complete(archive_df), data_dir, SMALL)
    return som_maps.cell_profiles(assigned_df, measure_columns(archive_df))


def som_outliers_per_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten snapshots with the largest BMU distance in each tournament."""
    assigned_df, _ = assign_map_units(
        complete(read_archive(spark, data_dir)).filter("tournament_id IS NOT NULL"),
        data_dir,
        MAIN,
    )
    order_by = [F.desc("distance"), F.col(ROW_ID)]
    return top_per_group(
        assigned_df, "tournament_id", order_by, OUTLIERS_PER_TOURNAMENT, "outlier_rank"
    ).select("tournament_id", "outlier_rank", ROW_ID, "unit", "distance")


def som_round_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit transition counts and probabilities between consecutive snapshots within a round."""
    assigned_df, _ = assign_map_units(
        complete(read_archive(spark, data_dir)).filter("captured_at IS NOT NULL"),
        data_dir,
        SMALL,
    )
    return (
        with_previous_value(assigned_df, ROUND_KEY, "captured_at", ROW_ID, "unit")
        .groupBy(F.col("previous").alias("from_unit"), F.col("unit").alias("to_unit"))
        .agg(F.count("*").alias("n_moves"))
        .withColumn(
            "move_share", F.expr("n_moves / sum(n_moves) OVER (PARTITION BY from_unit)")
        )
    )


def som_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly data drift relative to the saved SOM."""
    assigned_df, _ = assign_map_units(
        complete(read_archive(spark, data_dir)).filter("captured_at IS NOT NULL"),
        data_dir,
        MAIN,
    )
    return som_maps.drift(
        assigned_df.withColumn(
            "month_start", F.expr("trunc(date(captured_at), 'month')")
        ),
        "month_start",
    )


def som_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix on a time-based holdout, predicting each unit's majority label before the cutoff."""
    assigned_df, _ = assign_map_units(
        labelled(read_archive(spark, data_dir)).filter("captured_at IS NOT NULL"),
        data_dir,
        MAIN,
    )
    is_holdout = f"captured_at >= TIMESTAMP_NTZ '{HOLDOUT_START}'"
    unit_stats_df = assigned_df.groupBy("unit").agg(
        F.expr(f"int(sum(IF({is_holdout}, 0, 2 * label - 1)) > 0) AS predicted"),
        F.expr(
            f"array(count_if({is_holdout} AND label = 0), count_if({is_holdout} AND label = 1)) AS by_label"
        ),
    )
    label_counts_df = unit_stats_df.selectExpr(
        "predicted", "posexplode(by_label) AS (label, n_rows)"
    )
    return metrics.confusion_matrix(label_counts_df, weight=F.col("n_rows")).drop(
        "actual_total"
    )


def som_network_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the default network's prediction errors by SOM unit."""
    assigned_df, codebook = assign_map_units(
        with_prediction(labelled(read_archive(spark, data_dir)), data_dir),
        data_dir,
        MAIN,
    )
    unit_stats_df = assigned_df.groupBy("unit").agg(
        F.count("*").alias("hits"),
        F.expr("count_if(predicted != label) AS n_wrong"),
        F.avg("probability").alias("mean_probability"),
        metrics.mean_squared_error().alias("mse"),
    )
    return som_maps.fill_missing_units(unit_stats_df, codebook, ["hits", "n_wrong"])


def approx_som_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate BMU distance quantiles per unit for use as outlier thresholds."""
    assigned_df, _ = assign_map_units(
        complete(read_archive(spark, data_dir)), data_dir, MAIN
    )
    quantiles_df = quantile_estimates(
        assigned_df, ["distance"], "unit", [0.5, 0.95, 0.99]
    )
    return quantiles_df.selectExpr("unit", "quantile", "n_values AS hits", "estimate")


def approx_rounds_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of rounds and matches per unit."""
    assigned_df, codebook = assign_map_units(
        complete(read_archive(spark, data_dir)), data_dir, MAIN
    )
    unit_stats_df = assigned_df.groupBy("unit").agg(
        F.count("*").alias("hits"),
        distinct_estimate(ROUND_KEY).alias("n_rounds"),
        distinct_estimate(["match_id"]).alias("n_matches"),
    )
    return som_maps.fill_missing_units(
        unit_stats_df, codebook, ["hits", "n_rounds", "n_matches"]
    ).drop("grid_x", "grid_y")
