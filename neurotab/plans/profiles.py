"""Query plans that profile the archive before training: data quality, distributions and correlation with winning."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.functions.columns import all_finite, finite_or_null, is_finite_sql
from neurotab.operators.profiling import (
    column_stats,
    fill_missing_features,
    label_correlation,
    aggregate_per_feature,
    quantile_estimates,
)
from neurotab.snapshots import (
    FEATURES,
    WINNER,
    drop_full_health_snapshots,
    labelled,
    measure_columns,
    read_archive,
    winner_label,
)

TEAM_SIZE = 5
PLAYER_HEALTH = 100
RESOURCES = ("money", "health", "armor", "players_alive")
EQUIPMENT_COLUMN_PATTERN = "^(ct|t)_(weapon|grenade)_(.+)$"


def snapshot_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per tournament, the rows that violate each data dictionary rule and the rows that violate none."""

    def either_side_sql(rule: str) -> str:
        return " OR ".join(rule.replace("SIDE", side) for side in ("ct", "t"))

    max_health = f"least({TEAM_SIZE}, SIDE_players_alive) * {PLAYER_HEALTH}"
    violations = {
        "n_incomplete": ~all_finite(FEATURES).eqNullSafe(True),
        "n_bad_winner": winner_label().isNull(),
        "n_bad_players": F.expr(
            either_side_sql(f"SIDE_players_alive NOT IN {tuple(range(TEAM_SIZE + 1))}")
        ),
        "n_bad_health": F.expr(
            either_side_sql(f"SIDE_health < 0 OR SIDE_health > {max_health}")
        ),
        "n_negative": F.expr("time_left < 0 OR " + either_side_sql("SIDE_money < 0")),
    }
    finite_df = read_archive(spark, data_dir).withColumns(
        {c: finite_or_null(F.col(c).cast("double")) for c in FEATURES}
    )
    flagged_df = finite_df.withColumns(violations).withColumn(
        "n_clean", F.expr(f"({' OR '.join(violations)}) IS NOT TRUE")
    )
    counts = (F.count_if(name).alias(name) for name in (*violations, "n_clean"))
    return flagged_df.groupBy("tournament_id").agg(
        F.count("*").alias("n_rows"), *counts
    )


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviations of every measure, excluding full-health snapshots."""
    archive_df = read_archive(spark, data_dir)
    return column_stats(
        drop_full_health_snapshots(archive_df), measure_columns(archive_df)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature per label, to spot skew and outliers before scaling."""
    labelled_df = labelled(read_archive(spark, data_dir))
    quantiles_df = quantile_estimates(
        labelled_df, FEATURES, "label", [0.01, 0.25, 0.5, 0.75, 0.99]
    )
    return quantiles_df.select("feature", "label", "quantile", "n_values", "estimate")


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's correlation with a CT win, to guide feature selection."""
    labelled_df = drop_full_health_snapshots(_read_labelled_snapshots(spark, data_dir))
    return label_correlation(
        labelled_df, measure_columns(labelled_df), "label"
    ).withColumnsRenamed(
        {"mean_positive": "mean_ct_win", "mean_negative": "mean_t_win"}
    )


def advantage_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of the side with more money, health, armor or players alive."""
    count_exprs = []
    for resource in RESOURCES:
        both_finite = (
            f"{is_finite_sql(f'ct_{resource}')} AND {is_finite_sql(f't_{resource}')}"
        )
        for leader, comparison in (("CT", ">"), ("T", "<")):
            has_lead = f"{both_finite} AND ct_{resource} {comparison} t_{resource}"
            count_exprs.append(
                f"('{resource}', '{leader}', count_if({has_lead}), count_if({has_lead} AND {WINNER} = '{leader}'))"
            )
    return (
        _read_labelled_snapshots(spark, data_dir)
        .selectExpr(
            f"inline(array({', '.join(count_exprs)})) AS (resource, leader, n_rows, n_wins)"
        )
        .withColumn("win_rate", F.try_divide("n_wins", "n_rows"))
    )


def equipment_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's win rate with and without each weapon and grenade."""
    labelled_df = _read_labelled_snapshots(spark, data_dir)
    columns = [
        name for name in labelled_df.columns if re.match(EQUIPMENT_COLUMN_PATTERN, name)
    ]
    conditions = {
        "n_with": "value > 0",
        "n_without": "value <= 0",
        "ct_with": "value > 0 AND label = 1",
        "ct_without": "value <= 0 AND label = 1",
    }
    counts_df = aggregate_per_feature(
        labelled_df,
        columns,
        [f"count_if({cond}) AS {name}" for name, cond in conditions.items()],
    )
    return (
        fill_missing_features(counts_df, columns, list(conditions))
        .withColumn("side", F.expr("IF(startswith(feature, 'ct_'), 'CT', 'T')"))
        .selectExpr(
            "side",
            f"regexp_extract(feature, '{EQUIPMENT_COLUMN_PATTERN}', 2) AS kind",
            f"regexp_extract(feature, '{EQUIPMENT_COLUMN_PATTERN}', 3) AS item",
            "n_with",
            "n_without",
            "try_divide(IF(side = 'CT', ct_with, n_with - ct_with), n_with) AS win_rate_with",
            "try_divide(IF(side = 'CT', ct_without, n_without - ct_without), n_without) AS win_rate_without",
        )
    )


def _read_labelled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all snapshots with a known winner, including those with missing features."""
    return (
        read_archive(spark, data_dir)
        .withColumn("label", winner_label())
        .filter("label IS NOT NULL")
    )
