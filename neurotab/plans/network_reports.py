"""Score the archive with saved neural networks and evaluate their performance."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.functions.columns import all_finite, predicted_label
from neurotab.jobs.networks import DEFAULT_NETWORK
from neurotab.jobs.scoring import with_explanation, with_prediction
from neurotab.operators import metrics
from neurotab.operators.comparison import paired_comparison
from neurotab.operators.network import (
    feature_effects,
    feature_importance,
    compute_losses,
    predict_per_network,
    predict_probabilities,
)
from neurotab.operators.ordering import with_previous_value, top_per_group
from neurotab.snapshots import (
    BOMB,
    FEATURES,
    ROUND_KEY,
    ROW_ID,
    complete,
    labelled,
    read_archive,
)
from neurotab.sources.models import load_network, load_networks, load_scaler
from neurotab.sources.tables import create_small_df

SWINGS_PER_TOURNAMENT = 10


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each archived snapshot. Predictions are null if any feature is not finite."""
    return with_prediction(read_archive(spark, data_dir), data_dir).select(
        ROW_ID, "probability", "predicted"
    )


def network_explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the default network's CT win probability for each archived snapshot."""
    return with_explanation(
        read_archive(spark, data_dir).select(ROW_ID, *FEATURES), data_dir
    ).drop(*FEATURES)


def network_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved networks by accuracy."""
    scored_df, network_names = _score_with_all_networks(spark, data_dir)
    return metrics.accuracy_ranking(scored_df, "network", network_names)


def network_paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of saved networks for a significant accuracy difference, using matches as the sampling unit."""
    networks = load_networks(spark, data_dir)
    labelled_df = labelled(read_archive(spark, data_dir))
    probabilities = predict_probabilities(
        list(networks.values()), load_scaler(spark, data_dir).vector()
    )
    comparison_df = paired_comparison(
        labelled_df,
        F.transform(probabilities, predicted_label),
        list(networks),
        "match_id",
    )
    return comparison_df.withColumnsRenamed(
        {
            "model_a": "network_a",
            "model_b": "network_b",
            "n_groups": "n_matches",
            "better_model": "better_network",
        }
    )


def network_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each saved network."""
    scored_df, network_names = _score_with_all_networks(spark, data_dir)
    return metrics.confusion_matrix(
        scored_df, by="network", models=network_names
    ).selectExpr(
        "network",
        "actual",
        "predicted",
        "n_rows",
        "try_divide(n_rows, actual_total) AS share_of_actual",
    )


def network_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved network's calibration curve: predicted versus actual win rate in ten probability bins."""
    scored_df, _ = _score_with_all_networks(spark, data_dir)
    return metrics.calibration(scored_df, "network").withColumnRenamed(
        "label_mean", "win_rate"
    )


def network_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for each saved network, with a CT win as the positive class."""
    scored_df, network_names = _score_with_all_networks(spark, data_dir)
    return metrics.roc_auc(scored_df, ROW_ID, "network", network_names)


def network_validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved network's MSE, both as a mean of batch means (in load order) and as a mean over all rows."""
    scaler = load_scaler(spark, data_dir)
    networks = load_networks(spark, data_dir)
    scaled_df = scaler.apply(labelled(read_archive(spark, data_dir)))
    losses = compute_losses(
        scaled_df, ROW_ID, scaler.columns, "label", list(networks.values())
    )
    rows = ((name, *astuple(loss)) for name, loss in zip(networks, losses, strict=True))
    schema = "network string, n_rows long, n_batches long, batch_mean_loss double, row_mean_loss double"
    return create_small_df(spark, rows, schema)


def network_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default network's feature importance as the increase in error when each feature is ablated."""
    scaler = load_scaler(spark, data_dir)
    scaled_df = scaler.apply(labelled(read_archive(spark, data_dir)))
    return feature_importance(
        scaled_df,
        scaler.columns,
        "label",
        load_network(spark, data_dir, DEFAULT_NETWORK),
    )


def network_feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's effect on the default network's mean CT win probability in 5% quantile steps."""
    network = load_network(spark, data_dir, DEFAULT_NETWORK)
    return feature_effects(
        complete(read_archive(spark, data_dir)), load_scaler(spark, data_dir), network
    )


def network_accuracy_by_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default network's accuracy and MSE by game map, bomb state and the side with more players alive."""
    player_advantage_expr = """CASE WHEN ct_players_alive > t_players_alive THEN 'CT'
        WHEN ct_players_alive < t_players_alive THEN 'T' ELSE 'even' END AS more_players"""
    return (
        with_prediction(labelled(read_archive(spark, data_dir)), data_dir)
        .groupBy("map_name", BOMB, F.expr(player_advantage_expr))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("label").alias("ct_wins"),
            metrics.accuracy().alias("accuracy"),
            metrics.mean_squared_error().alias("mse"),
        )
    )


def win_probability_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tournament's ten largest win probability changes between consecutive snapshots of a round."""
    snapshots_df = (
        read_archive(spark, data_dir)
        .filter(all_finite(FEATURES))
        .dropna(subset=["tournament_id", "captured_at"])
    )
    scored_df = with_prediction(snapshots_df, data_dir)
    lagged_df = with_previous_value(
        scored_df, ["tournament_id", *ROUND_KEY], "captured_at", ROW_ID, "probability"
    )
    swings_df = lagged_df.withColumn("swing", F.expr("probability - previous"))
    order_by = [F.abs("swing").desc(), F.col(ROW_ID)]
    return top_per_group(
        swings_df, "tournament_id", order_by, SWINGS_PER_TOURNAMENT, "swing_rank"
    ).select("tournament_id", "swing_rank", ROW_ID, *ROUND_KEY, "probability", "swing")


def _score_with_all_networks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    networks = load_networks(spark, data_dir)
    labelled_df = labelled(read_archive(spark, data_dir))
    return predict_per_network(
        labelled_df, networks, load_scaler(spark, data_dir).vector()
    ), list(networks)
