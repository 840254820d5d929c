"""Train neural network classifiers on the archive using hyperparameters from the `network_configs` table."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.jobs import networks
from neurotab.jobs.cross_validation import cross_validate
from neurotab.jobs.networks import DEFAULT_NETWORK
from neurotab.ml import ExactSplitter, NetworkClassifier, PrincipalComponents
from neurotab.operators.network import predict
from neurotab.operators.network_training import train_full_batch, train_networks
from neurotab.operators.scaling import fit_scaler
from neurotab.operators.splits import SPLIT_COLUMN, split_exact
from neurotab.plans.inputs import prepare_stored_examples
from neurotab.session import run_folder
from neurotab.snapshots import (
    FEATURES,
    PROCESSED_LABEL,
    ROW_ID,
    labelled,
    measure_columns,
    preprocess_snapshots,
    read_archive,
)
from neurotab.sources.models import (
    load_networks,
    load_scaler,
    load_settings,
    networks_to_df,
)
from neurotab.sources.processed import LabelledDataset
from neurotab.sources.tables import read_table


def mlp_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 64-neuron network with momentum and return its loss history and test accuracy."""
    settings = load_settings(spark, data_dir, [DEFAULT_NETWORK])[DEFAULT_NETWORK]
    return networks.train_and_test(
        prepare_stored_examples(spark, data_dir), run_folder(spark, "network"), settings
    )


def mlp_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the `compared` configurations (linear, wider, deeper, weight decay, dropout, momentum) by test accuracy."""
    settings = load_settings(spark, data_dir, where="compared")
    return networks.compare_networks(
        prepare_stored_examples(spark, data_dir),
        run_folder(spark, "comparison"),
        settings,
    )


def mlp_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch training and validation loss of `compared` configurations to spot overfitting or plateaus."""
    output_dir = run_folder(spark, "comparison")
    networks.compare_networks(
        prepare_stored_examples(spark, data_dir),
        output_dir,
        load_settings(spark, data_dir, where="compared"),
    )
    return read_table(spark, output_dir, "loss_history")


def mlp_cross_validate_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for labelled snapshots using five-fold cross-validation grouped by match."""
    snapshots_df = preprocess_snapshots(
        read_archive(spark, data_dir), [ROW_ID, "match_id"]
    )
    settings = load_settings(spark, data_dir, [DEFAULT_NETWORK])[DEFAULT_NETWORK]
    dataset = LabelledDataset(snapshots_df, ROW_ID, FEATURES, PROCESSED_LABEL)
    return cross_validate(
        dataset, "match_id", run_folder(spark, "cross-validation"), settings
    )


def mlp_retrain_best_with_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all zero-momentum configurations, then retrain the best one with momentum."""
    settings = load_settings(spark, data_dir, where="momentum = 0")
    return networks.retrain_best(
        prepare_stored_examples(spark, data_dir),
        run_folder(spark, "retraining"),
        settings,
    )


def mlp_fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the single-neuron baseline with squared error loss and return its weights."""
    return _fit_network_weights(spark, data_dir, "linear")


def mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network with four hidden neurons and no weight decay, dropout or momentum, and return its weights."""
    return _fit_network_weights(spark, data_dir, "h4")


def mlp_fit_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 32-neuron network with weight decay and return its weights."""
    return _fit_network_weights(spark, data_dir, "h32_l2")


def mlp_fit_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network with two hidden layers and weight decay, and return its weights."""
    return _fit_network_weights(spark, data_dir, "h32_h16_l2")


def mlp_fit_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network with dropout and return its weights for inference with dropout disabled."""
    return _fit_network_weights(spark, data_dir, "h8_dropout")


def mlp_fit_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 64-neuron network with momentum and return its weights."""
    return _fit_network_weights(spark, data_dir, DEFAULT_NETWORK)


def mlp_fit_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on all measure columns, including armor and equipment, and score every labelled row."""
    archive_df = read_archive(spark, data_dir)
    feature_cols = measure_columns(archive_df)
    split = split_exact(labelled(archive_df, feature_cols), ROW_ID)
    scaler = fit_scaler(split.part("train"), feature_cols)
    settings = load_settings(spark, data_dir, [DEFAULT_NETWORK])
    train_df = scaler.apply(split.part("train"))
    history = train_networks(
        train_df, ROW_ID, feature_cols, "label", settings, n_rows=split.sizes["train"]
    )[DEFAULT_NETWORK]
    scored_df = predict(split.rows, history[-1].network, scaler.vector())
    return scored_df.select(ROW_ID, "label", SPLIT_COLUMN, "probability", "predicted")


def pca_mlp_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload an MLlib pipeline of PCA and a neural network, then score every labelled row."""
    split_df = ExactSplitter(idCol=ROW_ID).transform(
        labelled(read_archive(spark, data_dir))
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="measures"),
        PrincipalComponents(inputCol="measures", outputCol="features"),
        NetworkClassifier(idCol=ROW_ID),
    ]
    model_dir = run_folder(spark, "reduced-network")
    Pipeline(stages=stages).fit(split_df).save(model_dir)
    probability = vector_to_array("probability")[1]
    predicted = F.col("prediction").cast("int")
    scored_df = PipelineModel.load(model_dir).transform(split_df)
    return scored_df.select(
        ROW_ID,
        "label",
        SPLIT_COLUMN,
        probability.alias("probability"),
        predicted.alias("predicted"),
    )


def mlp_finetune_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune two saved networks with full-batch updates across two runs and return their weights and biases.

    The second run resumes from the checkpoint, which also records the loss before each update.
    """
    network_names = ["h32_momentum", "h32_h16_l2"]
    scaler = load_scaler(spark, data_dir)
    settings = load_settings(spark, data_dir, network_names)
    scaled_df = scaler.apply(labelled(read_archive(spark, data_dir)))
    pretrained_networks = load_networks(spark, data_dir, network_names)
    checkpoint_dir = run_folder(spark, "fine-tuning")
    train = partial(
        train_full_batch,
        scaled_df,
        scaler.columns,
        "label",
        settings,
        pretrained_networks,
        progress_dir=checkpoint_dir,
    )
    train(stop_after=min(config.epochs for config in settings.values()) // 2)
    tuned_networks = {name: history[-1].network for name, history in train().items()}
    return (
        networks_to_df(spark, tuned_networks)
        .selectExpr(
            "network",
            "layer",
            "neuron",
            "posexplode(array_prepend(weights, bias)) AS (place, weight)",
        )
        .selectExpr("network", "layer", "neuron", "place - 1 AS input_no", "weight")
    )


def _fit_network_weights(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Train one configuration on all labelled rows with the saved scaler; return weights in the saved model layout."""
    scaler = load_scaler(spark, data_dir)
    scaled_df = scaler.apply(labelled(read_archive(spark, data_dir)))
    history = train_networks(
        scaled_df,
        ROW_ID,
        scaler.columns,
        "label",
        load_settings(spark, data_dir, [name]),
    )[name]
    neurons_df = networks_to_df(spark, {name: history[-1].network})
    return neurons_df.selectExpr(
        "layer", "neuron", "size(weights) AS n_inputs", "bias", "weights"
    )
