"""Logistic regression baselines trained on the original features or their principal components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.functions.columns import logistic, predicted_label, vector
from neurotab.jobs.components import reduce_and_classify
from neurotab.jobs.features import run_feature_selection
from neurotab.jobs.networks import DEFAULT_NETWORK
from neurotab.operators.logistic import (
    distinct_classes,
    fit_logistic,
    fit_logistic_per_group,
    fit_logistic_subsets,
    fit_multiclass,
)
from neurotab.operators.metrics import (
    accuracy,
    fill_missing_models,
    log_loss,
    mean_squared_error,
)
from neurotab.operators.network import predict_probabilities
from neurotab.operators.network_training import train_networks
from neurotab.operators.pca import fit_components, score_names
from neurotab.operators.scaling import fit_scaler
from neurotab.operators.splits import SPLIT_COLUMN, split_exact, split_stratified
from neurotab.plans.inputs import load_embeddings, prepare_stored_examples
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
    coefficients_to_df,
    load_logistic,
    load_scaler,
    load_settings,
    save_logistic,
)
from neurotab.sources.processed import LabelledDataset
from neurotab.sources.tables import read_table, create_small_df


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline and return standardized coefficients. Empty unless both classes are present."""
    labelled_df = labelled(read_archive(spark, data_dir))
    scaled_df = fit_scaler(labelled_df, FEATURES, population=True).apply(labelled_df)
    return coefficients_to_df(spark, fit_logistic(scaled_df, FEATURES, "label"))


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on the archive, save and reload it, then predict the winner for each live message."""
    labelled_df = labelled(read_archive(spark, data_dir))
    model_dir = run_folder(spark, "logistic")
    scaler = fit_scaler(labelled_df, FEATURES, population=True)
    save_logistic(
        spark,
        model_dir,
        scaler,
        fit_logistic(scaler.apply(labelled_df), FEATURES, "label"),
    )

    scaler, model = load_logistic(spark, model_dir)
    probability = model.probability() if model else F.lit(None).cast("double")
    return (
        scaler.apply(read_table(spark, data_dir, "snapshot_feed"))
        .select("message_id", probability.alias("probability"))
        .dropDuplicates(["message_id"])
        .withColumn("predicted", predicted_label(F.col("probability")))
    )


def logreg_per_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic model per tournament, regardless of size, to compare feature effects on round outcomes."""
    scaled_df = load_scaler(spark, data_dir).apply(
        labelled(read_archive(spark, data_dir))
    )
    return fit_logistic_per_group(scaled_df, "tournament_id", FEATURES, "label")


def feature_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose eight features from all measure columns by forward selection and report the loss after each step."""
    archive_df = read_archive(spark, data_dir)
    dataset = LabelledDataset(
        preprocess_snapshots(archive_df, all_measures=True),
        ROW_ID,
        measure_columns(archive_df),
        PROCESSED_LABEL,
    )
    return run_feature_selection(dataset, run_folder(spark, "selection"))


def pca_logreg_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the PCA classification job on the processed archive and return its confusion matrix and accuracy."""
    return reduce_and_classify(
        prepare_stored_examples(spark, data_dir), run_folder(spark, "components")
    )


def pca_logreg_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler, PCA and classifier on the training split only to avoid data leakage, then score all rows."""
    split = split_stratified(labelled(read_archive(spark, data_dir)), ROW_ID, "label")
    components = fit_components(split.part("train"), FEATURES)
    n_components = components.needed_for()
    model = fit_logistic(
        components.project(split.part("train"), n_components),
        score_names(n_components),
        "label",
    )
    if model is None:
        schema = f"{ROW_ID} long, label int, {SPLIT_COLUMN} string, n_components int, probability double, predicted int"
        return create_small_df(spark, [], schema)
    scored_df = model.predict(components.project(split.rows, n_components))
    return scored_df.select(
        ROW_ID,
        "label",
        SPLIT_COLUMN,
        F.lit(n_components).alias("n_components"),
        "probability",
        "predicted",
    )


def pca_component_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and accuracy for each number of leading components. All fits share the same data scans."""
    labelled_df = labelled(read_archive(spark, data_dir))
    components = fit_components(labelled_df, FEATURES)
    component_counts = range(1, len(components.variances) + 1)
    projected_df = components.project(labelled_df, len(component_counts))
    models = fit_logistic_subsets(
        projected_df, list(map(score_names, component_counts)), "label"
    )
    log_odds = F.array(*(model.log_odds() for model in models)).cast("array<double>")
    metrics_df = (
        projected_df.select("label", F.posexplode(log_odds).alias("model", "log_odds"))
        .withColumn("predicted", predicted_label(logistic(F.col("log_odds"))))
        .groupBy(F.expr("model + 1 AS component"))
        .agg(log_loss().alias("log_loss"), accuracy().alias("accuracy"))
    )
    return metrics_df.join(components.spectrum(spark), "component").selectExpr(
        "component AS n_components", "cumulative_share", "log_loss", "accuracy"
    )


def pca_logreg_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA and a multiclass model on embeddings, returning each row's true-class and top-class probabilities."""
    embeddings_df, feature_cols = load_embeddings(spark, data_dir)
    labelled_df = embeddings_df.filter("label IS NOT NULL")
    components = fit_components(labelled_df, feature_cols)
    classes = distinct_classes(labelled_df, "label")
    n_components = components.needed_for()
    if not n_components or len(classes) < 2:
        schema = "vec_id long, label int, n_components int, label_probability double, top_probability double"
        return create_small_df(spark, [], schema)
    projected_df = components.project(labelled_df, n_components)
    return (
        fit_multiclass(projected_df, score_names(n_components), "label", classes)
        .predict(projected_df)
        .selectExpr(
            "vec_id",
            "label",
            f"{n_components} AS n_components",
            "probabilities[label] AS label_probability",
            "array_max(map_values(probabilities)) AS top_probability",
        )
    )


def model_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test MSE and accuracy of constant, logistic, PCA-logistic and neural models on the same split."""
    split = split_exact(labelled(read_archive(spark, data_dir)), ROW_ID)
    components = fit_components(split.part("train"), FEATURES, population=False)
    n_components = components.needed_for()
    train_df, test_df = (
        components.scaler.apply(components.project(split.part(name), n_components))
        for name in ("train", "test")
    )

    base_rate = F.lit(train_df.agg(F.avg("label")).first()[0]).cast("double")
    logistic_models = fit_logistic_subsets(
        train_df, [FEATURES, score_names(n_components)], "label"
    )
    # With a single class, the logistic fits have no finite optimum but approach that label, which is the base rate.
    logistic_prob, pca_logistic_prob = [
        model.probability() for model in logistic_models
    ] or [base_rate, base_rate]
    settings = load_settings(spark, data_dir, [DEFAULT_NETWORK])
    network = train_networks(train_df, ROW_ID, FEATURES, "label", settings)[
        DEFAULT_NETWORK
    ][-1].network
    probabilities = {
        "constant": base_rate,
        "logistic": logistic_prob,
        "pca_logistic": pca_logistic_prob,
        "network": predict_probabilities([network], vector(FEATURES))[0],
    }
    metrics_df = (
        test_df.withColumns(probabilities)
        .unpivot("label", list(probabilities), "model", "probability")
        .withColumn("predicted", predicted_label(F.col("probability")))
        .groupBy("model")
        .agg(
            F.count("*").alias("n_test"),
            mean_squared_error().alias("test_mse"),
            accuracy().alias("test_accuracy"),
        )
    )
    return fill_missing_models(metrics_df, "model", list(probabilities), ["n_test"])
