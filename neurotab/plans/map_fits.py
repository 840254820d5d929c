"""Initialize, train and retrain self-organizing maps (SOMs)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.functions.columns import vector
from neurotab.jobs import maps
from neurotab.operators.scaling import fit_scaler
from neurotab.operators.som import assign, random_codebooks, random_units
from neurotab.operators.som_maps import component_planes, hit_map
from neurotab.operators.som_training import (
    MINI_BATCH,
    ONLINE,
    WHOLE_TABLE,
    MapSchedule,
    train_maps,
    train_one_epoch,
)
from neurotab.plans.inputs import load_embeddings, prepare_stored_examples
from neurotab.session import run_folder
from neurotab.snapshots import ROW_ID, complete, read_archive
from neurotab.sources.models import (
    CODEBOOKS_TABLE,
    load_codebook,
    load_scaler,
    read_model_table,
    scaler_to_df,
)


def som_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a reproducible random codebook with the same shape as each saved SOM."""
    shapes_df = (
        read_model_table(spark, data_dir, CODEBOOKS_TABLE)
        .groupBy("codebook")
        .agg(
            F.expr("max(grid_x) + 1 width"),
            F.expr("max(grid_y) + 1 height"),
            F.expr("max(size(weights)) n_weights"),
        )
    )
    return random_units(shapes_df)


def som_online_train_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 20x20 SOM online for 60 epochs and report each unit's frequency, win rate and U-matrix distance."""
    return maps.train_and_profile(
        prepare_stored_examples(spark, data_dir), run_folder(spark, "map")
    )


def som_online_error_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20x20 SOM's weights, quantization error and topographic error for each of 60 online epochs."""
    history_df = maps.train_with_history(
        prepare_stored_examples(spark, data_dir),
        run_folder(spark, "map"),
        (20, 20),
        ONLINE,
    )
    return history_df.select(
        "epoch", "sigma", "eta", "weights", "quantization_error", "topographic_error"
    )


def som_minibatch_train_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 5x5 SOM's weights, squared quantization error and topographic error over 200 mini-batch epochs."""
    history_df = maps.train_with_history(
        prepare_stored_examples(spark, data_dir), run_folder(spark, "map")
    )
    return history_df.selectExpr(
        "epoch",
        "sigma",
        "eta",
        "weights",
        "squared_quantization_error AS quantization_error",
        "topographic_error",
    )


def som_grid_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 5x5, 10x10 and 20x20 SOM errors on the same data to weigh resolution against topology preservation."""
    summary_df = maps.compare_map_sizes(
        prepare_stored_examples(spark, data_dir), run_folder(spark, "map-sizes")
    )
    return summary_df.drop("squared_quantization_error")


def som_online_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved 20x20 SOM for one online epoch, updating every unit for each row."""
    return _train_stored_map_one_epoch(spark, data_dir, "grid_20x20", ONLINE, epoch=0)


def som_minibatch_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved 5x5 SOM for one mini-batch epoch using the learning rate and radius of epoch 10."""
    return _train_stored_map_one_epoch(
        spark, data_dir, "grid_5x5", MINI_BATCH, epoch=10
    )


def som_fit_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved 20x20 SOM for ten full-batch epochs, split across two runs.

    The second run resumes from the checkpoint, which also records each epoch's quantization and topographic errors.
    """
    name = "grid_20x20"
    scaler = load_scaler(spark, data_dir)
    scaled_df = scaler.apply(complete(read_archive(spark, data_dir)))
    initial_codebooks = {name: load_codebook(spark, data_dir, name)}
    checkpoint_dir = run_folder(spark, "map-refit")
    train = partial(
        train_maps,
        scaled_df,
        scaler.columns,
        initial_codebooks,
        WHOLE_TABLE,
        progress_dir=checkpoint_dir,
    )
    train(stop_after=WHOLE_TABLE.epochs // 2)
    codebook = train()[name][-1].codebook
    return component_planes(codebook.table(spark), scaler_to_df(spark, scaler)).drop(
        "raw_value"
    )


def som_fit_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 5x5 SOM on the embeddings and return its codebook with hit counts per unit."""
    embeddings_df, feature_cols = load_embeddings(spark, data_dir)
    scaled_df = fit_scaler(embeddings_df, feature_cols).apply(embeddings_df)
    initial_codebooks = random_codebooks(spark, {"vectors": (5, 5)}, len(feature_cols))
    codebook = train_maps(scaled_df, feature_cols, initial_codebooks, MINI_BATCH)[
        "vectors"
    ][-1].codebook
    hits_df = hit_map(assign(scaled_df, codebook, vector(feature_cols)), codebook)
    return codebook.table(spark).join(hits_df.select("unit", "hits"), "unit")


def _train_stored_map_one_epoch(
    spark: SparkSession, data_dir: str, name: str, schedule: MapSchedule, epoch: int
) -> DataFrame:
    scaler = load_scaler(spark, data_dir)
    codebook = load_codebook(spark, data_dir, name)
    scaled_df = scaler.apply(complete(read_archive(spark, data_dir)))
    return train_one_epoch(
        scaled_df, ROW_ID, scaler.columns, codebook, schedule, epoch
    ).table(spark)
