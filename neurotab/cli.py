"""Command-line interface with one subcommand per job, using the standard settings as defaults."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from neurotab.functions.draws import DEFAULT_SEED
from neurotab.jobs import (
    components,
    features,
    maps,
    networks,
    prepare,
    resent_files,
    scoring,
)
from neurotab.jobs.cross_validation import DEFAULT_NUM_FOLDS, cross_validate
from neurotab.jobs.run_all import run_all
from neurotab.operators.blocks import Sharding
from neurotab.operators.network_training import NetworkSettings
from neurotab.operators.pca import VARIANCE_TO_KEEP
from neurotab.operators.som_training import MINI_BATCH, ONLINE, MapSchedule
from neurotab.plans.catalog import discover_analyses
from neurotab.session import build_session
from neurotab.snapshot_files import read_deliveries
from neurotab.snapshots import read_archive
from neurotab.sources.models import load_settings
from neurotab.sources.processed import (
    LabelledDataset,
    read_labelled_dataset,
    read_csv_or_parquet,
)
from neurotab.sources.tables import read_table, write_table
from neurotab.streaming.sinks import Output

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]
MAX_DISPLAY_ROWS = 60
FIELD_HELP = {
    "eta": "the learning rate; it has no effect once an epoch has so many updates that every unit reaches its target",
    "shards": "random samples that train apart and are averaged after each epoch",
    "max_shard_rows": "beyond this the number of shards is multiplied",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its main output table."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("neurotab").setLevel(logging.INFO)
    try:
        options.job(build_session(f"neurotab {options.command}"), options).show(
            MAX_DISPLAY_ROWS, truncate=32
        )
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"neurotab: {error}") from error


def _prepare_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate a directory of raw CSV files and write the processed CSV."""
    return prepare.prepare_files(
        spark, options.input, options.output, not options.keep_full_health
    )


def _prepare_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Encode, project and filter the snapshot archive."""
    archive = read_archive(spark, options.input)
    output_args = (options.csv, options.all_measures)
    return prepare.prepare_table(
        archive, options.output, not options.keep_full_health, *output_args
    )


def _load_typed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load delivered CSV files into one wide typed table."""
    return prepare.load_typed(read_deliveries(spark, options.input), options.output)


def _apply_deliveries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert new and redelivered files into a processed table."""
    resent_files.upsert_backlog(
        read_deliveries(spark, options.input), options.output, options.loads
    )
    return resent_files.read_current_rows(spark, options.output)


def _select_features(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Pick the features that predict the label best together, and write the processed data of those."""
    return features.run_feature_selection(
        _load_examples(spark, options), options.output, options.count
    ).orderBy("step_no")


def _impute_missing(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Impute missing features from the best matching unit of a saved self-organizing map."""
    df = read_csv_or_parquet(spark, options.input)
    return features.impute_missing_features(
        df, options.models, options.output, options.map, options.flags
    )


def _train_network(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Split and scale the data, then train and evaluate a neural network classifier."""
    job_args = (
        _dataclass_from_options(NetworkSettings, options),
        options.name,
        *_study_options(options),
    )
    return networks.train_and_test(
        _load_examples(spark, options), options.output, *job_args
    ).orderBy("epoch")


def _compare_networks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train several network configurations on the same split and rank them."""
    settings = load_settings(
        spark,
        options.settings,
        options.networks,
        "true" if options.networks else "compared",
    )
    summary_df = networks.compare_networks(
        _load_examples(spark, options),
        options.output,
        settings,
        *_study_options(options),
    )
    return summary_df.orderBy("accuracy_rank")


def _retrain_best(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train the configurations without momentum, then retrain the best one with momentum."""
    settings = load_settings(spark, options.settings, options.networks, "momentum = 0")
    job_args = settings, options.momentum, *_study_options(options)
    return networks.retrain_best(
        _load_examples(spark, options), options.output, *job_args
    )


def _cross_validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Evaluate a network with group k-fold cross-validation, holding out whole groups such as matches."""
    job_args = (
        _dataclass_from_options(NetworkSettings, options),
        options.folds,
        options.seed,
        _dataclass_from_options(Sharding, options),
    )
    cross_validate(
        _load_examples(spark, options), options.group, options.output, *job_args
    )
    return read_table(spark, options.output, "fold_metrics").orderBy("fold")


def _run_pca(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run PCA and train a classifier on the principal components."""
    job_args = options.variance, options.test_share, options.fit_on_train, options.seed
    confusion_df = components.reduce_and_classify(
        _load_examples(spark, options), options.output, *job_args
    )
    return confusion_df.orderBy("actual", "predicted")


def _train_map(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train a self-organizing map with online updates and profile its cells."""
    schedule = _dataclass_from_options(MapSchedule, options)
    cells_df = maps.train_and_profile(
        _load_examples(spark, options),
        options.output,
        options.grid,
        schedule,
        options.seed,
    )
    return cells_df.orderBy("unit")


def _train_map_batches(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train a self-organizing map with mini-batch updates and report its errors per epoch."""
    schedule = _dataclass_from_options(MapSchedule, options)
    history_df = maps.train_with_history(
        _load_examples(spark, options),
        options.output,
        options.grid,
        schedule,
        options.seed,
    )
    return history_df.orderBy("epoch")


def _compare_maps(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train square self-organizing maps of several sizes and compare their errors."""
    schedule = _dataclass_from_options(MapSchedule, options)
    return maps.compare_map_sizes(
        _load_examples(spark, options),
        options.output,
        options.sides,
        schedule,
        options.seed,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score new rows with a saved network's prediction or a saved self-organizing map's best matching unit."""
    return scoring.score(
        read_csv_or_parquet(spark, options.input),
        options.models,
        options.output,
        options.network,
        options.map,
    )


def _explain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute per-row feature attributions for a saved network's predictions."""
    attributions_df = scoring.with_explanation(
        read_csv_or_parquet(spark, options.input), options.models, options.network
    )
    return write_table(attributions_df, options.output, "explained")


def _run_all(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the full pipeline from raw CSV files to the network, PCA and SOM reports, skipping completed stages."""
    return run_all(
        spark,
        options.input,
        options.output,
        _dataclass_from_options(NetworkSettings, options),
    )


def _analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined analysis on the snapshot tables and write its result."""
    return write_table(
        discover_analyses()[options.name](spark, options.input),
        options.output,
        options.name,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job, resuming from the state in its output directory."""
    return discover_analyses()[options.name](
        spark, options.input, Output(options.output, options.interval)
    )


def _load_examples(spark: SparkSession, options: argparse.Namespace) -> LabelledDataset:
    return read_labelled_dataset(spark, options.input, options.label, options.row_id)


def _study_options(options: argparse.Namespace) -> tuple:
    return options.seed, options.shares, _dataclass_from_options(Sharding, options)


def _dataclass_from_options(dataclass_type: type, options: argparse.Namespace):
    return dataclass_type(
        **{field.name: getattr(options, field.name) for field in fields(dataclass_type)}
    )


def _add_dataclass_arguments(
    parser: argparse.ArgumentParser, defaults: NetworkSettings | MapSchedule | Sharding
) -> None:
    for name, value in asdict(defaults).items():
        type_kwargs = (
            {"type": int, "nargs": "*"}
            if isinstance(value, tuple)
            else {"type": type(value)}
        )
        help_text = "; ".join(
            filter(None, [FIELD_HELP.get(name), "default: %(default)s"])
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=value, help=help_text, **type_kwargs
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="neurotab", description="Prepare numeric tables and learn from them."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Job, input_help: str, name_choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        if name_choices:
            sub.add_argument(
                "name", choices=name_choices, metavar="name", help="one of: %(choices)s"
            )
        sub.add_argument("input", help=input_help)
        sub.add_argument("output", help="the folder for this job's tables")
        return sub

    def add_training_command(
        name: str, job: Job, with_seed: bool = True
    ) -> argparse.ArgumentParser:
        sub = add_command(
            name, job, "processed data: a path that ends in .csv, or else Parquet"
        )
        sub.add_argument("--label", help="default: the last column")
        sub.add_argument(
            "--row-id",
            help="a unique integer column; default: snapshot_id, or derived from the rows",
        )
        if with_seed:
            sub.add_argument("--seed", type=int, default=DEFAULT_SEED)
        return sub

    def add_inference_command(name: str, job: Job) -> argparse.ArgumentParser:
        sub = add_command(
            name, job, "the rows: a path that ends in .csv, or else Parquet"
        )
        sub.add_argument(
            "--models", required=True, help="the output folder of a training job"
        )
        return sub

    raw_dir_help = "the folder of raw CSV files"
    tables_dir_help = "the folder of the snapshot tables"
    add_command("prepare-files", _prepare_files, raw_dir_help).add_argument(
        "--keep-full-health", action="store_true"
    )
    sub = add_command("prepare-table", _prepare_table, tables_dir_help)
    sub.add_argument("--keep-full-health", action="store_true")
    sub.add_argument(
        "--csv", action="store_true", help="write CSV without ids instead of Parquet"
    )
    sub.add_argument(
        "--all-measures",
        action="store_true",
        help="keep scores, armor and equipment as features too",
    )
    add_command("load-typed", _load_typed, tables_dir_help)
    add_command("apply-deliveries", _apply_deliveries, tables_dir_help).add_argument(
        "--loads", type=int, default=1
    )

    sub = add_training_command("choose-features", _select_features, with_seed=False)
    sub.add_argument(
        "--count",
        type=int,
        default=features.DEFAULT_NUM_FEATURES,
        help="default: %(default)s",
    )
    sub = add_inference_command("fill-missing", _impute_missing)
    sub.add_argument("--map", required=True, help="the name of a stored map")
    sub.add_argument(
        "--flags", nargs="+", default=(), help="the features that can only be 0 or 1"
    )

    train_parser = add_training_command("train-network", _train_network)
    train_parser.add_argument(
        "--name",
        default=networks.DEFAULT_NETWORK,
        help="the name to store the network under",
    )
    _add_dataclass_arguments(train_parser, NetworkSettings())
    compare_parser = add_training_command("compare-networks", _compare_networks)
    retrain_parser = add_training_command("retrain-best", _retrain_best)
    for sub in (train_parser, compare_parser, retrain_parser):
        sub.add_argument(
            "--shares",
            type=float,
            nargs=2,
            default=networks.DEFAULT_SPLIT_RATIOS,
            metavar=("TRAIN", "VALIDATION"),
        )
        _add_dataclass_arguments(sub, Sharding())
    for sub in (compare_parser, retrain_parser):
        sub.add_argument(
            "--settings", required=True, help="the folder of the table network_configs"
        )
        sub.add_argument(
            "--networks", nargs="+", help="the names of the settings to train"
        )
    retrain_parser.add_argument("--momentum", type=float, default=0.9)

    sub = add_training_command("cross-validate", _cross_validate)
    sub.add_argument(
        "--group",
        required=True,
        help="the column whose equal values stay in one fold; it is no feature",
    )
    sub.add_argument("--folds", type=int, default=DEFAULT_NUM_FOLDS)
    _add_dataclass_arguments(sub, NetworkSettings())
    _add_dataclass_arguments(sub, Sharding())

    sub = add_training_command("components", _run_pca)
    sub.add_argument(
        "--variance",
        type=float,
        default=VARIANCE_TO_KEEP,
        help="the share of variance to keep",
    )
    sub.add_argument("--test-share", type=float, default=0.3)
    sub.add_argument(
        "--fit-on-train",
        action="store_true",
        help="keep test rows out of scaling and components",
    )

    for name, job, grid, schedule in (
        ("train-map", _train_map, (20, 20), ONLINE),
        ("train-map-batches", _train_map_batches, (5, 5), MINI_BATCH),
    ):
        sub = add_training_command(name, job)
        sub.add_argument(
            "--grid", type=int, nargs=2, default=grid, metavar=("WIDTH", "HEIGHT")
        )
        _add_dataclass_arguments(sub, schedule)
    sub = add_training_command("compare-maps", _compare_maps)
    sub.add_argument("--sides", type=int, nargs="+", default=(5, 10, 20))
    _add_dataclass_arguments(sub, MINI_BATCH)

    sub = add_inference_command("explain", _explain)
    sub.add_argument(
        "--network", default=networks.DEFAULT_NETWORK, help="default: %(default)s"
    )
    sub = add_inference_command("score", _score)
    sub.add_argument("--network", help="the name of a stored network")
    sub.add_argument("--map", help="the name of a stored map")
    _add_dataclass_arguments(
        add_command("run-all", _run_all, raw_dir_help), NetworkSettings()
    )
    add_command("analyse", _analyse, tables_dir_help, list(discover_analyses()))
    sub = add_command(
        "stream",
        _stream,
        tables_dir_help,
        [name for name in discover_analyses() if name.startswith("stream_")],
    )
    sub.add_argument(
        "--interval",
        help='keep running at this pace, such as "30 seconds"; default: catch up and end',
    )
    return parser
