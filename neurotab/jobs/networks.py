"""Neural classifier jobs. Each splits the data, fits the scaler on the training set, and resumes on restart.

Along with its reports, each job writes `feature_scales` and `network_weights` for scoring.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.functions.columns import vector
from neurotab.functions.draws import DEFAULT_SEED
from neurotab.jobs.stages import fit_or_load_scaler
from neurotab.operators.blocks import Sharding
from neurotab.operators.metrics import accuracy_ranking
from neurotab.operators.network import (
    Loss,
    Network,
    compute_losses,
    predict_per_network,
)
from neurotab.operators.network_training import (
    Histories,
    NetworkSettings,
    train_networks,
)
from neurotab.operators.splits import Split, split_exact
from neurotab.sources.models import save_networks
from neurotab.sources.processed import LabelledDataset
from neurotab.sources.tables import create_small_df, write_table

DEFAULT_NETWORK = "h64_momentum"
RETRAINED_NETWORK = "retrained"
# Training and validation fractions; the remainder is the test set.
DEFAULT_SPLIT_RATIOS = (0.8, 0.1)


def train_and_test(
    examples: LabelledDataset,
    output_dir: str,
    settings: NetworkSettings = NetworkSettings(),
    name: str = DEFAULT_NETWORK,
    seed: int = DEFAULT_SEED,
    shares: tuple[float, float] = DEFAULT_SPLIT_RATIOS,
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Train one network, checkpointing after every epoch.

    Returns the `loss_history` table: training and validation loss per epoch, split sizes and final test accuracy.
    """
    study = _Study.prepare(examples, output_dir, seed, shares, sharding)
    histories = study.train({name: settings}, "progress")
    save_networks(study.spark, output_dir, _get_final_networks(histories))
    history_df = study.loss_curves(
        histories, study.validate_epochs(histories, {name: settings})
    ).select(
        "epoch",
        "train_loss",
        "val_loss",
        "n_train",
        "n_val",
        F.lit(study.split.sizes["test"]).cast("long").alias("n_test"),
        F.lit(study.test(_get_final_networks(histories)).first().test_accuracy)
        .cast("double")
        .alias("test_accuracy"),
    )
    return write_table(history_df, output_dir, "loss_history")


def compare_networks(
    examples: LabelledDataset,
    output_dir: str,
    settings: Mapping[str, NetworkSettings],
    seed: int = DEFAULT_SEED,
    shares: tuple[float, float] = DEFAULT_SPLIT_RATIOS,
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Train one network per configuration on the same split. Writes `loss_history` and returns the ranked `summary`."""
    study = _Study.prepare(examples, output_dir, seed, shares, sharding)
    histories = study.train(settings, "progress")
    networks = _get_final_networks(histories)
    save_networks(study.spark, output_dir, networks)
    val_losses = study.validate_epochs(histories, settings)
    write_table(study.loss_curves(histories, val_losses), output_dir, "loss_history")
    metrics = (
        (name, networks[name].parameters.size, losses[-1].row_mean)
        for name, losses in val_losses.items()
    )
    summary_df = (
        create_small_df(
            study.spark, metrics, "network string, n_parameters int, val_loss double"
        )
        .join(study.test(networks), "network")
        .select(
            "network",
            "n_parameters",
            "n_test",
            "val_loss",
            "test_correct",
            "test_accuracy",
            "accuracy_rank",
        )
    )
    return write_table(summary_df, output_dir, "summary")


def retrain_best(
    examples: LabelledDataset,
    output_dir: str,
    settings: Mapping[str, NetworkSettings],
    momentum: float = 0.9,
    seed: int = DEFAULT_SEED,
    shares: tuple[float, float] = DEFAULT_SPLIT_RATIOS,
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Train the candidates, then retrain the best one from the same initial weights with `momentum`.

    The candidate with the lowest validation loss is selected, so test data does not leak into model selection. Saves
    the retrained network and returns the `summary` of all runs.
    """
    if not settings:
        raise ValueError("There are no settings to choose from.")
    study = _Study.prepare(examples, output_dir, seed, shares, sharding)
    networks = _get_final_networks(study.train(settings, "progress"))
    val_losses = study.validate(networks)
    best_name = min(
        settings,
        key=lambda name: (
            math.inf if val_losses[name] is None else val_losses[name],
            name,
        ),
    )
    retrained = _get_final_networks(
        study.train(
            {RETRAINED_NETWORK: replace(settings[best_name], momentum=momentum)},
            "retraining_progress",
        )
    )
    save_networks(study.spark, output_dir, retrained)

    runs = [
        (name, name, settings[name].momentum, loss) for name, loss in val_losses.items()
    ]
    runs.append(
        (
            RETRAINED_NETWORK,
            best_name,
            momentum,
            study.validate(retrained)[RETRAINED_NETWORK],
        )
    )
    summary_df = (
        create_small_df(
            study.spark,
            runs,
            "run_name string, network string, momentum double, val_loss double",
        )
        .join(
            study.test(networks | retrained).withColumnRenamed("network", "run_name"),
            "run_name",
        )
        .select(
            "run_name", "network", "momentum", "n_test", "val_loss", "test_accuracy"
        )
    )
    return write_table(summary_df, output_dir, "summary")


def _get_final_networks(histories: Histories) -> dict[str, Network]:
    return {name: history[-1].network for name, history in histories.items()}


@dataclass(frozen=True)
class _Study:
    """Trains, validates and tests networks on a single scaled data split."""

    split: Split
    row_id: str
    features: Sequence[str]
    output_dir: str
    seed: int
    sharding: Sharding

    @classmethod
    def prepare(
        cls,
        examples: LabelledDataset,
        output_dir: str,
        seed: int,
        shares: tuple[float, float],
        sharding: Sharding,
    ) -> "_Study":
        split = split_exact(examples.labelled(), examples.row_id, *shares, seed)
        scaler = fit_or_load_scaler(
            split.part("train"), examples.features, output_dir, seed
        )
        scaled_split = replace(split, rows=scaler.apply(split.rows))
        return cls(
            scaled_split, examples.row_id, examples.features, output_dir, seed, sharding
        )

    @property
    def spark(self) -> SparkSession:
        return self.split.rows.sparkSession

    def train(
        self, settings: Mapping[str, NetworkSettings], progress_subdir: str
    ) -> Histories:
        return train_networks(
            self.split.part("train"),
            self.row_id,
            self.features,
            "label",
            settings,
            seed=self.seed,
            sharding=self.sharding,
            n_rows=self.split.sizes["train"],
            progress_dir=f"{self.output_dir}/{progress_subdir}",
        )

    def validate(self, networks: Mapping[str, Network]) -> dict[str, float | None]:
        """Return each network's mean squared error on the validation set."""
        losses = self._losses(list(networks.values()), batch_size=1)
        return {
            name: loss.row_mean for name, loss in zip(networks, losses, strict=True)
        }

    def validate_epochs(
        self, histories: Histories, settings: Mapping[str, NetworkSettings]
    ) -> dict[str, list[Loss]]:
        """Return each network's validation loss per epoch. All epochs share a scan of the validation set."""
        val_losses = {}
        for batch_size in sorted({config.batch_size for config in settings.values()}):
            names = [
                name
                for name, config in settings.items()
                if config.batch_size == batch_size
            ]
            loss_iter = iter(
                self._losses(
                    [state.network for name in names for state in histories[name]],
                    batch_size,
                )
            )
            val_losses |= {
                name: [next(loss_iter) for _ in histories[name]] for name in names
            }
        return val_losses

    def loss_curves(
        self, histories: Histories, val_losses: Mapping[str, Sequence[Loss]]
    ) -> DataFrame:
        """Return training and validation loss (means of batch means) per network and epoch, with the split sizes."""
        sizes = self.split.sizes["train"], self.split.sizes["validation"]
        epoch_rows = (
            (name, epoch, *sizes, state.train_loss, val_losses[name][epoch].batch_mean)
            for name, history in histories.items()
            for epoch, state in enumerate(history)
        )
        schema = "network string, epoch int, n_train long, n_val long, train_loss double, val_loss double"
        return create_small_df(self.spark, epoch_rows, schema)

    def test(self, networks: Mapping[str, Network]) -> DataFrame:
        scored_df = predict_per_network(
            self.split.part("test"), networks, vector(self.features)
        )
        return accuracy_ranking(
            scored_df, "network", list(networks)
        ).withColumnsRenamed(
            {
                "n_rows": "n_test",
                "n_correct": "test_correct",
                "accuracy_percent": "test_accuracy",
            }
        )

    def _losses(self, networks: Sequence[Network], batch_size: int) -> list[Loss]:
        return compute_losses(
            self.split.part("validation"),
            self.row_id,
            self.features,
            "label",
            networks,
            batch_size,
        )
