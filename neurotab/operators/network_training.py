"""Distributed network training with squared error loss.

`train_networks` implements local SGD (McDonald, Hall and Mann, 2010; Stich, 2019): each shard runs mini-batch SGD on
its own rows from the same weights, and after each epoch the results are averaged, weighted by row count.
`train_full_batch` sums the gradient over all rows for each update. Both train multiple networks in the same passes.
"""

import logging
import math
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cache, partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from neurotab.functions.coding import CodedMatrix
from neurotab.functions.draws import DEFAULT_SEED
from neurotab.operators.backpropagation import Gradient, split_inputs_and_targets
from neurotab.operators.blocks import Blocks, Sharding, packed, sharded
from neurotab.operators.network import Network
from neurotab.operators.ordering import BATCH_SIZE
from neurotab.sources.progress import CheckpointLog

log = logging.getLogger(__name__)

SHARDS_PER_STACK = 32
# Number of values decoded at a time per shard.
STRETCH_VALUES = 1 << 14
GROUP_VALUES = 90_000
GRADIENT_CHUNK_ROWS = 512


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters. The update rule is v = momentum * v + gradient + weight_decay * w; w -= learning_rate * v."""

    hidden_sizes: tuple[int, ...] = (64,)
    weight_decay: float = 1e-5
    dropout: float = 0.0
    momentum: float = 0.9
    learning_rate: float = 0.01
    batch_size: int = BATCH_SIZE
    epochs: int = 50

    def __post_init__(self) -> None:
        if (
            min(self.batch_size, self.epochs, *self.hidden_sizes) < 1
            or not 0 <= self.dropout < 1
        ):
            raise ValueError(
                f"Sizes and epochs must be positive and dropout must lie in [0, 1): {self}"
            )


@dataclass(frozen=True)
class TrainingState:
    """A network, its momentum buffer, and the last epoch's mean training loss, measured before each update."""

    network: Network
    velocity: np.ndarray
    train_loss: float | None = None

    @classmethod
    def at_rest(cls, network: Network) -> "TrainingState":
        """Create the initial state, with zero velocity."""
        return cls(network, np.zeros_like(network.parameters))

    @classmethod
    def from_record(cls, record: Mapping) -> "TrainingState":
        """Restore a state from a checkpoint record."""
        network = Network(tuple(record["sizes"]), np.array(record["parameters"]))
        return cls(network, np.array(record["velocity"]), record["train_loss"])

    def record(self) -> dict:
        """Convert the state to a checkpoint record."""
        return {
            "sizes": list(self.network.sizes),
            "parameters": self.network.parameters,
            "velocity": self.velocity,
            "train_loss": self.train_loss,
        }


# Each network's state after every completed epoch.
Histories = dict[str, list[TrainingState]]
# Each network's hyperparameters and starting state for one training pass.
_TrainingTasks = Mapping[str, tuple[NetworkSettings, TrainingState]]


def train_networks(
    rows: DataFrame,
    row_id: str,
    columns: Sequence[str],
    label: str,
    settings: Mapping[str, NetworkSettings],
    *,
    starts: Mapping[str, TrainingState] | None = None,
    seed: int = DEFAULT_SEED,
    sharding: Sharding = Sharding(),
    n_rows: int | None = None,
    progress_dir: str | None = None,
    stop_after: int | None = None,
) -> Histories:
    """Train one network per setting on shuffled mini-batches, from its state in `starts` or else from random weights.

    Each result is independent of the other networks, the partitioning and the cluster size. With `progress_dir`,
    every epoch is checkpointed and later calls resume from the last checkpoint. `stop_after` caps the total number of
    epochs. Passing a known `n_rows` saves a scan.
    """
    initial = {
        name: Network.random(len(columns), rule.hidden_sizes, seed)
        for name, rule in settings.items()
    }
    starts = {
        name: TrainingState.at_rest(network) for name, network in initial.items()
    } | dict(starts or {})
    with sharded(rows, row_id, [*columns, label], sharding, n_rows) as shards:
        run = _TrainingRun(
            shards,
            settings,
            starts,
            progress_dir,
            {"seed": seed, "shards": shards.n_parts},
        )
        while pending := run.due(stop_after):
            work = {name: (settings[name], state) for name, state in pending.items()}
            sums = shards.total_by_task(partial(_train_shards, work, seed, run.epoch))
            run.advance(
                {
                    name: _average_shard_states(state, *sums[name]) if sums else state
                    for name, state in pending.items()
                }
            )
    return run.histories


def train_full_batch(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    settings: Mapping[str, NetworkSettings],
    networks: Mapping[str, Network],
    *,
    progress_dir: str | None = None,
    stop_after: int | None = None,
) -> Histories:
    """Continue training `networks` with deterministic full-batch gradient descent, one update per epoch."""
    if any(rule.dropout for rule in settings.values()):
        raise ValueError(
            "Whole-table updates are deterministic and so take no dropout."
        )
    starts = {name: TrainingState.at_rest(networks[name]) for name in settings}
    with packed(rows, [*columns, label]) as blocks:
        run = _TrainingRun(
            blocks, settings, starts, progress_dir, {"batch": "all rows"}
        )
        while states := run.due(stop_after):
            sums = blocks.total(
                partial(
                    _gradient_sums,
                    {name: state.network for name, state in states.items()},
                )
            )
            for name, (loss, gradient) in (sums or {}).items():
                parameters, velocity = (
                    states[name].network.parameters.copy(),
                    states[name].velocity.copy(),
                )
                _update(settings[name], parameters, velocity, gradient / blocks.n_rows)
                network = Network(states[name].network.sizes, parameters)
                states[name] = TrainingState(
                    network, velocity, float(loss / blocks.n_rows)
                )
            run.advance(states)
    return run.histories


class _TrainingRun:
    """Tracks completed epochs, restoring from and committing to a checkpoint log if one is configured."""

    def __init__(
        self,
        blocks: Blocks,
        settings: Mapping[str, NetworkSettings],
        starts: Mapping[str, TrainingState],
        progress_dir: str | None,
        method_config: Mapping[str, object],
    ):
        blocks.require_binary_label()
        self.histories: Histories = {name: [] for name in settings}
        self._settings = settings
        self._starts = starts
        self._progress = None
        if progress_dir:
            fingerprint = {
                "rows": [blocks.n_rows, blocks.checksum],
                "settings": {name: asdict(rule) for name, rule in settings.items()},
                "starts": {
                    name: zlib.crc32(state.network.parameters)
                    for name, state in starts.items()
                },
            }
            self._progress = CheckpointLog(
                blocks.table.sparkSession,
                progress_dir,
                fingerprint | dict(method_config),
            )
            for step in self._progress.steps():
                for record in self._progress.read(step):
                    self.histories[record["network"]].append(
                        TrainingState.from_record(record)
                    )

    @property
    def epoch(self) -> int:
        return max(map(len, self.histories.values()), default=0)

    def due(self, stop_after: int | None) -> dict[str, TrainingState]:
        """Return the latest state of each network that has not reached its epoch limit or `stop_after`."""
        return {
            name: history[-1] if history else self._starts[name]
            for name, history in self.histories.items()
            if len(history) < self._settings[name].epochs
            and (stop_after is None or len(history) < stop_after)
        }

    def advance(self, states: Mapping[str, TrainingState]) -> None:
        epoch, records = self.epoch, []
        for name, state in states.items():
            if not np.isfinite(state.network.parameters).all():
                raise FloatingPointError(
                    f"Training {name} diverged. Scale the inputs or lower the learning rate."
                )
            records.append({"network": name, "epoch": epoch, **state.record()})
            self.histories[name].append(state)
            log.info(
                "Network %s has done %d epochs, with loss %s",
                name,
                epoch + 1,
                state.train_loss,
            )
        if self._progress:
            self._progress.commit(epoch, records)


def _average_shard_states(
    state: TrainingState,
    n_rows: int,
    parameters: np.ndarray,
    velocity: np.ndarray,
    n_batches: int,
    loss: float,
) -> TrainingState:
    """Build the next state from the shard totals, averaging parameters and velocity by row and loss by batch."""
    return TrainingState(
        Network(state.network.sizes, parameters / n_rows),
        velocity / n_rows,
        float(loss / n_batches),
    )


def _train_shards(
    work: _TrainingTasks,
    seed: int,
    epoch: int,
    shards: Iterator[tuple[int, CodedMatrix]],
) -> Iterator[dict]:
    """Train a replica of each network for one epoch on each of a task's shards; yield sums for `_average_shard_states`.

    To bound memory use, only one stack of shards is loaded at a time and its rows are decoded in chunks. Networks
    with the same batch size share each decoded chunk.
    """
    for stack in batched(shards, SHARDS_PER_STACK):
        shard_ids, matrices = zip(
            *sorted(stack, key=lambda shard: -len(shard[1])), strict=True
        )
        seeds = [[seed, epoch, shard_id] for shard_id in shard_ids]
        replicas_by_name = {
            name: _NetworkReplicas(rule, state, seeds)
            for name, (rule, state) in work.items()
        }
        for batch_size in {rule.batch_size for rule, _ in work.values()}:
            matching = [
                replicas
                for replicas in replicas_by_name.values()
                if replicas.rule.batch_size == batch_size
            ]
            for first, examples in _iter_shuffled_chunks(matrices, seeds, batch_size):
                inputs, targets = split_inputs_and_targets(examples)
                for replicas in matching:
                    replicas.train(first, inputs, targets)
        yield {
            name: replicas.sums(np.array(list(map(len, matrices))))
            for name, replicas in replicas_by_name.items()
        }


def _iter_shuffled_chunks(
    matrices: Sequence[CodedMatrix], seeds: Sequence[list], batch_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Shuffle each matrix's rows and yield them as (index of the first matrix, stacked chunks) pairs.

    `matrices` must be sorted by descending row count. All matrices with a full batch remaining are processed
    together, so only a final partial batch is yielded separately.
    """
    permutations = [
        np.random.default_rng(seed).permutation(len(m))
        for m, seed in zip(matrices, seeds, strict=True)
    ]
    n_columns = matrices[0].cells.shape[1]
    chunk_rows = batch_size * max(1, STRETCH_VALUES // (batch_size * n_columns))

    def decode_chunks(
        first: int, stop: int, start_row: int, end_row: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        for offset in range(start_row, end_row, chunk_rows):
            stack = np.empty(
                (stop - first, min(chunk_rows, end_row - offset), n_columns)
            )
            for idx, chunk in enumerate(stack, first):
                chunk[:] = matrices[idx].values(
                    permutations[idx][offset : offset + len(chunk)]
                )
            yield first, stack

    n_processed = 0
    for idx in reversed(range(len(matrices))):
        full_batch_end = len(matrices[idx]) // batch_size * batch_size
        yield from decode_chunks(0, idx + 1, n_processed, full_batch_end)
        yield from decode_chunks(idx, idx + 1, full_batch_end, len(matrices[idx]))
        n_processed = full_batch_end


class _NetworkReplicas:
    """Replicas of a network, one per shard in a stack, with the running sum of their per-batch MSE."""

    def __init__(
        self, rule: NetworkSettings, state: TrainingState, seeds: Sequence[list]
    ):
        self.rule = rule
        self.sizes = state.network.sizes
        self.loss = 0.0
        self.parameters = np.tile(state.network.parameters, (len(seeds), 1))
        self.velocity = np.tile(state.velocity, (len(seeds), 1))
        self._noise = [np.random.default_rng([*seed, 1]) for seed in seeds]

    def train(self, first: int, inputs: np.ndarray, targets: np.ndarray) -> None:
        """Train the replicas starting at index `first`, each on its own full batches or a single partial batch.

        Replicas are processed in groups sized to fit the CPU cache.
        """
        values_per_replica = 3 * self.parameters.shape[1] + self.rule.batch_size * sum(
            self.sizes
        )
        group_size = math.ceil(
            len(inputs) / math.ceil(len(inputs) * values_per_replica / GROUP_VALUES)
        )
        for start in range(0, len(inputs), group_size):
            self._run(
                first + start,
                inputs[start : start + group_size],
                targets[start : start + group_size],
            )

    def _run(self, first: int, inputs: np.ndarray, targets: np.ndarray) -> None:
        group = slice(first, first + len(inputs))
        size = min(self.rule.batch_size, inputs.shape[-1])
        parameters = self.parameters[group]
        velocity = self.velocity[group]
        offsets = range(0, inputs.shape[-1], size)
        gradient = Gradient(self.sizes, parameters, size)
        masks = (
            self._gates(self._noise[group], len(offsets), size)
            if self.rule.dropout
            else [None] * len(offsets)
        )
        for start, mask in zip(offsets, masks, strict=True):
            self.loss += gradient.compute(
                inputs[..., start : start + size],
                targets[..., start : start + size],
                mask,
            )
            _update(self.rule, parameters, velocity, gradient.values)

    def sums(self, counts: np.ndarray) -> tuple:
        """Return the partial sums for `_average_shard_states`, given the row count of each replica's shard."""
        n_batches = np.ceil(counts / self.rule.batch_size).sum()
        return (
            counts.sum(),
            counts @ self.parameters,
            counts @ self.velocity,
            n_batches,
            self.loss,
        )

    def _gates(
        self, rngs: Sequence[np.random.Generator], n_batches: int, size: int
    ) -> Iterator[np.ndarray]:
        """Yield an inverted dropout mask per batch: 0 for dropped hidden units, else 1 / keep_prob to keep the mean."""
        keep_prob = 1 - self.rule.dropout
        n_hidden = sum(self.sizes[1:-1])
        for chunk in batched(
            range(n_batches), max(1, STRETCH_VALUES // (n_hidden * size))
        ):
            for keep_mask in np.stack(
                [rng.random((len(chunk), n_hidden, size)) < keep_prob for rng in rngs],
                axis=1,
            ):
                yield keep_mask * (1 / keep_prob)


def _gradient_sums(
    networks: Mapping[str, Network], examples: np.ndarray
) -> dict[str, tuple[float, np.ndarray]]:
    """Return each network's sum of squared errors on `examples` and the gradient of that sum."""
    inputs, targets = split_inputs_and_targets(examples.copy())
    sums = {}
    for name, network in networks.items():
        get_gradient = cache(partial(Gradient, network.sizes, network.parameters))
        loss = 0.0
        gradient_sum = np.zeros_like(network.parameters)
        for start in range(0, len(examples), GRADIENT_CHUNK_ROWS):
            end = min(start + GRADIENT_CHUNK_ROWS, len(examples))
            gradient = get_gradient(end - start)
            loss += (end - start) * gradient.compute(
                inputs[:, start:end], targets[:, start:end]
            )
            gradient_sum += (end - start) * gradient.values
        sums[name] = loss, gradient_sum
    return sums


def _update(
    rule: NetworkSettings,
    parameters: np.ndarray,
    velocity: np.ndarray,
    gradient: np.ndarray,
) -> None:
    """Apply one optimizer step in place. `gradient` is used as a scratch buffer and is overwritten."""
    if rule.momentum:
        velocity *= rule.momentum
        velocity += gradient
    else:
        velocity[:] = gradient
    if rule.weight_decay:
        velocity += np.multiply(parameters, rule.weight_decay, out=gradient)
    parameters -= np.multiply(velocity, rule.learning_rate, out=gradient)
