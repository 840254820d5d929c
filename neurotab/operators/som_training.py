"""Training self-organizing maps across a cluster.

By the sequential rule, each batch of rows x moves every unit w by its mean of eta * h * (x - w), where h is a Gaussian
of the grid distance from the unit nearest to x. While the nearest units stay the same, k such batches take w the
share 1 - (1 - eta * mean(h))^k of the way to the h-weighted mean of their rows. A pass therefore only has to tally the
count and the sum of each unit's rows. Tallies add up across tasks, so unlike averaged copies of a map they cannot blur
it, however many executors take part.
"""

import logging
import math
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from neurotab.functions.arrays import squared_norms
from neurotab.functions.columns import named
from neurotab.functions.draws import DEFAULT_SEED, seeded_hash
from neurotab.functions.nearest import PRUNING_MARGIN, find_nearest_units_pruned
from neurotab.operators.blocks import Blocks, annotated, packed
from neurotab.operators.folding import add, fold_columns
from neurotab.operators.som import Codebook
from neurotab.sources.progress import CheckpointLog

log = logging.getLogger(__name__)

# Keeps the Gaussian defined when the radius has shrunk to nothing.
RADIUS_GUARD = 1e-9
# Matches are noted when an epoch's longest move first falls below each of these shares of the quantization error.
STABLE_SHIFT_THRESHOLDS = (2e-3, 1e-4, 1e-7)
# They hold while no unit strays farther than this many such moves.
SHIFT_MARGIN_FACTOR = 6
BLOCKS_PER_SEARCH = 16
ERRORS_SCHEMA = (
    "n_rows long, empty_units int, quantization_error double, squared_quantization_error double, "
    "topographic_error double"
)


@dataclass(frozen=True)
class MapSchedule:
    """The learning rate `eta` and the radius `sigma` fall by a factor of e every `*_decay` epochs.

    A `batch_size` of 1 is the online rule. None is the batch map (Kohonen, 2013), which moves each unit all the way to
    its weighted mean. An epoch of very many batches also gets all the way there, whatever its learning rate.
    """

    epochs: int
    batch_size: int | None
    eta: float = 0.1
    sigma: float = 5.0
    eta_decay: float = 5.0
    sigma_decay: float = 5.0

    def __post_init__(self) -> None:
        sizes = (
            self.epochs,
            self.eta_decay,
            self.sigma_decay,
            1 if self.batch_size is None else self.batch_size,
        )
        if min(sizes) <= 0 or not 0 < self.eta < 1:
            raise ValueError(
                f"Epochs, decays and the batch size must be positive and eta must lie in (0, 1): {self}"
            )

    def eta_at(self, epoch: int) -> float:
        """The learning rate of an epoch, counted from 0."""
        return self.eta * math.exp(-epoch / self.eta_decay)

    def sigma_at(self, epoch: int) -> float:
        """The radius of an epoch, counted from 0."""
        return self.sigma * math.exp(-epoch / self.sigma_decay)


ONLINE = MapSchedule(epochs=60, batch_size=1, eta_decay=200.0, sigma_decay=200.0)
MINI_BATCH = MapSchedule(epochs=200, batch_size=32)
WHOLE_TABLE = MapSchedule(epochs=10, batch_size=None)


class MapStats(NamedTuple):
    """What some rows add up to on one map."""

    hits: np.ndarray
    sums: np.ndarray
    distance: float
    squared_distance: float
    torn: int

    def errors(self) -> "MapErrors":
        """The means over the rows."""
        count = int(self.hits.sum())
        means = (
            float(total) / count if count else None
            for total in (self.distance, self.squared_distance, self.torn)
        )
        return MapErrors(count, int(np.sum(self.hits == 0)), *means)


class MapErrors(NamedTuple):
    """How well a map fits. The topographic error is the share of rows whose two nearest units share no grid edge."""

    n_rows: int
    empty_units: int
    quantization_error: float | None
    squared_quantization_error: float | None
    topographic_error: float | None


class MapEpoch(NamedTuple):
    """A map after an epoch, with its errors on the training rows."""

    epoch: int
    codebook: Codebook
    errors: MapErrors


def compute_map_errors(
    rows: DataFrame, columns: Sequence[str], codebooks: Mapping[str, Codebook]
) -> dict[str, MapErrors]:
    """Measure any number of maps in one scan of finite rows."""
    tallies = _finalize_stats(
        codebooks,
        fold_columns(rows, columns, partial(_compute_stats_per_map, codebooks)),
    )
    return {name: tally.errors() for name, tally in tallies.items()}


def train_maps(
    rows: DataFrame,
    columns: Sequence[str],
    starts: Mapping[str, Codebook],
    schedule: MapSchedule,
    *,
    progress_dir: str | None = None,
    stop_after: int | None = None,
) -> dict[str, list[MapEpoch]]:
    """Train maps in shared passes, and return each one's epochs.

    Every epoch has every row's exact nearest units, from a pass that also measures the epoch before. With
    `progress_dir` each epoch is stored and a later call carries on from there; `stop_after` ends the work once that
    many epochs are finished.
    """
    goal = schedule.epochs if stop_after is None else min(stop_after, schedule.epochs)
    with packed(rows, columns, clustered=True) as blocks, _IncrementalMatcher(
        blocks
    ) as matcher:
        run = _TrainingRun(blocks, starts, schedule, progress_dir)
        maps, tallies = run.codebooks(), None
        for epoch in range(run.finished, goal):
            before, tallies = maps, tallies or _scan(matcher, maps)
            maps = {
                name: _update_codebook(
                    maps[name], tallies[name], schedule, epoch, blocks.n_rows
                )
                for name in maps
            }
            matcher.follow(before, maps, tallies)
            tallies = _scan(matcher, maps)
            run.advance(maps, tallies)
    return run.histories


def train_one_epoch(
    rows: DataFrame,
    row_id: str,
    columns: Sequence[str],
    codebook: Codebook,
    schedule: MapSchedule,
    epoch: int = 0,
    seed: int = DEFAULT_SEED,
    slices: int = 8,
) -> Codebook:
    """Move a map by a single pass at the rates of `epoch`.

    With no further epoch to correct them, nearest units must not go stale. So the rows come in `slices` random parts,
    each meeting the map as the part before left it. More slices follow the sequential rule more closely, at a job each.
    """
    ticket = seeded_hash(seed, f"slices {epoch}", named(row_id))
    with packed(
        rows, columns, ticket, slices, spread=False
    ) as blocks, _IncrementalMatcher(blocks) as matcher:
        for part in range(slices):
            tally = _scan(matcher, {"map": codebook}, [part])["map"]
            codebook = _update_codebook(codebook, tally, schedule, epoch, blocks.n_rows)
    return codebook


class _TrainingRun:
    """The epochs finished so far, restored from and committed to a progress log if there is one."""

    def __init__(
        self,
        blocks: Blocks,
        starts: Mapping[str, Codebook],
        schedule: MapSchedule,
        progress_dir: str | None,
    ):
        self.histories: dict[str, list[MapEpoch]] = {name: [] for name in starts}
        self.finished = 0
        self._starts = starts
        self._progress = None
        if progress_dir:
            identity = {
                "rows": [blocks.n_rows, blocks.checksum],
                "schedule": asdict(schedule),
                "starts": {
                    name: [start.width, zlib.crc32(start.weights.tobytes())]
                    for name, start in starts.items()
                },
            }
            self._progress = CheckpointLog(
                blocks.table.sparkSession, progress_dir, identity
            )
            while self._progress.has(self.finished):
                self._remember(self._progress.read(self.finished))

    def codebooks(self) -> dict[str, Codebook]:
        return {
            name: own[-1].codebook if own else self._starts[name]
            for name, own in self.histories.items()
        }

    def advance(
        self, maps: Mapping[str, Codebook], tallies: Mapping[str, MapStats]
    ) -> None:
        records = [
            {
                "codebook": name,
                "epoch": self.finished,
                "weights": maps[name].weights.ravel(),
                **own.errors()._asdict(),
            }
            for name, own in tallies.items()
        ]
        if self._progress:
            self._progress.commit(self.finished, records)
        self._remember(records)
        for name, history in self.histories.items():
            log.info(
                "Map %s has done %d epochs, with %s",
                name,
                self.finished,
                history[-1].errors,
            )

    def _remember(self, records: Sequence[Mapping]) -> None:
        for record in records:
            start = self._starts[record["codebook"]]
            codebook = Codebook(
                start.width, np.reshape(record["weights"], start.weights.shape)
            )
            errors = MapErrors(*(record[field] for field in MapErrors._fields))
            self.histories[record["codebook"]].append(
                MapEpoch(record["epoch"], codebook, errors)
            )
        self.finished += 1


class _ReferenceCodebook(NamedTuple):
    """A map at the time when its matches were noted, and how far its units may move while those hold."""

    codebook: Codebook
    reach: float


class _IncrementalMatcher(ExitStack):
    """Tallies cached rows. Once the maps have calmed down, it searches only for rows whose units could have changed.

    If no unit moves farther than r, no distance changes by more than r. A row whose three nearest units are each more
    than 2r farther than the one before therefore keeps the first two (after Hamerly, 2010).
    """

    def __init__(self, blocks: Blocks):
        super().__init__()
        self._blocks = blocks
        self._noted = None
        self._anchors = {}
        self._calm = 0

    def follow(
        self,
        before: Mapping[str, Codebook],
        maps: Mapping[str, Codebook],
        fit: Mapping[str, MapStats],
    ) -> None:
        """Note the matches with `maps` if their move from `before` is the first below one of the `CALM_MOVES`."""
        moves = {name: _max_unit_shift(before[name], own) for name, own in maps.items()}
        n_rows = self._blocks.n_rows
        calm = sum(
            all(moves[name] * n_rows < share * fit[name].distance for name in maps)
            for share in STABLE_SHIFT_THRESHOLDS
        )
        if calm > self._calm:
            self.close()
            anchors = {
                name: _ReferenceCodebook(own, SHIFT_MARGIN_FACTOR * moves[name])
                for name, own in maps.items()
            }
            self._noted = self.enter_context(
                annotated(self._blocks, partial(_build_match_cache, anchors))
            )
            self._anchors, self._calm = anchors, calm

    def total(
        self, maps: Mapping[str, Codebook], parts: Sequence[int] | None
    ) -> Mapping[str, Sequence] | None:
        """The tallies of one pass; None if it met no rows."""
        held = (
            _max_unit_shift(at.codebook, maps[name]) <= at.reach
            for name, at in self._anchors.items()
        )
        if self._noted and parts is None and all(held):
            return self._noted.total_by_task(partial(_stats_from_match_cache, maps))
        return self._blocks.total(partial(_compute_stats_per_map, maps), parts)


def _max_unit_shift(before: Codebook, after: Codebook) -> float:
    return math.sqrt(squared_norms(after.weights - before.weights).max())


def _build_match_cache(
    anchors: Mapping[str, _ReferenceCodebook], points: np.ndarray
) -> dict[str, tuple]:
    """Per map, each row's nearest unit, the rows whose two nearest could change, and the tally of the others."""
    matches = {}
    for name, (codebook, reach) in anchors.items():
        units = find_nearest_units_pruned(
            points, codebook.weights, min(3, codebook.n_units)
        )
        distances = np.sqrt(_squared_distances_to_units(codebook, points, units))
        settled = np.all(
            distances[1:] > (distances[:-1] + 2 * reach) * (1 + PRUNING_MARGIN), axis=0
        )
        best = units[0].astype(np.min_scalar_type(codebook.n_units - 1))
        contested = np.flatnonzero(~settled).astype(np.min_scalar_type(len(points)))
        matches[name] = (
            best,
            contested,
            _stats_from_matches(codebook, points[settled], units[:, settled]),
        )
    return matches


def _stats_from_match_cache(
    maps: Mapping[str, Codebook], blocks: Iterator[tuple]
) -> Iterator[dict[str, tuple]]:
    """The tallies of a task's settled rows, whose distances are measured anew, and those of its contested rows."""
    for some in batched(blocks, BLOCKS_PER_SEARCH):
        searched = {name: [] for name in maps}
        for _, matrix, matches in some:
            points, tallies = matrix.values(), {}
            for name, (best, contested, (hits, sums, *_, torn)) in matches.items():
                squares = _squared_distances_to_units(maps[name], points, best)
                squares[contested] = 0
                tallies[name] = hits, sums, np.sqrt(squares).sum(), squares.sum(), torn
                searched[name].append(points[contested])
            yield tallies
        yield {
            name: _compute_stats(maps[name], np.vstack(own))
            for name, own in searched.items()
        }


def _update_codebook(
    codebook: Codebook,
    tally: MapStats,
    schedule: MapSchedule,
    epoch: int,
    epoch_rows: int,
) -> Codebook:
    """Apply the pull of the tallied rows, which are some or all of an epoch's `epoch_rows`."""
    count = tally.hits.sum()
    if not count:
        return codebook

    def influence(length: int) -> np.ndarray:
        cells = np.arange(length)
        return np.exp(
            -((cells[:, None] - cells) ** 2)
            / (2 * schedule.sigma_at(epoch) ** 2 + RADIUS_GUARD)
        )

    # The Gaussian is a product of one per axis, so no table of all pairs of units is needed.
    totals = np.column_stack([tally.hits, tally.sums]).T.reshape(
        -1, codebook.height, codebook.width
    )
    pulled = (
        (influence(codebook.height) @ totals @ influence(codebook.width))
        .reshape(-1, codebook.n_units)
        .T
    )
    mass = pulled[:, :1]
    target = np.divide(pulled[:, 1:], mass, out=codebook.weights.copy(), where=mass > 0)
    if schedule.batch_size is None:
        return Codebook(codebook.width, target)
    batches = math.ceil(epoch_rows / schedule.batch_size) * (count / epoch_rows)
    share = -np.expm1(batches * np.log1p(-schedule.eta_at(epoch) * mass / count))
    return Codebook(
        codebook.width, codebook.weights + share * (target - codebook.weights)
    )


def _scan(
    matcher: _IncrementalMatcher,
    maps: Mapping[str, Codebook],
    parts: Sequence[int] | None = None,
) -> dict[str, MapStats]:
    """One pass that tallies every map."""
    return _finalize_stats(maps, matcher.total(maps, parts))


def _finalize_stats(
    maps: Mapping[str, Codebook], sums: Mapping[str, Sequence] | None
) -> dict[str, MapStats]:
    """The tallies of a pass, which are all zero if it met no rows."""
    return {
        name: MapStats(*(sums[name] if sums else _compute_stats(own, own.weights[:0])))
        for name, own in maps.items()
    }


def _compute_stats_per_map(
    maps: Mapping[str, Codebook], points: np.ndarray
) -> dict[str, tuple]:
    return {name: _compute_stats(codebook, points) for name, codebook in maps.items()}


def _compute_stats(codebook: Codebook, points: np.ndarray) -> tuple:
    return _stats_from_matches(
        codebook, points, find_nearest_units_pruned(points, codebook.weights, 2)
    )


def _stats_from_matches(
    codebook: Codebook, points: np.ndarray, units: np.ndarray
) -> tuple:
    """The tally of points whose two nearest `units` are known."""
    grid_y, grid_x = np.divmod(np.arange(codebook.n_units), codebook.width)
    grid_steps = sum(
        np.abs(axis.take(units[0]) - axis.take(units[1])) for axis in (grid_x, grid_y)
    )
    hits = np.bincount(units[0], minlength=codebook.n_units)
    sums = np.column_stack(
        [np.bincount(units[0], column, codebook.n_units) for column in points.T]
    )
    squares = _squared_distances_to_units(codebook, points, units[0])
    return (
        hits,
        sums,
        np.sqrt(squares).sum(),
        squares.sum(),
        np.count_nonzero(grid_steps > 1),
    )


def _squared_distances_to_units(
    codebook: Codebook, points: np.ndarray, units: np.ndarray
) -> np.ndarray:
    """The squared distance from each point to its unit."""
    offsets = np.asarray(codebook.weights, float).take(units, axis=0)
    with np.errstate(over="ignore", invalid="ignore"):
        return squared_norms(np.subtract(offsets, points, out=offsets))
