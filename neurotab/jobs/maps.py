"""Self-organizing map (SOM) jobs. Each standardizes the features, trains without the label, and resumes on restart.

Along with its reports, each job writes `feature_scales` and `som_codebooks` for assigning new rows to units.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from neurotab.functions.draws import DEFAULT_SEED
from neurotab.jobs.stages import fit_or_load_scaler
from neurotab.operators import som_maps
from neurotab.operators.scaling import Scaler
from neurotab.operators.som import assign, random_codebooks
from neurotab.operators.som_training import (
    ERRORS_SCHEMA,
    MINI_BATCH,
    ONLINE,
    MapEpoch,
    MapSchedule,
    train_maps,
)
from neurotab.sources.models import scaler_to_df, save_codebooks
from neurotab.sources.processed import LabelledDataset
from neurotab.sources.tables import create_small_df, write_table


def grid_name(width: int, height: int) -> str:
    """Return the name under which a SOM of this size is saved."""
    return f"grid_{width}x{height}"


def train_with_history(
    examples: LabelledDataset,
    output_dir: str,
    grid: tuple[int, int] = (5, 5),
    schedule: MapSchedule = MINI_BATCH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a SOM and return the `error_history` table: sigma, eta, weights in unit order, and errors per epoch."""
    _, histories = _train(examples, output_dir, [grid], schedule, seed)
    return _write_history(examples, output_dir, histories[grid_name(*grid)], schedule)


def train_and_profile(
    examples: LabelledDataset,
    output_dir: str,
    grid: tuple[int, int] = (20, 20),
    schedule: MapSchedule = ONLINE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a SOM and compute per-unit statistics.

    Writes `error_history` and `component_planes`, and returns the `cell_maps` table with each unit's weights,
    `hits`, `win_rate` (the mean label) and `u_value` (the mean distance to its neighbours).
    """
    spark = examples.rows.sparkSession
    scaler, histories = _train(examples, output_dir, [grid], schedule, seed)
    history = histories[grid_name(*grid)]
    _write_history(examples, output_dir, history, schedule)

    codebook = history[-1].codebook
    units_df = codebook.table(spark)
    write_table(
        som_maps.component_planes(units_df, scaler_to_df(spark, scaler)),
        output_dir,
        "component_planes",
    )
    labels_df = som_maps.label_map(
        assign(examples.complete(), codebook, scaler.vector()), codebook, examples.label
    )
    join_keys = ["unit", "grid_x", "grid_y"]
    maps_df = units_df.join(labels_df, join_keys).join(
        som_maps.u_matrix(units_df), join_keys
    )
    return write_table(
        maps_df.selectExpr(
            *join_keys, "weights", "hits", "label_mean AS win_rate", "u_value"
        ),
        output_dir,
        "cell_maps",
    )


def compare_map_sizes(
    examples: LabelledDataset,
    output_dir: str,
    sides: Sequence[int] = (5, 10, 20),
    schedule: MapSchedule = MINI_BATCH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train square SOMs in shared passes over the data and return the `summary` table of their final errors."""
    _, histories = _train(
        examples, output_dir, [(side, side) for side in sides], schedule, seed
    )
    rows = (
        (side, side * side, *histories[grid_name(side, side)][-1].errors)
        for side in sides
    )
    summary_df = create_small_df(
        examples.rows.sparkSession, rows, f"side int, n_units int, {ERRORS_SCHEMA}"
    )
    return write_table(summary_df, output_dir, "summary")


def _train(
    examples: LabelledDataset,
    output_dir: str,
    grids: Sequence[tuple[int, int]],
    schedule: MapSchedule,
    seed: int,
) -> tuple[Scaler, dict[str, list[MapEpoch]]]:
    spark = examples.rows.sparkSession
    df = examples.complete()
    scaler = fit_or_load_scaler(df, examples.features, output_dir, seed)
    initial_codebooks = random_codebooks(
        spark, {grid_name(*grid): grid for grid in grids}, len(examples.features), seed
    )
    progress_dir = f"{output_dir}/progress"
    histories = train_maps(
        scaler.apply(df),
        examples.features,
        initial_codebooks,
        schedule,
        progress_dir=progress_dir,
    )
    save_codebooks(
        spark,
        output_dir,
        {name: history[-1].codebook for name, history in histories.items()},
    )
    return scaler, histories


def _write_history(
    examples: LabelledDataset,
    output_dir: str,
    history: Sequence[MapEpoch],
    schedule: MapSchedule,
) -> DataFrame:
    epoch_rows = (
        (
            epoch,
            schedule.sigma_at(epoch),
            schedule.eta_at(epoch),
            codebook.weights.ravel(),
            *errors,
        )
        for epoch, codebook, errors in history
    )
    schema = (
        f"epoch int, sigma double, eta double, weights array<double>, {ERRORS_SCHEMA}"
    )
    return write_table(
        create_small_df(examples.rows.sparkSession, epoch_rows, schema),
        output_dir,
        "error_history",
    )
