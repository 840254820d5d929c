"""Completion markers for skipping finished stages when a job is rerun on the same input."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from neurotab.functions.columns import checksum, named
from neurotab.operators.scaling import Scaler, fit_scaler
from neurotab.sources import folders
from neurotab.sources.models import load_scaler, save_scaler

log = logging.getLogger(__name__)


def finished(
    spark: SparkSession, output_dir: str, stage: str, inputs: Mapping[str, object]
) -> bool:
    """Return whether the stage has completed in `output_dir`. Raises ValueError if it did with different `inputs`."""
    marker_path = _get_marker_path(output_dir, stage)
    if not folders.exists(spark, marker_path):
        return False
    if folders.read_bytes(spark, marker_path) != _serialize_inputs(inputs):
        raise ValueError(
            f"{output_dir} holds the stage {stage} of other input or settings. Choose a new folder."
        )
    return True


def run_stage_once(
    spark: SparkSession,
    output_dir: str,
    stage: str,
    inputs: Mapping[str, object],
    stage_fn: Callable[[], object],
) -> None:
    """Run `stage_fn` unless the stage has already completed in `output_dir` with the same `inputs`."""
    if finished(spark, output_dir, stage, inputs):
        log.info("Skipping the finished stage %s", stage)
        return
    stage_fn()
    folders.write_atomically(
        spark, _get_marker_path(output_dir, stage), _serialize_inputs(inputs)
    )


def fit_or_load_scaler(
    df: DataFrame, columns: Sequence[str], output_dir: str, seed: int
) -> Scaler:
    """Fit and save the scaler once. A refit could differ in the last bit, and resumed training must be bit-identical.

    The completion marker records the row count, checksum and job `seed`, so a rerun with different data or a different
    seed is rejected even if the job stopped before its first epoch was checkpointed.
    """
    spark = df.sparkSession
    inputs = {
        "columns": list(columns),
        "rows": checksum(df.select(*map(named, columns))),
        "seed": seed,
    }
    run_stage_once(
        spark,
        output_dir,
        "scaling",
        inputs,
        lambda: save_scaler(spark, output_dir, fit_scaler(df, columns)),
    )
    return load_scaler(spark, output_dir)


def _get_marker_path(output_dir: str, stage: str) -> str:
    return f"{output_dir}/_finished/{stage}"


def _serialize_inputs(inputs: Mapping[str, object]) -> bytes:
    return json.dumps(inputs, sort_keys=True).encode()
