"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from neurotab.plans import get_analysis_sql, live
from neurotab.streaming.sinks import Output
from tests.comparing import assert_same_rows, run_sql
from tests.made_up_tables import MODEL_TABLES

STREAMED_TABLES = ("snapshot_feed", "round_results", "snapshot_files")
NUM_INCREMENTS = 3


def run_with_restarts(spark, job, source_dir, work_dir, lose_commit):
    """Write randomly ordered input rows in increments, restarting the job for each increment.

    If `lose_commit` is set, delete the second batch's checkpoint commit to force a replay.
    """
    tables_dir = work_dir / "tables"
    sink_config = Output(str(work_dir / "out"))
    tables_dir.mkdir(parents=True)
    for name in MODEL_TABLES:
        shutil.copy(Path(source_dir, f"{name}.parquet"), tables_dir)
    for increment in range(NUM_INCREMENTS):
        for name in STREAMED_TABLES:
            source_table = pq.read_table(f"{source_dir}/{name}.parquet")
            row_indices = np.random.default_rng(0).permutation(len(source_table))[
                increment::NUM_INCREMENTS
            ]
            (tables_dir / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                source_table.take(row_indices),
                tables_dir / f"{name}.parquet" / f"part-{increment}.parquet",
            )
        result = job(spark, str(tables_dir), sink_config).toArrow()
        if lose_commit and increment == 1:
            for commit_file in Path(sink_config.folder, "checkpoint", "commits").glob(
                "*1*"
            ):
                commit_file.unlink()
    return result


@pytest.mark.parametrize(
    "job",
    [
        live.stream_prepare_files,
        live.stream_prepare_with_results,
        live.stream_win_probability,
        live.stream_round_forecast_upsert,
        live.stream_accuracy_by_day,
        live.stream_feature_stats,
        live.stream_som_hourly_hits,
    ],
)
def test_final_table_matches_reference_sql(spark, small_data_dir, tmp_path, job):
    result = run_with_restarts(spark, job, small_data_dir, tmp_path, lose_commit=True)
    assert_same_rows(result, run_sql(get_analysis_sql(job.__name__), small_data_dir))


def test_pca_variance_is_independent_of_batch_boundaries(
    spark, small_data_dir, tmp_path
):
    result = run_with_restarts(
        spark, live.stream_pca_variance, small_data_dir, tmp_path, lose_commit=True
    )
    assert_same_rows(result, live.stream_pca_variance(spark, small_data_dir).toArrow())


@pytest.mark.parametrize("job", [live.stream_som_training, live.stream_mlp_training])
def test_training_is_idempotent_on_batch_replay(spark, small_data_dir, tmp_path, job):
    replayed = run_with_restarts(
        spark, job, small_data_dir, tmp_path / "replayed", lose_commit=True
    )
    assert replayed["n_trained"][0].as_py() > 0
    assert_same_rows(
        replayed,
        run_with_restarts(
            spark, job, small_data_dir, tmp_path / "straight", lose_commit=False
        ),
    )
