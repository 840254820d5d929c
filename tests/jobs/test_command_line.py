"""Tests that each CLI command runs its job and writes the expected tables."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose

from neurotab.cli import main
from neurotab.jobs import maps, run_all
from neurotab.sources.progress import CheckpointLog
from neurotab.sources.tables import read_table
from tests.brute_force import (
    FEATURES,
    SnapshotTables,
    principal_components,
    standardize,
)
from tests.building import collect_tuples

NETWORK_TABLES = {"feature_scales", "network_weights"}
MAP_TABLES = {"feature_scales", "som_codebooks"}


@pytest.fixture(scope="module")
def processed(spark, small_data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("prepared")
    main(["prepare-table", small_data_dir, str(output_dir)])
    return str(output_dir / "processed.parquet")


def list_tables(directory):
    return {path.stem for path in Path(directory).glob("*.parquet")}


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "train-network --epochs 2 --hidden-sizes 4 2",
            {"loss_history", *NETWORK_TABLES},
        ),
        (
            "compare-networks --settings {tables} --networks linear h4",
            {"loss_history", "summary", *NETWORK_TABLES},
        ),
        (
            "retrain-best --settings {tables} --networks linear h4",
            {"summary", *NETWORK_TABLES},
        ),
        (
            "cross-validate --group t_money --folds 2 --epochs 1",
            {"predictions", "fold_metrics"},
        ),
        (
            "components --fit-on-train",
            {"preview", "variance", "loadings", "projection_2d", "confusion_matrix"},
        ),
        (
            "train-map --grid 4 3 --epochs 2",
            {"error_history", "component_planes", "cell_maps", *MAP_TABLES},
        ),
        ("train-map-batches --epochs 2", {"error_history", *MAP_TABLES}),
        ("compare-maps --sides 2 3 --epochs 2", {"summary", *MAP_TABLES}),
    ],
)
def test_model_jobs_write_expected_tables(
    processed, small_data_dir, tmp_path, command, expected
):
    subcommand, *options = (
        arg.format(tables=small_data_dir) for arg in command.split()
    )
    main([subcommand, processed, str(tmp_path), *options])
    assert list_tables(tmp_path) == expected


def test_pca_job_writes_variance_projection_and_preview(
    processed, small_data_dir, tmp_path
):
    main(["components", processed, str(tmp_path)])
    outputs = SnapshotTables(tmp_path)
    rows, values = SnapshotTables(small_data_dir).rows(labelled=True)
    variances, loadings, _ = principal_components(standardize(values, 0))
    spectrum = outputs.read("variance").sort_values("component")
    assert_allclose(spectrum.cumulative_share, np.cumsum(variances) / variances.sum())
    projection = outputs.read("projection_2d").sort_values("snapshot_id")
    assert_allclose(
        projection[["pc1", "pc2"]], standardize(values, 0) @ loadings[:2].T, atol=1e-9
    )
    assert projection.label.tolist() == rows.label.tolist()
    input_pdf = SnapshotTables(Path(processed).parent).read("processed")
    preview = outputs.read("preview")
    assert sorted(preview.snapshot_id) == sorted(input_pdf.snapshot_id)[:5] and set(
        preview.n_rows
    ) == {len(input_pdf)}


def test_som_component_planes_match_codebook_weights(
    processed, small_data_dir, tmp_path
):
    main(["train-map", processed, str(tmp_path), "--grid", "4", "3", "--epochs", "2"])
    outputs, (_, values) = (
        SnapshotTables(tmp_path),
        SnapshotTables(small_data_dir).rows(),
    )
    planes = outputs.read("component_planes").pivot(
        index=["grid_y", "grid_x"], columns="feature"
    )
    weights = outputs.codebook("grid_4x3")
    assert_allclose(planes.weight[FEATURES], weights)
    assert_allclose(
        planes.raw_value[FEATURES],
        weights * values.std(axis=0, ddof=1) + values.mean(axis=0),
    )


def test_trained_network_scores_rows(spark, processed, tmp_path):
    model_dir = str(tmp_path / "model")
    main(["train-network", processed, model_dir, "--epochs", "10", "--name", "mine"])
    main(
        ["score", processed, str(tmp_path), "--models", model_dir, "--network", "mine"]
    )
    scored_df = read_table(spark, str(tmp_path), "scored")
    assert (
        scored_df.selectExpr("avg(int(predicted = round_winner_numeric))").first()[0]
        > 0.7
    )


def test_split_fractions_are_configurable(spark, processed, tmp_path):
    main(
        [
            "train-network",
            processed,
            str(tmp_path),
            "--epochs",
            "1",
            "--shares",
            "0.5",
            "0.25",
        ]
    )
    sizes = (
        read_table(spark, str(tmp_path), "loss_history")
        .select("n_train", "n_val", "n_test")
        .first()
    )
    assert sizes[:2] == (sum(sizes) // 2, sum(sizes) // 4)


def test_missing_label_error_lists_available_columns(processed, tmp_path):
    with pytest.raises(SystemExit, match="winner.*ct_health"):
        main(["components", processed, str(tmp_path), "--label", "winner"])


def test_runs_analysis_by_name(spark, small_data_dir, tmp_path):
    main(["analyse", "advantage_win_rates", small_data_dir, str(tmp_path)])
    assert read_table(spark, str(tmp_path), "advantage_win_rates").count() == 8


@pytest.mark.parametrize(
    ("command", "table"),
    [("train-network", "loss_history"), ("train-map", "error_history")],
)
def test_failed_job_resumes_from_last_checkpoint(
    spark, processed, tmp_path, monkeypatch, command, table
):
    original_commit = CheckpointLog.commit
    attempts = []

    def fail_third_commit(log, step, records):
        attempts.append(step)
        if len(attempts) == 3:
            raise OSError("the storage is gone")
        original_commit(log, step, records)

    def run_job(subdir):
        main([command, processed, str(tmp_path / subdir), "--epochs", "4"])
        return collect_tuples(read_table(spark, str(tmp_path / subdir), table), "epoch")

    expected = run_job("straight")
    monkeypatch.setattr(CheckpointLog, "commit", fail_third_commit)
    with pytest.raises(OSError, match="gone"):
        run_job("crashing")
    assert run_job("crashing") == expected
    assert attempts == [0, 1, 2, 2, 3]


@pytest.mark.parametrize("command", ["train-network", "train-map"])
def test_resume_before_first_epoch_commit_rejects_changed_input_or_seed(
    spark, processed, tmp_path, monkeypatch, command
):
    def raise_os_error(*args):
        raise OSError("the storage is gone")

    def run_job(input_path, *options):
        main([command, input_path, str(tmp_path / "model"), "--epochs", "1", *options])

    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(CheckpointLog, "commit", raise_os_error)
        run_job(processed)
    df = spark.read.parquet(processed)
    scaled_path = str(tmp_path / "larger")
    repartitioned_path = str(tmp_path / "moved")
    df.withColumn("ct_money", 1000 * df.ct_money).write.parquet(scaled_path)
    for changed_args in ([scaled_path], [processed, "--seed", "7"]):
        with pytest.raises(
            SystemExit, match="stage scaling of other input or settings"
        ):
            run_job(*changed_args)
    df.repartition(3).write.parquet(repartitioned_path)
    run_job(repartitioned_path)


def test_run_all_skips_completed_stages(spark, small_data_dir, tmp_path, monkeypatch):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    raw_dir.mkdir()
    for file in SnapshotTables(small_data_dir).read("snapshot_files").itertuples():
        (raw_dir / f"{file.file_id}.csv").write_bytes((file.csv_text or "").encode())
    command = ["run-all", str(raw_dir), output_dir, "--epochs", "3"]

    def raise_os_error(*args):
        raise OSError("the cluster is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(maps, "train_and_profile", raise_os_error)
        main(command)
    monkeypatch.setattr(run_all, "prepare_files", raise_os_error)
    monkeypatch.setattr(run_all.networks, "train_and_test", raise_os_error)
    main(command)
    report = {
        (stage, metric): value
        for stage, metric, value in read_table(spark, output_dir, "report").collect()
    }
    assert (report["network", "epochs"], report["map", "epochs"]) == (3, 60)
    assert (
        0
        < report["components", "test_rows"]
        < report["network", "train_rows"]
        < report["prepare", "processed_rows"]
    )

    monkeypatch.setattr(maps, "train_and_profile", raise_os_error)
    main(command)
    copied_dir = shutil.copytree(raw_dir, tmp_path / "copy")
    for changed_command, expected_error in [
        (
            ["run-all", str(copied_dir), output_dir, "--epochs", "3"],
            "stage prepare of other input",
        ),
        (
            ["run-all", str(tmp_path / "absent"), output_dir, "--epochs", "3"],
            "Cannot find",
        ),
        ([*command, "--momentum", "0.5"], "stage network of other input or settings"),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            main(changed_command)
    with max(raw_dir.iterdir()).open("a") as file:
        file.write("\n")
    with pytest.raises(SystemExit, match="stage prepare of other input"):
        main(command)
