"""Tests that feature selection and imputation overwrite earlier output with tables the model jobs can read."""

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal

from neurotab.cli import main
from neurotab.sources.processed import read_labelled_dataset
from tests.brute_force import FEATURES, SnapshotTables


def test_selected_features_are_written_unscaled_in_selection_order(
    spark, small_data_dir, tmp_path
):
    inputs = SnapshotTables(small_data_dir)
    outputs = SnapshotTables(tmp_path)
    main(["prepare-table", small_data_dir, str(tmp_path), "--all-measures"])
    for count in ("1", "2"):
        main(
            [
                "choose-features",
                str(tmp_path / "processed.parquet"),
                str(tmp_path),
                "--count",
                count,
            ]
        )
    features = outputs.read("selection_steps").sort_values("step_no").feature.tolist()
    selected = outputs.read("selected").sort_values("snapshot_id")
    rows, _ = inputs.rows([*inputs.doubles, "bomb_planted"], labelled=True)
    assert len(features) == 2 and selected.columns.tolist() == [
        "snapshot_id",
        *features,
        "round_winner_numeric",
    ]
    assert_array_equal(
        selected, rows[["snapshot_id", *features, "label"]].astype(float)
    )
    assert (
        read_labelled_dataset(spark, str(tmp_path / "selected.parquet")).features
        == features
    )


def test_som_imputed_rows_support_network_training_and_explanation(
    spark, small_data_dir, tmp_path
):
    out = str(tmp_path)
    input_path = f"{tmp_path}/processed.parquet"
    imputed_path = f"{tmp_path}/completed.parquet"
    main(["prepare-table", small_data_dir, out])
    main(["train-map-batches", input_path, f"{out}/map", "--epochs", "2"])
    for _ in range(2):
        main(
            [
                "fill-missing",
                input_path,
                out,
                "--models",
                f"{out}/map",
                "--map",
                "grid_5x5",
                "--flags",
                "bomb_planted",
            ]
        )
    before, after = (
        SnapshotTables(tmp_path).read(name).sort_values("snapshot_id")
        for name in ("processed", "completed")
    )
    observed = np.isfinite(before[FEATURES].to_numpy(float))
    assert after.columns.tolist() == [
        "snapshot_id",
        "n_missing",
        "donor_unit",
        *before.columns[1:],
    ]
    assert_array_equal(
        after[FEATURES].to_numpy(float)[observed],
        before[FEATURES].to_numpy(float)[observed],
    )
    dataset = read_labelled_dataset(spark, imputed_path)
    assert dataset.features == FEATURES
    assert (
        dataset.complete().count()
        == observed.any(axis=1).sum()
        > observed.all(axis=1).sum()
    )

    main(["train-network", imputed_path, f"{out}/network", "--epochs", "1"])
    main(["explain", imputed_path, out, "--models", f"{out}/network"])
    explained = SnapshotTables(tmp_path).read("explained").dropna(subset="probability")
    contributions = explained[[f"{name}_contribution" for name in FEATURES]]
    assert len(explained) == observed.any(axis=1).sum()
    assert_allclose(
        contributions.sum(axis=1),
        explained.probability - explained.base_probability,
        rtol=0,
        atol=1e-14,
    )
