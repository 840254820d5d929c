"""Check that random splits and batches of the archive have exact sizes and are independent of load order."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose

from neurotab.plans import sampling
from tests.brute_force import FEATURES, standardize


def collect_sorted_by_id(df):
    return df.toPandas().sort_values("snapshot_id").reset_index(drop=True)


def fraction_per_decile(mask):
    return np.array([decile.mean() for decile in np.array_split(mask.to_numpy(), 10)])


def test_exact_split(spark, data_dir, tables):
    pdf, _ = tables.rows(labelled=True)
    result = collect_sorted_by_id(sampling.split_exact(spark, data_dir))
    n_train = len(pdf) * 8 // 10
    n_validation = len(pdf) // 10
    assert result.snapshot_id.tolist() == pdf.snapshot_id.tolist()
    assert result.label.tolist() == pdf.label.tolist()
    assert result.split_name.value_counts().to_dict() == {
        "train": n_train,
        "validation": n_validation,
        "test": len(pdf) - n_train - n_validation,
    }
    assert_allclose(fraction_per_decile(result.split_name == "train"), 0.8, atol=0.06)


def test_stratified_split(spark, data_dir, tables):
    pdf, _ = tables.rows(labelled=True)
    result = collect_sorted_by_id(sampling.split_stratified(spark, data_dir))
    test_pdf = result[result.split_name == "test"]
    assert result.snapshot_id.tolist() == pdf.snapshot_id.tolist()
    assert len(test_pdf) == -(-3 * len(pdf) // 10)
    for label, stratum in test_pdf.groupby("label"):
        assert abs(len(stratum) - len(test_pdf) * (pdf.label == label).mean()) <= 0.5
        assert set(result.label_test_rows[result.label == label]) == {len(stratum)}
    assert_allclose(fraction_per_decile(result.split_name == "test"), 0.3, atol=0.07)


def test_shuffled_batches(spark, data_dir, tables):
    pdf, _ = tables.rows()
    result = collect_sorted_by_id(sampling.assign_batches_shuffled(spark, data_dir))
    epoch0_positions, epoch1_positions = (
        result.row_pos[result.epoch == epoch].to_numpy() for epoch in (0, 1)
    )
    assert sorted(epoch0_positions) == sorted(epoch1_positions) == list(range(len(pdf)))
    assert (result.batch_id == result.row_pos // 32).all()
    assert set(result.n_batches) == {math.ceil(len(pdf) / 32)}
    assert_allclose(
        np.corrcoef([epoch0_positions, epoch1_positions, np.arange(len(pdf))]),
        np.eye(3),
        atol=0.05,
    )


@pytest.mark.also_on_odd_rows
def test_standardizes_with_training_set_statistics(spark, data_dir, tables):
    _, values = tables.rows(labelled=True)
    result = collect_sorted_by_id(sampling.standardize_by_train(spark, data_dir))
    assert_allclose(
        result[FEATURES],
        standardize(values, 1, values[result.split_name == "train"]),
        rtol=0,
        atol=1e-9,
    )
