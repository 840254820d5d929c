"""Forward selection matches a brute-force reference that fits each candidate feature set separately."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from neurotab.operators.selection import select_forward
from tests.brute_force import forward_selection
from tests.building import NAN, make_feature_df, make_noisy_examples


def get_selected_features(steps):
    return [step.feature for step in steps]


def test_features_are_evaluated_jointly_regardless_of_scale(spark):
    rng = np.random.default_rng(0)
    signal, noise, weak_signal = rng.normal(size=(3, 2000))
    labels = 2 * signal + 0.4 * weak_signal + rng.logistic(size=2000) > 0
    # The noise is not predictive on its own, but combined with the first column it recovers the signal.
    inputs = np.column_stack([signal + noise, weak_signal, noise])
    df, columns = make_feature_df(
        spark, inputs * [1e-6, -40, 1e9] + [0, 1e6, 0], labels
    )
    steps = select_forward(df, columns, "label", 3)
    expected_features, expected_costs = forward_selection(inputs, labels, columns, 3)
    assert get_selected_features(steps) == expected_features == ["x0", "x2", "x1"]
    assert [step[::2] for step in steps] == [(1, 2000), (2, 2000), (3, 2000)]
    assert_allclose([step.cost for step in steps], expected_costs, rtol=0, atol=1e-11)


def test_breaks_ties_by_name_and_skips_constant_features(spark):
    inputs, labels = make_noisy_examples(300)
    df, _ = make_feature_df(
        spark,
        np.column_stack([inputs[:, 0], np.full(300, 0.1), 5 - 3 * inputs[:, 0]]),
        labels,
    )
    columns = ["b", "A", "Z.z"]
    assert get_selected_features(
        select_forward(df.toDF("id", *columns, "label"), columns, "label", 8)
    ) == ["Z.z", "b"]


def test_cost_never_increases_with_separable_data_and_uninformative_features(spark):
    inputs = np.array(
        [[a, b, c] for a in (0, 1) for b in (0, 1) for c in (0, 1)] * 3, float
    )
    df, columns = make_feature_df(spark, inputs, inputs[:, 1])
    steps = select_forward(df, columns, "label", 3)
    costs = [step.cost for step in steps]
    assert get_selected_features(steps) == ["x1", "x0", "x2"] and costs == sorted(
        costs, reverse=True
    )
    assert_allclose(
        costs,
        forward_selection(inputs, inputs[:, 1], columns, 3)[1],
        rtol=0,
        atol=1e-11,
    )


def test_selects_nothing_without_both_classes_or_feature_variance(spark):
    df, columns = make_feature_df(spark, [[1, 5], [2, 5], [3, 5]], [0, 1, 1])
    assert select_forward(df.filter("label = 1"), columns, "label", 2) == []
    assert select_forward(df.filter("false"), columns, "label", 2) == []
    assert select_forward(df, ["x1"], "label", 2) == []


@pytest.mark.parametrize(
    ("value", "label", "complaint"), [(NAN, 1, "NaN"), (1, 2, "neither 0 nor 1")]
)
def test_rejects_nan_features_and_non_binary_labels(spark, value, label, complaint):
    with pytest.raises(ValueError, match=complaint):
        select_forward(*make_feature_df(spark, [[0], [value]], [0, label]), "label", 1)
