"""Tests for pairwise accuracy differences and their cluster-robust standard errors."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from neurotab.operators.comparison import paired_comparison
from neurotab.sources.tables import create_small_df
from tests.building import collect_tuples


def run_paired_comparison(spark, rows, models="ab"):
    df = create_small_df(
        spark, rows, "match long, label int, predictions array<int>"
    ).repartition(3)
    return collect_tuples(
        paired_comparison(df, F.col("predictions"), models, "match"),
        "model_a",
        "model_b",
    )


@pytest.mark.usefixtures("unmerged_partitions")
def test_random_predictions_with_skewed_groups_match_formula(spark):
    rng = np.random.default_rng(0)
    match_ids = np.maximum(rng.integers(-20, 40, 3000), 0)
    labels = rng.integers(3, size=3000)
    predictions = np.where(
        rng.random((3000, 4)) < [0.7, 0.7, 0.5, 0.9], labels[:, None], 3
    )
    rows = zip(match_ids.tolist(), labels.tolist(), predictions.tolist(), strict=True)
    is_correct = dict(zip("abcd", predictions.T == labels, strict=True))
    actual = run_paired_comparison(spark, rows, "abcd")
    for row, (a, b) in zip(actual, combinations("abcd", 2), strict=True):
        diffs = is_correct[a].astype(int) - is_correct[b]
        standard_error = (
            np.sqrt(40 / 39 * np.sum(np.bincount(match_ids, diffs - diffs.mean()) ** 2))
            / 3000
        )
        assert row[:6] == (a, b, 3000, 40, sum(diffs > 0), sum(diffs < 0))
        assert row[6:8] == pytest.approx((diffs.mean(), standard_error), abs=1e-14)
    assert [row[-1] for row in actual] == [None, "a", "d", "b", "d", "d"]


def test_difference_is_significant_only_when_spread_across_groups(spark):
    concentrated_rows = [(i // 10, 1, [1, int(i >= 10)]) for i in range(100)]
    spread_rows = [(i % 10, 1, [1, int(i >= 10)]) for i in range(100)]
    assert run_paired_comparison(spark, concentrated_rows) == [
        ("a", "b", 100, 10, 10, 0, 0.1, 0.1, None)
    ]
    assert run_paired_comparison(spark, spread_rows) == [
        ("a", "b", 100, 10, 10, 0, 0.1, 0.0, "a")
    ]


def test_handles_empty_input_single_group_nulls_ties_and_single_model(spark):
    assert run_paired_comparison(spark, []) == [
        ("a", "b", 0, 0, 0, 0, None, None, None)
    ]
    assert run_paired_comparison(spark, [(None, 1, [None, 1])] * 2) == [
        ("a", "b", 2, 1, 0, 2, -1.0, None, None)
    ]
    assert run_paired_comparison(
        spark, [(None, 1, [1, 1]), (1, None, [0, 1]), (2, 0, None)]
    ) == [("a", "b", 3, 3, 0, 0, 0, 0, None)]
    assert run_paired_comparison(spark, [(1, 1, [1])], "a") == []
