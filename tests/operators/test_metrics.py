import re

import numpy as np
import pytest

from neurotab.operators.metrics import (
    _runs,
    accuracy_ranking,
    calibration,
    confusion_matrix,
    roc_auc,
)
from neurotab.sources.tables import core_count, create_small_df
from tests.building import NAN, collect_tuples


def make_scored_df(spark, rows):
    rows_with_ids = ((row_id, *row) for row_id, row in enumerate(rows))
    df = create_small_df(
        spark, rows_with_ids, "id long, model string, probability double, label int"
    )
    return df.selectExpr("*", "int(probability > 0.5) AS predicted")


def test_confusion_matrix_includes_zero_count_cells(spark):
    matrix_df = confusion_matrix(
        make_scored_df(spark, [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.2, 0)])
    )
    assert collect_tuples(matrix_df) == [
        (0, 0, 1, 1, 2 / 3),
        (0, 1, 0, 1, 2 / 3),
        (1, 0, 1, 2, 2 / 3),
        (1, 1, 1, 2, 2 / 3),
    ]


def test_models_with_equal_accuracy_share_a_rank(spark):
    ranking_df = accuracy_ranking(
        make_scored_df(spark, [("a", 0.9, 1), ("b", 0.1, 0), ("c", 0.1, 1)]),
        "model",
        list("abcd"),
    )
    assert collect_tuples(
        ranking_df.select("model", "accuracy_percent", "accuracy_rank")
    ) == [
        ("a", 100.0, 1),
        ("b", 100.0, 1),
        ("c", 0.0, 3),
        ("d", None, 3),
    ]


def test_calibration_handles_bin_boundaries(spark):
    bins_df = calibration(
        make_scored_df(
            spark, [("a", 0.0, 0), ("a", 0.5, 1), ("a", 0.9, 0), ("a", 1.0, 1)]
        ),
        "model",
    )
    assert collect_tuples(bins_df) == [
        ("a", 0, 1, 0.0, 0.0),
        ("a", 5, 1, 0.5, 1.0),
        ("a", 9, 2, 0.95, 0.5),
    ]


def test_auc_matches_pairwise_computation(spark, unmerged_partitions):
    rng = np.random.default_rng(0)
    probabilities = np.r_[
        rng.random(300), [0.5] * 200, rng.random(50) * 1e-200, rng.integers(2, size=50)
    ]
    labels = (rng.random(600) < 0.2 + 0.6 * probabilities).astype(int)
    rows = [
        row
        for p, y in zip(probabilities, labels, strict=True)
        for row in (("a", p, y), ("b", 1 - p, y))
    ]
    df = make_scored_df(spark, [*rows, ("one_label", 0.3, 1)])
    result = collect_tuples(
        roc_auc(df, "id", "model", ["a", "b", "one_label", "unused"])
    )

    def compute_pairwise_auc(scores):
        return pytest.approx(
            np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2,
            rel=1e-12,
        )

    class_counts = labels.sum(), 600 - labels.sum()
    assert result == [
        ("a", *class_counts, compute_pairwise_auc(probabilities)),
        ("b", *class_counts, compute_pairwise_auc(1 - probabilities)),
        ("one_label", 1, 0, None),
        ("unused", 0, 0, None),
    ]


@pytest.mark.parametrize("pieces", [1, 40])
def test_auc_with_edge_case_ids_and_scores_is_independent_of_partitioning(
    spark, pieces
):
    regular_scores = [
        (None, "a", 0.3, 0),
        (None, "a", 0.3, 1),
        (7, "a", 0.8, 1),
        (7, "a", 0.8, 1),
        (7, "a", 0.0, 0),
    ]
    edge_case_scores = [
        (1, "a", -0.0, 1),
        (2, "a", NAN, 0),
        (3, "a", None, 1),
        (4, "b", None, 1),
        (5, "b", None, 0),
    ]
    df = create_small_df(
        spark,
        regular_scores + edge_case_scores,
        "id long, model string, probability double, label int",
    )
    assert collect_tuples(
        roc_auc(df.repartition(pieces), "id", "model", ["a", "b"])
    ) == [
        ("a", 5, 3, pytest.approx(8.5 / 15)),
        ("b", 1, 1, 0.5),
    ]
    assert collect_tuples(
        roc_auc(df.limit(0).repartition(pieces), "id", "model", ["a"])
    ) == [("a", 0, 0, None)]


def make_tied_scores_df(spark, n_partitions):
    """Return 6,000 rows with the same score for one model, a third of them labelled positive."""
    columns = (
        "id AS row_no",
        "'a' AS model",
        "0.5D AS probability",
        "int(id % 3 = 0) AS label",
    )
    return spark.range(6000, numPartitions=n_partitions).selectExpr(*columns)


def test_auc_range_partitions_by_model_and_score_without_ids_or_coalescing(
    spark, capsys
):
    # Checkpoint to prevent Spark from constant-folding the literal columns.
    df = make_tied_scores_df(spark, core_count(spark.range(1))).localCheckpoint()
    roc_auc(df, "row_no", "model", ["a", "b"]).explain()
    plan_lines = [
        line for line in capsys.readouterr().out.splitlines() if "Scan" not in line
    ]
    assert not any("row_no" in line for line in plan_lines)
    assert any(
        re.search(r"rangepartitioning\(model#.*probability#.*REPARTITION_BY_NUM", line)
        for line in plan_lines
    )


@pytest.mark.parametrize("pieces", [1, 40])
def test_auc_spreads_tied_scores_across_partitions(spark, monkeypatch, pieces):
    def compute_runs_with_skew_check(batches):
        batches = list(batches)
        if sum(map(len, batches)) > 2000:
            raise ValueError("One task got more than a third of the rows.")
        return _runs(batches)

    monkeypatch.setattr(
        "neurotab.operators.metrics._runs", compute_runs_with_skew_check
    )
    monkeypatch.setattr("neurotab.operators.metrics.core_count", lambda df: 8)
    assert collect_tuples(
        roc_auc(make_tied_scores_df(spark, pieces), "row_no", "model", ["a"])
    ) == [("a", 2000, 4000, 0.5)]
