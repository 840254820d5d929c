"""Check that analyses handle empty, zero-variance and single-class tables as specified, without raising."""

import pytest
from numpy.testing import assert_array_equal

from neurotab.plans import get_analysis_sql
from neurotab.plans.catalog import discover_analyses
from tests.brute_force import SnapshotTables
from tests.building import collect_tuples
from tests.comparing import assert_same_rows, run_sql
from tests.made_up_tables import odd_rows, replace_columns, write_tables


def make_constant_rows(name, template, winners):
    ids = range(len(winners))
    table = odd_rows(name, template)
    table = table.take([len(table) - 2] * len(winners))
    return replace_columns(
        table,
        snapshot_id=ids,
        vec_id=ids,
        label=[i % 3 for i in ids],
        round_winner=winners,
    )


DEGENERATE_CASES = {
    "no rows": lambda name, template: template.slice(0, 0),
    "one row": lambda name, template: make_constant_rows(name, template, ["CT"]),
    "no variance": lambda name, template: make_constant_rows(
        name, template, ["CT", "T", "T", "T"] * 10
    ),
    "one winner": lambda name, template: replace_columns(
        template, round_winner=["CT"] * len(template), label=[3] * len(template)
    ),
}


@pytest.fixture(scope="module")
def folders(small_data_dir, tmp_path_factory):
    return {
        kind: write_tables(
            small_data_dir, tmp_path_factory.mktemp("tables"), make_table
        )
        for kind, make_table in DEGENERATE_CASES.items()
    }


@pytest.mark.parametrize(
    "name",
    [
        "advantage_win_rates",
        "equipment_win_rates",
        "feature_label_correlation",
        "feature_stats",
        "network_accuracy",
        "network_confusion_matrix",
        "network_paired_comparison",
        "network_roc_auc",
        "network_validation_loss",
        "som_classifier_holdout",
        "som_errors",
        "som_hit_map",
        "stream_feature_stats",
    ],
)
def test_reports_return_expected_rows_for_empty_input(spark, folders, name):
    expected = run_sql(get_analysis_sql(name), folders["no rows"])
    assert expected.num_rows > 0
    assert_same_rows(
        discover_analyses()[name](spark, folders["no rows"]).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        ("no rows", "feature_forward_selection"),
        ("no variance", "feature_forward_selection"),
        ("one winner", "feature_forward_selection"),
        ("no variance", "pca_variance"),
        ("no variance", "pca_loadings"),
        ("no variance", "pca_reduce"),
        ("no variance", "pca_reconstruction_outliers"),
        ("no variance", "pca_component_sweep"),
        ("no variance", "pca_logreg_embeddings"),
        ("one winner", "logreg_fit"),
        ("one winner", "logreg_per_tournament"),
        ("one winner", "pca_logreg_train_only"),
    ],
)
def test_result_is_empty_when_model_cannot_be_fitted(spark, folders, kind, name):
    assert discover_analyses()[name](spark, folders[kind]).isEmpty()


@pytest.mark.parametrize(
    ("kind", "cells"),
    [
        ("no rows", [0, 0, 0, 0]),
        ("one row", [0, 0, 1, 0]),
        ("no variance", [9, 0, 3, 0]),
    ],
)
def test_confusion_matrix_always_has_four_cells(spark, folders, kind, cells):
    assert [
        row[2]
        for row in collect_tuples(
            discover_analyses()["pca_logreg_classify"](spark, folders[kind])
        )
    ] == cells


@pytest.mark.parametrize(
    "name", ["network_explain_predictions", "som_fill_missing_features"]
)
def test_row_wise_results_are_empty_for_empty_input(spark, folders, name):
    assert discover_analyses()[name](spark, folders["no rows"]).collect() == []


def test_som_weights_are_unchanged_for_empty_input(spark, folders):
    units = collect_tuples(
        discover_analyses()["som_minibatch_epoch"](spark, folders["no rows"])
    )
    assert_array_equal(
        [weights for *_, weights in units],
        SnapshotTables(folders["no rows"]).codebook("grid_5x5"),
    )
