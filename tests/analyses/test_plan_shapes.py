"""Check physical plan properties that affect performance on large tables."""

import re

import pytest

from neurotab.plans import components, map_reports, network_reports, sampling


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain(analysis):
        analysis(spark, small_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "analysis",
    [
        sampling.split_exact,
        sampling.split_stratified,
        sampling.standardize_by_train,
        components.pca_reduce,
        network_reports.mlp_predict,
        map_reports.som_assign,
        map_reports.som_top2,
        map_reports.som_distances,
    ],
)
def test_row_wise_analyses_avoid_shuffles_and_prune_columns(plan_of, analysis):
    plan = plan_of(analysis)
    assert not re.search("Exchange|Join|BatchEvalPython|weapon", plan)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) <= 1


@pytest.mark.parametrize(
    "analysis", [sampling.assign_batches_ordered, sampling.assign_batches_shuffled]
)
def test_row_numbering_avoids_single_partition(plan_of, analysis):
    assert "SinglePartition" not in plan_of(analysis)


@pytest.mark.parametrize(
    "analysis",
    [map_reports.som_outliers_per_tournament, network_reports.win_probability_swings],
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, analysis):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(analysis))
