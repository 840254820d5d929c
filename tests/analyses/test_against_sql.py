"""Check that analyses match their reference SQL in DuckDB and use no cross joins or row-at-a-time Python UDFs."""

import re
from importlib.resources import files

import pytest

from neurotab.plans import get_analysis_sql
from neurotab.plans.catalog import discover_analyses
from tests.comparing import assert_same_rows, run_sql

SQL_QUERY_NAMES = sorted(
    {path.name.removesuffix(".sql") for path in files("neurotab.plans.sql").iterdir()}
    - {"shared_steps"}
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_analysis_matches_reference_sql(spark, data_dir, capsys, name):
    expected = run_sql(get_analysis_sql(name), data_dir)
    assert expected.num_rows > 0
    result = discover_analyses()[name](spark, data_dir)
    assert_same_rows(result.toArrow(), expected)
    result.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
@pytest.mark.parametrize(
    "name", ["network_paired_comparison", "som_fill_missing_features"]
)
def test_analysis_matches_reference_sql_on_edge_cases(spark, data_dir, name):
    assert_same_rows(
        discover_analyses()[name](spark, data_dir).toArrow(),
        run_sql(get_analysis_sql(name), data_dir),
    )
