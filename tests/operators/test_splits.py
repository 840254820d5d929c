import pytest
from hypothesis import given
from hypothesis import strategies as st

from neurotab.operators import splits
from neurotab.operators.splits import largest_remainder, split_exact, split_stratified
from neurotab.sources.tables import create_small_df
from tests.building import collect_tuples


def count_split_rows(split):
    counts = dict(split.rows.groupBy("split_name").count().collect())
    return {name: counts.get(name, 0) for name in split.sizes}


@pytest.mark.parametrize(
    ("count", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (10, (8, 1, 1)),
        (19, (15, 1, 3)),
        (7739, (6191, 773, 775)),
    ],
)
def test_split_sizes_are_exact(spark, count, sizes):
    split = split_exact(spark.range(count), "id")
    assert (
        count_split_rows(split)
        == split.sizes
        == dict(zip(["train", "validation", "test"], sizes, strict=True))
    )


def test_split_depends_only_on_seed_and_ids(spark):
    df = spark.range(-300, 300)
    baseline = collect_tuples(split_exact(df, "id").rows)
    assert (
        collect_tuples(split_exact(df.orderBy(-df.id).repartition(7), "id").rows)
        == baseline
    )
    assert collect_tuples(split_exact(df, "id", seed=7).rows) != baseline


def test_multiple_refinement_passes_find_same_split_boundaries(spark, monkeypatch):
    df = spark.range(20_000)
    expected = collect_tuples(split_exact(df, "id").rows)
    monkeypatch.setattr(splits, "FIRST_BITS", 2)
    monkeypatch.setattr(splits, "REFINING_BITS", 3)
    assert collect_tuples(split_exact(df, "id").rows) == expected


def test_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="unique"):
        split_exact(spark.range(50).selectExpr("7L AS id"), "id")


def test_rejects_invalid_split_fractions(spark):
    with pytest.raises(ValueError, match="shares"):
        split_exact(spark.range(5), "id", train=0.8, validation=0.3)


@pytest.mark.parametrize(
    ("labels", "held_out"),
    [
        ("a" * 14 + "b" * 6, [("a", 4), ("b", 2)]),
        ("a" * 5 + "b" * 5, [("a", 2), ("b", 1)]),
        ([*"aaaaaaab", None, None], [(None, 1), ("a", 2)]),
        ("", []),
    ],
)
def test_stratified_split_allocates_test_rows_per_class(spark, labels, held_out):
    test_df = split_stratified(
        create_small_df(spark, enumerate(labels), "id long, y string"), "id", "y"
    ).part("test")
    assert (
        collect_tuples(test_df.groupBy("y").count())
        == collect_tuples(test_df.select("y", "label_test_rows").distinct())
        == held_out
    )


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=8), st.floats(0, 1))
def test_quotas_are_proportional_and_sum_to_sample_size(counts, fraction):
    sample_size = int(sum(counts) * fraction)
    quotas = largest_remainder(dict(enumerate(counts)), sample_size)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[key] * sum(counts) - count * sample_size) < sum(counts)
        for key, count in enumerate(counts)
    )


def test_folds_keep_groups_intact_and_balanced_with_or_without_broadcast(
    spark, monkeypatch
):
    df = spark.range(300).selectExpr("id", "IF(id < 200, NULL, id % 10) AS team")
    assignments = collect_tuples(splits.assign_group_folds(df, "id", "team", 3))
    team_folds = {(team, fold) for _, team, fold in assignments}
    assert (
        len(assignments) == 300
        and sorted(fold for _, fold in team_folds) == [0] * 4 + [1] * 4 + [2] * 3
    )
    monkeypatch.setattr(splits, "MAX_BROADCAST_GROUPS", 0)
    assert (
        collect_tuples(splits.assign_group_folds(df.repartition(5), "id", "team", 3))
        == assignments
    )
