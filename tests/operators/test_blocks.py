import numpy as np
import pytest
from pyspark.sql import functions as F

from neurotab.operators import blocks, folding
from neurotab.operators.blocks import MAX_SHARD_VALUES, Sharding, packed, sharded
from neurotab.operators.folding import fold_columns
from tests.building import INF, make_feature_df, make_noisy_examples


def test_multilevel_merge_preserves_order(spark, monkeypatch):
    monkeypatch.setattr(folding, "MERGE_FAN_IN", 3)
    merged = fold_columns(
        spark.range(0, 17, 1, 23),
        ["id"],
        lambda matrix: matrix[:, 0],
        lambda *partials: np.hstack(partials),
    )
    assert merged.tolist() == list(range(17))


def test_input_with_few_partitions_is_repartitioned_across_cores(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_TASK_VALUES", 100)
    with packed(spark.range(0, 50_000, 1, 1), ["id"]) as cache:
        assert cache.tasks == spark.sparkContext.defaultParallelism
        assert cache.total(np.sum) == sum(range(50_000))
    assert not cache.table.is_cached


def test_total_aggregates_only_selected_parts(spark):
    with packed(spark.range(100), ["id"], F.col("id"), 4) as cache:
        assert cache.total(np.sum, parts=[1, 3]) == sum(range(1, 100, 2))


def test_checksum_depends_on_values_but_not_row_order(spark):
    inputs, _ = make_noisy_examples(100)
    checksums = []
    for values, partitions in (
        (inputs, 1),
        (inputs[::-1], 5),
        (inputs[:, ::-1], 1),
        (-inputs, 1),
    ):
        with packed(*make_feature_df(spark, values, partitions=partitions)) as cache:
            checksums.append(cache.checksum)
    assert checksums[0] == checksums[1] and len(set(checksums)) == 3


def test_shards_are_independent_of_partitioning(spark):
    contents = []
    for partitions in (1, 6):
        df, columns = make_feature_df(
            spark, make_noisy_examples(300)[0], partitions=partitions
        )
        with sharded(df, "id", columns) as cache:
            assert cache.n_rows == 300
            contents.append(sorted(cache.table.collect()))
    assert contents[0] == contents[1] and len(contents[0]) == 4


@pytest.mark.parametrize("n_rows", [0, 10**4, 10**8, 10**12])
def test_shard_size_is_bounded(n_rows):
    assert n_rows / Sharding(max_shard_rows=500).count(n_rows, 9) <= 500
    assert n_rows * 5000 / Sharding().count(n_rows, 5000) <= MAX_SHARD_VALUES


def test_configured_shard_count_applies_until_size_limit_is_exceeded():
    assert [Sharding(3, 100).count(n_rows, 9) for n_rows in (0, 5, 300, 301)] == [
        3,
        3,
        3,
        6,
    ]


def test_non_finite_rows_are_counted_and_rejected(spark):
    with pytest.raises(ValueError, match="1 rows hold"), packed(
        *make_feature_df(spark, [[1.0], [INF]])
    ):
        pass


def cached_bytes(cache):
    return sum(
        len(value) for row in cache.table.drop("part").collect() for value in row
    )


def test_sharded_cache_compresses_low_cardinality_values(spark):
    values = np.random.default_rng(0).integers(0, 500, (4000, 20)) / 7
    df, columns = make_feature_df(spark, values)
    with sharded(df, "id", columns) as cache:
        assert cache.n_rows == 4000 and cached_bytes(cache) < 0.3 * values.nbytes


@pytest.mark.parametrize("distinct", [3, 256, 257, 65_537, 160_000])
def test_cache_encoding_is_lossless_and_never_exceeds_raw_size(spark, distinct):
    distinct_values = np.append(
        [0.0, -0.0, 5e-324], np.random.default_rng(0).normal(size=distinct - 3)
    )
    values = np.resize(distinct_values, (20_000, 8))
    df, columns = make_feature_df(spark, values)
    with sharded(df, "id", columns, Sharding(shards=1)) as cache:
        assert cache.total(np.ndarray.tobytes) == values.tobytes()
        assert cached_bytes(cache) <= values.nbytes


def test_packed_cache_compresses_low_cardinality_values(spark):
    values = np.random.default_rng(0).integers(0, 500, (4000, 20)) / 8
    with packed(*make_feature_df(spark, values)) as cache:
        assert (
            cache.total(np.sum) == values.sum()
            and cached_bytes(cache) < 0.3 * values.nbytes
        )
