from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from neurotab.operators import ordering
from neurotab.operators.ordering import (
    with_previous_value,
    ordered_batches,
    shuffled_batches,
    top_per_group,
    with_row_ids,
)
from neurotab.sources.tables import create_small_df
from tests.building import NAN, collect_tuples


def test_keeps_final_partial_batch(spark):
    batch_counts_df = (
        ordered_batches(spark.range(100, 310, 3), "id")
        .groupBy("batch_id", "batch_rows")
        .count()
    )
    assert collect_tuples(batch_counts_df) == [(0, 32, 32), (1, 32, 32), (2, 6, 6)]


@pytest.mark.parametrize("most_buckets", [ordering.MAX_BROADCAST_BUCKETS, 40])
def test_sparse_ids_get_consecutive_row_numbers(spark, monkeypatch, most_buckets):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_BUCKETS", most_buckets)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-5, 5),
        *np.random.default_rng(0).integers(-(2**44), 2**44, 200).tolist(),
    ]
    numbered_df = ordered_batches(create_small_df(spark, zip(ids), "id long"), "id")
    assert collect_tuples(numbered_df.select("row_pos", "id")) == list(
        enumerate(sorted(ids))
    )


def test_empty_input_produces_no_batches(spark):
    assert (
        ordered_batches(spark.range(0), "id").count()
        == shuffled_batches(spark.range(0), "id", 2).count()
        == 0
    )


def test_shuffled_batches_depend_on_seed_not_partitioning(spark):
    baseline = collect_tuples(shuffled_batches(spark.range(200), "id", epochs=3))
    assert sorted((epoch, position) for epoch, _, position, *_ in baseline) == [
        divmod(i, 200) for i in range(600)
    ]
    assert (
        collect_tuples(
            shuffled_batches(spark.range(200).repartition(5), "id", epochs=3)
        )
        == baseline
    )
    assert (
        collect_tuples(shuffled_batches(spark.range(200), "id", epochs=3, seed=1))
        != baseline
    )


def test_with_row_ids_preserves_duplicates(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BUCKET_BITS", 4)
    values = (
        [(1.0, "hot")] * 100
        + [(None, None)] * 2
        + [(NAN, "a")] * 2
        + [(float(i), "b") for i in range(30)]
    )
    df = create_small_df(spark, values, "x double, y string")
    rows_with_ids = collect_tuples(with_row_ids(df, "id"))
    assert [row[0] for row in rows_with_ids] == list(range(len(values)))
    assert Counter(str(row[1:]) for row in rows_with_ids) == Counter(map(str, values))
    assert str(collect_tuples(with_row_ids(df.repartition(7), "id"))) == str(
        rows_with_ids
    )


def test_previous_value_carries_across_range_partitions(spark, unmerged_partitions):
    start = datetime(1969, 12, 31, 23, 59)
    samples = enumerate(
        np.random.default_rng(1).integers([40, 150], size=(400, 2)).tolist()
    )
    rows = [
        (min(key, 20), start + timedelta(seconds=offset), i, i % 5 or None)
        for i, (key, offset) in samples
    ]
    deduplicated = [
        next(duplicates) for _, duplicates in groupby(sorted(rows), lambda row: row[:2])
    ]
    expected = [
        (*current, previous[3])
        for previous, current in pairwise(deduplicated)
        if previous[0] == current[0]
    ]
    df = create_small_df(spark, rows, "key int, at timestamp_ntz, id long, value int")
    assert (
        collect_tuples(with_previous_value(df, ["key"], "at", "id", "value"))
        == expected
    )


def test_previous_value_spreads_dense_timestamps_across_partitions(
    spark, unmerged_partitions
):
    timestamp_sql = (
        "timestampadd(MICROSECOND, id * 120, TIMESTAMP_NTZ '2025-01-01') AS at"
    )
    lagged_df = with_previous_value(
        spark.range(10**6).selectExpr("1 AS key", timestamp_sql, "id", "id AS no"),
        ["key"],
        "at",
        "id",
        "no",
    )
    counts_df = (
        lagged_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", F.expr("no - previous AS step"))
        .count()
    )
    _, deltas, partition_sizes = zip(*counts_df.collect(), strict=True)
    assert (
        set(deltas) == {1}
        and sum(partition_sizes) == 10**6 - 1
        and max(partition_sizes) < 550_000
    )


def test_quantiles_return_values_at_exact_ranks(spark, unmerged_partitions):
    df = spark.range(1, 11).selectExpr("id", "IF(id > 7, id, 0) AS hot")
    assert ordering.exact_quantiles(df, ["id", "hot"], 4) == {
        "id": [3, 5, 8],
        "hot": [0, 8],
    }
    assert ordering.exact_quantiles(df.limit(0), ["id"], 4) == {"id": []}


def test_returns_top_n_rows_per_group(spark):
    top_df = top_per_group(
        spark.range(7).selectExpr("id > 0 AS key", "id"),
        "key",
        [F.desc("id")],
        2,
        "rank",
    )
    assert collect_tuples(top_df) == [(False, 0, 1), (True, 5, 2), (True, 6, 1)]
