import pytest
from pyspark.sql import functions as F

from neurotab.operators.joins import salted_join, with_group_aggregates
from tests.building import collect_tuples


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_skewed_join_key_is_spread_across_partitions(
    spark, unmerged_partitions, no_broadcast
):
    df = spark.range(9000).selectExpr("id", "IF(id < 8000, 0, id DIV 2) AS key")
    with_counts_df = with_group_aggregates(df, ["key"], "id", {"count": F.count("*")})
    for joined_df in (
        with_counts_df,
        salted_join(df, df.groupBy("key").count(), ["key"], "id"),
    ):
        result = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .sort_values("id")
        )
        assert result["count"].tolist() == [8000] * 8000 + [2] * 1000
        assert result["task"].value_counts().max() < 3000


def test_left_join_keeps_rows_with_null_or_unmatched_keys(spark):
    df = spark.range(3).selectExpr("id", "nullif(id, 0) AS key")
    joined_df = salted_join(
        df, spark.sql("SELECT 1L AS key, 'one' AS name"), ["key"], "id", "left"
    )
    assert collect_tuples(joined_df.select("id", "name")) == [
        (0, None),
        (1, "one"),
        (2, None),
    ]
