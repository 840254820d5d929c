"""Tests for the column expressions and batching helpers shared by the corpus operators."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from neurotab.llm.batches import (
    BATCH_BYTES,
    MAX_BATCH_BYTES_CONF,
    SLICE_BYTES,
    map_column,
)
from neurotab.llm.columns import chunks, prefix_scan, sanitize_text
from neurotab.sources.tables import create_small_df
from tests.building import collect_tuples
from tests.llm.building import documents


def test_prefix_scan_computes_running_totals_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    df = create_small_df(spark, zip(arrays), "values array<long>").select(
        prefix_scan(F.col("values"), lambda a, b: a + b)
    )
    assert [row[0] for row in df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_chunks_splits_losslessly_by_code_point(spark):
    texts = ["", "a\nb\r\n", "a😀" * 40_000]
    rows = collect_tuples(
        documents(spark, texts).select("doc_id", chunks(F.col("text"), 30_000)),
        "doc_id",
    )
    assert [doc_chunks for _, doc_chunks in rows] == [
        [t[i : i + 30_000] for i in range(0, len(t), 30_000)] for t in texts
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    assert (
        spark.sql("SELECT string(X'61FF62') AS text")
        .select(sanitize_text("text"))
        .first()[0]
        == "a\ufffdb"
    )


def test_map_column_slices_input_and_preserves_dotted_and_map_columns(spark):
    df = spark.range(12, numPartitions=1).selectExpr(
        "id AS `a.b`",
        "map('k', id) AS source",
        "'old' AS SIZE",
        f"repeat('x', {SLICE_BYTES // 3}) AS text",
    )
    keep_cols = ["a.b", "source", "SIZE"]
    mapped_df = map_column(
        df,
        F.col("text"),
        lambda texts: {"size": [len(texts)] * len(texts)},
        "size long",
        keep_cols,
    )
    assert mapped_df.columns == ["a.b", "source", "size"]
    assert [(n, source, size <= 3) for n, source, size in mapped_df.collect()] == [
        (n, {"k": n}, True) for n in range(12)
    ]


@pytest.mark.parametrize("own_bound", [None, 1 << 20])
def test_batches_respect_default_or_session_byte_limit(spark, request, own_bound):
    request.addfinalizer(lambda: spark.conf.unset(MAX_BATCH_BYTES_CONF))
    spark.conf.unset(MAX_BATCH_BYTES_CONF)
    if own_bound:
        spark.conf.set(MAX_BATCH_BYTES_CONF, own_bound)
    df = spark.range(300, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    sizes_df = map_column(
        df,
        F.col("text"),
        lambda texts: {"n": [texts.nbytes] * len(texts)},
        "n long",
        [],
        1 << 30,
    )
    n_rows, max_batch_bytes = sizes_df.agg(F.count("*"), F.max("n")).first()
    assert n_rows == 300 and max_batch_bytes == pytest.approx(
        own_bound or BATCH_BYTES, abs=101_000
    )
