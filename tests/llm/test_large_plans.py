"""Results stay correct and the corpus is not shuffled when lookup tables are too large to broadcast. Texts are synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from neurotab.llm import key_filter, queries, row_positions
from neurotab.llm.lookups import left_join_results
from neurotab.llm.site_templates import extract_main_text
from neurotab.session import materialize
from neurotab.sources.tables import is_plain_parquet, read_table, write_table
from tests.llm.building import documents, make_sentence, measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("no_broadcasts")

BASE_TEXTS = [make_sentence(3000, i) for i in range(400)]
TEXTS = [
    *BASE_TEXTS,
    BASE_TEXTS[0],
    f"{BASE_TEXTS[1]} The end.",
    f"{make_sentence(50, -1)} Write to someone@mail.example today.",
]
CORPUS_BYTES = sum(map(len, TEXTS))


def test_stages_before_packing_shuffle_small_fraction_of_corpus(spark):
    stage_dfs = [materialize(documents(spark, TEXTS, partitions=8), "documents")]

    def run_stage(name, stage):
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], ""), name))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert (
            measure_shuffle_bytes(spark, partial(run_stage, name, stage))
            < CORPUS_BYTES / 8
        ), name
    redacted = {len(TEXTS) - 1: TEXTS[-1].replace("someone@mail.example", "[EMAIL]")}
    assert (
        dict(stage_dfs[-1].select("doc_id", "text").collect())
        == dict(enumerate(BASE_TEXTS)) | redacted
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: materialize(stage_dfs[0].repartition("doc_id"), "moved")
        )
        > CORPUS_BYTES * 0.9
    )


@pytest.mark.parametrize(
    ("report", "found"),
    [(queries.personal_data, "n_ip = 1"), (queries.license_scan, "dice = 1")],
)
def test_reports_do_not_shuffle_text_when_every_document_matches(
    spark, tmp_path, report, found
):
    texts = [f"{text}\nSee 10.0.0.1\nAll rights reserved." for text in BASE_TEXTS]
    write_table(
        documents(spark, texts, partitions=spark.sparkContext.defaultParallelism),
        str(tmp_path),
        "documents",
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: write_table(report(spark, str(tmp_path)), str(tmp_path), "report"),
    )
    assert shuffle_bytes < CORPUS_BYTES / 8
    assert read_table(spark, str(tmp_path), "report").filter(found).count() == len(
        texts
    )


def test_host_template_join_does_not_shuffle_pages(spark, tmp_path):
    page_exprs = (
        "doc_id AS page_id",
        "concat('//host', doc_id % 3) AS url",
        "concat('<p>Welcome!<div>', text) AS html",
    )
    pages_df = materialize(
        documents(spark, BASE_TEXTS).selectExpr(*page_exprs), "pages"
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: write_table(extract_main_text(pages_df), str(tmp_path), "stories"),
    )
    assert shuffle_bytes < CORPUS_BYTES / 8
    assert dict(
        read_table(spark, str(tmp_path), "stories")["page_id", "text"].collect()
    ) == dict(enumerate(BASE_TEXTS))


@pytest.mark.parametrize(
    "way", ["by position", "by filter", "by full filter", "unreadable folder"]
)
def test_every_lookup_strategy_matches_left_join(spark, tmp_path, monkeypatch, way):
    monkeypatch.setattr(row_positions, "BLOCK_BITS", 7)
    monkeypatch.setattr(row_positions, "FINDINGS_PER_SHARD", 9)
    if way == "by full filter":
        monkeypatch.setattr(key_filter, "MAX_BLOCKS", 1)
    if way == "unreadable folder":
        monkeypatch.setattr(
            row_positions.folders, "full_address", lambda *_: "unknown://store/folder"
        )
    source_df = spark.range(3000, numPartitions=3).selectExpr(
        "id AS no", "nullif(id % 2000, 7) AS key", "1 AS _metadata"
    )
    left_df = (
        write_table(source_df, str(tmp_path / "a b%20"), "rows")
        .filter("no % 11 > 0")
        .withColumn("_hash", F.lit(2))
    )
    lookup_df = spark.range(0, 2500, 7).selectExpr(
        "id", "array(named_struct('a', string(id)), NULL) AS found"
    )
    joined_df, result_col = left_join_results(
        left_df,
        F.col("key"),
        materialize(lookup_df, "findings"),
        built_in="filter" in way,
    )
    assert ("ArrowEvalPython" in joined_df._jdf.queryExecution().toString()) == (
        way == "by position"
    )
    expected_df = left_df.join(
        lookup_df.select(F.struct("*").alias(result_col)),
        F.col("key") == F.col(result_col)["id"],
        "left",
    )
    assert joined_df.columns == expected_df.columns and sorted(
        joined_df.collect()
    ) == sorted(expected_df.collect())


def test_is_plain_parquet_accepts_only_projected_and_filtered_scans(spark):
    parquet_df = materialize(spark.range(3), "numbers")
    assert is_plain_parquet(parquet_df.alias("n").filter("id > 0").selectExpr("id + 1"))
    unsupported_dfs = [
        spark.range(3),
        parquet_df.distinct(),
        parquet_df.limit(2),
        parquet_df.union(parquet_df),
        parquet_df.filter("rand() < 0.5"),
    ]
    assert not any(map(is_plain_parquet, unsupported_dfs))
