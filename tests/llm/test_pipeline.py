"""Tests for the corpus pipeline stages and for all reports on empty tables. Email addresses are synthetic."""

from collections import Counter, defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from neurotab.llm import queries
from neurotab.llm.vocabulary import unpack_ids
from neurotab.session import materialize
from neurotab.sources.tables import create_small_df
from tests.llm.building import make_sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
REPORTS = [
    queries.personal_data,
    queries.license_scan,
    queries.quality_rules,
    queries.bpe_round_trip,
    queries.main_text,
    queries.packed_sequences,
    queries.near_duplicates,
    queries.quality_scores,
    queries.exact_duplicates,
    queries.chat_round_trip,
    queries.language_predictions,
    queries.token_alignment,
    corpus_pipeline.run,
]
FIRST, SECOND, THIRD = (make_sentence(80, seed) for seed in range(3))
TEXTS = {
    1: None,
    2: " | ".join(FIRST.split()),
    3: f"Home | News | Sport\n{FIRST}",
    4: FIRST.replace(" ", "  ", 1),
    5: SECOND,
    6: f"{SECOND} The end.",
    7: f"{THIRD} Write to someone@mail.example today.",
}
EXPECTED_RETAINED_TEXTS = {
    4: TEXTS[4],
    5: SECOND,
    7: f"{THIRD} Write to [EMAIL] today.",
}
EDGE_CASE_ROWS = [
    (1, make_sentence(170_000, 3)),
    (2, FIRST),
    (2, FIRST),
    (None, SECOND),
    (3, None),
    (4, ""),
]
CONFLICTING_COLUMNS = [
    "kept",
    "spans",
    "id",
    "doc",
    "row",
    "token_ids",
    "length",
    "_findings",
    "_key",
]


def edge_case_documents(spark):
    docs = create_small_df(
        spark, [(*row, None, None, len(row[1] or "")) for row in EDGE_CASE_ROWS], SCHEMA
    )
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


@pytest.fixture(scope="module")
def empty_dir(small_data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "conversations"):
        pq.write_table(
            pq.read_schema(f"{small_data_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_transforms_rows_and_preserves_schema(spark):
    rows = [(doc_id, text, None, "web", None) for doc_id, text in TEXTS.items()] * 2
    docs = input_df = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "'mine' AS kept", "'mine' AS spans"
    )
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [
        sorted([3, 4, 5, 6, 7] * 2),
        [4, 5, 6, 7],
        [4, 5, 7],
        [4, 5, 7],
    ]
    expected = [
        (doc_id, text, None, "web", len(text), "mine", "mine")
        for doc_id, text in EXPECTED_RETAINED_TEXTS.items()
    ]
    assert sorted(docs.collect()) == expected


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.apply_quality_rules, [0, 1, 2, 3]),
        (corpus_pipeline.remove_exact_copies, [0, 1, 3, 4]),
        (corpus_pipeline.remove_near_copies, range(6)),
        (corpus_pipeline.mask_personal_data, range(6)),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, stage, kept):
    result_df = stage(spark, edge_case_documents(spark), "")
    expected = Counter(
        (
            *EDGE_CASE_ROWS[i],
            None,
            None,
            len(EDGE_CASE_ROWS[i][1] or ""),
            *CONFLICTING_COLUMNS,
        )
        for i in kept
    )
    assert Counter(map(tuple, result_df.collect())) == expected


def test_packing_handles_edge_case_rows(spark, tokenizer):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    packed_df = corpus_pipeline.pack_sequences(spark, edge_case_documents(spark), "")
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == expected


def test_run_resumes_after_failure_and_rejects_changed_input(
    spark, tmp_path, monkeypatch
):
    docs = create_small_df(
        spark, [(doc_id, text, "en", None, 0) for doc_id, text in TEXTS.items()], SCHEMA
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    started_stages = []
    output_path = str(tmp_path / "sequences")

    def run_tracked_stage(name, stage, *args):
        started_stages.append(name)
        if started_stages.count("personal_data") == 1:
            return args[1].withColumn("text", F.raise_error("stopped").cast("string"))
        return stage(*args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(n, partial(run_tracked_stage, n, f)) for n, f in corpus_pipeline.STAGES],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output_path)
    assert {
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path), output_path).collect()
    } == set(EXPECTED_RETAINED_TEXTS)
    assert corpus_pipeline.run(spark, str(tmp_path), output_path).count()
    assert started_stages == [
        "quality_rules",
        "exact_dedup",
        "near_dedup",
        "personal_data",
        "personal_data",
        "packing",
    ]

    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "documents.parquet"))
    docs.write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, str(tmp_path), output_path)


def test_cli_writes_retained_documents_as_sequences(spark, tmp_path, tokenizer):
    rows = [(doc_id, text, "en", None, 0) for doc_id, text in TEXTS.items()]
    create_small_df(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    token_ids = defaultdict(list)
    for row in (
        spark.read.parquet(str(tmp_path / "sequences")).orderBy("start").collect()
    ):
        token_ids[row.doc_id] += unpack_ids(row.token_ids).tolist()
    assert token_ids == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in EXPECTED_RETAINED_TEXTS.items()
    }


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_produce_empty_reports(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []
