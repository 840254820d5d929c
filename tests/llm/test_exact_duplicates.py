"""Tests that chunk fingerprints combine correctly and only equal texts (ignoring whitespace) are deduplicated."""

import hashlib
from collections import defaultdict

import duckdb
import pytest

from neurotab.llm import queries
from neurotab.llm.exact_duplicates import (
    FingerprintConfig,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tests.building import collect_tuples
from tests.comparing import assert_same_rows
from tests.llm.brute_force import words_of
from tests.llm.building import collect_by_id, documents, make_sentence


def expected_dedup_results(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups["".join(words_of(text))].append((-len(text or ""), i))
    return sorted(
        (i, min(group)[1], len(group), i == min(group)[1])
        for group in groups.values()
        for _, i in group
    )


def test_exact_duplicates_match_duckdb(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, data_dir).toArrow(), expected)


def test_exact_duplicates_match_python_reference(spark, data_dir, given_texts):
    ids = sorted(given_texts)
    rows = collect_by_id(queries.exact_duplicates(spark, data_dir))
    assert len(rows) == len(ids)
    for i, keep_idx, group_size, is_kept in expected_dedup_results(
        [given_texts[doc_id] for doc_id in ids]
    ):
        digest = hashlib.sha256(
            "".join(words_of(given_texts[ids[i]])).encode()
        ).hexdigest()
        assert tuple(rows[ids[i]]) == (
            ids[i],
            ids[keep_idx],
            group_size,
            is_kept,
            digest,
        )


@pytest.mark.parametrize("chunk_chars", [3, 64, 10_000])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_chars):
    texts = ["", "\0\0a", "😀" * 70 + " \n" * 70 + "é", make_sentence(200, 1)]
    config = FingerprintConfig(chunk_chars)
    rows = collect_by_id(
        compute_fingerprints(documents(spark, texts).toDF("doc", "text"), config), "doc"
    )
    for i, text in enumerate(texts):
        encoded = "".join(words_of(text)).encode()
        full_hash = sum(
            byte * pow(config.base, power, config.modulus)
            for power, byte in enumerate(reversed(encoded))
        )
        assert (rows[i].fingerprint, rows[i].n_bytes) == (
            full_hash % config.modulus,
            len(encoded),
        )


def test_handles_whitespace_ties_and_large_texts(spark, either_join):
    large_text = make_sentence(300_000, 2)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "a b",
        "ab",
        "a\tb",
        "A b",
        "a\u00a0b",
        "é 😀",
        "é😀  ",
    ]
    texts += [
        large_text,
        large_text.replace(" ", "  "),
        large_text[:-1] + "!",
        *["hot text"] * 300,
    ]
    marked_df = mark_exact_duplicates(documents(spark, texts))
    assert collect_tuples(marked_df.drop("text")) == expected_dedup_results(texts)


def test_fingerprint_collisions_are_resolved_by_text_comparison(spark):
    # With a base of 1, all anagrams collide.
    texts = [
        "aaaabcd",
        "aaaabdc",
        "aaaa bdc",
        "aaaa  bcd",
        "dcbaaaa",
        "dcb aaaa",
        "aaaacbd",
        "other",
    ]
    marked_df = mark_exact_duplicates(
        documents(spark, texts), FingerprintConfig(chunk_chars=3, base=1)
    )
    assert collect_tuples(marked_df.drop("text")) == expected_dedup_results(texts)


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (None, "b"),
        (7, "c"),
        (7, "c"),
        (7, "d"),
        (8, "d "),
        (9, None),
        (9, None),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "'mine' AS kept", "1 AS doc", "map(1, 2) AS _findings"
    )
    assert collect_tuples(
        mark_exact_duplicates(docs_df).select(
            "text", "doc_id", "keep_id", "group_size", "kept"
        )
    ) == [
        *[(None, 9, 9, 2, True)] * 2,
        ("a", None, 5, 2, False),
        ("a", 5, 5, 2, True),
        ("b", None, None, 1, True),
        *[("c", 7, 7, 2, True)] * 2,
        ("d", 7, 8, 2, False),
        ("d ", 8, 8, 2, True),
    ]
    expected = [(None, "b"), (5, "a"), (7, "c"), (8, "d "), (9, None)]
    assert collect_tuples(drop_exact_duplicates(docs_df), "doc_id") == [
        (*row, "mine", 1, {1: 2}) for row in expected
    ]
