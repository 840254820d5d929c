"""Tests for transferring per-token values between tokenizers, checked against a plain Python reference."""

import math
from itertools import islice
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from neurotab.llm.queries import ALIGNED_TOKENIZERS
from neurotab.llm.token_alignment import align_tokens
from neurotab.llm.token_transfer import transfer_token_values
from neurotab.llm.vocabulary import tokenizer_file
from neurotab.session import materialize
from tests.llm.building import collect_by_id, documents, make_sentence

# Synthetic texts that cover every alignment group shape.
TEXTS = [
    None,
    "",
    "one two three",
    "naïve 😀 日本語  12345\n\n",
    "a" * 3000,
    make_sentence(20_000, 0),
    *[make_sentence(50, 1)] * 2,
]


@pytest.fixture(scope="module")
def aligned(spark):
    df = align_tokens(
        documents(spark, TEXTS, partitions=2), *map(tokenizer_file, ALIGNED_TOKENIZERS)
    )
    scores = F.expr(
        "transform(array_repeat(0, int(n_a)), (zero, at) -> -(at * 7 % 11))"
    )
    return materialize(df.withColumn("scores", scores), "aligned")


def expected_transfer(row, rule):
    scores, transferred = iter(row.scores), []
    for group in filter(None, row.groups.split(";")):
        n_a, n_b = (side.count(",") + 1 for side in group.split("|"))
        values_a = list(islice(scores, n_a))
        transferred += [
            {
                "split": sum(values_a) / n_b,
                "mean": fmean(values_a),
                "min": min(values_a),
                "max": max(values_a),
            }[rule]
        ] * n_b
    return transferred


@pytest.mark.parametrize("rule", ["split", "mean", "min", "max"])
def test_each_rule_matches_reference(aligned, rule):
    rows = transfer_token_values(aligned, "scores", rule).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert len(row.values_b) == row.n_b and row.values_b == expected_transfer(
            row, rule
        )
        assert rule != "split" or sum(row.values_b) == pytest.approx(sum(row.scores))


def test_handles_nulls_length_mismatches_and_column_name_conflicts(aligned):
    invalid_values_expr = "CASE doc_id WHEN 2 THEN array(1, null, 3) WHEN 3 THEN null WHEN 6 THEN array(1) ELSE scores END AS row"
    rows = collect_by_id(
        transfer_token_values(
            aligned.selectExpr(
                "*", invalid_values_expr, "0 AS values_b", "5 AS values"
            ),
            "row",
        )
    )
    assert rows[2].values_b == pytest.approx([1, math.nan, 3], nan_ok=True)
    assert (rows[0].values_b, rows[3].values_b, rows[6].values_b) == ([], None, None)
    assert (
        rows[7].values_b == expected_transfer(rows[7], "split")
        and rows[7]["values"] == 5
    )


def test_handles_empty_inputs_and_rejects_unknown_rule(aligned):
    assert transfer_token_values(aligned.limit(0), "scores").collect() == []
    assert [
        row.values_b
        for row in transfer_token_values(
            aligned.filter("n_a = 0"), "scores", "min"
        ).collect()
    ] == [[], []]
    with pytest.raises(ValueError, match="split, mean, min, max"):
        transfer_token_values(aligned, "scores", "median")
