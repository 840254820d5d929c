"""Tests for line-level quality rules and the conditional random field that scores lines. Low-quality texts are synthetic."""

import math
import zlib
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from neurotab.llm import line_chain, queries
from neurotab.llm.quality_model import (
    NEIGHBOUR_SCALE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from neurotab.llm.quality_rules import QualityRules, clean_lines, filter_clean_documents
from neurotab.sources.tables import read_table, create_small_df, write_table
from tests.llm import brute_force
from tests.llm.building import collect_by_id, documents, make_sentence, words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
RULES = ("navigation_lines", "boilerplate_lines", "punctuation_lines", "noise_lines")


def get_metrics(row):
    return tuple(row[name] for name in METRIC_COLUMNS)


def test_corpus_metrics_match_reference_and_rules_agree_with_labels(
    spark, data_dir, given_texts, given_quality
):
    rows = collect_by_id(queries.quality_rules(spark, data_dir))
    assert {doc_id: get_metrics(row) for doc_id, row in rows.items()} == {
        doc_id: brute_force.word_measures(text) for doc_id, text in given_texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows.values())
    assert all(
        row.kept == brute_force.passes_line_rules(given_texts[doc_id], QualityRules())
        for doc_id, row in rows.items()
    )
    for label in (0, 1):
        kept_flags = [
            rows[doc_id].kept
            for doc_id, quality in given_quality.items()
            if quality == label and not rows[doc_id].base_failed
        ]
        assert np.mean(kept_flags) == pytest.approx(label, abs=0.02 if label else 0.1)


def test_edge_case_metrics_match_reference(spark):
    texts = [
        None,
        "",
        " \n\t\n",
        "one",
        "a b c d e",
        "a b c d e",
        " a a a a a a ",
        "a b c\nd e x a b\vc d\fe",
        "x\n\nx\n \nx \n \n\nx\r\nx",
        "no\u00a0break\x1c 😀#*$%&|<>é\0",
        "x" * 3_000_000,
        "\n".join(words(50_000, 1) * 2),
    ]
    rows = collect_by_id(clean_lines(documents(spark, texts, partitions=1)))
    assert [get_metrics(rows[doc_id]) for doc_id in range(len(texts))] == list(
        map(brute_force.word_measures, texts)
    )
    assert not any(row.kept for row in rows.values())


def test_each_rule_removes_only_matching_lines(spark):
    bad_lines = {
        "Home | News | Sport | Contact": "navigation_lines",
        "« Back to top »": "navigation_lines",
        "This site uses cookies.": "boilerplate_lines",
        "posted by someone": "punctuation_lines",
        "Buy!! now!! or regret it.": "punctuation_lines",
        "win$$$ big### today.": "punctuation_lines",
        "THIS IS VERY LOUD INDEED.": "noise_lines",
        "spam spam spam spam and eggs.": "noise_lines",
    }
    good_lines = [
        make_sentence(40, 1),
        "",
        'She said: "It costs $5 at R&D."',
        "Ask NASA.",
        " ".join(words(12, 2)),
        "是的。",
    ]
    texts = ["\n".join([good_lines[0], line, *good_lines[1:]]) for line in bad_lines]
    rows = collect_by_id(clean_lines(documents(spark, texts)))
    for doc_id, (line, rule) in enumerate(bad_lines.items()):
        assert [rows[doc_id][name] for name in RULES] == [
            int(name == rule) for name in RULES
        ], line
        assert (rows[doc_id].clean_text, rows[doc_id].lost_chars) == (
            "\n".join(good_lines),
            len(line.replace(" ", "")),
        )
        assert rows[doc_id].kept


def test_max_lost_percent_is_inclusive(spark):
    prose = " ".join(letter * 7 for letter in "abcdefghi") + " jjjjjj."
    docs = documents(spark, [f"{prose}\n{'x' * 30}", f"{prose}\n{'x' * 31}"])
    assert [
        row.kept for _, row in sorted(collect_by_id(clean_lines(docs)).items())
    ] == [True, False]
    assert filter_clean_documents(docs, QualityRules(max_lost_percent=31)).count() == 2


def test_filtering_preserves_other_columns(spark):
    prose = make_sentence(30, 3)
    docs = documents(
        spark, [(None, f"{prose}\nMenu"), (None, f"{prose}\nMenu"), (2, "short")]
    )
    docs = docs.selectExpr("'mine' AS kept", "*", "7 AS clean_text", "8 AS row")
    filtered_df = filter_clean_documents(docs)
    assert filtered_df.columns == docs.columns
    assert list(map(tuple, filtered_df.collect())) == [("mine", None, prose, 7, 8)] * 2
    cleaned_df = (
        clean_lines(docs)
        .select("doc_id", "row", "kept", "clean_text")
        .orderBy("doc_id")
    )
    assert list(map(tuple, cleaned_df.collect())) == [
        *[(None, 8, True, prose)] * 2,
        (2, 8, False, ""),
    ]


def random_chains(lengths, seed=0):
    rng = np.random.default_rng(seed)
    weights = np.concatenate(
        [rng.dirichlet(np.ones(length)) for length in lengths if length]
    )
    bounds = np.cumsum([0, *lengths])
    return line_chain.ChainBatch(
        rng.normal(size=(bounds[-1], 3)), weights, bounds, bounds
    ), rng.normal(size=4)


@pytest.mark.parametrize("seed", range(4))
def test_marginals_match_brute_force_enumeration(seed):
    chains, parameters = random_chains([1, 0, 7, 2, 5], seed)
    expected = []
    for start, end in pairwise(chains.bounds):
        labellings = np.array(list(product([0, 1], repeat=end - start)))
        n_equal_pairs = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        potentials = np.exp(
            labellings @ chains.features[start:end] @ parameters[:-1]
            + parameters[-1] * n_equal_pairs
        )
        expected.extend(potentials @ labellings / potentials.sum())
    posterior = line_chain.forward_backward(chains, parameters)
    np.testing.assert_allclose(posterior.good, expected)
    np.testing.assert_allclose(posterior.scores[2], chains.weights[1:8] @ expected[1:8])


def test_corpus_scores_match_brute_force_reference(spark, given_texts):
    parameters = np.random.default_rng(0).normal(size=3 * 13 + 1)
    texts = [
        text for text in given_texts.values() if text.strip() and text.count("\n") < 10
    ]
    rows = collect_by_id(
        score_quality(documents(spark, texts), QualityModel(parameters.tolist()))
    )
    assert len(texts) > len(given_texts) / 2
    for doc_id, text in enumerate(texts):
        char_counts, features = map(
            np.array, zip(*brute_force.line_features(text), strict=True)
        )
        neighbour_features = NEIGHBOUR_SCALE * np.pad(features, [(1, 1), (0, 0)])
        unary_scores = (
            np.hstack([features, neighbour_features[:-2], neighbour_features[2:]])
            @ parameters[:-1]
        )
        labellings = np.array(list(product([0, 1], repeat=len(features))))
        potentials = np.exp(
            labellings @ unary_scores
            + parameters[-1] * (np.diff(labellings) == 0).sum(axis=1)
        )
        assert rows[doc_id].score == pytest.approx(
            np.average(potentials @ labellings / potentials.sum(), weights=char_counts)
        )


def test_gradients_match_finite_differences():
    chains, parameters = random_chains([1, 6, 3])
    posterior = line_chain.forward_backward(chains, parameters)
    gradients = [
        *(chains.totals(posterior.by_field * feature) for feature in chains.features.T),
        posterior.by_coupling,
    ]
    for gradient, step in zip(gradients, 1e-6 * np.eye(4), strict=True):
        scores_plus, scores_minus = (
            line_chain.forward_backward(chains, parameters + sign * step).scores
            for sign in (1, -1)
        )
        np.testing.assert_allclose(
            gradient, (scores_plus - scores_minus) / 2e-6, atol=1e-8
        )


def test_held_out_documents_are_classified_accurately(
    spark, data_dir, given_texts, given_quality
):
    rows = collect_by_id(queries.quality_scores(spark, data_dir))
    assert rows.keys() == given_texts.keys()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    for label in (0, 1):
        predicted = [
            rows[doc_id].predicted
            for doc_id, quality in given_quality.items()
            if quality == label and rows[doc_id].held_out
        ]
        assert np.mean(predicted) == pytest.approx(label, abs=0.1)


def test_held_out_labels_do_not_leak_into_scores(spark, small_data_dir, tmp_path):
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    write_table(
        read_table(spark, small_data_dir, "labels").withColumn(
            "quality", flipped_quality
        ),
        str(tmp_path),
        "labels",
    )
    write_table(
        read_table(spark, small_data_dir, "documents"), str(tmp_path), "documents"
    )
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == collect_by_id(
        queries.quality_scores(spark, small_data_dir)
    )


def test_long_chain_marginals_match_sequential_message_passing():
    chains, parameters = random_chains([200_000])
    unary_scores = (chains.features @ parameters[:-1]).tolist()
    coupling = math.tanh(parameters[-1] / 2)

    def compute_messages(scores):
        messages = accumulate(
            scores,
            lambda message, score: 2
            * math.atanh(coupling * math.tanh((message + score) / 2)),
            initial=0,
        )
        return np.fromiter(messages, float, len(scores))

    log_odds = (
        compute_messages(unary_scores)
        + unary_scores
        + compute_messages(unary_scores[::-1])[::-1]
    )
    np.testing.assert_allclose(
        line_chain.marginals(chains, parameters),
        1 / (1 + np.exp(-log_odds)),
        atol=1e-12,
    )


def test_fit_raises_on_non_convergence():
    with pytest.raises(RuntimeError, match="did not converge"):
        line_chain.fit(
            random_chains([3, 4, 2])[0], np.array([1, 0, 1]), penalty=0.05, max_steps=1
        )


@pytest.fixture(scope="module")
def training(spark):
    good_texts = [
        "\n".join(
            make_sentence(5 + (i + line) % 30, 10 * i + line)
            for line in range(1 + i % 4)
        )
        for i in range(80)
    ]
    texts = [
        text if i % 3 else f"{text.replace(' ', ' | ')}\n{make_sentence(4, i)}"
        for i, text in enumerate(good_texts)
    ]
    labels = [
        *((i, int(i % 3 > 0)) for i in range(80)),
        (None, 1),
        (80, None),
        (81, 0),
        (999, 1),
    ]
    docs = documents(
        spark, [*texts, "unlabelled", None, (None, "no id"), (0, texts[0])]
    )
    return docs, create_small_df(spark, labels, "doc_id long, quality int")


def test_lines_are_classified_and_weighted_by_length(spark, training):
    junk = " | ".join(words(12, 1))
    prose = make_sentence(60, 2)
    texts = [
        f"{junk}\n\n{prose}\n{make_sentence(40, 3)}",
        junk,
        prose,
        prose,
        None,
        " \n",
        "word\n" * 20_000,
    ]
    docs = documents(spark, texts).withColumn("score", F.lit("replaced"))
    rows = collect_by_id(score_quality(docs, fit_quality_model(*training)))
    assert [probability > 0.5 for probability in rows[0].line_scores] == [
        False,
        True,
        True,
    ]
    lengths = [len("".join(line.split())) for line in texts[0].split("\n") if line]
    assert rows[0].score == pytest.approx(
        np.average(rows[0].line_scores, weights=lengths)
    )
    assert [rows[doc_id].predicted for doc_id in range(6)] == [1, 0, 1, 1, 0, 0]
    assert rows[2].score == rows[3].score and rows[4].score == rows[5].score == 0
    assert len(rows[6].line_scores) == 20_000 and 0 <= rows[6].score <= 1


def test_fit_is_independent_of_partitioning_and_respects_sample_limits(training):
    docs, labels = training
    sampled_model = fit_quality_model(docs, labels, max_documents=30)
    assert sampled_model == fit_quality_model(
        docs.repartition(7), labels.repartition(2), max_documents=30
    )
    assert sampled_model != fit_quality_model(docs, labels)
    assert not any(fit_quality_model(docs, labels, max_lines=0).parameters)
