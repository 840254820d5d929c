"""Tests for PII format validation, pattern bootstrapping and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from neurotab.llm import queries
from neurotab.llm.pattern_graph import BootstrapConfig, discover_instances
from neurotab.llm.personal_data import (
    PiiFormat,
    Seeds,
    find_personal_data,
    redact_personal_data,
)
from neurotab.sources.tables import create_small_df
from tests.building import collect_tuples
from tests.llm.brute_force import find_pii_spans, bootstrap_instance_confidences
from tests.llm.building import collect_by_id, documents, capture_physical_plans

NO_DISCOVERY = BootstrapConfig(iterations=0)
CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"0259 .-+@()_a😀é\n",
    "255",
    "256",
    "10.0.0.1",
    "x@y.z",
    CARD_NUMBER,
    "4111111111111112",
    "+1 (555) 010-0000",
]


def test_sample_documents_match_regex_reference_without_python_udfs(
    spark, data_dir, given_texts
):
    rows = {}
    plans = capture_physical_plans(
        spark,
        lambda: rows.update(collect_by_id(queries.personal_data(spark, data_dir))),
    )
    assert plans and not any(re.search("Python|Pandas|Arrow", plan) for plan in plans)
    assert rows.keys() == given_texts.keys()
    for doc_id, text in given_texts.items():
        row, spans = rows[doc_id], find_pii_spans(text)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == expected_spans
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        expected_key_spans = [
            f"key:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-fA-F]{40}", text)
        ]
        assert re.findall(r"key:\d+:\d+", row.spans) == expected_key_spans
    assert any(row.n_key for row in rows.values())


def test_random_texts_match_regex_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"{'0' * 30}1.2.3.4",
        f"{'9' * 30}.2.3.4",
    ]
    rows = collect_by_id(find_personal_data(documents(spark, texts), NO_DISCOVERY))
    for doc_id, text in enumerate(texts):
        assert [span[:3] for span in rows[doc_id].spans] == find_pii_spans(text), text


def test_long_runs_and_many_spans_do_not_overflow_stack_or_hang(spark):
    runs = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 250_000,
        "11 " * 200_000,
        "a." * 250_000,
        "+" * 500_000,
    ]
    texts = [*(f"{run}, x@y.zz" for run in runs), "é x@y.zz" * 30_000]
    rows = collect_by_id(redact_personal_data(documents(spark, texts), NO_DISCOVERY))
    assert all(
        rows[doc_id].text == text.replace("x@y.zz", "[EMAIL]")
        for doc_id, text in enumerate(texts)
    )


def test_confidence_propagates_one_hop_per_iteration(spark):
    seeds, first_hop, second_hop = (
        [f"{prefix}{i}" for i in range(count)]
        for prefix, count in [("s", 19), ("a", 5), ("b", 1)]
    )
    edges = [("near", seeds + first_hop), ("far", first_hop + second_hop)]
    edges += [("vague", seeds[:3] + list("uvwxyz")), ("rare", ["s0", "t"])]
    rows = [
        (pattern, instance, instance in seeds)
        for pattern, instances in edges
        for instance in instances
    ]
    rows += [("rare", "s0", True)] * 50
    occurrences_df = create_small_df(
        spark, rows, "pattern string, instance string, is_seed boolean"
    )
    expected_first_hop = [
        (instance, pytest.approx(19 / 24, abs=1e-5), "near") for instance in first_hop
    ]
    assert (
        collect_tuples(
            discover_instances(
                occurrences_df, BootstrapConfig(iterations=1, min_confidence=0.6)
            )
        )
        == expected_first_hop
    )
    two_hop_results = collect_by_id(
        discover_instances(
            occurrences_df, BootstrapConfig(iterations=2, min_confidence=0.6)
        ),
        "instance",
    )
    assert sorted(two_hop_results) == first_hop + second_hop
    assert tuple(two_hop_results["b0"]) == (
        "b0",
        pytest.approx(19 / 24 * 5 / 6, abs=1e-5),
        "far",
    )


def test_reliable_contexts_discover_unseen_identifiers(spark, either_join):
    seed_texts = [f"Please call me on +1 555 010 {i:04d} today." for i in range(20)]
    order_texts = [f"The order number is {i:07d} today." for i in range(20)]
    unseen_texts = [
        "Do call me on (555) 010-9999 or not.",
        "Dial (555) 010-9999, 😀 CALL ME ON desk_77123",
    ]
    clean_texts = [
        "Call me on Monday.",
        "Call me on 4111111111111112 later.",
        "Call me on 300.1.2.3 later.",
    ]
    rows = collect_by_id(
        redact_personal_data(
            documents(spark, unseen_texts + clean_texts + order_texts + seed_texts)
        )
    )
    assert [rows[doc_id].text for doc_id in range(len(rows))] == [
        "Do call me on [CONTEXTUAL] or not.",
        "Dial [CONTEXTUAL], 😀 CALL ME ON [CONTEXTUAL]",
        *clean_texts,
        *order_texts,
        *["Please call me on [PHONE] today."] * 20,
    ]


def test_redaction_handles_overlaps_null_ids_duplicates_and_column_collisions(spark):
    cases = [
        (None, None, None),
        (None, "x@y.zz", "[EMAIL]"),
        (1, "\ufeff😀 x@10.0.0.1\ufeff or 10.0.0.2", "\ufeff😀 [EMAIL]\ufeff or [IP]"),
        *[(2, f"{CARD_NUMBER}@y.zz!", "[CARD]!")] * 2,
        (2, "a@b.c_d@e.f", "[EMAIL][EMAIL]"),
    ]
    docs_df = documents(spark, [case[:2] for case in cases]).selectExpr(
        "*", "1 AS spans", "2 AS doc", "text AS before"
    )
    redacted_df = redact_personal_data(docs_df, NO_DISCOVERY)
    assert collect_tuples(redacted_df, "doc_id", "before") == [
        (doc_id, after, 1, 2, before) for doc_id, before, after in cases
    ]
    span_counts_df = find_personal_data(docs_df, NO_DISCOVERY).select(
        "doc_id", "text", "doc", F.size("spans")
    )
    assert collect_tuples(span_counts_df) == [
        (*case[:2], 2, count)
        for case, count in zip(cases, [0, 1, 3, 2, 2, 2], strict=True)
    ]


@pytest.mark.parametrize("seed", range(2))
def test_discovery_matches_brute_force_on_random_graphs(spark, seed):
    rng = random.Random(seed)
    config = BootstrapConfig(iterations=4, min_confidence=0.45, min_support=2)
    edges = {(f"p{rng.randrange(60)}", f"i{rng.randrange(150)}") for _ in range(400)}
    seeds = {f"i{i}" for i in range(45)}
    rows = [(*edge, edge[1] in seeds) for edge in edges] * 2
    discovered_df = discover_instances(
        create_small_df(
            spark, rows, "pattern string, instance string, is_seed boolean"
        ),
        config,
    )
    expected = bootstrap_instance_confidences(edges, seeds, config)
    assert (
        len(expected)
        > len(bootstrap_instance_confidences(edges, seeds, BootstrapConfig(1, 0.45, 2)))
        > 0
    )
    assert {
        instance: round(row.confidence * 10**6)
        for instance, row in collect_by_id(discovered_df, "instance").items()
    } == expected


def test_secret_keys_seed_discovery_of_other_key_formats(spark):
    digests = [hashlib.sha256(bytes([i])).hexdigest() for i in range(21)]
    seed_texts = [
        f"export API_SECRET='{digest}' # keep safe" for digest in digests[:20]
    ]
    clean_texts = [
        f"See commit {digests[20]}.",
        'slug: "a-long-title-about-the-summer-of-2020-in-rome"',
        f'n = "{"7" * 40}"',
    ]
    rows = collect_by_id(
        redact_personal_data(
            documents(
                spark, ["export API_SECRET='tk-77.a913' now", *clean_texts, *seed_texts]
            )
        )
    )
    assert [rows[doc_id].text for doc_id in range(len(rows))] == [
        "export API_SECRET='[CONTEXTUAL]' now",
        *clean_texts,
        *["export API_SECRET='[KEY]' # keep safe"] * 20,
    ]


def test_accepts_custom_formats_and_values_as_seeds(spark):
    known_values_df = create_small_df(
        spark,
        [*zip(f"C-{i:05d}" for i in range(9)), (None,), ("C-00000",)],
        "number string",
    )
    seeds = Seeds(
        [PiiFormat("badge", "BADGE-[A-Z]{4}", "BADGE", F.isnotnull)], known_values_df
    )
    texts = [
        "Wear BADGE-WXYZ, x@y.zz",
        "Aisle 123456",
        *(f"Our customer C-{i:05d} wrote." for i in range(10)),
    ]
    rows = collect_by_id(redact_personal_data(documents(spark, texts), seeds=seeds))
    expected = [
        "Wear [BADGE], x@y.zz",
        "Aisle 123456",
        *["Our customer [CONTEXTUAL] wrote."] * 10,
    ]
    assert [rows[doc_id].text for doc_id in range(len(rows))] == expected
