"""Merkle trees and proofs from the butterfly exchange match a level-by-level reference. All rows are synthetic."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from neurotab.llm import queries
from neurotab.llm.merkle import (
    DOCUMENT_FIELDS,
    TreeShape,
    build_manifest,
    compute_root_from_proof,
    is_manifest_complete,
    update_manifest,
    verify_copy,
)
from neurotab.session import materialize
from neurotab.sources.tables import read_table, create_small_df
from tests.building import collect_tuples
from tests.llm.building import collect_by_id

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_concat(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha256_concat(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, fanout):
    """Return the root hash and each leaf's proof: its left and right sibling hashes at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256_concat(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def expected_manifest(rows, fanout=16):
    """Map each (source, position) to its expected (doc_id, leaf, subroot, root, proof)."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree(list(map(leaf_of, by_source[source])), fanout)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return {
        (source, position): (
            row[0],
            leaf_of(row),
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for source, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs, strict=True
        )
        for position, row in enumerate(by_source[source])
    }


def assert_manifest(manifest_df, rows, fanout=16):
    actual = manifest_df.withColumn(
        "folded", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ).collect()
    assert len(actual) == len(rows) and all(row.folded == row.root for row in actual)
    assert expected_manifest(rows, fanout) == {
        (row.source, row.position): (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            list(map(tuple, row.proof)),
        )
        for row in actual
    }


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("shape", [TreeShape(2, 1), TreeShape(3, 2)])
def test_full_and_partial_trees_match_reference(spark, shape):
    sizes = [*range(1, 30), 81, 82, 244]
    rows = [
        (7 * i % 251, f"s{size}", "en", i, "text")
        for size in sizes
        for i in range(size)
    ]
    assert_manifest(
        build_manifest(create_small_df(spark, rows, SCHEMA), shape=shape),
        rows,
        shape.fanout,
    )


@pytest.mark.usefixtures("unmerged_partitions", "either_join")
def test_handles_skew_nulls_duplicates_large_texts_and_column_collisions(spark):
    rows = [(doc_id, "hot", "en", 1, "x") for doc_id in range(4097)] + [
        (5, "hot", "en", 1, "x")
    ] * 600
    rows += [
        (None,) * 5,
        (None, None, "", 0, ""),
        (-3, None, None, -1, "-"),
        (1, "", "é", 2, "😀" * 500_000),
    ]
    rows += [
        (2, source, None, None, text)
        for source in ("～", "😀", "Z", "a")
        for text in ("1:a", "b")
    ]
    docs_df = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS leaf", "2 AS tree", "3 AS row"
    )
    manifest_df = build_manifest(docs_df, carry=["leaf", "tree", "row"])
    assert manifest_df.columns == [
        "doc_id",
        "source",
        "tree",
        "row",
        "leaf",
        "position",
        "subroot",
        "root",
        "proof",
    ]
    assert_manifest(manifest_df, rows)


def test_single_leaf_is_root_and_empty_input_yields_empty_manifest(spark):
    row = (1, "web", "en", 2, "hi")
    (actual,) = build_manifest(create_small_df(spark, [row], SCHEMA)).collect()
    assert (actual.root, actual.proof) == (
        sha256_concat("1:1", "3:web", "2:en", "1:2", "2:hi"),
        [],
    )
    assert build_manifest(create_small_df(spark, [], SCHEMA)).collect() == []


def test_audit_fails_exactly_the_tampered_sample_documents(spark, data_dir):
    rows = pq.read_table(
        f"{data_dir}/documents.parquet", columns=list(DOCUMENT_FIELDS)
    ).to_pylist()
    rows = {row["doc_id"]: tuple(row.values()) for row in rows}
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "copy", F.expr("if(doc_id % 3 = 0, 'forged', text)")
    )
    audit_rows = collect_by_id(queries.audit_manifest(docs_df, "copy"))
    assert audit_rows.keys() == rows.keys()
    for doc_id, leaf, subroot, root, proof in expected_manifest(rows.values()).values():
        node = leaf if doc_id % 3 else leaf_of((*rows[doc_id][:-1], "forged"))
        for left, right in proof:
            node = sha256_concat(left, node, right)
        proof_hash = sha256_concat(*(left + right for left, right in proof))
        assert tuple(audit_rows[doc_id]) == (
            doc_id,
            leaf,
            subroot,
            root,
            proof_hash,
            node,
            doc_id % 3 > 0,
        )


def test_verify_copy_trusts_only_the_root_hash(spark):
    def make_row(doc_id, text="text"):
        return doc_id, f"source {(doc_id or 0) % 2}", None, 4, text

    manifest_df = build_manifest(
        create_small_df(spark, map(make_row, [None, 1, 2, 3, 4, 4, 5]), SCHEMA)
    )
    copy_df = create_small_df(
        spark,
        [
            make_row(None),
            make_row(1),
            make_row(2, None),
            make_row(4),
            make_row(5, "forged"),
            make_row(6),
        ],
        SCHEMA,
    )
    # Simulate an attacker who also rewrites the tampered row's leaf hash in the manifest.
    tampered_manifest_df = manifest_df.withColumn(
        "leaf", F.expr(f"if(doc_id <=> 5, '{leaf_of(make_row(5, 'forged'))}', leaf)")
    )
    assert collect_tuples(
        verify_copy(
            copy_df.selectExpr("*", "1 AS leaf", "2 AS status"),
            tampered_manifest_df,
            manifest_df.first().root,
        )
    ) == [
        (None, 1, 0, 0, "intact"),
        (1, 1, 0, 0, "intact"),
        (2, 0, 1, 1, "changed"),
        (3, 0, 0, 1, "missing"),
        (4, 1, 0, 1, "missing"),
        (5, 0, 1, 0, "unlisted"),
        (6, 0, 1, 0, "unlisted"),
    ]
    assert verify_copy(copy_df.limit(0), manifest_df.limit(0), "").collect() == []


@pytest.mark.usefixtures("either_join")
def test_updated_manifest_matches_full_rebuild(spark):
    rows = [(doc_id, f"s{doc_id % 3}", "en", 3, "old") for doc_id in range(300)] + [
        (7, "s1", "en", 3, "old")
    ] * 20
    rows += [(None, None, None, None, None), (500, "closed", "en", 3, "old")]
    upserts = [
        (7, "moved", "en", 3, "new"),
        (8, "s2", None, 0, None),
        *[(900, None, "en", 3, "new")] * 2,
    ]
    deleted_ids = [None, 8, 9, 9, 500, 12345]
    manifest_df = materialize(
        build_manifest(create_small_df(spark, rows, SCHEMA), carry=["lang"]), "manifest"
    )
    deleted_ids_df = create_small_df(spark, zip(deleted_ids), "doc_id long")
    updated_df = update_manifest(
        manifest_df,
        create_small_df(spark, upserts, SCHEMA).selectExpr("*", "1 AS leaf"),
        deleted_ids_df,
    )
    assert updated_df.columns == manifest_df.columns
    assert_manifest(
        updated_df, [row for row in rows if row[0] not in (7, *deleted_ids)] + upserts
    )


def test_completeness_check_rejects_missing_or_extra_leaves(spark):
    rows = [(doc_id, f"s{doc_id % 2}", "en", 4, "text") for doc_id in range(40)]
    manifest_df = materialize(
        build_manifest(create_small_df(spark, rows, SCHEMA)), "manifest"
    )
    root = manifest_df.first().root
    assert is_manifest_complete(manifest_df, root)
    assert not is_manifest_complete(manifest_df.filter("doc_id != 39"), root)
    assert not is_manifest_complete(
        manifest_df.union(manifest_df.filter("doc_id = 39")), root
    )
    assert is_manifest_complete(manifest_df.limit(0), None)
