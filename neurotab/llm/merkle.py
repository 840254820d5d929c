"""Merkle manifests for datasets: one root hash that commits to every row, and an inclusion proof per row.

Each source has a tree over its rows, and a top-level tree combines the sources. A tree is split into aligned
*partitions* of `fanout ** local_levels` leaves, which hash their own subtrees. The upper levels are computed by a
butterfly all-reduce: in round r, partitions whose indices differ only in digit r exchange their current nodes, and each
continues with the combined hash. Ancestors are therefore hashed redundantly, but every partition has all the siblings
on its path by the time it reaches the root. No top-down pass is needed, and no group has more than `fanout` members.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.llm.lookups import join_lookup, materialize_compacted
from neurotab.session import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_TYPE = "array<struct<before: string, after: string>>"
MANIFEST_COLUMNS = ("leaf", "position", "subroot", "root", "proof")


@dataclass(frozen=True)
class TreeShape:
    """Tree layout. A node has up to `fanout` children; `local_levels` sets the partition size and never affects a hash."""

    fanout: int = 16
    local_levels: int = 2

    def __post_init__(self):
        if self.fanout < 2 or self.local_levels < 1:
            raise ValueError(
                "A node has room for at least two children, and a partition hashes at least one level."
            )


def leaf_hash(fields: Sequence[Column]) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as "<byte length>:<value>", or as "-" if null."""
    values = (field.cast("string") for field in fields)
    return _digest(
        *(
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape = TreeShape(),
    carry: Sequence[str] = (),
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return each row's id, source and `carry` columns, with its `leaf`, `position`, `subroot`, `root` and `proof`.

    Leaves are sorted by id within each source. Each group of `fanout` consecutive nodes (the last may be smaller) is
    replaced by the hash of their concatenated hex digests until only the `subroot` remains. The subroots, sorted by
    source, are reduced to the `root` in the same way. A `proof` lists the siblings `before` and `after` the row's node
    at each level. Texts are hashed map-side, so only hashes are shuffled.

    Null and empty fields hash differently. The null source sorts first, as do null ids within a source. Rows that share
    an id are ordered by leaf hash, and each duplicate row gets its own leaf. An empty input yields no rows and no root.
    """
    passthrough_cols = [
        name
        for name in dict.fromkeys([doc_id, source, *carry])
        if name.lower() not in MANIFEST_COLUMNS
    ]
    return _build_manifest_from_leaves(
        _hash_rows(docs, fields, passthrough_cols), shape, doc_id, source
    )


def update_manifest(
    manifest: DataFrame,
    upserts: DataFrame,
    deleted_ids: DataFrame | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape = TreeShape(),
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Apply upserts and deletes to a manifest. Only `upserts` are hashed; other rows reuse their stored leaf hashes.

    Removes every row whose id is in `upserts` or `deleted_ids`, then inserts all rows of `upserts`, including
    duplicates. Id matching is null-safe, and deleting an unknown id is a no-op. Given the same `fields` and `shape` as
    the previous version, the result equals `build_manifest` on the new dataset.
    """
    passthrough_cols = [
        name for name in manifest.columns if name.lower() not in MANIFEST_COLUMNS
    ]
    incoming = materialize_compacted(
        _hash_rows(upserts, fields, passthrough_cols), "merkle-upserts"
    )
    stale_ids = incoming.select(named(doc_id))
    stale_ids = (
        (
            stale_ids
            if deleted_ids is None
            else stale_ids.union(deleted_ids.select(named(doc_id)))
        )
        .toDF("id")
        .distinct()
    )
    stale_ids = materialize_compacted(
        stale_ids.select(F.struct("id").alias("key"), F.lit(True).alias("is_gone")),
        "merkle-gone",
    )
    key = F.struct(named(doc_id).alias("id")).alias("key")
    row = F.struct(*map(named, incoming.columns)).alias("row")
    unchanged = join_lookup(
        manifest.select(key, row, "position"), stale_ids, ["key"], "position", "left"
    ).filter("is_gone IS NULL")
    return _build_manifest_from_leaves(
        unchanged.select("row.*").union(incoming), shape, doc_id, source
    )


def is_manifest_complete(
    manifest: DataFrame,
    root: str | None,
    shape: TreeShape = TreeShape(),
    doc_id: str = "doc_id",
    source: str = "source",
) -> bool:
    """Return whether the manifest's leaves reproduce `root` (None if empty), meaning that none were added or removed.

    Stored proofs, positions and roots are not trusted. An internal node could be passed off as a leaf, so a copy is
    complete only if `verify_copy` also finds every listed leaf among its rows.
    """
    rebuilt = _build_manifest_from_leaves(
        manifest.select(named(doc_id), named(source), "leaf"), shape, doc_id, source
    )
    return next((row.root for row in rebuilt.select("root").take(1)), None) == root


def verify_copy(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Reconcile a copy of a dataset with its manifest, trusting only the entries whose proofs verify against `root`.

    For each id, including null, returns the number of rows in both (`n_intact`), only in the copy (`n_unlisted`) and
    only in the manifest (`n_missing`). `status` is "changed" if there are both unlisted and missing rows, and otherwise
    "unlisted", "missing" or "intact". Duplicate rows must occur as many times as they are listed. Only hashes are
    shuffled, after partial aggregation.

    Proofs establish inclusion, so any subset of a dataset can be verified against the matching subset of the manifest.
    To detect rows removed from both, also call `is_manifest_complete`.
    """
    actual = docs.select(
        named(doc_id), leaf_hash([named(name) for name in fields]), F.lit(1), F.lit(0)
    )
    verified = manifest.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
    )
    combined = actual.union(
        verified.select(named(doc_id), "leaf", F.lit(0), F.lit(1))
    ).toDF("id", "leaf", "found", "listed")
    counts_by_leaf = combined.groupBy("id", "leaf").agg(
        F.sum("found").alias("found"), F.sum("listed").alias("listed")
    )
    counts_by_id = counts_by_leaf.groupBy(F.col("id").alias(doc_id)).agg(
        F.expr("sum(least(found, listed)) AS n_intact"),
        F.expr("sum(greatest(found - listed, 0)) AS n_unlisted"),
        F.expr("sum(greatest(listed - found, 0)) AS n_missing"),
    )
    has_unlisted = F.col("n_unlisted") > 0
    has_missing = F.col("n_missing") > 0
    status = (
        F.when(has_unlisted & has_missing, "changed")
        .when(has_unlisted, "unlisted")
        .when(has_missing, "missing")
    )
    return counts_by_id.withColumn("status", status.otherwise("intact"))


def _digest(*columns: Column) -> Column:
    return F.sha2(F.concat(*columns), 256)


def _hash_rows(
    docs: DataFrame, fields: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    return docs.select(
        *map(named, passthrough_cols),
        leaf_hash([named(name) for name in fields]).alias("leaf"),
    )


def _build_manifest_from_leaves(
    hashed: DataFrame, shape: TreeShape, doc_id: str, source: str
) -> DataFrame:
    """Build a manifest from rows whose last column is their `leaf` hash."""
    # Wrap the source in a struct to make the join key null-safe.
    leaves = hashed.select(
        F.struct(named(source).alias("source")).alias("tree"),
        named(doc_id).alias("key"),
        "leaf",
        F.struct(*map(named, hashed.columns[:-1])).alias("row"),
    )
    partitions = _build_partition_subtrees(leaves, shape)
    source_paths = _butterfly_reduce(partitions, shape.fanout)

    subroots = source_paths.filter("part = 0").selectExpr(
        "0 AS tree", "tree AS key", "node AS leaf", "tree AS row"
    )
    top_partitions = _build_partition_subtrees(subroots, shape)
    top_proofs = _build_leaf_proofs(
        top_partitions, _butterfly_reduce(top_partitions, shape.fanout), shape
    )
    top_proofs = materialize_compacted(
        top_proofs.selectExpr("row AS tree", "node AS root", "proof AS above"),
        "merkle-sources",
    )

    paths = (
        join_lookup(source_paths, top_proofs, ["tree"], "part")
        .withColumn("path", F.concat("path", "above"))
        .drop("above")
    )
    return (
        _build_leaf_proofs(partitions, paths, shape)
        .withColumnRenamed("node", "subroot")
        .select("row.*", *MANIFEST_COLUMNS)
    )


def _build_proof_step(siblings: Column, index: Column) -> Column:
    """Build the proof step for the node at the zero-based `index` in `siblings`."""
    before = F.slice(siblings, 1, index)
    after = F.slice(siblings, index + 2, F.size(siblings))
    return F.struct(
        F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")
    )


def _assign_leaf_positions(leaves: DataFrame) -> DataFrame:
    """Add each leaf's `position` in its tree and the `tree_size`, numbering large trees in balanced range partitions."""
    sort_cols = ["tree", "key", "leaf", "copy"]
    # Range partitioning samples its input: materialize before it to hash only once, and after it to pin the boundaries.
    hashed = materialize(
        leaves.withColumn("copy", F.monotonically_increasing_id()), "merkle-leaves"
    )
    partitioned = materialize(
        hashed.repartitionByRange(*sort_cols).withColumn(
            "range", F.spark_partition_id()
        ),
        "merkle-ranges",
    )

    tree_window = Window.partitionBy("tree")
    range_window = Window.partitionBy("range", "tree")
    offset = F.sum("count").over(tree_window.orderBy("range")) - F.col("count")
    totals = {"earlier": offset, "total": F.sum("count").over(tree_window)}
    # Only the first and last trees of a range can span other ranges, so this has at most two rows per range.
    range_offsets = (
        partitioned.groupBy("range", "tree")
        .count()
        .withColumns(totals)
        .filter("count < total")
    )
    return partitioned.join(
        F.broadcast(range_offsets), ["range", "tree"], "left"
    ).withColumns(
        {
            "position": F.coalesce("earlier", F.lit(0))
            + F.row_number().over(range_window.orderBy(*sort_cols))
            - 1,
            "tree_size": F.coalesce("total", F.count("*").over(range_window)),
        }
    )


def _build_partition_subtrees(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per `tree` and `part`, with `n_parts`, its `rows`, and its subtree's `levels` and root `node`."""
    fanout = shape.fanout
    partition_size = shape.fanout**shape.local_levels

    def compute_parents(nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
        return F.transform(
            starts,
            lambda start: _digest(F.array_join(F.slice(nodes, start, fanout), "")),
        )

    def add_level(levels: Column, _: Column) -> Column:
        top_level = F.element_at(levels, -1)
        is_root = (F.size(top_level) == 1) & (F.col("n_parts") == 1)
        return F.when(is_root, levels).otherwise(
            F.array_append(levels, compute_parents(top_level))
        )

    initial_levels = F.array("members.leaf").cast("array<array<string>>")
    levels = F.aggregate(
        F.sequence(F.lit(1), F.lit(shape.local_levels)), initial_levels, add_level
    )
    partitions = (
        _assign_leaf_positions(leaves)
        .groupBy(
            "tree",
            F.expr(f"position DIV {partition_size} AS part"),
            F.expr(f"(tree_size - 1) DIV {partition_size} + 1 AS n_parts"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "leaf", "row"))).alias(
                "members"
            )
        )
        .select(
            "tree",
            "part",
            "n_parts",
            F.col("members.row").alias("rows"),
            levels.alias("levels"),
        )
    )
    return materialize(
        partitions.withColumn("node", F.element_at("levels", -1)[0]),
        "merkle-partitions",
    )


def _butterfly_reduce(partitions: DataFrame, fanout: int) -> DataFrame:
    """For each `tree` and `part`, return the tree's root as `node` and the proof `path` from the subtree to that root."""
    state = partitions.select(
        "tree", "part", "n_parts", "node", F.array().cast(PROOF_TYPE).alias("path")
    )
    max_parts = partitions.agg(F.max("n_parts")).first()[0] or 1
    if max_parts == 1:
        return state.drop("n_parts")
    active, stride = state.filter("n_parts > 1"), 1
    while stride < max_parts:
        active = _run_exchange_round(active, stride, fanout)
        stride = stride * fanout
    return materialize_compacted(
        state.filter("n_parts = 1").union(active).drop("n_parts"), "merkle-paths"
    )


def _run_exchange_round(state: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one butterfly round: partitions `stride` apart under the same ancestor exchange their nodes and hash them.

    The last subtree of a tree may lack partitions that others will need as exchange partners. Unless this is the final
    round, each group pads its empty slots with placeholder rows that carry its node and no path.
    """
    first_part = F.expr(f"part - part DIV {stride}L % {fanout} * {stride}L AS first")
    members = F.sort_array(F.collect_list(F.struct("part", "node", "path"))).alias(
        "members"
    )
    siblings = F.col("members.node")
    paths = F.col("members.path")
    is_done = F.col("n_parts") <= stride

    def build_member(slot: Column) -> Column:
        path = F.when(is_done, paths[0]).otherwise(
            F.concat(F.get(paths, slot), F.array(_build_proof_step(siblings, slot)))
        )
        return F.struct(
            (F.col("first") + slot.cast("long") * stride).alias("part"),
            path.alias("path"),
        )

    slots = F.sequence(
        F.lit(0),
        F.when(F.col("n_parts") > stride * fanout, fanout).otherwise(F.size(siblings))
        - 1,
    )
    return (
        state.groupBy("tree", "n_parts", first_part)
        .agg(members)
        .withColumn(
            "node",
            F.when(is_done, siblings[0]).otherwise(_digest(F.array_join(siblings, ""))),
        )
        .select("tree", "n_parts", "node", F.inline(F.transform(slots, build_member)))
        .select(*state.columns)
    )


def _build_leaf_proofs(
    partitions: DataFrame, paths: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return one row per leaf, whose `proof` is its path within the partition followed by the partition's own path."""
    levels, fanout = F.col("levels"), shape.fanout

    def build_local_step(level: int, leaf_index: Column) -> Column:
        node_index = F.floor(leaf_index / fanout**level).cast("int")
        step = _build_proof_step(
            F.slice(levels[level], node_index - node_index % fanout + 1, fanout),
            node_index % fanout,
        )
        return F.when(F.size(levels) > level + 1, step)

    def build_leaf(row: Column, leaf_index: Column) -> Column:
        return F.struct(
            row.alias("row"),
            levels[0][leaf_index].alias("leaf"),
            (F.col("part") * fanout**shape.local_levels + leaf_index).alias("position"),
            F.array_compact(
                F.array(
                    *(
                        build_local_step(level, leaf_index)
                        for level in range(shape.local_levels)
                    )
                )
            ).alias("below"),
        )

    joined = partitions.drop("node").join(paths, ["tree", "part"])
    leaves = joined.select(*paths.columns, F.inline(F.transform("rows", build_leaf)))
    return leaves.withColumn("proof", F.concat("below", "path"))
