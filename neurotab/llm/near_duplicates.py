"""Near-duplicate detection: SuperMinHash LSH finds candidates, exact Jaccard verifies them, and union-find groups them.

Candidate pairs are never materialized as rows. Documents that share a band key form a bucket, and buckets with the same
minimum id form a *neighbourhood*, which is split into blocks of bounded weight. A pair of blocks is a *tile*. Each tile
receives only its members' compact sketches and uses them to prune nearly all dissimilar pairs, with no false negatives.
The remaining pairs form verification groups (the `meeting` column). A group is keyed by a hash of its members, so it is
verified once even if several tiles produce it. Only then are full shingle sets shuffled, yielding a spanning forest of
the verified edges. Text is never shuffled.

Most neighbourhoods fit in one task. In a larger one, adjacent blocks are compared first, which connects a group of
duplicates of any size in linear time. Its largest component then needs no further internal comparisons. Every other
document is compared with all blocks, unless it shares too few shingles with other components to match any of them.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.functions.draws import DEFAULT_SEED
from neurotab.llm.batches import map_column
from neurotab.llm.columns import sanitize_text
from neurotab.llm.components import connected_components
from neurotab.llm.key_filter import split_by_bloom_filter
from neurotab.llm.lookups import (
    hint_lookup_side,
    join_lookup,
    inner_join_results,
    materialize_compacted,
    left_join_results,
)
from neurotab.llm.set_sketches import (
    group_candidate_pairs,
    find_candidate_pairs,
    sketch,
)
from neurotab.llm.superminhash import band_keys, shingle_sets, compute_signatures
from neurotab.llm.words import range_sums
from neurotab.operators.joins import with_group_aggregates
from neurotab.session import materialize

# Fixed overhead added to each document's shingle count, so that blocks of tiny documents are bounded too.
DOCUMENT_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and the LSH settings for candidate generation.

    A pair exactly at the default threshold misses all 32 bands with a probability of 5 in a million; at 80 percent
    similarity, 5 in 100 million. A task holds at most about twice `block_weight` shingles.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 4
    block_weight: int = 400_000
    seed: int = DEFAULT_SEED


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer id, `n_shingles`, `component_id` (the minimum id in its component) and `kept` flag.

    Two documents match if the Jaccard similarity of their shingle sets is at least `min_percent`. A text shorter than
    the shingle size counts as one shingle. Texts that are null or contain no words have no shingles; these rows, and
    rows with a null id, never match and are always kept. Rows that share an id are treated as one document with the
    matches of all its texts.
    """
    texts = docs.select(
        named(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    signature_fn = partial(_compute_signatures, similarity=similarity)
    schema = "n_shingles long, set_digest binary, bands array<long>"
    signatures = materialize(
        map_column(texts, F.col("text"), signature_fn, schema, ["id"]), "signatures"
    )

    # Deduplicate identical shingle sets first, so that only the minimum id of each is compared with other documents.
    eligible = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    identical_sets = _find_duplicates_with_min_id(
        eligible.select("id", "set_digest"), "set_digest", "component"
    )
    duplicates = materialize_compacted(
        identical_sets.filter("id != component"), "equal-sets"
    )
    members = _build_neighbourhoods(
        eligible.join(hint_lookup_side(duplicates), ["id", "set_digest"], "left_anti"),
        similarity,
    )
    sets = _materialize_candidate_sets(texts, members, similarity)

    edges = _find_verified_edges(_pair_adjacent_blocks(members), sets, similarity)
    components = hint_lookup_side(
        connected_components(edges.union(duplicates.select("id", "component")))
    )
    groups = _with_component_labels(signatures.select("id", "n_shingles"), components)
    large_neighbourhoods = members.filter("blocks > 2").drop("blocks")
    if not large_neighbourhoods.isEmpty():
        tiles = _pair_remaining_blocks(
            _with_component_labels(large_neighbourhoods, components), sets, similarity
        )
        merged = connected_components(
            _find_verified_edges(tiles, sets, similarity)
        ).toDF("component", "merged")
        groups = join_lookup(groups, merged, ["component"], "id", "left")
        groups = groups.withColumn("component", F.coalesce("merged", "component"))

    return groups.select(
        F.col("id").alias(doc_id),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.expr("id <=> component AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the original rows of the document with the minimum id in each group from `find_near_duplicate_groups`."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity, doc_id, text)
        .filter("NOT kept")
        .select(named(doc_id).alias("id"))
    )
    joined, result_col = left_join_results(
        docs,
        named(doc_id).cast("long"),
        materialize_compacted(duplicate_ids.distinct(), "near-duplicates"),
    )
    return joined.filter(F.col(result_col).isNull()).drop(result_col)


def _compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> dict:
    sets = shingle_sets(texts, similarity.shingle_words)
    signatures = compute_signatures(
        sets, similarity.bands * similarity.slots_per_band, similarity.seed
    )
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "set_digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        "bands": list(band_keys(signatures, similarity.bands)),
    }


def _find_duplicates_with_min_id(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the rows whose key has multiple distinct ids, with the minimum id as `output_col`."""
    aggregates = {output_col: F.min("id"), "last": F.max("id")}
    return with_group_aggregates(
        df, [key], "id", aggregates, having=f"{output_col} < last"
    ).drop("last")


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _count_blocks(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate for the number of blocks needed to hold the rows that match `condition`."""
    weight = F.sum(
        F.when(condition, F.col("n_shingles") + DOCUMENT_WEIGHT).otherwise(0)
    )
    return F.least(F.ceil(weight / similarity.block_weight), F.count_if(condition))


def _build_neighbourhoods(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per neighbourhood (`home`) and member, with the neighbourhood's number of `blocks`."""
    buckets = _find_duplicates_with_min_id(
        signatures.select("id", "n_shingles", F.explode("bands").alias("bucket")),
        "bucket",
        "home",
    )
    members = materialize_compacted(
        buckets.select("home", "id", "n_shingles").distinct(), "candidates"
    )
    block_counts = {"blocks": _count_blocks(F.lit(True), similarity)}
    return materialize_compacted(
        with_group_aggregates(members, ["home"], "id", block_counts), "neighbourhoods"
    )


def _materialize_candidate_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize each candidate row's `shingles` and `sketch`, keyed by `set_no`, to avoid recomputing them.

    Rows are selected with a Bloom filter, since an exact lookup would need a shuffle or a second Python worker per
    task. The few false positives are stored too, but never looked up.
    """

    def compute_set_columns(batch: pa.Array) -> dict:
        sets = shingle_sets(batch, similarity.shingle_words)
        return {
            "n_shingles": list(map(len, sets)),
            "set_digest": [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
            "sketch": list(map(sketch, sets)),
            "shingles": [hashes.view(np.int64) for hashes in sets],
        }

    ids = materialize_compacted(members.select("id").distinct(), "candidate-ids")
    candidates, _ = split_by_bloom_filter(texts, ids, ids.count())
    schema = "n_shingles long, set_digest binary, sketch binary, shingles array<long>"
    candidate_sets = map_column(
        candidates, F.col("text"), compute_set_columns, schema, ["id"]
    ).filter("n_shingles > 0")
    return materialize(
        candidate_sets.withColumn("set_no", F.monotonically_increasing_id()),
        "candidate-sets",
    )


def _pair_adjacent_blocks(members: DataFrame) -> DataFrame:
    """Pair each block with the next. This covers all comparisons in a neighbourhood of one or two blocks."""
    tiles_expr = (
        "sequence(greatest(block - 1, 0), least(block, greatest(blocks - 2, 0)))"
    )
    assignments = members.withColumn(
        "block", F.expr("pmod(xxhash64(home, id), blocks)")
    )
    return assignments.selectExpr(
        "home", "id", "id AS component", f"{tiles_expr} AS tiles"
    )


def _pair_remaining_blocks(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each block of documents outside their neighbourhood's largest component (`core`) with every other block."""
    sizes = members.groupBy("home", "component").agg(
        F.expr("count(*) AS size"), F.expr("min(n_shingles) AS smallest")
    )
    largest_components = sizes.groupBy("home").agg(
        F.expr("max((size, component)).component core"),
        F.expr("min(smallest) smallest"),
    )
    # The shared shingle count is an upper bound on a document's overlap with any other component. This prunes large
    # groups that have only a passage in common, in linear time and with no false negatives.
    members = (
        join_lookup(
            members, materialize_compacted(largest_components, "cores"), ["home"], "id"
        )
        .join(hint_lookup_side(_count_shared_shingles(members, sets)), "id")
        .filter(
            f"100 * shared >= {similarity.min_percent} * (n_shingles + greatest(smallest - shared, 0))"
        )
        .withColumn("stray", F.expr("component != core"))
    )

    outside_core = F.col("stray")
    block_counts = {
        "strays": _count_blocks(outside_core, similarity),
        "settled": _count_blocks(~outside_core, similarity),
    }
    block_expr = "if(stray, pmod(xxhash64(home, id), strays), strays + pmod(xxhash64(home, id), settled))"
    # A lone non-core block is paired with an empty one, so that its members are still compared with each other.
    partners_expr = "array_remove(sequence(0, strays - 1 + if(stray, greatest(settled, 1), 0)), block)"
    tiles_expr = (
        f"transform({partners_expr}, other -> array_sort(array(block, other))) AS tiles"
    )
    assignments = with_group_aggregates(
        members, ["home"], "id", block_counts, having="strays > 0"
    ).withColumn("block", F.expr(block_expr))
    return materialize_compacted(
        assignments.selectExpr("home", "id", "component", tiles_expr), "tiles"
    )


def _count_shared_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each member's shingles that also occur in another component (`shared`), omitting members with none."""
    labels = materialize_compacted(
        members.select("id", "component").distinct(), "crowded"
    )
    shingles = inner_join_results(sets, F.col("id"), labels).selectExpr(
        "id", "component", "explode(shingles) AS shingle"
    )
    aggregates = {"lowest": F.min("component"), "highest": F.max("component")}
    shared = with_group_aggregates(
        shingles, ["shingle"], "id", aggregates, having="lowest < highest"
    )
    return materialize_compacted(
        shared.groupBy("id").agg(F.count("*").alias("shared")), "shared-shingles"
    )


def _find_verified_edges(
    assignments: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between components that span all verified matches within the `tiles` of `assignments`."""

    def find_candidate_groups(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("n_shingles", "ascending"), ("set_no", "ascending")])
        sizes, set_ids, labels = (
            tile[name].to_numpy() for name in ("n_shingles", "set_no", "component")
        )
        groups = group_candidate_pairs(
            find_candidate_pairs(
                tile["sketch"].to_numpy(), sizes, labels, similarity.min_percent
            )
        )
        group_hashes = np.array(
            [xxhash.xxh3_64_intdigest(set_ids[group].tobytes()) for group in groups],
            np.uint64,
        )
        indices = np.concatenate([np.empty(0, np.intp), *groups])
        group_ids = np.repeat(
            group_hashes.view(np.int64), [len(group) for group in groups]
        )
        return pa.table(
            {
                "set_no": set_ids[indices],
                "component": labels[indices],
                "meeting": group_ids,
            }
        )

    def verify_group(group: pa.Table) -> pa.Table:
        labels = group["component"].to_numpy()
        merged = merge_similar_sets(
            list(group["shingles"].to_numpy()), labels, similarity.min_percent
        )
        return pa.table(
            {"id": labels[merged != labels], "component": merged[merged != labels]}
        )

    sketches = sets.groupBy("id", "set_digest", "n_shingles", "sketch").agg(
        F.min("set_no").alias("set_no")
    )
    tiles = (
        assignments.join(sketches, "id")
        .select("*", F.explode("tiles").alias("tile"))
        .drop("id", "tiles", "set_digest")
    )
    candidates = tiles.groupBy("home", "tile").applyInArrow(
        find_candidate_groups, "set_no long, component long, meeting long"
    )
    groups_by_set = materialize_compacted(
        candidates.groupBy("set_no", "component").agg(
            F.collect_set("meeting").alias("meetings")
        ),
        "meetings",
    )
    candidate_sets = inner_join_results(
        sets.select("set_no", "shingles"), F.col("set_no"), groups_by_set
    )
    group_members = candidate_sets.select(
        F.explode("meetings").alias("meeting"), "component", "shingles"
    )
    return group_members.groupBy("meeting").applyInArrow(
        verify_group, "id long, component long"
    )


def merge_similar_sets(
    sets: list[np.ndarray], labels: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge the `labels` of similar sets into their minimum. Sets that already share a label are not compared."""
    labels = labels.copy()
    sizes = np.array([len(elements) for elements in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # An element that occurs in only one set cannot be part of an intersection.
    shared = [
        set_codes[counts[set_codes] > 1]
        for set_codes in np.split(codes, np.cumsum(sizes)[:-1])
    ]
    n_shared = np.array([len(set_codes) for set_codes in shared])
    in_current_set = np.zeros(len(counts), bool)

    def meets_threshold(
        overlap: np.ndarray, i: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (sizes[i] + sizes[candidates] - overlap)

    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        candidates = candidates[
            meets_threshold(
                np.minimum(n_shared[i], n_shared[candidates]), i, candidates
            )
        ]
        if len(candidates):
            in_current_set[shared[i]] = True
            hits = in_current_set[np.concatenate([shared[j] for j in candidates])]
            in_current_set[shared[i]] = False
            matches = candidates[
                meets_threshold(
                    range_sums(hits, np.append(0, np.cumsum(n_shared[candidates]))),
                    i,
                    candidates,
                )
            ]
            labels_to_merge = np.append(labels[matches], labels[i])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
