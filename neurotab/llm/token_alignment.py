"""Align the tokens of two tokenizers over a corpus, for distillation or embedding transfer between models.

A text is split into *groups* at the byte offsets where both tokenizers end a token. Within a group, every A token is
*linked* to every B token. The two token ids of a link form a *pair*, which is packed into a single integer.
"""

from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neurotab.functions.columns import named
from neurotab.llm.batches import map_column
from neurotab.llm.columns import sanitize_text
from neurotab.llm.diagonal_runs import find_group_ends
from neurotab.llm.lookups import materialize_compacted
from neurotab.llm.spelled_tokens import Tokens, encode_with_tokenizers, load_tokenizer
from neurotab.llm.vocabulary import ID_BYTES, ID_TYPE, broadcast_model_loader
from neurotab.llm.words import range_indices, range_sums
from neurotab.session import materialize

ID_BITS = 20
# Larger groups count links per distinct id instead of enumerating them, as a long run of one letter can be one group.
MAX_LISTED_LINKS = 256
MAX_BROADCAST_PAIRS = 2_000_000
SCORING_BATCH_SIZE = 1024
ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, ids_a binary, ids_b binary, sizes_a binary, sizes_b binary, "
    "groups string, pairs array<long>, pair_links array<long>"
)
# Separator after an id in `groups`: within a side, after the A side, after the B side, and at the end of a text.
SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    tokenizer_a: str | Path,
    tokenizer_b: str | Path,
    text_col: str = "text",
) -> DataFrame:
    """Replace each row's text with its token alignment, without a shuffle.

    Each tokenizer file is a byte-level `tokenizers` definition or a SentencePiece model. Texts get a leading space.

    - `ids_a`, `ids_b`: the packed token ids. `sizes_a`, `sizes_b`: the token count per group, packed the same way.
    - `groups`: the alignment as a string, such as "a1,a2|b1;a3|b2,b3".
    - `pairs`: the distinct linked pairs in ascending order. `pair_links`: the link count of each pair.
    - `n_a`, `n_b`, `n_groups`, `n_links`: the totals.

    A text gets no tokens if it is null, empty or fails to round-trip through either tokenizer. Each row is aligned
    independently and in full, so row ids are not used and duplicate rows get identical results.
    """
    load_a, load_b = (
        broadcast_model_loader(docs.sparkSession, path, load_tokenizer)
        for path in (tokenizer_a, tokenizer_b)
    )

    def align(texts: pa.Array) -> dict:
        n_ids = max(len(load_a().spellings), len(load_b().spellings))
        if n_ids > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} ids.")
        return _align_batch(*encode_with_tokenizers(texts, load_a(), load_b()), n_ids)

    return map_column(
        docs,
        sanitize_text(text_col),
        align,
        ALIGNMENT_SCHEMA,
        [name for name in docs.columns if name != text_col],
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Build the vocabulary mapping: each `pair` with its `id_a`, `id_b` and document frequency (`n_documents`).

    `is_best` marks the most frequent pair for each A id, including ties. Duplicate rows are counted separately.
    """
    doc_freqs = (
        aligned.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("n_documents"))
    )
    id_exprs = (
        f"int(shiftright(pair, {ID_BITS})) AS id_a",
        f"int(pair % {1 << ID_BITS}) AS id_b",
    )
    counts = materialize_compacted(doc_freqs, "pair-counts").selectExpr(
        "pair", *id_exprs, "n_documents"
    )
    # Small enough to broadcast: at most one row per A id.
    max_counts = F.broadcast(
        counts.groupBy("id_a").agg(F.max("n_documents").alias("highest"))
    )
    return counts.join(max_counts, "id_a").selectExpr(
        *counts.columns, "n_documents = highest AS is_best"
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace each row's pairs with `n_best` (links whose pair `is_best`) and `count_sum` (counts summed over links).

    The most frequent pairs, up to `max_broadcast_pairs`, are broadcast for a map-side lookup. Rarer pairs go through a
    shuffle join, which therefore has no hot keys. Pairs missing from `counts` contribute 0.
    """
    passthrough_cols = [
        named(name)
        for name in aligned.columns
        if name.lower() not in ("pairs", "pair_links")
    ]
    rows = aligned.select(
        F.struct(*passthrough_cols).alias("row"), "pairs", "pair_links"
    )
    count_threshold = _find_count_threshold(counts, max_broadcast_pairs)
    scored = _score_frequent_pairs(
        rows, counts.where(F.col("n_documents") > count_threshold)
    )
    if count_threshold:
        scored = materialize(
            scored.withColumn("row_no", F.monotonically_increasing_id()), "scored-links"
        )
        rare_pairs = scored.select(
            "row_no",
            F.inline(F.arrays_zip("pairs", "pair_links")).alias("pair", "links"),
        )
        rare_scores = (
            rare_pairs.join(counts, "pair")
            .groupBy("row_no")
            .agg(
                F.expr("sum(if(is_best, links, 0)) AS rare_best"),
                F.expr("sum(links * n_documents) AS rare_sum"),
            )
        )
        scored = scored.join(rare_scores, "row_no", "left").selectExpr(
            "row",
            "n_best + coalesce(rare_best, 0) AS n_best",
            "count_sum + coalesce(rare_sum, 0) AS count_sum",
        )
    output_row = (
        F.col("row")
        .withField("n_best", F.col("n_best"))
        .withField("count_sum", F.col("count_sum"))
    )
    return scored.select(output_row.alias("row")).select("row.*")


def _find_count_threshold(counts: DataFrame, pair_budget: int) -> int:
    """Return a count that at most `pair_budget` pairs exceed, or 0 if all pairs fit in the budget."""
    histogram = counts.groupBy(F.length(F.bin("n_documents")).alias("bits")).count()
    for bits, n_pairs in sorted(histogram.collect(), reverse=True):
        if (pair_budget := pair_budget - n_pairs) < 0:
            return (1 << bits) - 1
    return 0


def _score_frequent_pairs(rows: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Score each `row` against the broadcast `frequent_pairs`, leaving unmatched pairs in `pairs` and `pair_links`."""
    broadcast_counts = rows.sparkSession.sparkContext.broadcast(
        frequent_pairs.select("pair", "n_documents", "is_best").toArrow()
    )
    schema = StructType(
        [*rows.schema, *StructType.fromDDL("n_best long, count_sum long")]
    )
    arrow_schema = to_arrow_schema(schema)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_index = pd.Index(broadcast_counts.value["pair"].to_numpy())
        # Unmatched pairs get index -1, which selects the appended 0.
        doc_freqs, is_best = (
            np.append(broadcast_counts.value[name].to_numpy(), 0)
            for name in ("n_documents", "is_best")
        )
        for batch in batches:
            for start in range(0, batch.num_rows, SCORING_BATCH_SIZE):
                row, pair_lists, link_count_lists = batch.slice(
                    start, SCORING_BATCH_SIZE
                ).columns
                pairs, link_counts = (
                    pair_lists.flatten().to_numpy(),
                    link_count_lists.flatten().to_numpy(),
                )
                offsets, indices = pair_lists.offsets.to_numpy() - pair_lists.offsets[
                    0
                ].as_py(), pair_index.get_indexer(pairs)
                unmatched = np.flatnonzero(indices < 0)
                unmatched_cols = (
                    _to_list_array(
                        values[unmatched], np.searchsorted(unmatched, offsets)
                    )
                    for values in (pairs, link_counts)
                )
                sums = (
                    range_sums(link_counts * values[indices], offsets)
                    for values in (is_best, doc_freqs)
                )
                yield pa.record_batch(
                    [row, *unmatched_cols, *sums], schema=arrow_schema
                )

    return rows.mapInArrow(score_batches, schema)


def _align_batch(a: Tokens, b: Tokens, n_ids: int) -> dict:
    ends_a, ends_b = find_group_ends(a.ends, b.ends)
    sizes_a = np.diff(ends_a, prepend=0)
    sizes_b = np.diff(ends_b, prepend=0)
    group_offsets = np.searchsorted(ends_a, a.bounds, "right")
    keys, link_counts = _count_links(a, b, ends_a, ends_b)
    pair_offsets = np.searchsorted(keys, np.arange(len(a.bounds)) << 2 * ID_BITS)
    return {
        "n_a": np.diff(a.bounds),
        "n_b": np.diff(b.bounds),
        "n_groups": np.diff(group_offsets),
        "n_links": range_sums(link_counts, pair_offsets),
        "ids_a": _to_binary_array(a.ids, a.bounds),
        "ids_b": _to_binary_array(b.ids, b.bounds),
        "sizes_a": _to_binary_array(sizes_a, group_offsets),
        "sizes_b": _to_binary_array(sizes_b, group_offsets),
        "groups": _format_alignments(a, b, ends_a, ends_b, n_ids),
        "pairs": _to_list_array(keys & ((1 << 2 * ID_BITS) - 1), pair_offsets),
        "pair_links": _to_list_array(link_counts, pair_offsets),
    }


def _count_links(
    a: Tokens, b: Tokens, ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed (text index, pair) keys in ascending order, and the link count of each."""
    sizes_a = np.diff(ends_a, prepend=0)
    sizes_b = np.diff(ends_b, prepend=0)
    is_large = sizes_a * sizes_b > MAX_LISTED_LINKS
    key_prefixes = (range_indices(a.bounds) << ID_BITS | a.ids) << ID_BITS

    fanout = np.repeat(np.where(is_large, 0, sizes_b), sizes_a)
    offsets_b = np.repeat(np.repeat(ends_b, sizes_a) - np.cumsum(fanout), fanout)
    small_group_keys = (
        np.repeat(key_prefixes, fanout) | b.ids[offsets_b + np.arange(len(offsets_b))]
    )

    large_group_counts = []
    for group in np.flatnonzero(is_large):
        side_a = np.unique_counts(
            key_prefixes[ends_a[group] - sizes_a[group] : ends_a[group]]
        )
        side_b = np.unique_counts(b.ids[ends_b[group] - sizes_b[group] : ends_b[group]])
        large_group_counts.append(
            (
                (side_a.values[:, None] | side_b.values).ravel(),
                np.outer(side_a.counts, side_b.counts),
            )
        )
    keys, link_counts = np.unique(
        np.concatenate(
            [small_group_keys, *(group_keys for group_keys, _ in large_group_counts)]
        ),
        return_counts=True,
    )
    for group_keys, counts in large_group_counts:
        link_counts[np.searchsorted(keys, group_keys)] += counts.ravel() - 1
    return keys, link_counts


def _format_alignments(
    a: Tokens, b: Tokens, ends_a: np.ndarray, ends_b: np.ndarray, n_ids: int
) -> pa.Array:
    sizes = np.diff(np.column_stack([ends_a, ends_b]), axis=0, prepend=0)
    from_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
    codes = np.empty(len(from_b), np.int32)
    codes[np.flatnonzero(~from_b)], codes[np.flatnonzero(from_b)] = a.ids, b.ids
    last_in_group = ends_a + ends_b - 1
    offsets = a.bounds + b.bounds
    codes[last_in_group - sizes[:, 1]] += n_ids
    codes[last_in_group] += 2 * n_ids
    codes[offsets[1:][np.diff(offsets) > 0] - 1] += n_ids
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, _build_id_strings(n_ids).take(codes)), ""
    )


@cache
def _build_id_strings(n_ids: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for separator in SEPARATORS
            for token_id in range(n_ids)
        ]
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = (
        None,
        pa.py_buffer((ID_BYTES * offsets).astype(np.int32)),
        pa.py_buffer(values.astype(ID_TYPE)),
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
