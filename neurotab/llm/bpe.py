"""Byte-pair encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is split into chunks (leaves), ignoring word boundaries, and the leaves are encoded in separate tasks. They
are then merged pairwise up to the root. A split only affects nearby tokens, so each merge re-encodes a window around
the boundary, doubling the window until it matches both segments exactly. An encoding is determined by its neighbouring
tokens, so splicing at matching tokens gives the same ids as encoding the whole text.
"""

from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple
from unicodedata import combining

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.llm.batches import map_column
from neurotab.llm.columns import chunks, sanitize_text
from neurotab.llm.vocabulary import (
    ID_BYTES,
    ID_TYPE,
    Vocabulary,
    pack_ids,
    broadcast_model_loader,
    unpack_ids,
)

LEAF_CHARS = 1 << 15
INITIAL_WINDOW_CHARS = 128
MIN_MATCHING_TOKENS = 16
# In bytes of text. Larger batches have a lower proportion of distinct words.
ENCODE_BATCH_SIZE = 8 << 20


class EncodedSegment(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs_df: DataFrame,
    tokenizer: str | Path,
    leaf_chars: int = LEAF_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, packed `token_ids` and `n_tokens`, matching whole-text encoding with the `tokenizers` file.

    Texts that fit in one leaf are encoded map-side; only longer ones are shuffled. Null and empty texts have no tokens.
    Every input row produces one output row, including null ids, duplicate ids and duplicate rows.
    """
    load_vocabulary = broadcast_model_loader(
        docs_df.sparkSession, tokenizer, Vocabulary
    )

    def encode_leaves(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        def encode_batch(texts: pa.Array) -> dict:
            return {"token_ids": load_vocabulary().encode_all(texts)}

        return map_column(
            df,
            F.col("text"),
            encode_batch,
            "token_ids binary",
            passthrough_cols,
            ENCODE_BATCH_SIZE,
        )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        segments = [
            EncodedSegment(leaf["text"], unpack_ids(leaf["token_ids"]))
            for leaf in leaves.sort_by("leaf").to_pylist()
        ]
        packed_ids = pa.array(
            [pack_ids(concat_segments(segments, load_vocabulary().encode).ids)],
            leaves["token_ids"].type,
        )
        return (
            leaves.select(["id", "count"])
            .slice(0, 1)
            .append_column("token_ids", packed_ids)
        )

    texts_df = docs_df.select(
        named(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    is_long = F.octet_length("text") > leaf_chars
    exploded_chunks = F.posexplode(chunks(F.col("text"), leaf_chars)).alias(
        "leaf", "text"
    )
    leaves_df = (
        texts_df.filter(is_long)
        .select("id", F.xxhash64("text").alias("version"), "text")
        .select("id", "version", exploded_chunks)
    )
    # The aggregation shuffles the leaves across the cluster and deduplicates the leaves of repeated rows.
    deduplicated_df = leaves_df.groupBy(*leaves_df.columns).count()
    encoded_df = encode_leaves(deduplicated_df, deduplicated_df.columns)
    merged_df = encoded_df.groupBy("id", "version").applyInArrow(
        merge_leaves, encoded_df["id", "count", "token_ids"].schema
    )
    long_texts_df = merged_df.select(
        "id", "token_ids", F.explode(F.sequence(F.lit(1), "count"))
    ).select("id", "token_ids")

    all_texts_df = encode_leaves(texts_df.filter(~is_long), ["id"]).union(long_texts_df)
    n_tokens = F.expr(f"length(token_ids) DIV {ID_BYTES}")
    return all_texts_df.select(
        F.col("id").alias(id_col), "token_ids", n_tokens.alias("n_tokens")
    )


def decode(
    encoded_df: DataFrame, tokenizer: str | Path, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed ids into `decoded`, keeping special tokens. Null gives an empty string; unknown ids are skipped."""
    load_vocabulary = broadcast_model_loader(
        encoded_df.sparkSession, tokenizer, Vocabulary
    )

    def decode_batch(packed_ids: pa.Array) -> dict:
        return {"decoded": load_vocabulary().decode_all(packed_ids)}

    return map_column(
        encoded_df,
        F.coalesce(named(token_ids_col), F.lit(b"")),
        decode_batch,
        "decoded string",
        encoded_df.columns,
    )


def concat_segments(
    segments: Sequence[EncodedSegment], encode_text: Callable[[str], Sequence[int]]
) -> EncodedSegment:
    """Merge adjacent segments into the encoding of their concatenated text."""
    if len(segments) == 1:
        return segments[0]
    middle = len(segments) // 2
    return _merge_segments(
        concat_segments(segments[:middle], encode_text),
        concat_segments(segments[middle:], encode_text),
        encode_text,
    )


def _merge_segments(
    left: EncodedSegment,
    right: EncodedSegment,
    encode_text: Callable[[str], Sequence[int]],
) -> EncodedSegment:
    window_chars = INITIAL_WINDOW_CHARS
    while True:
        tail, head = left.text[-window_chars:], right.text[:window_chars]
        tail_ids, head_ids, window_ids = (
            np.array(encode_text(text), ID_TYPE) for text in (tail, head, tail + head)
        )
        n_stable_left = _count_stable_tokens(
            tail,
            tail_ids,
            window_ids,
            left.ids,
            is_whole=window_chars >= len(left.text),
        )
        reversed_ids = (
            head_ids[::-1],
            window_ids[n_stable_left or 0 :][::-1],
            right.ids[::-1],
        )
        n_stable_right = _count_stable_tokens(
            head, *reversed_ids, is_whole=window_chars >= len(right.text)
        )
        if n_stable_left is not None and n_stable_right is not None:
            prefix_ids = left.ids[: len(left.ids) - len(tail_ids) + n_stable_left]
            suffix_ids = right.ids[len(head_ids) - n_stable_right :]
            ids = np.concatenate(
                [
                    prefix_ids,
                    window_ids[n_stable_left : len(window_ids) - n_stable_right],
                    suffix_ids,
                ]
            )
            return EncodedSegment(left.text + right.text, ids)
        window_chars *= 2


def _count_stable_tokens(
    text: str,
    side_ids: np.ndarray,
    window_ids: np.ndarray,
    segment_ids: np.ndarray,
    is_whole: bool,
) -> int | None:
    """Count the window's outer tokens that the split does not affect, or return None if too few match the segment.

    All three id arrays are ordered towards the boundary. `side_ids` encodes only this side's `text`. It starts where
    the window starts and ends where the segment ends, which aligns the two without needing token offsets.
    """
    n_stable = _common_prefix_length(side_ids, window_ids)
    n_matching = (
        n_stable
        + _common_prefix_length(side_ids[::-1], segment_ids[::-1])
        - len(side_ids)
    )
    # Unicode normalization can span any number of combining marks, so the window must extend beyond them.
    return (
        n_stable
        if is_whole
        or (n_matching >= MIN_MATCHING_TOKENS and not all(map(combining, text)))
        else None
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_length = min(len(first), len(second))
    return int(np.append(first[:min_length] != second[:min_length], True).argmax())
