"""Format conversations, stored as one row per turn, into token ids and loss masks for fine-tuning."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neurotab.functions.columns import named
from neurotab.llm.batches import to_record_batches, iter_records
from neurotab.llm.chat_template import ChatCodec, ChatTemplate, Turn
from neurotab.llm.columns import sanitize_text
from neurotab.llm.lookups import join_lookup, materialize_compacted
from neurotab.llm.vocabulary import pack_ids, broadcast_model_loader, unpack_ids

TURNS_PER_PART = 1024
CHARS_PER_CHUNK = 4 << 20
UNNUMBERED_PART = (1 << 63) - 1
PART_KEY_COLUMNS = ("id", "part", "opens", "closes")
CHUNK_SCHEMA = "part long, piece long, is_whole boolean"
FORMATTED_SCHEMA = f"{CHUNK_SCHEMA}, token_ids binary, loss_mask binary, n_turns long, formatted string"
DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")


def format_conversations(
    turns_df: DataFrame,
    ranks_path: str | Path,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    chars_per_piece: int = CHARS_PER_CHUNK,
    conv_id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return each conversation's packed `token_ids`, `loss_mask` (one byte per token) and `formatted` text.

    `ranks_path` points to a `tiktoken` file. A conversation of up to `turns_per_part` turns and about `chars_per_piece`
    characters produces one row with `is_whole` set, regardless of turn numbering. Longer conversations are partitioned
    by turn number range and span multiple rows. Concatenating those rows in (`part`, `piece`) order gives exactly the
    ids, mask and text of the full conversation, so neither setting affects the training data.

    Null texts and roles are treated as empty, and rows with a null id form one conversation. Null turn numbers sort
    last. Ties on turn number are broken by role and text, and duplicate rows are preserved.
    """
    get_codec = broadcast_model_loader(
        turns_df.sparkSession, ranks_path, partial(ChatCodec, template=template)
    )
    sanitized_df = turns_df.select(
        named(conv_id_col),
        named(turn_col).cast("long"),
        sanitize_text(role_col),
        sanitize_text(text_col),
    )
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(UNNUMBERED_PART))
    with_part_df = sanitized_df.toDF("id", "turn", "role", "text").withColumn(
        "part", part
    )
    partitioned_df = _partition_conversations(with_part_df, turns_per_part).repartition(
        "id", "part"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "id", "part", F.asc_nulls_last("turn"), "role", "text"
    )

    def format_partition(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, part_idx, is_first_part, is_last_part), group in groupby(
            sorted_rows, itemgetter(*PART_KEY_COLUMNS)
        ):
            for chunk_idx, (chunk, is_last_chunk) in enumerate(
                _chunk_turns(group, chars_per_piece)
            ):
                ids, mask = get_codec().assemble(
                    chunk, is_first_part and chunk_idx == 0
                )
                yield {
                    "id": conv_id,
                    "part": part_idx,
                    "piece": chunk_idx,
                    "is_whole": is_first_part
                    and is_last_part
                    and chunk_idx == 0
                    and is_last_chunk,
                    "n_turns": len(chunk),
                    "token_ids": pack_ids(ids),
                    "loss_mask": mask.tobytes(),
                    "formatted": get_codec().render(ids),
                }

    return _map_partitions(
        sorted_df, format_partition, FORMATTED_SCHEMA
    ).withColumnRenamed("id", conv_id_col)


def compute_round_trip_digests(
    formatted_df: DataFrame,
    ranks_path: str | Path,
    template: ChatTemplate = ChatTemplate(),
    conv_id_col: str = "conv_id",
) -> DataFrame:
    """Audit `format_conversations` by decoding its ids and masks into one row of digests and counts per conversation.

    `turns_sha256` covers every turn's role and text, each followed by a newline. `loss_sha256` and `loss_chars` cover
    the text selected by the loss mask. All rows are decoded before the shuffle, and `is_whole` rows are hashed then too.
    SHA-256 is sequential, so the decoded chunks of a longer conversation are streamed through a single task.
    """
    get_codec = broadcast_model_loader(
        formatted_df.sparkSession, ranks_path, partial(ChatCodec, template=template)
    )
    n_chars = F.length("formatted").alias("chars")
    chunks_df = formatted_df.select(
        named(conv_id_col).alias("id"),
        "part",
        "piece",
        "is_whole",
        "token_ids",
        "loss_mask",
        n_chars,
    )

    def decode_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            metadata = {name: row[name] for name in ("id", "part", "piece", "is_whole")}
            decoded = _decode_chunk(row, get_codec())
            yield metadata | (
                _compute_digests([decoded]) if row["is_whole"] else decoded
            )

    def finalize_digests(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, is_whole), group in groupby(
            sorted_rows, itemgetter("id", "is_whole")
        ):
            yield from (
                group if is_whole else [{"id": conv_id} | _compute_digests(group)]
            )

    decoded_df = _map_partitions(
        chunks_df,
        decode_partition,
        f"{CHUNK_SCHEMA}, said binary, learned binary, {DIGEST_SCHEMA}",
    )
    sorted_df = decoded_df.repartition("id").sortWithinPartitions("id", "part", "piece")
    return _map_partitions(
        sorted_df, finalize_digests, DIGEST_SCHEMA
    ).withColumnRenamed("id", conv_id_col)


def _partition_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Collapse short conversations to one part, and flag each conversation's first (`opens`) and last (`closes`) part."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = turns_df.withColumn("conversation", F.struct("id"))
    part_bounds = F.min("part").alias("first"), F.max("part").alias("last")
    sizes_df = keyed_df.groupBy("conversation").agg(
        F.count("*").alias("size"), *part_bounds
    )
    long_convs_df = materialize_compacted(
        sizes_df.where(F.col("size") > turns_per_part), "long-conversations"
    )
    part_exprs = (
        "if(size IS NULL, 0, part) part",
        "(part = first) IS NOT FALSE opens",
        "(part = last) IS NOT FALSE closes",
    )
    return join_lookup(
        keyed_df, long_convs_df, ["conversation"], "turn", "left"
    ).selectExpr("id", "turn", "role", "text", *part_exprs)


def _map_partitions(df: DataFrame, transform, output_ddl: str) -> DataFrame:
    """Apply a generator to each partition's rows. It must yield `id` and the columns defined in `output_ddl`."""
    schema = StructType([df.schema["id"], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_record_batches(transform(iter_records(batches)), arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def _chunk_turns(
    rows: Iterable[dict], target_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Split a part into chunks of about `target_chars` characters, yielding `(turns, is_last_chunk)` for each."""
    chunk, size = [], 0
    for row in rows:
        if size >= target_chars:
            yield chunk, False
            chunk, size = [], 0
        chunk.append(Turn(row["role"], row["text"]))
        size += len(row["role"]) + len(row["text"]) + 16
    yield chunk, True


def _decode_chunk(chunk: dict, codec: ChatCodec) -> dict:
    ids = unpack_ids(chunk["token_ids"])
    turn_texts = [f"{role}\n{text}\n" for role, text in codec.turns(ids)]
    loss_text = "".join(
        codec.learned_texts(ids, np.frombuffer(chunk["loss_mask"], np.int8))
    )
    counts = zip(
        COUNT_COLUMNS,
        (len(turn_texts), len(loss_text), chunk["chars"], len(ids)),
        strict=True,
    )
    return dict(counts, said="".join(turn_texts).encode(), learned=loss_text.encode())


def _compute_digests(decoded_chunks: Iterable[dict]) -> dict:
    turns_hash, loss_hash, counts = (
        hashlib.sha256(),
        hashlib.sha256(),
        dict.fromkeys(COUNT_COLUMNS, 0),
    )
    for chunk in decoded_chunks:
        turns_hash.update(chunk["said"])
        loss_hash.update(chunk["learned"])
        counts = {name: count + chunk[name] for name, count in counts.items()}
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
