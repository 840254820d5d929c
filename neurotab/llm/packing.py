"""Sequence packing by power-of-two decomposition (Pouransari et al. 2024, "Dataset Decomposition").

Each document is split by the binary representation of its length: 5,000 tokens become 4096 + 512 + 256 + 128 + 8. Every
chunk is a separate training sequence, and each batch is sampled from a bucket of equal-length sequences. This avoids
both padding and cross-document attention.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.functions.draws import DEFAULT_SEED, seeded_hash
from neurotab.llm.columns import let
from neurotab.llm.vocabulary import ID_BYTES, pack_ids

MAX_LENGTH = 4096
# One bucket can hold most of the corpus, so each is salted into this many independently numbered lanes to avoid skew.
LANES = 1 << 16


def pack_sequences(
    encoded: DataFrame,
    end_id: int,
    max_length: int = MAX_LENGTH,
    seed: int = DEFAULT_SEED,
    doc_id: str = "doc_id",
    token_ids: str = "token_ids",
) -> DataFrame:
    """Append `end_id` to each document's packed token ids and split them into power-of-two chunks, longest first.

    Returns one row per sequence: the document's id and `doc_tokens`; the chunk's `start`, `length`, `token_ids` and
    `ids_crc32`; its `bucket` (log2 of its length); and a unique `sequence_id`. Sequence ids are not consecutive. They
    define a seeded random order within each bucket, and the single shuffle also leaves the rows in seeded random order.
    Selecting only the layout and checksum columns avoids shuffling the tokens.

    A document with null or empty token ids yields a sequence containing only `end_id`. Rows with a null document id
    and duplicate rows are packed normally, each into its own sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    terminated_ids = F.concat(
        F.coalesce(named(token_ids), F.lit(b"")), F.lit(pack_ids([end_id]))
    )
    chunks = encoded.select(
        named(doc_id).alias("id"),
        F.inline(let(terminated_ids, lambda ids: _split_power_of_two(ids, max_length))),
    )

    salt = F.pmod(
        seeded_hash(seed, "packing", F.col("id"), F.col("start")), F.lit(LANES)
    )
    salted = chunks.withColumns({"lane": salt, "ids_crc32": F.crc32("token_ids")})
    lane_window = Window.partitionBy("bucket", "lane").orderBy(
        "id", "start", "doc_tokens", "ids_crc32"
    )
    index_in_bucket = (F.row_number().over(lane_window) - 1).cast(
        "long"
    ) * LANES + F.col("lane")
    sequence_id = (index_in_bucket * max_length.bit_length() + F.col("bucket")).alias(
        "sequence_id"
    )
    return salted.select(
        F.col("id").alias(doc_id), *chunks.columns[1:], "ids_crc32", sequence_id
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write packed sequences to a new directory as Parquet, partitioned by bucket."""
    sequences.write.partitionBy("bucket").parquet(output_dir)


def _split_power_of_two(ids: Column, max_length: int) -> Column:
    n_tokens = F.floor(F.length(ids) / ID_BYTES)
    max_bucket = max_length.bit_length() - 1

    def build_chunk(start: Column, bucket: int) -> Column:
        return F.struct(
            n_tokens.alias("doc_tokens"),
            start.cast("long").alias("start"),
            F.lit(1 << bucket).cast("long").alias("length"),
            F.substring(ids, start * ID_BYTES + 1, ID_BYTES << bucket).alias(
                "token_ids"
            ),
            F.lit(bucket).alias("bucket"),
        )

    def build_remainder_chunk(bucket: int) -> Column:
        return F.when(
            F.getbit(n_tokens, F.lit(bucket)) == 1,
            build_chunk(n_tokens - n_tokens % (2 << bucket), bucket),
        )

    n_full = F.shiftright(n_tokens, max_bucket).cast("int")
    full_chunks = F.transform(
        F.array_repeat(F.lit(max_length), n_full),
        lambda length, i: build_chunk(i * length, max_bucket),
    )
    return F.array_compact(
        F.concat(
            full_chunks,
            F.array(*map(build_remainder_chunk, reversed(range(max_bucket)))),
        )
    )
