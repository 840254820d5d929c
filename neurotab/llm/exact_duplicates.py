"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

Two texts are duplicates if they are equal after removing ASCII whitespace. The fingerprint treats the remaining bytes
as the digits of a number modulo a prime, so F(ab) = F(a) * BASE ** len(b) + F(b) for any split point. This allows the
chunks of a large document to be hashed in different tasks. Fingerprints only identify candidates, which are then
verified by comparing the text.

Text is only shuffled for the chunks of long documents, and for candidate duplicates and their canonical documents.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.llm.batches import map_column
from neurotab.llm.columns import (
    ASCII_WHITESPACE,
    chunks,
    document_key,
    select_keyed_texts,
    sanitize_text,
)
from neurotab.llm.lookups import materialize_compacted, left_join_results
from neurotab.operators.joins import with_group_aggregates

MAX_CHUNK_CHARS = 1 << 20


@dataclass(frozen=True)
class FingerprintConfig:
    """Chunk size and polynomial hash parameters. These affect performance only, never the result."""

    chunk_chars: int = 1 << 15
    modulus: int = (1 << 61) - 1
    base: int = 1_234_567_890_123_456_817

    def __post_init__(self):
        # Per-chunk sums must fit in 64 bits, and the product of two residues in 38 decimal digits.
        if self.chunk_chars > MAX_CHUNK_CHARS or not 1 < self.modulus < 1 << 62:
            raise ValueError(
                f"Chunks hold at most {MAX_CHUNK_CHARS} characters, and the modulus has 2 to 62 bits."
            )


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from a string column."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit("")), ASCII_WHITESPACE, text
    )


def mark_exact_duplicates(
    docs_df: DataFrame,
    config: FingerprintConfig = FingerprintConfig(),
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `keep_id` (the canonical document's id), `group_size` (in rows) and a `kept` flag to every row.

    The canonical document is the one with the most code points, with ties broken by smallest id, nulls last. Null,
    empty and blank texts are all equal. Rows with the same id and text are one document: they get the same result, and
    each counts towards `group_size`. Different texts with the same id are different documents.
    """
    _, joined_df, result_col = _resolve_duplicates(
        docs_df, config, doc_id_col, text_col
    )
    result = F.col(result_col)
    columns = {
        "keep_id": F.when(result.isNull(), named(doc_id_col)).otherwise(
            result["keeper"]["id"]
        ),
        "group_size": F.coalesce(result["group_size"], F.lit(1)),
        "kept": result["doc"].eqNullSafe(result["keeper"]),
    }
    return joined_df.withColumns(columns).drop(result_col)


def drop_exact_duplicates(
    docs_df: DataFrame,
    config: FingerprintConfig = FingerprintConfig(),
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one unchanged row for each document that `mark_exact_duplicates` flags as `kept`."""
    results_df, joined_df, result_col = _resolve_duplicates(
        docs_df, config, doc_id_col, text_col
    )
    canonical_df = joined_df.filter(f"{result_col}.doc <=> {result_col}.keeper")
    if not results_df.filter("n_rows > 1").isEmpty():
        is_repeated = F.coalesce(F.col(result_col)["n_rows"], F.lit(1)) > 1
        canonical_df = canonical_df.filter(~is_repeated).union(
            canonical_df.filter(is_repeated).dropDuplicates([result_col])
        )
    return canonical_df.drop(result_col)


def compute_fingerprints(
    texts_df: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Compute each document's `n_rows`, `n_chars`, normalized `n_bytes` and `fingerprint` from (`doc`, `text`) rows."""
    with_length_df = texts_df.withColumn("n_chars", F.length("text"))
    is_long = F.octet_length("text") > config.chunk_chars
    short_docs_df = with_length_df.filter(~is_long).select(
        "doc", "n_chars", F.lit(0).alias("chunk_no"), "text"
    )
    exploded_df = with_length_df.filter(is_long).select(
        "doc", "n_chars", F.posexplode(chunks(F.col("text"), config.chunk_chars))
    )
    chunks_df = short_docs_df.union(exploded_df.repartition("doc", "pos"))
    schema = "n_bytes long, residue long, shift long"
    hashed_df = map_column(
        chunks_df,
        F.col("text"),
        _ChunkHasher(config),
        schema,
        ["doc", "n_chars", "chunk_no"],
    )

    def combine_hashes(acc: Column, chunk: Column) -> Column:
        return (
            (acc.cast("decimal(19)") * chunk["shift"] + chunk["residue"])
            % config.modulus
        ).cast("long")

    sorted_chunks = F.array_sort(
        F.collect_set(F.struct("chunk_no", "n_bytes", "residue", "shift"))
    )
    zero = F.lit(0).cast("long")
    return hashed_df.groupBy("doc", "n_chars").agg(
        F.count_if(F.col("chunk_no") == 0).alias("n_rows"),
        F.aggregate(
            sorted_chunks, zero, lambda acc, chunk: acc + chunk["n_bytes"]
        ).alias("n_bytes"),
        F.aggregate(sorted_chunks, zero, combine_hashes).alias("fingerprint"),
    )


class _ChunkHasher:
    """Compute each chunk's normalized length, hash residue, and shift (the multiplier for the preceding text's hash)."""

    def __init__(self, config: FingerprintConfig):
        self._method = config
        self._powers = self._halves = None

    def __call__(self, texts: pa.Array) -> dict:
        base = self._method.base
        modulus = self._method.modulus
        if self._powers is None:
            factors = repeat(base, 4 * self._method.chunk_chars)
            self._powers = np.fromiter(
                accumulate(factors, lambda acc, x: acc * x % modulus, initial=1),
                np.int64,
            )
            # Split the powers into 31-bit halves so that the dot product with a chunk's bytes cannot overflow.
            self._halves = np.stack(np.divmod(self._powers[::-1], 1 << 31))
        lengths, residues = [], []
        for chunk in texts.cast(pa.binary()).to_pylist():
            digits = np.frombuffer(
                chunk.translate(None, ASCII_WHITESPACE.encode()), np.uint8
            )
            high, low = (
                self._halves[:, len(self._powers) - len(digits) :] @ digits
            ).tolist()
            lengths.append(len(digits))
            residues.append(((high << 31) + low) % modulus)
        return {"n_bytes": lengths, "residue": residues, "shift": self._powers[lengths]}


def _resolve_duplicates(
    docs_df: DataFrame, config: FingerprintConfig, doc_id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, str]:
    """Return the results for documents with duplicated text, the input joined to them, and the result column's name.

    Each result has `doc`, `n_rows`, `keeper` and `group_size`. Documents sharing a fingerprint are compared with the
    group's canonical document. Mismatches are regrouped and retried, so a hash collision only costs an extra pass.
    """
    canonical_doc = F.min_by("doc", F.struct(-F.col("n_chars"), "doc"))
    aggregates = {"keeper": canonical_doc, "group_size": F.sum("n_rows")}
    join_key = document_key(doc_id_col, text_col)
    pending_df = materialize_compacted(
        compute_fingerprints(select_keyed_texts(docs_df, doc_id_col, text_col), config),
        "fingerprints",
    )
    verified_dfs = []
    while True:
        matches_df = with_group_aggregates(
            pending_df,
            ["fingerprint", "n_bytes"],
            "doc",
            aggregates,
            having="group_size > 1",
        )
        candidates_df = materialize_compacted(matches_df, "equal-fingerprints")
        results_df = candidates_df.select("doc", "n_rows", *aggregates)
        joined_df, result_col = left_join_results(docs_df, join_key, results_df)
        candidate_texts_df = joined_df.filter(F.col(result_col).isNotNull()).select(
            f"{result_col}.*", sanitize_text(text_col).alias("text")
        )
        collisions_df = materialize_compacted(
            _find_hash_collisions(candidate_texts_df, config.chunk_chars), "collisions"
        )
        if collisions_df.isEmpty():
            break
        verified_df = candidates_df.join(collisions_df, "doc", "left_anti").select(
            "doc", "n_rows", "keeper"
        )
        verified_dfs.append(
            with_group_aggregates(
                verified_df, ["keeper"], "doc", {"group_size": F.sum("n_rows")}
            )
        )
        pending_df = candidates_df.join(collisions_df, "doc", "left_semi").drop(
            *aggregates
        )
    if verified_dfs:
        results_df = materialize_compacted(
            reduce(DataFrame.unionByName, verified_dfs, results_df), "verdicts"
        )
        joined_df, result_col = left_join_results(docs_df, join_key, results_df)
    return results_df, joined_df, result_col


def _find_hash_collisions(candidates_df: DataFrame, chunk_chars: int) -> DataFrame:
    """Return documents that differ from their canonical document in any chunk. A group of n uses sqrt(n) join salts."""
    n_salts = F.floor(F.sqrt("group_size"))

    def explode_chunks(df: DataFrame, salt: Column, chunk_col: str) -> DataFrame:
        exploded_chunks = F.posexplode(
            chunks(remove_whitespace(F.col("text")), chunk_chars)
        ).alias("chunk_no", chunk_col)
        return (
            df.select("doc", "keeper", "group_size", exploded_chunks)
            .withColumn("salt", salt)
            .drop("group_size")
        )

    duplicates_df = explode_chunks(
        candidates_df.filter("doc != keeper"),
        F.pmod(F.xxhash64("doc"), n_salts),
        "chunk",
    )
    canonical_df = explode_chunks(
        candidates_df.filter("doc = keeper"),
        F.explode(F.sequence(F.lit(0), n_salts - 1)),
        "original",
    )
    # A canonical document may appear in multiple rows, so deduplicate its chunks to avoid join fan-out.
    join_keys = ["keeper", "salt", "chunk_no"]
    joined_df = duplicates_df.join(
        canonical_df.drop("doc").dropDuplicates(join_keys).hint("merge"),
        join_keys,
        "left",
    )
    return joined_df.filter("NOT chunk <=> original").select("doc").distinct()
