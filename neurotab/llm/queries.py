"""Queries that run each operator with default settings on a full table and return an easily validated summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.llm import bpe
from neurotab.llm.chat import format_conversations, compute_round_trip_digests
from neurotab.llm.columns import sanitize_text
from neurotab.llm.exact_duplicates import mark_exact_duplicates, remove_whitespace
from neurotab.llm.language_id import fit_language_model, identify_languages
from neurotab.llm.licenses import scan_licenses
from neurotab.llm.merkle import (
    DOCUMENT_FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_hash,
)
from neurotab.llm.near_duplicates import find_near_duplicate_groups
from neurotab.llm.packing import pack_sequences
from neurotab.llm.personal_data import (
    CONTACT_FORMATS,
    CONTEXTUAL_FORMAT,
    SECRET_KEY_FORMAT,
    find_personal_data,
)
from neurotab.llm.quality_model import fit_quality_model, score_quality
from neurotab.llm.quality_rules import clean_lines
from neurotab.llm.site_templates import extract_main_text
from neurotab.llm.token_alignment import align_tokens, count_pairs, score_links
from neurotab.llm.vocabulary import tokenizer_file
from neurotab.session import materialize
from neurotab.sources.tables import core_count, read_table

DOCUMENT_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT_ID = 2

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM texts
"""


def read_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, repartitioning by its first column if its file splits would use at most half the cores."""
    df = read_table(spark, data_dir, table)
    # This check reads no columns and short-circuits at the first split that shows the table is large enough.
    later_splits = df.select(F.spark_partition_id().alias("split")).filter(
        F.col("split") >= core_count(df) // 2
    )
    return (
        df.repartition(core_count(df), df.columns[0]) if later_splits.isEmpty() else df
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its contact spans, and all spans as "kind:start:end"."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    contact_spans = F.filter(
        "spans", lambda span: span["kind"].isin([fmt.kind for fmt in CONTACT_FORMATS])
    )
    return find_personal_data(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(count_spans(fmt.kind) for fmt in CONTACT_FORMATS),
        F.sha2(format_spans(contact_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(SECRET_KEY_FORMAT.kind),
        count_spans(CONTEXTUAL_FORMAT.kind),
        F.size("spans").cast("long").alias("n_spans"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best-matching license, its Dice coefficient, and all detected licenses."""
    license_names = F.array_join(F.col("licenses.license"), ",").alias("licenses")
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id", "license", "dice", license_names
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, pass/fail flags and line removal metrics."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    removal_cols = [
        "navigation_lines",
        "boilerplate_lines",
        "punctuation_lines",
        "noise_lines",
        "lost_chars",
    ]
    clean_chars = F.length("clean_text").cast("long").alias("clean_chars")
    return clean_lines(_read_documents(spark, sf_dir)).select(
        "doc_id", *metric_cols, *removal_cols, clean_chars
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    tokenizer = tokenizer_file(DOCUMENT_TOKENIZER)
    return bpe.decode(
        bpe.encode(_read_documents(spark, sf_dir), tokenizer), tokenizer
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and the number of blocks that belong to its site template."""
    return extract_main_text(read_texts(spark, sf_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "template_blocks",
    )


def chat_round_trip(
    spark: SparkSession, sf_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Return hashes of each conversation's turns and training targets, decoded from the token ids and loss mask."""
    turns = read_table(spark, sf_dir, "conversations")
    tokenizer = tokenizer_file(CHAT_TOKENIZER)
    if extra_turns is not None:
        turns = turns.select(*extra_turns.columns).union(extra_turns)
    return compute_round_trip_digests(format_conversations(turns, tokenizer), tokenizer)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents. Each chunk forms a whole sequence, so its `offset` is always 0."""
    offset = F.lit(0).cast("long").alias("offset")
    return pack_sequences(
        bpe.encode(docs, tokenizer_file(DOCUMENT_TOKENIZER)), END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        offset,
        "bucket",
        "token_ids",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's source position, token id checksum and sequence assignment."""
    return build_training_sequences(_read_documents(spark, sf_dir)).drop("token_ids")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum id in each document's transitive near-duplicate group, and whether the document has that id."""
    return find_near_duplicate_groups(_read_documents(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the `held_out` third of the labels."""
    docs = _read_documents(spark, sf_dir)
    held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    bad_lines = F.size(F.filter("line_scores", lambda score: score < 0.5)).alias(
        "bad_lines"
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", bad_lines
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the canonical id, size and normalized text hash of each document's exact-duplicate group."""
    hashed_docs = _read_documents(spark, sf_dir).withColumn(
        "text_sha256", F.sha2(remove_whitespace(sanitize_text("text")), 256)
    )
    return mark_exact_duplicates(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and language switch count. Training excludes the `held_out` fifth."""
    docs = read_texts(spark, sf_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    n_switches = F.greatest(F.size("language_spans") - 1, F.lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.expr("language AS lang_pred"),
        "score",
        n_switches,
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's alignment statistics for two tokenizers, with links scored by corpus frequency."""
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(
        _read_documents(spark, sf_dir), *map(tokenizer_file, ALIGNED_TOKENIZERS)
    )
    hashed = aligned.selectExpr(
        *summary_cols,
        "pairs",
        "pair_links",
        "if(n_a > 0, sha2(groups, 256), '') AS groups_sha256",
    )
    links = materialize(hashed, "token-links")
    return score_links(links, count_pairs(links)).select(
        *summary_cols, "n_best", "count_sum", "groups_sha256"
    )


def audit_manifest(docs: DataFrame, received_text: str) -> DataFrame:
    """Return each document's manifest hashes and whether its Merkle proof verifies for the `received_text` column."""
    received_leaf = leaf_hash(
        [F.col(received_text if name == "text" else name) for name in DOCUMENT_FIELDS]
    )
    manifest = build_manifest(
        docs.select(*DOCUMENT_FIELDS, received_leaf.alias("received")),
        carry=["received"],
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    computed_root = compute_root_from_proof(F.col("received"), F.col("proof")).alias(
        "folded_root"
    )
    audited = manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        computed_root,
    )
    return audited.withColumn("verified", F.expr("folded_root = root"))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_texts(spark, sf_dir, "documents").select("doc_id", "text")
