"""Quality classifier that scores each line using features of adjacent lines, then weights the scores by line length."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.functions.draws import DEFAULT_SEED, seeded_hash
from neurotab.llm import line_chain
from neurotab.llm.batches import map_column
from neurotab.llm.columns import sanitize_text
from neurotab.llm.lines import (
    ALL_CAPS_PATTERN,
    REPEATED_PUNCTUATION_PATTERN,
    SENTENCE_END_PATTERN,
    SEPARATOR_PATTERN,
    SYMBOL_PATTERN,
    Lines,
)
from neurotab.llm.words import range_indices, range_sums
from neurotab.session import cached
from neurotab.sources.tables import create_small_df

# Each feature is the fraction of a line's words matching a pattern. The last two match numbers and short words.
WORD_FEATURE_PATTERNS = (
    SENTENCE_END_PATTERN,
    REPEATED_PUNCTUATION_PATTERN,
    ALL_CAPS_PATTERN,
    SEPARATOR_PATTERN,
    SYMBOL_PATTERN,
    r"[0-9]",
    r"^\pL{1,3}$",
)
# Layout: characters, words, duplicate-line flag, consecutive repeats, repeated words, then one count per pattern.
COUNTS_PER_LINE = 5 + len(WORD_FEATURE_PATTERNS)
# Scale down neighbour features so that regularization favours a line's own features.
NEIGHBOUR_SCALE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights for line and neighbour features, followed by the transition weight for equal adjacent labels."""

    parameters: Sequence[float]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 5000,
    max_lines: int = 100_000,
    penalty: float = 0.05,
    seed: int = DEFAULT_SEED,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit the model on documents labelled good (1) or bad (0) in `labels`, joined by document id.

    Training uses a seeded sample of at most `max_documents` whole documents and `max_lines` total lines. Only per-line
    counts are collected to the driver. Null ids, other label values and texts without words are ignored. Conflicting
    labels resolve to bad, and rows are deduplicated. With no training examples, every line has probability 0.5.
    """
    texts = docs.select(named(doc_id).alias("id"), sanitize_text(text).alias("text"))
    sampled_labels = (
        labels.select(
            named(doc_id).alias("id"), named(label).cast("double").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(seeded_hash(seed, "quality", F.col("id")), "id")
        .limit(max_documents)
    )
    sample_key = seeded_hash(seed, "quality", F.col("id"), F.col("text"))
    examples = texts.join(F.broadcast(sampled_labels), "id").withColumn(
        "ticket", sample_key
    )
    counts_df = map_column(
        examples,
        F.col("text"),
        _pack_line_counts,
        "n_lines long, counts binary",
        ["ticket", "label"],
    )
    with cached(counts_df.filter("n_lines > 0").distinct()) as valid_examples:
        rows = sorted(
            _sample_within_limits(valid_examples, max_documents, max_lines).collect()
        )

    counts = np.frombuffer(b"".join(row.counts for row in rows), np.int32).reshape(
        -1, COUNTS_PER_LINE
    )
    # Most documents are uniformly good or bad. To expose the model to label transitions, augment the data with a
    # second copy of each document, concatenated with another random document.
    doc_offsets = np.cumsum([0, *(row.n_lines for row in rows * 2)])
    chain_offsets = np.concatenate(
        [doc_offsets[: len(rows)], doc_offsets[len(rows) : -1 : 2], doc_offsets[-1:]]
    )
    chains = _build_feature_chains(np.tile(counts, (2, 1)), doc_offsets, chain_offsets)
    targets = np.array([row.label for row in rows * 2])
    return QualityModel(tuple(line_chain.fit(chains, targets, penalty).tolist()))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Replace the text column with `line_scores`, `score` and `predicted`, without a shuffle.

    `line_scores` holds the marginal probability that each non-blank line is good, and `score` is their length-weighted
    mean. `predicted` is 1 when the score is at least 0.5. Null texts and texts without words have no lines and score 0.
    Scores depend only on the text, so identical texts get identical scores.
    """
    parameters = np.array(model.parameters)

    def score_batch(texts: pa.Array) -> dict:
        counts, doc_offsets = _compute_line_counts(texts)
        chains = _build_feature_chains(counts, doc_offsets, ends=doc_offsets)
        line_probs = line_chain.marginals(chains, parameters)
        line_scores = pa.ListArray.from_arrays(doc_offsets.astype(np.int32), line_probs)
        scores = chains.means(line_probs)
        return {
            "line_scores": line_scores,
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
        }

    passthrough_cols = [name for name in docs.columns if name != text]
    return map_column(
        docs,
        sanitize_text(text),
        score_batch,
        "line_scores array<double>, score double, predicted int",
        passthrough_cols,
    )


def _sample_within_limits(
    examples: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    selected_keys = []
    for sample_key, n_lines in (
        examples.select("ticket", "n_lines").orderBy("ticket").take(max_documents)
    ):
        if n_lines <= max_lines:
            selected_keys.append((sample_key,))
            max_lines -= n_lines
    return examples.join(
        F.broadcast(
            create_small_df(examples.sparkSession, selected_keys, "ticket long")
        ),
        "ticket",
        "left_semi",
    )


def _compute_line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a count matrix with one row per non-blank line, and the row offsets of each text."""
    lines = Lines(texts)
    counts = [
        lines.word_chars,
        lines.n_words,
        lines.duplicates(),
        lines.count_stutters(),
        lines.count_repeat_words(),
    ]
    counts += map(lines.count_words, WORD_FEATURE_PATTERNS)
    has_words = lines.n_words > 0
    return np.column_stack(counts)[has_words].astype(np.int32), np.concatenate(
        [[0], np.cumsum(lines.per_text(has_words))]
    )


def _pack_line_counts(texts: pa.Array) -> dict:
    counts, doc_offsets = _compute_line_counts(texts)
    return {
        "n_lines": np.diff(doc_offsets),
        "counts": [rows.tobytes() for rows in np.split(counts, doc_offsets[1:-1])],
    }


def _build_feature_chains(
    counts: np.ndarray, doc_offsets: np.ndarray, ends: np.ndarray
) -> line_chain.ChainBatch:
    """Combine each line's features with those of the previous and next lines, plus indicators that those lines exist."""
    n_chars, n_words, is_duplicate = counts[:, :3].T
    # Smooth the ratios, which are noisy for lines of two or three words. Scale the length features to about 1.
    ratios = counts[:, 3:] / (n_words[:, None] + 1)
    features = np.column_stack(
        [
            ratios,
            is_duplicate,
            np.log(n_words) / 5,
            np.log(n_chars / n_words) / 2,
            np.ones(len(counts)),
        ]
    )
    chain_ids = range_indices(ends)
    prev_features = (
        NEIGHBOUR_SCALE
        * np.roll(features, 1, axis=0)
        * (np.diff(chain_ids, prepend=-1) == 0)[:, None]
    )
    next_features = (
        NEIGHBOUR_SCALE
        * np.roll(features, -1, axis=0)
        * (np.diff(chain_ids, append=-1) == 0)[:, None]
    )
    weights = n_chars / range_sums(n_chars, doc_offsets)[range_indices(doc_offsets)]
    return line_chain.ChainBatch(
        np.hstack([features, prev_features, next_features]), weights, doc_offsets, ends
    )
