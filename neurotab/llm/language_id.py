"""Word-level language identification that supports code-switching, even within a sentence."""

import string
import sys
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.functions.draws import DEFAULT_SEED, seeded_hash
from neurotab.llm import word_chain
from neurotab.llm.batches import SLICE_BYTES, map_column
from neurotab.llm.columns import sanitize_text
from neurotab.llm.lookups import materialize_compacted
from neurotab.llm.word_chain import LanguageModel, LanguageSpan, Training
from neurotab.llm.words import Words, range_indices, split_words
from neurotab.operators.ordering import top_per_group
from neurotab.session import cached
from neurotab.sources.tables import collect_small, create_small_df

UNDETERMINED = "und"
# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han in two Unicode planes.
UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0xEFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3041, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x2FFFF),
)
UNSPACED_SCRIPT_PATTERN = (
    "["
    + "".join(f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_SCRIPT_RANGES)
    + "]+"
)
LANGUAGE_ID_SCHEMA = "language string, score double, language_spans array<struct<language: string, start: long, end: long>>"
# Intermediate arrays hold one value per word and language, so models with more languages use smaller slices.
LANGUAGES_PER_FULL_SLICE = 8


@dataclass(frozen=True)
class SamplingConfig:
    """Per-language limits on the labelled training sample, for up to `max_languages` languages.

    Up to `documents` distinct texts are sampled. The lexicon holds their top `lexicon_words` words by document
    frequency, among those in at least `min_lexicon_documents` texts. The texts are split into segments of 1 to
    `stretch_words` words, and up to `stretches` segments are used for training.
    """

    documents: int = 500
    stretches: int = 4000
    stretch_words: int = 24
    lexicon_words: int = 2000
    min_lexicon_documents: int = 3
    max_languages: int = 256
    seed: int = DEFAULT_SEED


def fit_language_model(
    docs: DataFrame,
    sample: SamplingConfig = SamplingConfig(),
    training: Training = Training(),
    label: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit the model on documents labelled with one language each. Only the sample is collected to the driver.

    Only the label and text columns are read. Null labels and texts without letters are ignored, and duplicate rows
    count once. If there are no training examples, the model has no languages.
    """
    texts = docs.select(
        named(label).cast("string").alias("language"), sanitize_text(text).alias("text")
    )
    labelled = texts.filter(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn(
        "ticket",
        F.shiftrightunsigned(seeded_hash(sample.seed, "language", F.col("text")), 1),
    )
    sampled_keys = _select_lowest_sample_keys(
        labelled.select("language", "ticket").distinct(), sample
    )
    examples = labelled.join(
        F.broadcast(sampled_keys), sampled_keys.columns, "left_semi"
    ).distinct()
    schema = "vocabulary array<string>, stretches array<string>"
    with cached(
        map_column(
            examples,
            F.col("text"),
            partial(_extract_words_and_segments, sample=sample),
            schema,
            sampled_keys.columns,
        )
    ) as tokenized:
        # Take segments round-robin across documents, so long documents do not dominate the sample.
        exploded = tokenized.select(
            "language", "ticket", F.posexplode("stretches").alias("turn", "words")
        )
        segments = top_per_group(
            exploded,
            "language",
            [F.col("turn"), F.col("ticket")],
            sample.stretches,
            "place",
        )
        doc_freqs = (
            tokenized.select("language", F.explode("vocabulary").alias("word"))
            .groupBy("language", "word")
            .count()
        )
        common_words = doc_freqs.filter(F.col("count") >= sample.min_lexicon_documents)
        lexicon = top_per_group(
            common_words,
            "language",
            [F.desc("count"), F.col("word")],
            sample.lexicon_words,
            "place",
        )
        lexicons = defaultdict(list)
        for language, word in lexicon.select("language", "word").collect():
            lexicons[language].append(word)
        rows = sorted(segments.select("language", "place", "words").collect())
    training_spans = [LanguageSpan(row.language, row.words.split(" ")) for row in rows]
    return word_chain.fit(training_spans, lexicons, training, sample.seed)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Replace the text column with `language`, `score` and `language_spans`, keeping every row and avoiding a shuffle.

    A word contains at least one letter and ends at ASCII whitespace or at a transition to or from an unspaced script,
    such as Han or Thai. Each text is one sequence, and the forward-backward algorithm computes per-word language
    probabilities. `language` has the largest expected share of the words' characters, and `score` is that share.
    `language_spans` are runs of words with the same most likely language, with `start` and exclusive `end` offsets in
    code points. Ties are broken alphabetically.

    Texts without letters, including nulls, get "und" with a score of 0 and no spans, as do all texts if the model has
    no languages. Only the text column is read, so identical texts get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    passthrough_cols = [name for name in docs.columns if name != text]
    slice_bytes = (
        SLICE_BYTES
        * LANGUAGES_PER_FULL_SLICE
        // max(len(model.languages), LANGUAGES_PER_FULL_SLICE)
    )
    return map_column(
        docs,
        sanitize_text(text),
        lambda texts: _identify_batch(texts, broadcast_model.value),
        LANGUAGE_ID_SCHEMA,
        passthrough_cols,
        slice_bytes,
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a model to a new Parquet directory, one row per language, so later jobs label texts consistently."""
    columns = {
        "language": pa.array(model.languages, pa.string()),
        "lexicon": pa.array(
            [lexicon.to_pylist() for lexicon in model.lexicons], pa.list_(pa.string())
        ),
        "weights": pa.array(list(model.weights), pa.list_(pa.float64())),
        "transitions": pa.array(list(model.transitions), pa.list_(pa.float64())),
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_language_model(
    spark: SparkSession, path: str, max_languages: int = SamplingConfig.max_languages
) -> LanguageModel:
    """Load a model written by `save_language_model`. The round trip is bit-exact."""
    table = (
        spark.read.parquet(path).limit(max_languages + 1).toArrow().sort_by("language")
    )
    if (n_languages := len(table)) > max_languages:
        raise ValueError(f"{path} holds more than {max_languages} languages.")
    weights, transitions = (
        pc.list_flatten(table[name]).to_numpy() for name in ("weights", "transitions")
    )
    return LanguageModel(
        tuple(table["language"].to_pylist()),
        tuple(pa.array(words, pa.string()) for words in table["lexicon"].to_pylist()),
        weights.reshape(n_languages, word_chain.BIAS_INDEX + 1 + n_languages),
        transitions.reshape(n_languages, n_languages),
    )


def _select_lowest_sample_keys(
    sample_keys: DataFrame, sample: SamplingConfig
) -> DataFrame:
    """Select the lowest `sample.documents` sample keys for each language.

    Keys are first counted by bit length to find a cutoff. They are uniformly distributed, so at most about twice the
    sample size falls within the cutoff, and only those keys are ranked in each language's task.
    """
    keys_with_bits = materialize_compacted(sample_keys, "language-tickets").withColumn(
        "bits", F.length(F.bin("ticket"))
    )
    n_shorter = F.sum("count").over(
        Window.partitionBy("language").orderBy("bits")
    ) - F.col("count")
    histogram = (
        keys_with_bits.groupBy("language", "bits")
        .count()
        .withColumn("is_needed", n_shorter < sample.documents)
    )
    cutoffs = (
        histogram.filter("is_needed")
        .groupBy("language")
        .agg(F.max("bits").alias("most_bits"))
    )
    cutoffs = create_small_df(
        sample_keys.sparkSession,
        collect_small(cutoffs, "languages", sample.max_languages),
        cutoffs.schema,
    )
    candidates = keys_with_bits.join(F.broadcast(cutoffs), "language").filter(
        "bits <= most_bits"
    )
    return top_per_group(
        candidates, "language", [F.col("ticket")], sample.documents, "place"
    ).select(*sample_keys.columns)


def _extract_normalized_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return words containing a letter, lowercased and stripped of outer non-letters, and their original positions."""
    words = split_words(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    trimmed = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"^\PL+|[^\pL\pM]+$", ""
    )
    encoded = pc.if_else(pc.equal(trimmed, ""), None, trimmed).dictionary_encode()
    codes = words.each(encoded.indices.fill_null(-1))
    positions = np.flatnonzero(codes >= 0)
    return (
        Words(
            encoded.dictionary,
            codes[positions],
            np.searchsorted(positions, words.bounds),
        ),
        positions,
    )


def _extract_words_and_segments(texts: pa.Array, sample: SamplingConfig) -> dict:
    """Return each text's distinct words and its training segments in random order."""
    words, _ = _extract_normalized_words(texts)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    result = {"vocabulary": [], "stretches": []}
    for text, codes in zip(
        texts.to_pylist(), np.split(words.codes, words.bounds[1:-1]), strict=True
    ):
        rng = np.random.default_rng(
            [sample.seed, xxhash.xxh3_64_intdigest(text.encode())]
        )
        boundaries = np.cumsum(
            rng.integers(1, sample.stretch_words, len(codes), endpoint=True)
        )
        segments = [
            " ".join(run)
            for run in np.split(vocabulary[codes], boundaries[boundaries < len(codes)])
            if len(run)
        ]
        rng.shuffle(segments)
        result["stretches"].append(segments[: sample.stretches])
        result["vocabulary"].append(vocabulary[np.unique(codes)])
    return result


def _identify_batch(texts: pa.Array, model: LanguageModel) -> dict:
    words, positions = _extract_normalized_words(texts)
    if not len(positions) or not model.languages:
        defaults = {"language": UNDETERMINED, "score": 0.0, "language_spans": []}
        return {name: [value] * len(texts) for name, value in defaults.items()}
    marginals = model.marginals(words.vocabulary, words.codes, words.bounds)
    text_idx = range_indices(words.bounds)
    word_lengths = words.each(pc.utf8_length(words.vocabulary))
    expected_chars = np.stack(
        [np.bincount(text_idx, row * word_lengths, len(texts)) for row in marginals]
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    has_words = np.diff(words.bounds) > 0

    labels = marginals.argmax(axis=0)
    run_starts = np.flatnonzero(np.diff(text_idx * len(languages) + labels, prepend=-1))
    starts, ends = _compute_span_offsets(
        texts,
        text_idx[run_starts],
        positions[run_starts],
        positions[np.append(run_starts[1:], len(positions)) - 1],
    )
    spans = pa.StructArray.from_arrays(
        [languages.take(labels[run_starts]), starts, ends], ["language", "start", "end"]
    )
    return {
        "language": languages.take(
            np.where(has_words, expected_chars.argmax(axis=0), len(model.languages))
        ),
        "score": expected_chars.max(axis=0)
        / np.where(has_words, sum(expected_chars), 1),
        "language_spans": pa.ListArray.from_arrays(
            np.searchsorted(run_starts, words.bounds).astype(np.int32), spans
        ),
    }


def _compute_span_offsets(
    texts: pa.Array,
    text_idx: np.ndarray,
    first_word_idx: np.ndarray,
    last_word_idx: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Convert each span's first and last word indices to start and end code point offsets within its text."""
    code_points = np.frombuffer(
        " ".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    char_classes = np.pad(_build_char_class_table()[code_points], 1)
    boundaries = np.flatnonzero(np.diff(char_classes))
    starts = boundaries[char_classes[boundaries + 1] > 0]
    ends = boundaries[char_classes[boundaries] > 0]
    text_offsets = np.append(0, np.cumsum(np.asarray(pc.utf8_length(texts)) + 1))[
        text_idx
    ]
    return starts[first_word_idx] - text_offsets, ends[last_word_idx] - text_offsets


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table by code point: 0 for ASCII whitespace, 2 for unspaced scripts, and 1 otherwise."""
    char_classes = np.ones(sys.maxunicode + 1, np.int8)
    char_classes[list(string.whitespace.encode())] = 0
    for first, last in UNSPACED_SCRIPT_RANGES:
        char_classes[first : last + 1] = 2
    return char_classes
