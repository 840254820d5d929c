"""Line-level cleaning: remove lines that violate a quality rule, then reject documents that lose too much text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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

# Lines consisting only of one of these phrases are treated as site navigation.
NAVIGATION_PHRASES = (
    "back to top",
    "home",
    "log ?in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign (?:in|up)",
    "skip to (?:main )?content",
)
# Short lines containing one of these phrases are treated as site boilerplate.
BOILERPLATE_PHRASES = (
    "accept (?:all )?cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of (?:service|use)",
    "uses? cookies",
)
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, navigation_lines long, "
    "boilerplate_lines long, punctuation_lines long, noise_lines long, lost_chars long, base_failed boolean, "
    "kept boolean, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality rule thresholds. Shares are fractions of a line's word count; phrases are regular expressions."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 30
    min_unpunctuated_words: int = 8
    max_notice_words: int = 25
    max_separator_share: float = 0.2
    max_emphatic_share: float = 0.3
    max_symbols_per_word: float = 0.5
    max_capitals_share: float = 0.6
    max_stutter_share: float = 0.4
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Replace the text column with `clean_text`, a `kept` flag and the underlying quality metrics.

    Each removed line is counted under the first rule it violates:

    - `navigation_lines`: delimited menu entries, or only a navigation phrase such as "Back to top".
    - `boilerplate_lines`: a short line containing a legal or cookie notice phrase.
    - `punctuation_lines`: a short fragment with no sentence-ending punctuation, or many symbols or runs like "!!".
    - `noise_lines`: mostly all-caps words, or consecutive repeated words.

    These metrics describe the text before cleaning: `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in 5-grams that occur
    more than once). `base_failed` flags documents with too few words or too many repeated words. Any other
    document is `kept` unless `lost_chars` exceeds the allowed percentage of `word_chars`.

    Null and empty texts have counts of 0 and are rejected. Rows are evaluated independently, without a shuffle, so
    duplicate rows get the same result and ids are ignored.
    """
    passthrough_cols = [name for name in docs.columns if name != text]
    return map_column(
        docs,
        sanitize_text(text),
        partial(_apply_quality_rules, rules=rules),
        METRICS_SCHEMA,
        passthrough_cols,
    )


def filter_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the documents that pass `clean_lines`, with cleaned text and all other columns unchanged."""
    nested_df = docs.select(
        F.struct("*").withField(f"`{text}`", F.lit("")).alias("row"),
        sanitize_text(text).alias("text"),
    )
    valid_df = clean_lines(nested_df, rules).filter("kept")
    return valid_df.select(
        F.col("row").withField(f"`{text}`", F.col("clean_text")).alias("row")
    ).select("row.*")


def _find_rule_violations(
    lines: Lines, n_symbols: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    n_words = lines.n_words
    is_short = (n_words > 0) & (n_words <= rules.max_notice_words)

    def exceeds_threshold(
        counts: np.ndarray, max_ratio: float, min_count: int
    ) -> np.ndarray:
        return (counts >= min_count) & (counts > max_ratio * n_words)

    def matches_phrases(phrases: tuple[str, ...], template: str) -> np.ndarray:
        return lines.matching(
            template.format("|".join(phrases)), is_short & bool(phrases)
        )

    is_menu = exceeds_threshold(
        lines.count_words(SEPARATOR_PATTERN), rules.max_separator_share, 2
    )
    is_fragment = (
        (n_words > 0)
        & (n_words < rules.min_unpunctuated_words)
        & (lines.count_words(SENTENCE_END_PATTERN) == 0)
    )
    has_excess_punctuation = exceeds_threshold(
        lines.count_words(REPEATED_PUNCTUATION_PATTERN), rules.max_emphatic_share, 2
    )
    has_excess_caps = exceeds_threshold(
        lines.count_words(ALL_CAPS_PATTERN), rules.max_capitals_share, 3
    )
    return {
        "navigation_lines": is_menu
        | matches_phrases(rules.navigation_phrases, r"^\PL*(?:{})\PL*$"),
        "boilerplate_lines": matches_phrases(rules.boilerplate_phrases, r"\b(?:{})\b"),
        "punctuation_lines": is_fragment
        | has_excess_punctuation
        | exceeds_threshold(n_symbols, rules.max_symbols_per_word, 3),
        "noise_lines": has_excess_caps
        | exceeds_threshold(lines.count_stutters(), rules.max_stutter_share, 3),
    }


def _apply_quality_rules(texts: pa.Array, rules: QualityRules) -> dict:
    lines = Lines(texts)
    n_symbols = lines.count_characters(SYMBOL_PATTERN)
    line_metrics = {
        "n_words": lines.n_words,
        "word_chars": lines.word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": lines.duplicates(),
        "n_repeat_words": lines.count_repeat_words(),
    }
    is_removed = np.zeros(len(lines.texts), bool)
    for rule, violations in _find_rule_violations(lines, n_symbols, rules).items():
        line_metrics[rule] = violations & ~is_removed
        is_removed |= violations
    line_metrics["lost_chars"] = lines.word_chars * is_removed

    totals = {name: lines.per_text(counts) for name, counts in line_metrics.items()}
    is_repetitive = (
        100 * totals["n_repeat_words"] > rules.max_repeat_percent * totals["n_words"]
    )
    base_failed = (totals["n_words"] < rules.min_words) | is_repetitive
    is_valid = ~base_failed & (
        100 * totals["lost_chars"] <= rules.max_lost_percent * totals["word_chars"]
    )
    return totals | {
        "base_failed": base_failed,
        "kept": is_valid,
        "clean_text": lines.joined(~is_removed),
    }
