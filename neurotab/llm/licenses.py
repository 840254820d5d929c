"""License detection using the Dice coefficient over word bigrams, with built-in DataFrame functions only.

Dice(A, B) = 2 |A ∩ B| / (|A| + |B|). It reaches t only if each set is at least t / (2 - t) times the size of the
other, so a passage is compared only with templates of similar size. Matching does not shuffle any text.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.llm.columns import document_key, select_keyed_texts, let, evaluate_once
from neurotab.llm.license_templates import TEMPLATES, LicenseTemplate
from neurotab.llm.lookups import left_join_results
from neurotab.session import materialize

MIN_DICE_PERCENT = 80
MAX_TEMPLATE_CHARS = 5_000_000
# Maximum consecutive non-template bigrams in an excerpt: none for a notice, enough for a holder's name in a full license.
EXCERPT_MAX_GAPS = (0, 6)
# Holders and years vary between copies, so a copyright statement is stripped up to the end of its sentence.
COPYRIGHT_PATTERN = r"(?:copyright(?= *+(?:\(c\)|©|[0-9]{4}))|©)[^.\n]*+"
# A version number is one word, without a leading "v" or a trailing ".0": "v2.0" becomes "2", while "2.1" stays distinct.
WORD_PATTERN = r"(?:v(?=[0-9]))?+([\p{L}\p{N}]++(?:(?<=[0-9])\.0*+[1-9][0-9]*+)*+)(?:(?<=[0-9])\.0++)*+"
# The part that distinguishes a license from others with the same notice: its version, or its name if that is one word.
DISTINGUISHING_PART_PATTERN = r"(?:-(?=[0-9.]+$)|^(?=[^-]+$))(.+)"
MATCHES_TYPE = "array<struct<license: string, dice: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice_percent: int = MIN_DICE_PERCENT,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the detected `licenses` to each row, best match first, along with the top match's `license` and `dice`.

    The full text, each paragraph and each line are scored as passages. Passages are normalized to lowercase
    alphanumeric words, without copyright statements and with a single spelling of "license". Each gets the license of
    its most similar template that scores at least `min_dice_percent`; ties are broken alphabetically. If a template
    contains its license's version or one-word name, the passage must too, so unknown versions and names do not match.

    Excerpts, which are runs of bigrams from any templates, are also scored as passages. This detects notices in the
    middle of a line or copyright statement, and multi-paragraph licenses embedded in longer texts. Since an excerpt is
    trimmed to the matching bigrams, it is scored as being at least as large as the template it is compared with.

    Texts without a match, including null and empty ones, get empty `licenses` and a null `license` and `dice`. Identical
    texts get identical results regardless of their ids, which may be null or duplicated.
    """
    if not 0 < min_dice_percent <= 100:
        raise ValueError("The least Dice coefficient is a percentage above 0.")
    matches = _match_templates(
        select_keyed_texts(docs, doc_id, text), templates, min_dice_percent
    )
    best_per_passage = matches.groupBy("doc", "passage_no").agg(
        F.min(F.struct(-F.col("dice"), "license")).alias("best")
    )
    best_per_license = best_per_passage.groupBy("doc", "best.license").agg(
        F.min("best").alias("best")
    )
    ranked = F.transform(
        F.array_sort(F.collect_list("best")),
        lambda best: F.struct(best["license"], -best["col1"]),
    )
    doc_licenses = materialize(
        best_per_license.groupBy("doc").agg(
            ranked.cast(MATCHES_TYPE).alias("licenses")
        ),
        "licenses",
    )

    joined, result_col = left_join_results(
        docs, document_key(doc_id, text), doc_licenses, built_in=True
    )
    licenses = F.coalesce(F.col(result_col)["licenses"], F.array().cast(MATCHES_TYPE))
    top_match = F.get(licenses, 0)
    return joined.withColumns(
        {
            "license": top_match["license"],
            "dice": top_match["dice"],
            "licenses": licenses,
        }
    ).drop(result_col)


def _match_templates(
    texts: DataFrame, templates: Sequence[LicenseTemplate], min_dice_percent: int
) -> DataFrame:
    """Return one row for each passage and template pair that meets the Dice threshold."""
    template_index, in_any_template = _build_template_index(
        texts.sparkSession, templates, min_dice_percent
    )
    passage_array = let(
        _normalize_text(F.col("text")),
        lambda text: _extract_passages(text, in_any_template),
    )
    passages = texts.select("doc", F.posexplode(passage_array)).select(
        "doc", F.col("pos").alias("passage_no"), "col.*"
    )

    def summarize_bigrams(bigrams: Column) -> Column:
        return F.struct(
            F.size(bigrams).alias("size"),
            F.filter(bigrams, in_any_template).alias("known"),
        )

    # The size bound also applies to the bigrams that occur in any template, which prunes nearly all unrelated text.
    prefiltered = (
        passages.withColumn(
            "passage",
            evaluate_once(let(_distinct_bigrams(F.col("text")), summarize_bigrams)),
        )
        .select("doc", "passage_no", "is_quotation", "passage.*")
        .filter(
            f"size > 0 AND size(known) * {200 - min_dice_percent}L >= size * {min_dice_percent}L"
        )
    )
    candidates = prefiltered.withColumn("size_class", F.floor(F.log2("size"))).join(
        F.broadcast(template_index), "size_class"
    )
    return (
        candidates.filter("size BETWEEN min_size AND max_size")
        .filter("size(telling) = 0 OR arrays_overlap(telling, known)")
        .withColumn(
            "shared", evaluate_once(F.size(F.array_intersect("bigrams", "known")))
        )
        .withColumn(
            "sizes",
            F.expr(
                "size(bigrams) + if(is_quotation, greatest(size, size(bigrams)), size)"
            ),
        )
        .filter(f"200L * shared >= {min_dice_percent}L * sizes")
        .selectExpr("doc", "passage_no", "license", "2 * shared / sizes AS dice")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_dice_percent: int
):
    """Return template bigrams indexed by each size class they can match, and a membership predicate for those bigrams."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates are sent to every task, so they may hold at most {MAX_TEMPLATE_CHARS} characters."
        )
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    templates_df = spark.tvf.inline(
        F.from_json(templates_json, "array<struct<license: string, text: string>>")
    )
    bigrams = _distinct_bigrams(
        F.regexp_replace(_normalize_text(F.col("text")), COPYRIGHT_PATTERN, "")
    )
    distinguishing_words = _words(
        F.lower(F.regexp_extract("license", DISTINGUISHING_PART_PATTERN, 1))
    )
    distinguishing_bigrams = F.filter(
        "bigrams",
        lambda bigram: F.arrays_overlap(F.split(bigram, " "), distinguishing_words),
    )
    tokenized = templates_df.select("license", bigrams.alias("bigrams")).filter(
        "size(bigrams) > 0"
    )
    vocabulary = sorted(
        {bigram for row in tokenized.collect() for bigram in row.bigrams}
    )
    bounds = {
        "min_size": F.ceil(
            F.size("bigrams") * min_dice_percent / (200 - min_dice_percent)
        ),
        "max_size": F.floor(
            F.size("bigrams") * (200 - min_dice_percent) / min_dice_percent
        ),
    }
    size_classes = F.explode(
        F.sequence(F.floor(F.log2("min_size")), F.floor(F.log2("max_size")))
    )
    index = tokenized.withColumns(
        bounds | {"telling": distinguishing_bigrams}
    ).withColumn("size_class", size_classes)
    return index, lambda bigram: bigram.isin(vocabulary)


def _normalize_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _extract_passages(
    text: Column, in_any_template: Callable[[Column], Column]
) -> Column:
    """Return the full text and its paragraphs, lines and excerpts, or null if it contains no template bigram.

    Any line without a word ends a paragraph, as in a comment block.
    """

    def split_passages(stripped: Column) -> Column:
        return F.concat(
            F.array(stripped),
            F.split(stripped, r"\n[^\p{L}\p{N}\n]*+\n"),
            F.split(stripped, "\n"),
        )

    layout_passages = let(F.regexp_replace(text, COPYRIGHT_PATTERN, ""), split_passages)

    def tag_passages(texts: Column, is_excerpt: bool) -> Column:
        flag = F.lit(is_excerpt).alias("is_quotation")
        return F.transform(
            F.array_distinct(texts),
            lambda passage: F.struct(passage.alias("text"), flag),
        )

    def combine_passages(words: Column, positions: Column) -> Column:
        excerpts = F.concat(
            *(
                _extract_excerpts(words, positions, max_gap)
                for max_gap in EXCERPT_MAX_GAPS
            )
        )
        return F.when(
            F.size(positions) > 0,
            F.concat(
                tag_passages(layout_passages, False), tag_passages(excerpts, True)
            ),
        )

    def find_passages(words: Column) -> Column:
        positions = F.transform(
            _word_bigrams(words), lambda bigram, i: F.when(in_any_template(bigram), i)
        )
        return let(
            F.array_compact(positions),
            lambda match_positions: combine_passages(words, match_positions),
        )

    return let(_words(text), find_passages)


def _extract_excerpts(words: Column, positions: Column, max_gap: int) -> Column:
    """Return the text of each maximal run of bigrams at `positions`, allowing gaps of up to `max_gap` other bigrams."""

    def find_run_boundaries(offset: int) -> Column:
        return F.filter(
            positions,
            lambda pos, i: F.coalesce(
                F.abs(F.get(positions, i + offset) - pos) > max_gap + 1, F.lit(True)
            ),
        )

    def build_excerpt(first: Column, last: Column) -> Column:
        return F.array_join(F.slice(words, first + 1, last - first + 2), " ")

    return F.zip_with(find_run_boundaries(-1), find_run_boundaries(1), build_excerpt)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 1)


def _word_bigrams(words: Column) -> Column:
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, i: F.concat_ws(" ", words[i], word),
    )


def _distinct_bigrams(text: Column) -> Column:
    return F.array_distinct(let(_words(text), _word_bigrams))
