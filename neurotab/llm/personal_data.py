"""Detect and redact personal data (PII) using only built-in DataFrame functions.

Regexes with validators detect email addresses, IP addresses, card numbers, phone numbers and secret keys. These
matches, plus any values supplied by the caller, are the seeds. Their surrounding words form lexical patterns, which
`pattern_graph` scores over the whole corpus. Other identifier-like values, such as local phone numbers or short keys,
are detected when they occur in a high-confidence pattern.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.llm.columns import (
    document_key,
    select_keyed_texts,
    let,
    prefix_scan,
    sanitize_text,
)
from neurotab.llm.lookups import join_lookup, materialize_compacted, left_join_results
from neurotab.llm.pattern_graph import BootstrapConfig, discover_instances
from neurotab.operators.joins import salted_join


class PiiFormat(NamedTuple):
    """A PII type with its regex `pattern`, a substring required in every match (`needs`), and a match validator."""

    kind: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_secret_key(value: Column) -> Column:
    """Check for frequent letter-digit transitions, which distinguish random keys from long names, paths or numbers."""
    return 8 * F.regexp_count(
        value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
    ) >= F.length(value)


def _is_candidate(value: Column) -> Column:
    """Check that a value looks like an identifier, excluding IP and card formats, which have their own validators."""
    is_distinctive = (F.length(value) >= 6) & (
        value.contains("@") | (F.length(_extract_digits(value)) >= 3)
    )
    return is_distinctive & ~value.rlike(
        r"^(?:[0-9]++(?:\.[0-9]++){3}|[0-9](?:[ -]?[0-9]){13,18})$"
    )


# The possessive quantifiers and lookbehinds do not change the matches. They keep matching linear and avoid stack
# overflows on long alphanumeric runs: a match starts at the start of its run or at the end of the previous match (\G).
CONTACT_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
    ),
    PiiFormat("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip),
    PiiFormat("card", r"[0-9](?:[ -]?[0-9])++", "", _is_card),
    PiiFormat("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
)
# Matches long quoted or assigned tokens. Bare tokens are more often checksums, so they are left to contextual detection.
SECRET_KEY_FORMAT = PiiFormat(
    "key", r"""(?<=["'`=]|[=:] )[A-Za-z0-9_+/-]{32,}+={0,2}+""", "", _is_secret_key
)
# Matches digit groups such as "(414) 555-7134", or a single token containing a digit or an at sign.
CONTEXTUAL_FORMAT = PiiFormat(
    "contextual",
    r"(?<![\w@.+-])(?:(?:\([0-9]{2,}+\)|[0-9]{2,}+)(?:[ .-][0-9]{2,}+){1,7}+(?![\w@]|[.+-][\w@])"
    r"|(?=[A-Za-z_.+-]*+[0-9@])[\w@]++(?:[.+-][\w@]++)*+)",
    "",
    _is_candidate,
)
CONTEXT_CHARS = 64
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, confidence: double>>"


@dataclass(frozen=True)
class Seeds:
    """Seed instances for bootstrapping: the matches of `formats` and the values in the first column of `known`.

    A known value, such as a customer number, is detected wherever it equals a full `CONTEXTUAL_FORMAT` candidate.
    """

    formats: Sequence[PiiFormat] = (*CONTACT_FORMATS, SECRET_KEY_FORMAT)
    known: DataFrame | None = None


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: Seeds = Seeds(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a `spans` column of detected PII: `kind`, `start` and exclusive `end` in code points, and `confidence`.

    Spans are sorted by start offset, then by format order. Each seed format yields its leftmost non-overlapping
    matches that pass validation. `contextual` spans are discovered by bootstrapping and never overlap another span.

    Null and empty texts have no spans. Identical texts get identical spans, and ids may be null or duplicated.
    """
    joined, result_col = _with_spans(docs, bootstrap, seeds, doc_id, text)
    return joined.withColumn(
        "spans", F.coalesce(F.col(result_col)["spans"], F.array().cast(SPANS_TYPE))
    ).drop(result_col)


def redact_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: Seeds = Seeds(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as "[EMAIL]".

    Overlapping spans are merged under the first span's kind. Texts without spans, including nulls, are unchanged.
    """
    joined, result_col = _with_spans(docs, bootstrap, seeds, doc_id, text)
    masked = F.when(F.col(result_col).isNull(), named(text)).otherwise(
        _mask_spans(sanitize_text(text), F.col(result_col)["spans"])
    )
    return joined.withColumn(text, masked).drop(result_col)


def _with_spans(
    docs: DataFrame, bootstrap: BootstrapConfig, seeds: Seeds, doc_id: str, text: str
) -> tuple[DataFrame, str]:
    formats = (*seeds.formats, CONTEXTUAL_FORMAT)
    # Prefilter documents: every valid match of a built-in format contains a digit or an at sign.
    prefilter_regex = "[0-9@]" if set(seeds.formats) <= set(Seeds.formats) else ""
    texts = select_keyed_texts(
        docs.filter(named(text).cast("string").rlike(prefilter_regex)), doc_id, text
    )
    mentions = materialize_compacted(
        _drop_overlapping_candidates(_extract_mentions(texts, formats)), "mentions"
    )
    if seeds.known is not None:
        known_seeds = seeds.known.select(
            seeds.known[0].cast("string").alias("instance"),
            F.lit(True).alias("is_known"),
        )
        flagged = join_lookup(
            mentions,
            materialize_compacted(known_seeds.distinct(), "known-seeds"),
            ["instance"],
            "doc",
            "left",
        )
        mentions = materialize_compacted(
            flagged.withColumn("is_seed", F.coalesce("is_known", "is_seed")).drop(
                "is_known"
            ),
            "mentions",
        )
    occurrences = mentions.select(
        F.explode("patterns").alias("pattern"), "instance", "is_seed"
    )
    discovered = salted_join(
        mentions.filter("NOT is_seed"),
        discover_instances(occurrences, bootstrap),
        ["instance"],
        "doc",
    )
    accepted = (
        mentions.filter("is_seed")
        .withColumn("confidence", F.lit(1.0))
        .unionByName(discovered.drop("pattern"))
    )

    def to_span(mention: Column) -> Column:
        kind = F.lit([fmt.kind for fmt in formats])[mention["format_no"]]
        return F.struct(kind, mention["start"], mention["end"], mention["confidence"])

    sorted_mentions = F.array_sort(
        F.collect_list(F.struct("start", "format_no", "end", "confidence"))
    )
    spans_by_doc = accepted.groupBy("doc").agg(
        F.transform(sorted_mentions, to_span).cast(SPANS_TYPE).alias("spans")
    )
    return left_join_results(
        docs,
        document_key(doc_id, text),
        materialize_compacted(spans_by_doc, "spans"),
        built_in=True,
    )


def _extract_mentions(texts: DataFrame, formats: Sequence[PiiFormat]) -> DataFrame:
    """Return one row per valid match, with its offsets and context patterns. All formats but the last yield seeds."""
    text = F.col("text")

    def find_matches(format_index: int, fmt: PiiFormat) -> Column:
        def with_gaps(hits: Column) -> Column:
            gaps = F.split(text, fmt.pattern).alias("gaps")
            return F.when(
                F.size(hits) > 0,
                F.struct(
                    F.lit(format_index).alias("format_no"), hits.alias("hits"), gaps
                ),
            )

        return F.when(
            text.contains(fmt.needs),
            let(F.regexp_extract_all(text, F.lit(fmt.pattern), 0), with_gaps),
        )

    matches_by_format = F.array_compact(
        F.array(*(find_matches(*indexed_fmt) for indexed_fmt in enumerate(formats)))
    )
    # Spark does not return match offsets, so derive them from the cumulative lengths of the matches and gaps.
    before, after = (F.slice("gaps", start, F.size("hits")) for start in (1, 2))
    segment_lengths = F.zip_with(
        before, "hits", lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long")
    )
    end_offsets = prefix_scan(segment_lengths, lambda acc, length: acc + length)
    matches = F.inline(F.arrays_zip("hits", end_offsets, before, after)).alias(
        "instance", "end", "before", "after"
    )
    value = F.col("instance")
    format_index = F.col("format_no")
    return (
        texts.select("doc", F.inline(matches_by_format))
        .select("doc", "format_no", matches)
        .filter(
            F.coalesce(
                *(
                    F.when(format_index == i, fmt.is_valid(value))
                    for i, fmt in enumerate(formats)
                )
            )
        )
        .withColumns(
            {
                "start": F.col("end") - F.length(value),
                "is_seed": format_index < len(formats) - 1,
            }
        )
        .withColumn(
            "patterns", _build_context_patterns(F.col("before"), F.col("after"))
        )
        .drop("before", "after")
        .distinct()
    )


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build the patterns around a mention (`_`): one word before, two before, one on each side, and two after."""

    def tokenize(context: Column) -> Column:
        return F.regexp_extract_all(
            F.regexp_replace(F.lower(context), "[0-9]+", "0"), F.lit(r"\S+"), 0
        )

    left = F.reverse(tokenize(F.right(before, F.lit(CONTEXT_CHARS))))
    right = tokenize(F.left(after, F.lit(CONTEXT_CHARS)))
    templates = {
        "%s _": [F.get(left, 0)],
        "%s %s _": [F.get(left, 1), F.get(left, 0)],
        "%s _ %s": [F.get(left, 0), F.get(right, 0)],
        "_ %s %s": [F.get(right, 0), F.get(right, 1)],
    }
    patterns = (
        F.when(F.concat(*words).isNotNull(), F.format_string(template, *words))
        for template, words in templates.items()
    )
    return F.array_compact(F.array(*patterns))


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    """Drop candidates that overlap a seed span in the same document."""
    doc_window = Window.partitionBy("doc")
    max_seed_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(F.col("is_seed"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (max_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return (
        mentions.withColumn("overlaps", overlaps)
        .filter("is_seed OR overlaps IS NOT TRUE")
        .drop("overlaps")
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time access by offset."""
    # The decoder strips a leading byte-order mark, so prepend one to each slice to preserve its content.
    bom = F.lit("\ufeff".encode("utf-32-be"))

    def build_masked_text(utf32: Column, masked_until: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(bom, F.substring(utf32, 4 * start + 1, 4 * (end - start))),
                "UTF-32",
            )

        def mask_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                slice_text(masked_until[index], span["start"]),
                F.format_string("[%S]", span["kind"]),
            )
            return F.when(span["start"] >= masked_until[index], segment)

        suffix = slice_text(F.element_at(masked_until, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

    running_max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            running_max_ends, lambda ends: build_masked_text(utf32, ends)
        ),
    )
