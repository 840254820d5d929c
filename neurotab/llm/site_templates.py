"""Extract the main text of web pages by removing each site's template.

Pages are parsed into text blocks and hashed subtrees, which are counted per host. Subtrees that recur on many of a
host's pages form its template, while layout slots with varying text locate its main content; `story` uses both.
Only hashes and counts are shuffled: the per-page results are joined back to the partitions that hold the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from neurotab.functions.columns import named
from neurotab.llm.batches import map_column
from neurotab.llm.columns import sanitize_text
from neurotab.llm.html_outline import OUTLINE_TYPE, Block, Subtree, long_hash, outline
from neurotab.llm.lookups import join_lookup, materialize_compacted, left_join_results
from neurotab.llm.story import SiteTemplate, story_text
from neurotab.operators.joins import salted_join
from neurotab.operators.ordering import top_per_group
from neurotab.session import materialize

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)"
# Numbers in blocks up to this length, such as dates or view counts, are ignored when deduplicating pages.
MAX_COUNTER_CHARS = 40
STRIP_NUMBERS_TABLE = str.maketrans("", "", "0123456789,.")
# Per-host averages are kept only for the slots with the most varying prose. Other slots use each page's own prose.
MAX_SLOTS_PER_HOST = 32
PAGE_BATCH_SIZE = 512
# Tiers of template subtrees, by how many of the host's pages contain them.
FREQUENCY_TIERS = ("rotating", "common", "everywhere")


@dataclass(frozen=True)
class TemplateThresholds:
    """Template detection thresholds: a subtree must appear on `min_pages` and `min_percent` of its host's pages.

    Menus and ads may rotate within a layout slot. If `min_percent` of a slot's text recurs, a subtree in that slot
    needs only `min_rotating_percent` of the pages. Articles can share a sentence, so a subtree in the main content
    needs `min_article_pages` and `min_article_percent`.

    To avoid treating a widely copied article as a template, duplicate pages count once, and a host with fewer than
    `min_changing_chars` of varying prose per page is assumed to hold a single article. Such hosts, and those with too
    few pages, fall back to markup heuristics.
    """

    min_pages: int = 3
    min_percent: float = 50
    min_rotating_percent: float = 0.5
    min_article_pages: int = 5
    min_article_percent: float = 90
    min_changing_chars: int = 30


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's id, URL, main `text`, block count (`n_blocks`) and template block count (`template_blocks`).

    The main content is the element with most of the varying prose, expanded to include its headline or an enclosing
    article or main element. Template subtrees, comments, boilerplate elements and link lists are removed from it.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    Null, empty and textless pages yield an empty string. No template is applied if the URL is null or has no host.
    Rows with null ids and duplicate rows are preserved.
    """
    host = F.nullif(
        F.regexp_extract(F.lower(sanitize_text(url_col)), HOST_PATTERN, 1), F.lit("")
    )
    with_host = pages.select(
        named(id_col), named(url_col), host, sanitize_text(html_col)
    ).toDF("id", "url", "host", "html")
    parsed = map_column(
        with_host,
        F.col("html"),
        _parse_outlines,
        f"{OUTLINE_TYPE}, content long",
        ["id", "url", "host"],
    )
    outlines = materialize(
        parsed.withColumn("page_no", F.monotonically_increasing_id()),
        "page-outlines",
        codec="zstd",
    )

    templates = materialize_compacted(
        _build_site_templates(outlines, thresholds), "site-templates"
    )
    joined, template_col = left_join_results(
        outlines, F.col("page_no"), _match_templates_to_pages(templates, outlines)
    )
    schema = StructType(
        [
            *outlines["id", "url"].schema,
            *StructType.fromDDL("text string, n_blocks int, template int"),
        ]
    )
    extracted = joined.select(
        "id", "url", "blocks", "subtrees", template_col
    ).mapInArrow(_extract_main_text_batches, schema)
    return extracted.toDF(id_col, url_col, "text", "n_blocks", "template_blocks")


def _parse_outlines(pages: pa.Array) -> dict:
    blocks, subtrees = zip(*map(outline, pages.to_pylist()), strict=True)
    return {
        "blocks": blocks,
        "subtrees": subtrees,
        "content": list(map(_content_hash, blocks)),
    }


def _content_hash(blocks: list[Block]) -> int:
    texts = (
        text if len(text) > MAX_COUNTER_CHARS else text.translate(STRIP_NUMBERS_TABLE)
        for text, _, _ in blocks
    )
    return long_hash("\n".join(texts).encode())


def _build_site_templates(
    outlines: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each eligible host's `slots`, their varying prose per page (`changing`) and its template hashes by tier.

    Each template subtree must appear on a minimum share of pages, so template size does not grow with the page count.
    """
    valid_pages = outlines.filter("host IS NOT NULL AND size(subtrees) > 0")
    # Slot 0 is the page root, which is counted only if it directly contains prose.
    counts = (
        valid_pages.select("host", "content", F.inline("subtrees"))
        .filter("slot != 0 OR prose > 0")
        .groupBy("host", "hash", "n_chars")
        .agg(
            F.count_distinct("content").alias("pages"),
            F.min("slot").alias("slot"),
            F.max("prose").alias("prose"),
        )
    )
    counts = materialize_compacted(counts, "subtree-counts")
    hosts = valid_pages.groupBy("host").agg(
        F.count_distinct("content").alias("host_pages")
    )
    hosts = materialize_compacted(
        hosts.filter(F.col("host_pages") >= thresholds.min_pages), "hosts"
    )
    recurring = join_lookup(
        counts.filter(F.col("pages") >= thresholds.min_pages), hosts, ["host"], "hash"
    )
    recurring = materialize_compacted(
        recurring.withColumn("percent", F.expr("100 * pages / host_pages")),
        "recurring-subtrees",
    )
    is_common = F.col("percent") >= thresholds.min_percent

    # A slot's varying prose is the total over its distinct subtrees, minus that of the common ones.
    is_rotating_sql = f"100 * sum(IF(pages > 1, pages * n_chars, 0)) >= {thresholds.min_percent} * sum(pages * n_chars)"
    deductions = recurring.filter(is_common).selectExpr(
        "host", "slot", "-prose AS prose"
    )
    slots = counts.unionByName(deductions, allowMissingColumns=True).groupBy(
        "host", "slot"
    )
    slots = materialize_compacted(
        slots.agg(
            F.expr(is_rotating_sql).alias("rotates"), F.sum("prose").alias("changing")
        ),
        "slots",
    )
    meets_article_percent = (
        F.col("percent") >= thresholds.min_article_percent
    ) & is_common
    is_sitewide = meets_article_percent & (
        F.col("pages") >= thresholds.min_article_pages
    )
    tier_conditions = zip(
        FREQUENCY_TIERS,
        (~is_common, is_common & ~is_sitewide, is_sitewide),
        strict=True,
    )
    templates = (
        salted_join(recurring, slots, ["host", "slot"], "hash")
        .filter(
            is_common
            | (F.col("rotates") & (F.col("percent") >= thresholds.min_rotating_percent))
        )
        .groupBy("host")
        .agg(
            *(
                F.collect_list(F.when(condition, F.col("hash"))).alias(tier)
                for tier, condition in tier_conditions
            )
        )
    )
    chars_per_page = F.expr(
        "transform(top.changing, chars -> chars / host_pages) AS changing"
    )
    return (
        top_per_group(
            slots.filter("changing > 0"),
            "host",
            [F.desc("changing"), F.col("slot")],
            MAX_SLOTS_PER_HOST,
            "place",
        )
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "changing"))).alias("top"),
            F.sum("changing").alias("total"),
        )
        .join(hosts, "host")
        .filter(F.col("total") >= thresholds.min_changing_chars * F.col("host_pages"))
        .join(templates, "host", "left")
        .select(
            "host", F.col("top.slot").alias("slots"), chars_per_page, *FREQUENCY_TIERS
        )
    )


def _match_templates_to_pages(templates: DataFrame, outlines: DataFrame) -> DataFrame:
    """Join each `page_no` to its host's template, if any, keeping only the template hashes found on that page."""
    page_hashes = outlines.select(
        "page_no", "host", F.col("subtrees.hash").alias("hashes")
    )
    tier_cols = (
        F.array_intersect(tier, "hashes").alias(tier) for tier in FREQUENCY_TIERS
    )
    page_templates = join_lookup(page_hashes, templates, ["host"], "page_no").select(
        "page_no", "slots", "changing", *tier_cols
    )
    return materialize(page_templates, "page-templates")


def _site(counted: dict | None) -> SiteTemplate:
    if counted is None:
        return SiteTemplate()
    rotating, common, sitewide = (
        frozenset(counted[tier] or ()) for tier in FREQUENCY_TIERS
    )
    chars_by_slot = dict(zip(counted["slots"], counted["changing"], strict=True))
    return SiteTemplate(
        rotating | common | sitewide, common | sitewide, sitewide, chars_by_slot
    )


def _extract_main_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGE_BATCH_SIZE):
            ids, urls, blocks, subtrees, templates = batch.slice(
                start, PAGE_BATCH_SIZE
            ).columns
            page_args = (
                _to_named_tuples(blocks, Block),
                _to_named_tuples(subtrees, Subtree),
                map(_site, templates.to_pylist()),
            )
            texts, template_counts = zip(*map(story_text, *page_args), strict=True)
            columns = [
                ids,
                urls,
                pa.array(texts, pa.string()),
                blocks.value_lengths(),
                pa.array(template_counts, pa.int32()),
            ]
            yield pa.record_batch(
                columns, names=["id", "url", "text", "n_blocks", "template"]
            )


def _to_named_tuples[T](lists: pa.ListArray, tuple_type: type[T]) -> Iterator[list[T]]:
    """Convert each list of structs to named tuples. Converting by column is many times faster than by row."""
    tuples = list(
        map(
            tuple_type,
            *(
                field.to_numpy(zero_copy_only=False).tolist()
                for field in lists.flatten().flatten()
            ),
        )
    )
    offsets = lists.offsets.to_numpy()
    return (tuples[start:end] for start, end in pairwise(offsets - offsets[0]))
