"""Select a page's main content using template statistics from its host.

Each subtree is weighted by its varying prose, or by the host's per-page average for its slot if that is higher.
Subtrees with over half of the page's weight form the path to the main content, regardless of their names. Markup is
used only where statistics fall short: comments, which vary just as articles do; boilerplate within the main content;
and hosts with too few pages.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import compress, takewhile

from neurotab.llm.comment_threads import MIN_STORY_CHARS, find_unmarked_comments
from neurotab.llm.html_outline import Block, ElementFlag, Subtree

# Share of the page weight a subtree needs to be the content core. Articles and subtrees with a headline need over half.
CORE_SHARE = 0.75
# Lower threshold for an article or main element containing the page's headline, since comments may outweigh it.
TITLED_CORE_SHARE = 0.25
# Minimum share of the host's varying prose for a slot to count as a main content slot.
MAIN_CONTENT_SLOT_SHARE = 0.25
# An element whose name only hints at boilerplate is kept if its text varies and it has this share of the weight.
SECTION_SHARE = 0.1
# Weight multipliers for main content slots inside boilerplate, and inside comments with no preceding article.
FURNITURE_CREDIT = 1 / 4
DISCUSSION_CREDIT = 1 / 16
# Weight of unmarked prose relative to prose in a marked article, used when the host has no statistics.
UNMARKED_WEIGHT = 1 / 4


@dataclass(frozen=True)
class SiteTemplate:
    """Per-host statistics: nested sets of subtree hashes, and each slot's varying characters per page (`changing`).

    `recurring` holds all template subtrees, including those that rotate within a slot. `common` holds those found on
    most pages, and `everywhere` those found on nearly all pages of a large enough host.
    """

    recurring: frozenset[int] = frozenset()
    common: frozenset[int] = frozenset()
    everywhere: frozenset[int] = frozenset()
    changing: Mapping[int, float] = field(default_factory=dict)


def story_text(
    blocks: Sequence[Block], subtrees: Sequence[Subtree], site: SiteTemplate
) -> tuple[str, int]:
    """Return the main text of a parsed page and the number of its blocks inside recurring subtrees."""
    if not blocks:
        return "", 0
    page = _PageTree(blocks, subtrees, site)
    keep_subtree, keep_links = page.story()
    keep_block = [
        keep_subtree[block.holder] and (keep_links or not block.is_links)
        for block in blocks
    ]
    # A host's articles may all share subheadings. Within the main content, keep one if the block after it is kept.
    first_kept = keep_block.index(True) if any(keep_block) else len(blocks)
    for i in range(len(blocks) - 2, first_kept, -1):
        tree = subtrees[blocks[i].holder]
        if (
            tree.marks == ElementFlag.SUBHEADING
            and keep_subtree[tree.parent]
            and blocks[i + 1].holder <= tree.parent
        ):
            keep_block[i] |= keep_block[i + 1]
    texts = (block.text for block in compress(blocks, keep_block))
    return "\n".join(texts), sum(page.recurs[block.holder] for block in blocks)


class _PageTree:
    """Per-subtree state in parallel lists. Children precede their parent; the page root is last and is its own parent."""

    def __init__(
        self, blocks: Sequence[Block], subtrees: Sequence[Subtree], site: SiteTemplate
    ):
        self._trees, self._site = subtrees, site
        min_chars = MAIN_CONTENT_SLOT_SHARE * sum(site.changing.values())
        self._story_slots = {
            slot for slot, chars in site.changing.items() if chars >= min_chars
        }
        self.recurs = self._inherited(
            [tree.hash in site.recurring for tree in subtrees]
        )
        is_headline = [
            tree.marks == ElementFlag.HEADLINE and tree.hash not in site.common
            for tree in subtrees
        ]
        self._headlines = self._summed(is_headline)
        # A possible comment heading counts only if most pages have it. A subtree with the headline is never a comment.
        comment_sections = {
            tree.parent
            for tree in subtrees
            if tree.marks & ElementFlag.INVITATION and tree.hash in site.common
        }
        self._marks = [
            (
                tree.marks & ~ElementFlag.DISCUSSION
                if self._headlines[i]
                else tree.marks | ElementFlag.DISCUSSION * (i in comment_sections)
            )
            for i, tree in enumerate(subtrees)
        ]
        self._within = self._inherited(self._marks)
        content_chars = self._story_chars(blocks)
        if comments := {
            i
            for i in find_unmarked_comments(blocks, subtrees, content_chars)
            if not self._headlines[i]
        }:
            self._marks = [
                flags | ElementFlag.DISCUSSION * (i in comments)
                for i, flags in enumerate(self._marks)
            ]
            self._within = self._inherited(self._marks)
        before_comments = takewhile(
            lambda i: not self._within[blocks[i].holder] & ElementFlag.DISCUSSION,
            range(len(blocks)),
        )
        has_article = (
            self._headlines[-1]
            and sum(content_chars[i] for i in before_comments) >= MIN_STORY_CHARS
        )
        totals = self._summed(self._weights(0 if has_article else DISCUSSION_CREDIT))
        self._shares = [total / (totals[-1] or 1) for total in totals]

    def story(self) -> tuple[list[bool], bool]:
        """Return a mask of subtrees whose blocks are kept, and whether confidence is high enough to keep link blocks."""
        page_root = len(self._trees) - 1
        core = next(filter(self._is_core, range(page_root)), page_root)
        path = [core]
        while path[-1] != page_root:
            path.append(self._trees[path[-1]].parent)
        root = self._root(path)
        # The main content may continue in other elements of the same slot.
        content_roots = {
            i
            for i, tree in enumerate(self._trees)
            if tree.slot == self._trees[root].slot
        } | self._title(root)
        in_core = self._inherited([i == core for i in range(page_root + 1)])
        in_article = bool(self._marks[root] & ElementFlag.ARTICLE)
        varying_slots = {
            tree.slot for tree in self._trees if tree.hash not in self._site.everywhere
        }

        keep_subtree = [False] * (page_root + 1)
        for i in range(page_root, -1, -1):
            if i in content_roots or keep_subtree[self._trees[i].parent]:
                is_teaser = self._marks[i] & ElementFlag.ARTICLE and not (
                    in_article or in_core[i] or self._is_titled(i)
                )
                on_content_path = i == root or self._shares[i] > 0.5
                keep_subtree[i] = on_content_path or not (
                    is_teaser or self._is_template(i, varying_slots) or self._is_box(i)
                )
        is_delimited = self._trees[root].n_chars < self._trees[-1].n_chars
        return keep_subtree, in_article or (
            bool(self._site.changing) and is_delimited and root == core
        )

    def _story_chars(self, blocks: Sequence[Block]) -> list[int]:
        """Return each block's length, or 0 for link, recurring and aside blocks and those through the first headline."""
        headlines = {
            i
            for i, flags in enumerate(self._marks)
            if flags == ElementFlag.HEADLINE and self._headlines[i]
        }
        first_headline = next(
            (i for i, block in enumerate(blocks) if block.holder in headlines), -1
        )
        return [
            (
                0
                if i <= first_headline
                or is_links
                or self.recurs[node]
                or self._within[node] & ElementFlag.ASIDE
                else len(text)
            )
            for i, (text, is_links, node) in enumerate(blocks)
        ]

    def _weights(self, comment_multiplier: float) -> list[float]:
        varying_chars = [
            0 if is_recurring else tree.prose
            for tree, is_recurring in zip(self._trees, self.recurs)
        ]
        slot_chars = Counter()
        slot_counts = Counter(tree.slot for tree in self._trees)
        for tree, chars in zip(self._trees, varying_chars):
            slot_chars[tree.slot] += chars
        has_content_markup = any(
            chars and flags & ElementFlag.STORY and not flags & ElementFlag.ASIDE
            for chars, flags in zip(varying_chars, self._within)
        )

        def compute_weight(tree: Subtree, chars: int, flags: int) -> float:
            base_weight = (
                chars
                + max(0, self._site.changing.get(tree.slot, 0) - slot_chars[tree.slot])
                / slot_counts[tree.slot]
            )
            if flags & ElementFlag.ASIDE or (
                flags & ElementFlag.HEADER and not flags & ElementFlag.STORY
            ):
                multiplier = (
                    comment_multiplier
                    if flags & ElementFlag.DISCUSSION
                    else FURNITURE_CREDIT
                )
                return base_weight * multiplier * (tree.slot in self._story_slots)
            if (
                has_content_markup
                and not self._site.changing
                and not flags & ElementFlag.STORY
            ):
                return (
                    0
                    if flags & (ElementFlag.HINT | ElementFlag.FORM)
                    else base_weight * UNMARKED_WEIGHT
                )
            return base_weight

        return list(map(compute_weight, self._trees, varying_chars, self._within))

    def _is_titled(self, node: int) -> bool:
        """Return whether a subtree is an article or main element that contains every headline on the page."""
        return (
            bool(self._marks[node] & ElementFlag.STORY)
            and self._headlines[node] == self._headlines[-1] > 0
        )

    def _is_core(self, node: int) -> bool:
        if self._is_titled(node):
            return self._shares[node] >= TITLED_CORE_SHARE
        has_article_signal = (
            self._headlines[node] or self._marks[node] & ElementFlag.ARTICLE
        )
        return self._shares[node] >= CORE_SHARE or bool(
            self._shares[node] > 0.5 and has_article_signal
        )

    def _root(self, path: Sequence[int]) -> int:
        """Expand the core to its article or main element, else to include a headline, else to span multiple blocks."""
        multi_block_nodes = [i for i in path if self._trees[i].n_blocks > 1]
        candidates = [
            *(i for i in reversed(path) if self._marks[i] & ElementFlag.ARTICLE),
            *(i for i in path if self._marks[i] & ElementFlag.MAIN),
            *(i for i in multi_block_nodes if self._headlines[i]),
            *(multi_block_nodes if self._site.changing else ()),
            path[-1],
        ]
        return candidates[0]

    def _title(self, root: int) -> set[int]:
        """Find the last headline before content that has none, if it varies across pages or is in the main element."""
        if self._site.changing and not self._headlines[-1]:
            return self._lesser_title(root)
        preceding = (
            []
            if self._headlines[root]
            else [i for i in range(root) if self._marks[i] == ElementFlag.HEADLINE]
        )
        headlines = [
            i
            for i in preceding
            if self._headlines[i]
            and not self._within[i] & (ElementFlag.ASIDE | ElementFlag.ARTICLE)
        ]
        return {
            i
            for i in headlines[-1:]
            if self._site.changing or self._within[i] & ElementFlag.MAIN
        }

    def _lesser_title(self, root: int) -> set[int]:
        """For a page with no headline, fall back to the last varying subheading before `root` within its parent."""
        parent = self._trees[root].parent
        if self._trees[parent].n_chars == self._trees[-1].n_chars:
            return set()
        in_parent, in_root = (
            self._inherited([i == ancestor for i in range(len(self._trees))])
            for ancestor in (parent, root)
        )
        preceding = [
            i
            for i in range(root)
            if self._marks[i] == ElementFlag.SUBHEADING
            and in_parent[i]
            and not in_root[i]
        ]
        return set(
            [
                i
                for i in preceding
                if not self.recurs[i] and not self._within[i] & ElementFlag.ASIDE
            ][-1:]
        )

    def _is_template(self, node: int, varying_slots: set[int]) -> bool:
        """Return whether a subtree belongs to the site template.

        The threshold is stricter within the main content, since articles can share sentences or be copied in full.
        """
        tree = self._trees[node]
        if tree.slot in self._story_slots:
            return tree.hash in self._site.everywhere and tree.slot in varying_slots
        if self._within[node] & ElementFlag.ARTICLE:
            return tree.hash in self._site.everywhere
        return tree.hash in (
            self._site.common if self._headlines[node] else self._site.recurring
        )

    def _is_box(self, node: int) -> bool:
        flags = self._marks[node]
        has_stats = bool(self._site.changing)
        if flags & (ElementFlag.ASIDE | ElementFlag.FORM):
            return True
        if flags & ElementFlag.HEADER:
            n_title_signals = (
                has_stats
                + bool(self._headlines[node])
                + bool(self._within[node] & ElementFlag.MAIN)
            )
            return not self._within[node] & ElementFlag.ARTICLE and n_title_signals < 2
        return bool(flags & ElementFlag.HINT) and not (
            has_stats and self._shares[node] >= SECTION_SHARE
        )

    def _inherited(self, flags: Sequence[int]) -> list[int]:
        combined = list(flags)
        for i in range(len(combined) - 2, -1, -1):
            combined[i] |= combined[self._trees[i].parent]
        return combined

    def _summed(self, values: Sequence[float]) -> list[float]:
        totals = list(values)
        for i, tree in enumerate(self._trees[:-1]):
            totals[tree.parent] += totals[i]
        return totals
