"""Detect reader comments by structure and position when no class, id or enclosing heading identifies them.

Like articles, comments vary from page to page, so frequency-based boilerplate removal misses them. However, they follow
an article as a series of sibling *entries*, each with a signature or reply link near its start or end. A series with
no preceding article is treated as the page's main content, as in a forum.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

from neurotab.llm.html_outline import (
    COMMENTS_HEADING_PATTERN,
    Block,
    ElementFlag,
    Subtree,
)

# Minimum length of non-boilerplate prose that counts as an article that may have comments.
MIN_STORY_CHARS = 150
# A signed text over this many times as long as all preceding text is likely the article body, below its lead and byline.
MAX_COMMENT_RATIO = 2
MAX_SIGNATURE_CHARS = 80
# An entry's signature must be within this many blocks of its start or end.
EDGE_BLOCKS = 3
# A signature is a relative timestamp, a byline, or a name followed by a date. A date alone may just start a diary entry.
MONTH_PATTERN = r"(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*\.?"
DATE_PATTERN = rf"\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}|{MONTH_PATTERN} \d\d?(?:st|nd|rd|th)?,? \d{{4}}|\d\d? {MONTH_PATTERN},? \d{{4}}"
RELATIVE_TIME_PATTERN = r"(?:\d+|an?) (?:second|minute|hour|day|week|month|year)s? ago"
SIGNATURE_PATTERN = re.compile(
    rf"\b{RELATIVE_TIME_PATTERN}\b|\b(?:says|said|wrote):$|[^\W\d].*\b(?:{DATE_PATTERN})\b",
    re.IGNORECASE,
)
# Exclude "Leave a reply" and "1 reply", which are links belonging to the article itself.
REPLY_PATTERN = re.compile(
    r"(?<!\ba )(?<!\d )\b(?:reply|antworten|répondre|responder)\b", re.IGNORECASE
)
SENTENCE_TERMINATORS = (".", "!", "?")


def find_unmarked_comments(
    blocks: Sequence[Block], subtrees: Sequence[Subtree], article_chars: Sequence[int]
) -> set[int]:
    """Return the indices of comment subtrees. `article_chars` is each block's potential share of the article length.

    After an article, entries with a reply link count as comments wherever they appear, as does everything following a
    heading like "3 comments" in the same element. Entries with only a signature do not count if they are inside the
    article's element, as in a live blog.
    """
    labels = [idx for idx, block in enumerate(blocks) if _is_label(block)]
    reply_links = {
        idx
        for idx in labels
        if blocks[idx].is_links and REPLY_PATTERN.search(blocks[idx].text)
    }
    headings = {
        idx
        for idx in labels
        if subtrees[blocks[idx].holder].marks
        & (ElementFlag.HEADLINE | ElementFlag.SUBHEADING)
    }
    signatures = {
        idx
        for idx in labels
        if idx not in headings and _is_signature(blocks, idx, idx - 1 not in headings)
    }
    comment_headings = sorted(
        idx for idx in headings if _is_comments_heading(blocks[idx])
    )
    if not (reply_links or signatures or comment_headings):
        return set()

    layout = _Layout(blocks, subtrees)
    comments = set()
    chars_before = [0, *accumulate(article_chars)]
    signatures_before = [
        0,
        *accumulate(idx in signatures for idx in range(len(blocks))),
    ]
    longest_block_up_to = list(
        accumulate(range(len(blocks)), partial(max, key=article_chars.__getitem__))
    )

    def chars_per_author(span: range) -> float:
        n_authors = signatures_before[span.stop] - signatures_before[span.start]
        return (chars_before[span.stop] - chars_before[span.start]) / max(n_authors, 1)

    for idx in comment_headings:
        if chars_before[idx] >= MIN_STORY_CHARS and blocks[idx].holder not in comments:
            comments.update(layout.from_block_on(idx))
    for entries in layout.series(signatures, reply_links):
        start = layout.spans[entries[0]].start
        if chars_before[start] >= MIN_STORY_CHARS:
            article_span = layout.spans[
                layout.element_around(longest_block_up_to[start - 1])
            ]
            max_comment_chars = MAX_COMMENT_RATIO * chars_before[start]
            candidates = (
                idx
                for idx in entries
                if layout.spans[idx].start not in article_span
                or layout.at_edge(idx, reply_links)
            )
            comments.update(
                idx
                for idx in candidates
                if chars_per_author(layout.spans[idx]) <= max_comment_chars
            )
    return comments


def _is_label(block: Block) -> bool:
    return len(block.text) <= MAX_SIGNATURE_CHARS and not block.text.endswith(
        SENTENCE_TERMINATORS
    )


def _is_signature(blocks: Sequence[Block], idx: int, may_follow_name: bool) -> bool:
    """Return whether a block is a comment signature. The name and date may be in separate, consecutive blocks."""
    has_name = (
        may_follow_name
        and idx > 0
        and _is_label(blocks[idx - 1])
        and not SIGNATURE_PATTERN.search(blocks[idx - 1].text)
    )
    return bool(
        SIGNATURE_PATTERN.search(
            f"{blocks[idx - 1].text} {blocks[idx].text}"
            if has_name
            else blocks[idx].text
        )
    )


def _is_comments_heading(heading: Block) -> bool:
    """Match a comments heading, excluding links (which can appear anywhere) and the bare word (a possible section title)."""
    match = COMMENTS_HEADING_PATTERN.fullmatch(heading.text)
    return bool(match) and not match["bare"] and not heading.is_links


class _Layout:
    """Index of each subtree's `children` in document order and the range of block indices it covers (`spans`)."""

    def __init__(self, blocks: Sequence[Block], subtrees: Sequence[Subtree]):
        self._blocks, self._trees = blocks, subtrees
        self.children = defaultdict(list)
        ends = [0] * len(subtrees)
        for end, block in enumerate(blocks, 1):
            ends[block.holder] = end
        for idx, tree in enumerate(subtrees[:-1]):
            self.children[tree.parent].append(idx)
            ends[tree.parent] = max(ends[tree.parent], ends[idx])
        self.spans = [
            range(end - tree.n_blocks, end)
            for tree, end in zip(subtrees, ends, strict=True)
        ]

    def series(
        self, signatures: set[int], reply_links: set[int]
    ) -> Iterator[list[int]]:
        """Yield groups of sibling entries. A single entry qualifies if it has both a signature and a reply link."""
        comment_markers = signatures | reply_links
        for children in self.children.values():
            entries = [
                idx
                for idx in children
                if len(self.spans[idx]) > 1 and self.at_edge(idx, comment_markers)
            ]
            entries = [idx for idx in entries if not self._is_titled(idx)]
            if len(entries) > 1 or any(
                self._is_whole_comment(idx, signatures, reply_links) for idx in entries
            ):
                yield entries

    def at_edge(self, subtree_idx: int, block_indices: set[int]) -> bool:
        """Return whether any of the given blocks is within `EDGE_BLOCKS` of the subtree's start or end."""
        return not block_indices.isdisjoint(
            [
                *self.spans[subtree_idx][:EDGE_BLOCKS],
                *self.spans[subtree_idx][-EDGE_BLOCKS:],
            ]
        )

    def from_block_on(self, block_idx: int) -> list[int]:
        """Return the outermost subtree containing only this block, plus its following siblings."""
        ancestor = next(
            (idx for idx in self._path(block_idx) if len(self.spans[idx]) > 1), None
        )
        return [
            idx
            for idx in self.children.get(ancestor, ())
            if self.spans[idx].start >= block_idx
        ]

    def element_around(self, block_idx: int) -> int:
        """Return the block's enclosing article element, or else its nearest ancestor containing other blocks."""
        path = list(self._path(block_idx))
        articles = (idx for idx in path if self._trees[idx].marks & ElementFlag.ARTICLE)
        return [
            *articles,
            *(idx for idx in path if len(self.spans[idx]) > 1),
            path[-1],
        ][0]

    def _is_titled(self, subtree_idx: int) -> bool:
        """Check for a headline near the subtree's start, which distinguishes an article with a byline from a comment."""
        containers = (
            self._trees[self._blocks[idx].holder]
            for idx in self.spans[subtree_idx][:EDGE_BLOCKS]
        )
        return any(container.marks & ElementFlag.HEADLINE for container in containers)

    def _is_whole_comment(
        self, subtree_idx: int, signatures: set[int], reply_links: set[int]
    ) -> bool:
        span = self.spans[subtree_idx]
        is_short = len(span) <= 3 * EDGE_BLOCKS
        return is_short and not (
            signatures.isdisjoint(span[:EDGE_BLOCKS])
            or reply_links.isdisjoint(span[-EDGE_BLOCKS:])
        )

    def _path(self, block_idx: int) -> Iterator[int]:
        idx = self._blocks[block_idx].holder
        yield idx
        while idx != self._trees[idx].parent:
            yield (idx := self._trees[idx].parent)
