"""Parse an HTML page into text blocks and the hashes of the subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Elements that start a new text block; all others are inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never extracted as text.
NON_CONTENT_TAGS = frozenset(
    "annotation audio button canvas datalist iframe noembed noscript object script select style svg template textarea "
    "title video".split()
)
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_PART_TAGS = ROW_GROUP_TAGS | {"td", "th", "tr"}
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "caption": TABLE_PART_TAGS,
    "td": TABLE_PART_TAGS,
    "th": TABLE_PART_TAGS,
    "tr": ROW_GROUP_TAGS | {"tr"},
    **dict.fromkeys(ROW_GROUP_TAGS, ROW_GROUP_TAGS),
}
DISPLAY_NONE_PATTERN = re.compile(r"(?<![\w-])display\s*:\s*none", re.IGNORECASE)
# Markup that identifies site boilerplate: tag names, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe".split()
)
COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments disqus replies reply".split()
)
# Headings that start a comment section. The bare word is ambiguous: it could also head a section of an article.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?P<bare>comments|replies|responses):?|leave a (?:comment|reply)"
    r"|(?:[0-9,]+|one|no|readers?'?) (?:comments?|repl(?:y|ies)|responses?)|(?:comments|replies) \([0-9,]+\)",
    re.IGNORECASE,
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A footer inside one of these is an attribution, not boilerplate.
QUOTING_TAGS = frozenset("blockquote figure".split())
# Class names that describe the page or its topic, not the element, as in "has-sidebar".
MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
CLASS_STEM_PATTERN = re.compile(r"[^\s0-9]*")
SENTENCE_PATTERN = re.compile(r"(?:\S+ ){4}.*[.!?]")
# Without a class, these elements are distinguished by their position among classless layout siblings.
LAYOUT_TAGS = frozenset("div table td".split())

OUTLINE_TYPE = (
    "blocks array<struct<text: string, is_links: boolean, holder: int>>, "
    "subtrees array<struct<hash: long, slot: long, marks: int, n_blocks: int, n_chars: int, prose: int, parent: int>>"
)


class ElementFlag:
    """Bit flags for an element's role, as inferred from its markup.

    `HINT` flags a name that only partly matches boilerplate keywords. `INVITATION` flags a heading that may start a
    comment section.
    """

    (
        ARTICLE,
        MAIN,
        HEADLINE,
        HEADER,
        FORM,
        HINT,
        FURNITURE,
        DISCUSSION,
        SUBHEADING,
        INVITATION,
    ) = (1 << bit for bit in range(10))
    STORY = ARTICLE | MAIN
    ASIDE = FURNITURE | DISCUSSION
    BY_TAG = {"article": ARTICLE, "header": HEADER, "form": FORM} | dict.fromkeys(
        BOILERPLATE_TAGS, FURNITURE
    )
    BY_PROPERTY = {"articleBody": ARTICLE, "comment": DISCUSSION}


class Block(NamedTuple):
    """A text block. `is_links` means it is mostly link text and not a sentence; `holder` is its subtree's index."""

    text: str
    is_links: bool
    holder: int


class Subtree(NamedTuple):
    """An element that contains text. `prose` is the character count of its direct blocks, excluding link blocks.

    `slot` identifies its layout position: the path of tags and first class names from the root. `hash` covers that
    path, without the positions of classless siblings, plus the subtree's block elements and text. Attributes and inline
    markup inside the subtree are excluded, since menus use them to highlight the current page.
    """

    hash: int
    slot: int
    marks: int
    n_blocks: int
    n_chars: int
    prose: int
    parent: int


def outline(html: str) -> tuple[list[Block], list[Subtree]]:
    """Parse a page into blocks and subtrees. Subtrees are in post-order; the last is the root and its own `parent`.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """
    parser = _OutlineParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    blocks = [
        Block(text, is_links, container.number)
        for text, is_links, container in parser.blocks
    ]
    return blocks, [
        Subtree(*fields, parent.number) for *fields, parent in parser.subtrees
    ]


@dataclass(slots=True)
class _Element:
    tag: str
    path: int = 0
    slot: int = 0
    marks: int = 0
    silent: bool = False
    first_block: int = 0
    ended_by: frozenset[str] = frozenset()
    n_chars: int = 0
    prose: int = 0
    nameless_children: int = 0
    number: int = 0
    parts: list[bytes] = field(default_factory=list)


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[tuple] = []
        self.subtrees: list[tuple] = []
        self._path = [_Element("")]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes, is_block = dict(attrs), _is_block(tag)
        if is_block:
            self._end_block()
            while tag in self._path[-1].ended_by:
                self._end_element()
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag == "button":
            self.handle_endtag(tag)
        skip_text = tag in NON_CONTENT_TAGS or _is_hidden(tag, attributes)
        if tag not in VOID_TAGS and (skip_text or is_block or self._open_tags[tag]):
            parent = self._path[-1]
            path_hashes = _compute_path_hashes(tag, attributes, parent)
            flags = _marks(tag, attributes, parent)
            closers = _get_implicit_closers(tag, parent.ended_by)
            self._path.append(
                _Element(
                    tag,
                    *path_hashes,
                    flags,
                    skip_text or parent.silent,
                    len(self.blocks),
                    closers,
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if _is_block(tag):
            self._end_block()
        elif tag == "a":
            self._in_link = False
        # Any heading end tag closes the open heading, regardless of level.
        if tag in HEADING_TAGS and self._path[-1].tag in HEADING_TAGS:
            tag = self._path[-1].tag
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._end_element()

    def handle_data(self, data: str) -> None:
        if not self._path[-1].silent:
            self._text.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip "<![...>" as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # A truncated page may end inside a tag or comment, which must not be emitted as text.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_block()
        while self._path:
            self._end_element()

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            container = self._path[-1]
            is_links = 2 * self._link_chars > len(
                text
            ) and not SENTENCE_PATTERN.fullmatch(text)
            if container.marks == ElementFlag.SUBHEADING and self._path[
                -2
            ].first_block == len(self.blocks):
                self._note_comments(text)
            self.blocks.append((text, is_links and container.tag != "h1", container))
            container.prose += 0 if is_links else len(text)
            container.parts.append(text.encode())
            container.n_chars += len(text)
            self._in_link = False
        self._text, self._link_chars = [], 0

    def _note_comments(self, heading: str) -> None:
        """Flag the parent of a comments heading as a comment section, or only the heading if it is ambiguous."""
        if (match := COMMENTS_HEADING_PATTERN.fullmatch(heading)) and match["bare"]:
            self._path[-1].marks = ElementFlag.INVITATION
        elif match:
            self._path[-2].marks |= ElementFlag.DISCUSSION

    def _end_element(self) -> None:
        element = self._path.pop()
        self._open_tags[element.tag] -= 1
        if element.parts:
            digest = xxhash.xxh3_64_digest(
                b"\0".join([element.tag.encode(), *element.parts])
            )
            element.number, parent = len(self.subtrees), (
                self._path[-1] if self._path else element
            )
            sizes = (
                len(self.blocks) - element.first_block,
                element.n_chars,
                element.prose,
            )
            self.subtrees.append(
                (
                    long_hash(digest, element.path),
                    element.slot,
                    element.marks,
                    *sizes,
                    parent,
                )
            )
            parent.parts.append(digest)
            parent.n_chars += element.n_chars


def long_hash(content: bytes, seed: int = 0) -> int:
    """Return a hash that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(content, seed) >> 1


def _is_block(tag: str) -> bool:
    """Check if a tag is block-level. Custom elements are inline unless the name implies a role, like "site-footer"."""
    return tag in BLOCK_TAGS or ("-" in tag and bool(_get_name_flags(tag, tag)))


def _is_hidden(tag: str, attributes: dict) -> bool:
    """Check if an element is hidden by its `hidden` attribute or inline style.

    Whole pages and collapsed sections count as visible: they are hidden only until scripts run or they are expanded.
    """
    if not attributes or tag in ("html", "body"):
        return False
    has_hidden_attr = "hidden" in attributes and attributes["hidden"] != "until-found"
    return has_hidden_attr or bool(
        DISPLAY_NONE_PATTERN.search(attributes.get("style") or "")
    )


@lru_cache(4096)
def _get_implicit_closers(tag: str, ending_parent: frozenset[str]) -> frozenset[str]:
    """Return the start tags that implicitly close an element.

    A new table cell closes everything left open in the previous one, and a new list item closes any open divs.
    """
    if tag in ("table", "template"):
        return frozenset()
    inheritable = (
        TABLE_PART_TAGS | {"dd", "dt", "li"}
        if tag in ("address", "div")
        else TABLE_PART_TAGS
    )
    return (ending_parent & inheritable).union(IMPLICITLY_CLOSED_BY.get(tag, ()))


def _compute_path_hashes(
    tag: str, attributes: dict, parent: _Element
) -> tuple[int, int]:
    """Hash the path to a new child of `parent`, without and with the positions of classless layout elements."""
    if tag in ("html", "body"):
        return parent.path, parent.slot
    # Numbers in a class name, as in "post-1234", vary from page to page.
    stem = CLASS_STEM_PATTERN.match(attributes.get("class") or "")[0]
    segment = f"{tag}.{stem}".encode()
    is_classless = not stem and tag in LAYOUT_TAGS
    parent.nameless_children += is_classless
    return long_hash(segment, parent.path), long_hash(
        segment, parent.slot + is_classless * parent.nameless_children
    )


def _marks(tag: str, attributes: dict, parent: _Element) -> int:
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return ElementFlag.MAIN
    if tag == "footer" and parent.tag in QUOTING_TAGS:
        return 0
    flags = _get_name_flags(tag, tag) if "-" in tag else ElementFlag.BY_TAG.get(tag, 0)
    if attributes and tag not in ("html", "body"):
        flags |= ElementFlag.BY_PROPERTY.get(attributes.get("itemprop"), 0)
        flags |= ElementFlag.FURNITURE * (role in BOILERPLATE_ROLES)
        for name in (attributes.get("class") or "").split():
            flags |= _get_name_flags(name, tag)
        # The id of a section, heading or paragraph is a topic anchor, so it does not count as a boilerplate hint.
        flags |= _get_name_flags(attributes.get("id") or "", tag) & ~(
            ElementFlag.HINT * (tag not in LAYOUT_TAGS)
        )
    if tag in HEADING_TAGS and not flags:
        return ElementFlag.HEADLINE if tag == "h1" else ElementFlag.SUBHEADING
    return flags


@lru_cache(4096)
def _get_name_flags(name: str, tag: str) -> int:
    name = re.sub("(?<=[a-z])(?=[A-Z][a-z])", "-", name).lower()
    words = (
        set()
        if MODIFIER_CLASS_PATTERN.search(name)
        else set(re.findall(r"[^\W\d_]+", name))
    )
    if words & COMMENT_KEYWORDS:
        return (
            ElementFlag.HINT
            if tag == "article" and words - COMMENT_KEYWORDS
            else ElementFlag.DISCUSSION
        )
    if words & BOILERPLATE_KEYWORDS:
        return (
            ElementFlag.HINT if words - BOILERPLATE_KEYWORDS else ElementFlag.FURNITURE
        )
    return ElementFlag.HEADER * ("header" in words)
