"""Tokenize an HTML page into the start and end tags of its block elements and the text between them.

Each token is a hash that includes the path from the root, so the same tag or text gets different tokens under different
paths. Malformed markup is handled much as browsers handle it, in a single pass and without recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# Element kinds inferred from markup. FURNITURE is boilerplate; SUSPECT is boilerplate unless it wraps the article.
PLAIN, ARTICLE, SUSPECT, FURNITURE = range(4)
# The first token of every page. Like all start tag tokens it is a multiple of 4, and its end tag token is 2 greater.
ROOT_TOKEN = 4

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "article center details div fieldset form hgroup main section summary table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (iframe|noscript|script|style|template|textarea|title)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning the page's blocks from `start` (inclusive) to `stop` (exclusive)."""

    parent: Element | None
    tag: str
    role: int
    kind: int
    named: bool
    start: int
    stop: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """The text between two block tags. `linked` counts its characters inside links, and `at` is its token index."""

    element: Element
    text: str
    linked: int
    at: int


class Page:
    """A parsed page: `tokens`, `elements` and `blocks` in document order. Tag tokens are even, text tokens are odd."""

    def __init__(self, html: str | None) -> None:
        self._open = Element(None, "", ROOT_TOKEN, PLAIN, False, 0)
        self.tokens, self.elements = [self._open.role], [self._open]
        self.blocks: list[Block] = []
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = 0
        self._after_break = False
        # The inline element whose text is being skipped: its tag, that tag's nesting depth and the enclosing block.
        self._mute_tag, self._mute_depth, self._mute_inside = "", 0, self._open

        parts = _MARKUP_PATTERN.split((html or "").removeprefix("\ufeff"))
        self._text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._text(text)
        while self._open:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if self._mute_depth:
            self._mute_depth += tag == self._mute_tag
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                self._open.tag == "p"
                or self._open.tag in HEADING_TAGS
                or self._open.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            name, kind = _classify_element(tag, attributes)
            # Treat a nested article as a comment on the outer one.
            kind = (
                SUSPECT
                if kind == ARTICLE and tag == "article" and self._depths[tag]
                else kind
            )
            start_token = (
                xxh3_64_intdigest(f"{tag} {name}".encode(), self._open.role) >> 3 << 2
            )
            self._open = Element(
                self._open, tag, start_token, kind, bool(name), len(self.blocks)
            )
            self._depths[tag] += 1
            self.elements.append(self._open)
            self.tokens.append(start_token)
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif not (self._mute_depth or tag in _IGNORED_TAGS or attributes.endswith("/")):
            if tag in _CONTROL_TAGS or attributes and self._hides(tag, attributes):
                self._mute_tag, self._mute_depth, self._mute_inside = tag, 1, self._open

    def _hides(self, tag: str, attributes: str) -> bool:
        """Return whether to skip an inline element's text.

        Inside `pre`, a class such as `comment` indicates syntax highlighting, not boilerplate.
        """
        return _classify_element(tag, attributes)[1] >= (
            FURNITURE if self._depths["pre"] else SUSPECT
        )

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self._end_block()
            tag = (
                self._open.tag
                if tag in HEADING_TAGS and self._open.tag in HEADING_TAGS
                else tag
            )
            depth = self._depths[tag]
            while depth and self._depths[tag] == depth:
                self._close()
        elif self._mute_depth:
            self._mute_depth -= tag == self._mute_tag

    def _close(self) -> None:
        self._end_block()
        element = self._open
        element.stop = len(self.blocks)
        self.tokens.append(element.role + 2)
        self._depths[element.tag] -= 1
        self._open, self._in_link = element.parent, False
        if element is self._mute_inside:
            self._mute_depth = 0

    def _text(self, text: str) -> None:
        if not self._mute_depth:
            # Truncate numeric entities to avoid Python's integer parsing limit. Eight digits already exceed Unicode.
            text = (
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._linked += len(text) if self._in_link else 0
            self._after_break = self._after_break and text.isspace()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        self._open, text, min(self._linked, len(text)), len(self.tokens)
                    )
                )
                self.tokens.append(
                    xxh3_64_intdigest(text.encode(), self._open.role) >> 1 | 1
                )
            self._pieces, self._linked, self._after_break = [], 0, False


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's name and kind. The name is its first class, falling back to its id with digits removed."""
    kind = (
        FURNITURE
        if tag in _BOILERPLATE_TAGS
        else {"article": ARTICLE, "form": SUSPECT}.get(tag, PLAIN)
    )
    if not attributes:
        return "", kind
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = values.get("class", "").split()
    element_id = values.get("id", "")
    role = values.get("role", "").lower()
    names = " ".join(
        name
        for name in [*classes, element_id]
        if not name.startswith(_MODIFIER_PREFIXES)
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    if is_hidden or role in _BOILERPLATE_ROLES:
        kind = FURNITURE
    elif tag not in HEADING_TAGS and not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_WORD_PATTERN.findall(names))
    ):
        kind = max(kind, SUSPECT)
    elif role == "article" or values.get("itemprop") == "articleBody":
        kind = max(kind, ARTICLE)
    return (
        re.sub(r"[-_]\d+$", "", classes[0])
        if classes
        else re.sub(r"\d+", "", element_id)
    ), kind
