"""Parse HTML into leaf blocks: the runs of text between block-level tags.

The parser runs in linear time and accepts any input. Like a browser, it implicitly closes
paragraphs, list items and table cells, and extends an unterminated tag, comment or script to the
end of the input.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements grouped by layout role, following the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)

# Start tag -> (sibling tags it implicitly closes, container tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Keywords in class, id and role attributes, grouped by the page section they usually indicate.
_HINT_WORDS = {
    "content": "article body content entry main post prose story text",
    "comments": "comment comments commentlist disqus discussion feedback replies reply responses",
    "advert": "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "teaser": "byline newsletter popular recommended related share sharing signup social subscribe",
    "frame": "bottom colophon contentinfo copyright foot footer header legal masthead topbar",
}
_WORD_TO_HINT = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>[^<]++|<(?![a-z!?/]))
    | <(?P<raw>script|style|title|textarea|noscript|noembed|noframes|iframe)(?=[\s/>])
        {_ATTRIBUTES}(?:(?<=/)>|>?(?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))["']?)?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Truncate numeric character references: eight digits already exceed the Unicode range, and
# Python's int() rejects strings with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with the block ``tags`` and ``hints`` of itself and its ancestors.

    ``box`` is the nearest block-level ancestor, and ``label`` is the nearest ``data-label``.
    """

    tag: str
    box: "Element | None" = None
    tags: frozenset[str] = frozenset()
    hints: frozenset[str] = frozenset()
    innermost_hints: frozenset[str] = frozenset()
    label: str | None = None
    linked: bool = False
    unseen: bool = False
    depth: int = 0
    blocks: range = range(0)


class Block(NamedTuple):
    """A run of text with its block-level element and link density."""

    text: str
    element: Element
    link_share: float


@dataclass
class Page:
    title: str = ""
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Extract the title and visible blocks, decoding HTML entities and collapsing whitespace."""
    builder = _TreeBuilder()
    for token in _TOKEN.finditer(html):
        text, raw_tag, content, slash, tag, attributes = token.groups()
        if text:
            builder.add_text(text)
        elif slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        elif content and raw_tag.lower() == "title":
            builder.page.title = builder.page.title or " ".join(
                _decode(content).split()
            )
    return builder.finish()


def _decode(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self):
        self.page = Page()
        self._open = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(text := _decode(text))
            self._link_chars += len(text.strip()) if self._open[-1].linked else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.close("a")
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or attributes[-1:] != "/"
        ):
            self._depths[tag].append(len(self._open))
            self._open.append(self._child(tag, attributes))

    def close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
        # A misnested inline end tag does not close blocks opened inside that element.
        elif depth < self._box().depth and tag != "a" and not self._open[depth].unseen:
            return
        if depth:
            self._close_from(depth)

    def finish(self) -> Page:
        self._close_from(0)
        return self.page

    def _box(self) -> Element:
        top = self._open[-1]
        return top if top.tag in _BLOCK_TAGS else top.box

    def _child(self, tag: str, attributes: str) -> Element:
        parent = self._open[-1]
        child = Element(
            tag,
            self._box(),
            (
                parent.tags | {tag}
                if tag in _BLOCK_TAGS and tag not in parent.tags
                else parent.tags
            ),
            parent.hints,
            parent.innermost_hints,
            parent.label,
            linked=parent.linked or tag == "a" and "href" in attributes.lower(),
            unseen=parent.unseen or tag in _INVISIBLE_TAGS,
            depth=len(self._open),
            blocks=range(len(self.page.blocks), 0),
        )
        if attributes and tag not in ("html", "body"):
            _apply_attributes(child, attributes)
        return child

    def _close_implied(self, tag: str) -> None:
        if self._box().tag == "p" and tag != "button":
            self._close_from(self._box().depth)
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, container_depth = (
                max(self._depths[name][-1] for name in names)
                for names in _IMPLIED_END_TAGS[tag]
            )
            if sibling_depth > container_depth:
                self._close_from(sibling_depth)

    def _close_from(self, depth: int) -> None:
        if self._box().depth >= depth:
            self._end_block()
        while len(self._open) > depth:
            element = self._open.pop()
            element.blocks = range(element.blocks.start, len(self.page.blocks))
            self._depths[element.tag].pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    Block(text, self._box(), self._link_chars / len(text))
                )
            self._pieces, self._link_chars = [], 0


def _apply_attributes(element: Element, attributes: str) -> None:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    hints = frozenset(
        _WORD_TO_HINT.get(part.lower()) for part in _NAME_PART.findall(names)
    ) - {None}
    if hints:
        element.hints, element.innermost_hints = element.hints | hints, hints
    element.label = attrs.get("data-label", element.label)
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
        element.unseen = True
