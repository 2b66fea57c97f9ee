"""A lenient HTML parser that runs in linear time, even on malformed or deeply nested pages."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a tag (plus its text and end tag, if it contains only text), a comment, or a declaration.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
             (?: ([^<]*+) </\2> )?
           | !(?=--).*?(?:--!?>|\Z)
           | [!?][^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class Element:
    """A node in the HTML tree. ``children`` holds child elements and entity-decoded text."""

    __slots__ = ("tag", "parent", "children", "_attribute_text")

    def __init__(
        self, tag: str, attribute_text: str = "", parent: Element | None = None
    ):
        self.tag = tag
        self.parent = parent
        self.children: list[Element | str] = []
        self._attribute_text = attribute_text

    def attributes(self) -> dict[str, str]:
        """Return the attributes keyed by lowercase name, keeping the first value of any duplicate."""
        if not self._attribute_text:
            return {}
        matches = reversed(_ATTRIBUTE_PATTERN.findall(self._attribute_text))
        return {
            name.lower(): _decode_entities(double_quoted or single_quoted or unquoted)
            for name, double_quoted, single_quoted, unquoted in matches
        }

    def ancestors(self) -> Iterator[Element]:
        """Yield this element's ancestors, from its parent up to the root."""
        element = self
        while element := element.parent:
            yield element


def parse(html: str) -> list[Element]:
    """Parse HTML into a list of elements in document order. The first is a root representing ``html`` and ``body``."""
    builder = _TreeBuilder()
    position = 0
    search = _MARKUP_PATTERN.search
    while match := search(html, position):
        start, stop = match.span()
        if position < start:
            builder.add_text(html[position:start])
        position = stop
        is_end_tag, tag, attribute_text, text = match.groups()
        if (
            tag is None
            or (tag := tag.lower()) in {"html", "head", "body"}
            or is_end_tag
        ):
            builder.end(tag)
            if text is not None:
                builder.add_text(text)
                builder.end(tag)
            continue
        builder.start(tag, attribute_text)
        if text is not None:
            builder.add_text(text)
            builder.end(tag)
        elif (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attribute_text.endswith("/")
        ):
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, stop).start()
            if tag == "title":
                builder.add_text(html[stop:position])
    builder.add_text(html[position:])
    return builder.elements


def release_tree(elements: list[Element]) -> None:
    """Break the tree's reference cycles so its memory is freed without waiting for the garbage collector."""
    for element in elements:
        element.parent = None


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference that exceeds Python's integer digit limit is far outside the Unicode range.
        return unescape(re.sub(r"&#\d{99,};?", "\ufffd", text))


class _TreeBuilder:
    def __init__(self):
        self.current = Element("body")
        self.elements = [self.current]
        self._open_blocks = ["body"]
        self._open = defaultdict(int)

    def add_text(self, text: str) -> None:
        self.current.children.append(_decode_entities(text) if "&" in text else text)

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                open_block := self._open_blocks[-1]
            ) == "p" or open_block in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_block)
            self._open_blocks.append(tag)
        elif tag == self.current.tag == "a":
            self.end(tag)
        element = Element(tag, attribute_text, self.current)
        self.current.children.append(element)
        self.elements.append(element)
        self.current = element
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag, and its descendants. Unmatched end tags are ignored."""
        if tag in HEADINGS and self._open_blocks[-1] in HEADINGS:
            tag = self._open_blocks[-1]
        while self._open[tag]:
            closed_tag, self.current = self.current.tag, self.current.parent
            self._open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._open_blocks.pop()
            if closed_tag == tag:
                return
