"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors. An ancestor's
score is then discounted by its link density. The highest-scoring container is selected, along with any siblings
that continue the article.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from vitalstream.llm.batches import slice_batches
from vitalstream.llm.html_tree import (
    BLOCK_TAGS,
    HEADINGS,
    RAW_TEXT_TAGS,
    Element,
    parse,
)

# Tags that render no body text, and tags and roles that indicate boilerplate.
IGNORED_TAGS = RAW_TEXT_TAGS | frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)

# Class and id keywords that indicate boilerplate, and those that indicate main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Classes containing these words (e.g. "has-sidebar") are ignored because they do not describe the element itself.
_QUALIFIERS = frozenset("and category free has layout no tag with without".split())

# Block tags that are treated as text rather than as candidate containers.
_TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_LINE_BREAKING_TAGS = BLOCK_TAGS | {"br"}

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8, 1 / 16)
CHARS_PER_POINT = 50
MAX_LINK_DENSITY = 0.5

# Score multipliers for text next to the title, elements marked as content, and articles that contain the title.
TITLE_PROXIMITY_FACTOR = 3
MARKED_CONTENT_FACTOR = 3
TITLED_ARTICLE_FACTOR = 20

# Minimum score relative to the best container for including a sibling with similar or different markup.
SIMILAR_SIBLING_THRESHOLD = 0.2
OTHER_SIBLING_THRESHOLD = 0.6

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text has one line per block of the article, and
    ``<br>`` also ends a line. It is empty if the HTML is null or contains only boilerplate. Each page is parsed in
    full and independently, so null and duplicate ids pass through, other columns are ignored, empty input returns
    no rows, and no shuffle is needed.
    """
    html_df = pages.selectExpr(
        "CAST(page_id AS bigint)",
        "CAST(url AS string)",
        "make_valid_utf8(coalesce(CAST(html AS string), '')) AS html",
    )
    text_df = html_df.mapInArrow(
        _extract_text_batches, "page_id bigint, url string, text string"
    )
    return text_df.selectExpr("*", "bigint(length(text)) AS n_chars")


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        texts = [get_main_text(parse(html)) for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )


def get_main_text(elements: list[Element]) -> str:
    """Return the article text of a parsed page."""
    page = _ScoredPage(elements)
    return "\n".join(
        _normalize_whitespace(text)
        for _, text in _iter_text_blocks(page.article(), page.frame | page.link_lists)
    )


def _iter_text_blocks(
    nodes: list[Element | str], excluded: set[Element]
) -> Iterator[tuple[Element | None, str]]:
    """Yield ``(container, text)`` for each run of text between block boundaries."""
    fragments, stack = [], [(iter(nodes), None, True)]
    while stack:
        children, container, is_block = stack[-1]
        for child in children:
            if type(child) is str:
                fragments.append(child)
                continue
            is_block = child.tag in _LINE_BREAKING_TAGS
            if child not in excluded:
                child_container = (
                    child if is_block and child.tag not in _TEXT_TAGS else container
                )
                stack.append((iter(child.children), child_container, is_block))
            break
        else:
            stack.pop()
        if is_block and fragments:
            if text := "".join(fragments).strip():
                yield container, text
            fragments = []


def _normalize_whitespace(text: str) -> str:
    """Collapse whitespace to single spaces. The fast path relies on space being the only printable whitespace."""
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "itemprop")
    ).split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return {
        word
        for words in tokenized_names
        if _QUALIFIERS.isdisjoint(words)
        for word in words
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _find_elements_containing(elements: list[Element], *tags: str) -> set[Element]:
    """Return the elements that match any of ``tags``, along with all their ancestors."""
    matches = set()
    for element in elements:
        if element.tag in tags:
            while element and element not in matches:
                matches.add(element)
                element = element.parent
    return matches


class _ScoredPage:
    def __init__(self, elements: list[Element]):
        self.frame: set[Element] = set()
        self.marked_content: set[Element] = set()
        self.in_content: set[Element] = set()
        self.titled = _find_elements_containing(elements, "h1")
        self._classify(elements)

        self.chars = defaultdict(int)
        self.link_chars = defaultdict(int)
        self._measure(elements)
        self.link_lists = {
            element for element in self.link_chars if self._is_link_list(element)
        }

        self.points = defaultdict(float)
        title_bonus = defaultdict(float)
        title_parents = {element.parent for element in elements if element.tag == "h1"}
        for container, text in _iter_text_blocks(elements[:1], self.frame):
            points = (len(text) - 2 * text.count("  ")) / CHARS_PER_POINT + sum(
                map(text.count, ",،、，")
            )
            if container in title_parents:
                title_bonus[container] += (TITLE_PROXIMITY_FACTOR - 1) * points
            for weight in ANCESTOR_WEIGHTS:
                self.points[container] += weight * points
                if not (container := container.parent):
                    break
        self.scores = {
            element: (points + title_bonus[element]) * self._weight(element)
            for element, points in self.points.items()
        }

    def article(self) -> list[Element | str]:
        """Return the highest-scoring container and its related siblings, in document order."""
        if not any(self.scores.values()):
            return []
        best = max(self.scores, key=self.scores.get)
        best_points = self.points[best]
        best = next(
            (
                element
                for element in (best, *best.ancestors())
                if element.tag == "article"
            ),
            best,
        )
        if self._is_titled_article(best):
            return [best]
        while best.parent and self.chars[best.parent] == self.chars[best]:
            best = best.parent
        self.link_lists.discard(best)
        siblings = best.parent.children if best.parent else [best]
        return [
            sibling
            for sibling in siblings
            if sibling is best or self._continues(sibling, best, best_points)
        ]

    def _classify(self, elements: list[Element]) -> None:
        content_wrappers = _find_elements_containing(elements, "main") | (
            _find_elements_containing(elements, "article") & self.titled
        )
        for element in elements[1:]:
            tag = element.tag
            if element.parent in self.frame or tag in IGNORED_TAGS:
                self.frame.add(element)
                continue
            if element.parent in self.in_content:
                self.in_content.add(element)
            if (
                not (attributes := element.attributes())
                and tag not in BOILERPLATE_TAGS
                and tag not in ("article", "main")
            ):
                continue
            boilerplate_signals = {tag} & BOILERPLATE_TAGS
            words = set()
            if attributes:
                words = _extract_name_words(attributes)
                boilerplate_signals |= {attributes.get("role")} & BOILERPLATE_ROLES | (
                    {"hidden"} if _is_hidden(attributes) else set()
                )
                # Avoid false positives: heading ids repeat the heading text, and highlighted code uses classes like "comment".
                if tag not in HEADINGS and element.parent.tag not in ("code", "pre"):
                    boilerplate_signals |= words & BOILERPLATE_WORDS
            if element.parent in self.in_content and element in self.titled:
                boilerplate_signals.discard("header")
            is_page_wrapper = (
                element in content_wrappers
                or boilerplate_signals == {"form"}
                and element in self.titled
            )
            if boilerplate_signals and not is_page_wrapper:
                self.frame.add(element)
            elif (
                tag in ("article", "main")
                or attributes.get("role") == "main"
                or words & CONTENT_WORDS
            ):
                self.marked_content.add(element)
                self.in_content.add(element)

    def _measure(self, elements: list[Element]) -> None:
        for element in reversed(elements):
            if element not in self.frame:
                for child in element.children:
                    self.chars[element] += (
                        len(child.strip()) if type(child) is str else self.chars[child]
                    )
                if element.tag == "a" and "href" in element.attributes():
                    self.link_chars[element] = self.chars[element]
                if element.parent and element in self.link_chars:
                    self.link_chars[element.parent] += self.link_chars[element]

    def _link_density(self, element: Element) -> float:
        return self.link_chars.get(element, 0) / max(self.chars[element], 1)

    def _is_link_list(self, element: Element) -> bool:
        """Return whether link density identifies an element as a menu, even if it is not marked up as one."""
        is_list = (
            element.tag in ("div", "ol", "section", "table", "ul")
            and element not in self.titled
        )
        return is_list and self._link_density(element) > MAX_LINK_DENSITY

    def _is_titled_article(self, element: Element) -> bool:
        return element.tag == "article" and element in self.titled

    def _weight(self, element: Element) -> float:
        content_factor = MARKED_CONTENT_FACTOR if element in self.marked_content else 1
        factor = (
            TITLED_ARTICLE_FACTOR
            if self._is_titled_article(element)
            else content_factor
        )
        return factor * (1 - self._link_density(element))

    def _continues(
        self, sibling: Element | str, best: Element, best_points: float
    ) -> bool:
        """Return whether a sibling of the best container belongs to the same article."""
        is_complete = best in self.marked_content and best in self.titled
        if isinstance(sibling, str):
            return not is_complete
        if self._link_density(sibling) > MAX_LINK_DENSITY:
            return False
        if (
            sibling.tag in _TEXT_TAGS
            or sibling.tag not in BLOCK_TAGS
            or sibling in self.titled
            and best not in self.titled
        ):
            return not is_complete
        score_ratio = (
            self.points[sibling] * (1 - self._link_density(sibling)) / best_points
        )
        classes = best.attributes().get("class")
        if sibling.tag == best.tag and sibling.attributes().get("class") == classes:
            return (
                bool(classes)
                or sibling.tag == "section"
                or not is_complete
                and score_ratio >= SIMILAR_SIBLING_THRESHOLD
            )
        if sibling in self.marked_content:
            return score_ratio >= SIMILAR_SIBLING_THRESHOLD
        return best not in self.titled and score_ratio >= OTHER_SIBLING_THRESHOLD
