"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with a
weight that decays at each level. A container's score is discounted by its link density. The
highest-scoring container is kept, along with siblings that appear to belong to the same article.
Elements whose tag or attributes mark them as boilerplate are excluded from both scoring and output.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from rosterlake.llm.tasks import map_texts

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
_CONTAINER_TAGS = set(
    "article blockquote center details div dl figure main ol section table td th tr ul".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas label math noscript object select svg template video".split()
)
_IMPLIED_TAGS = set("body head html".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"dialog|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|"
    r"pagination|popup|promo|related|replies|reply|share|sidebar|signup|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?![a-z])"
)
_CONTENT_NAME = re.compile(
    r"(?<![a-z])(?:article|body|content|entry|main|post|story|text)(?![a-z])"
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_MIN_SIBLING_PARAGRAPH_CHARS = 80
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_LINK_LIST_DENSITY = 0.5


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None
    names: str = ""
    furniture: bool = False
    article: _Element | None = None
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    kept: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def declared(self) -> bool:
        return self.tag in ("article", "main") or bool(_CONTENT_NAME.search(self.names))

    @property
    def score(self) -> float:
        return self.points and (self.points + _CONTENT_BONUS * self.declared) * (
            1 - self.link_density
        )


class _Page:
    """A page parsed into block elements (parents first) and text blocks. Tolerates unclosed tags."""

    def __init__(self, html: str) -> None:
        self.elements = [_Element("body", None)]
        self.blocks: list[tuple[_Element, str, int]] = []
        # Stack of open tags: (tag, enclosing block element, whether to skip its text).
        self._open = [("body", self.elements[0], False)]
        self._depths: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        position = 0
        for match in _MARKUP.finditer(html):
            self._read(html[position : match.start()])
            position = match.end()
            if match[2]:
                self._close(match[3].lower())
            elif match[3]:
                self._start(match[3].lower(), match[4])
        self._read(html[position:])
        self._end_block()

    def _read(self, text: str) -> None:
        if text and not self._open[-1][2]:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
            self._text.append(text)
            if self._depths["a"]:
                self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._open[-1][1], text, self._link_chars))
        self._text, self._link_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or (tag in _SKIPPED_TAGS and raw_attrs.endswith("/"))
        ):
            return
        if tag == "a":
            self._close("a")
            if "href" not in raw_attrs.lower():
                return
        if tag in _BLOCK_TAGS:
            self._close("p")
            while self._open[-1][1].tag in _IMPLIED_END_TAGS.get(tag, "").split():
                self._close(self._open[-1][1].tag)

        _, element, skip_text = self._open[-1]
        names, hidden = _describe(raw_attrs)
        skip_text = skip_text or hidden or tag in _SKIPPED_TAGS
        # A header inside an article contains the headline, so it is not boilerplate.
        names_to_check = names.replace("header", "") if element.article else names
        is_boilerplate = bool(_BOILERPLATE_NAME.search(names_to_check))
        if tag in _BLOCK_TAGS:
            is_boilerplate |= tag in _BOILERPLATE_TAGS and not (
                tag == "header" and element.article
            )
            element = _Element(tag, element, names, is_boilerplate, element.article)
            if tag == "article":
                element.article = element
            self.elements.append(element)
        self._open.append(
            (tag, element, skip_text or (is_boilerplate and tag not in _BLOCK_TAGS))
        )
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
            self._depths[self._open.pop()[0]] -= 1


def extract_article_text(html: str) -> str:
    """Extract the article's text blocks in document order, one per line, with HTML entities decoded."""
    page = _Page(html)
    _propagate_boilerplate(page.elements)
    blocks = [block for block in page.blocks if not block[0].furniture]
    for element, text, link_chars in blocks:
        element.chars += len(text)
        element.link_chars += link_chars
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
    for element, text, link_chars in blocks:
        points = (
            min(len(text) / _MIN_PARAGRAPH_CHARS, 1)
            + text.count(",")
            + min(len(text) // 100, 3)
        )
        points *= 1 - link_chars / len(text)
        ancestor = element.parent if _is_paragraph(element, text) else element
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor is not None:
                ancestor.points += weight * points
                ancestor = ancestor.parent

    best = max(page.elements, key=lambda element: element.score)
    if best.score <= 0:
        return ""
    best = best.article or best
    min_points = max(_SIBLING_SCORE_RATIO * best.score, _MIN_SIBLING_SCORE)
    while (
        best.parent is not None
        and best.parent.chars == best.chars
        and best.tag != "article"
    ):
        best = best.parent
    for element in page.elements:
        if element.parent is best.parent:
            element.kept = element is best or _is_article_sibling(
                element, best, min_points
            )
        elif element.parent is not None and element.parent.kept:
            is_link_list = (
                element.tag in _CONTAINER_TAGS
                and element.link_density > _LINK_LIST_DENSITY
            )
            element.kept = not is_link_list
    return "\n".join(text for element, text, _ in blocks if element.kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null, empty and boilerplate-only pages produce empty text. Pages are parsed in full regardless of length
    or depth, and ties go to the first container. Duplicate rows, null ids and null URLs are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    texts = map_texts(
        pages,
        lambda batch: [[extract_article_text(html) for html in batch.to_pylist()]],
        "text string",
        keep=["page_id", "url"],
        text="html",
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _describe(raw_attrs: str) -> tuple[str, bool]:
    """Return a start tag's lowercased class, id and role values, and whether the element is hidden."""
    if not raw_attrs:
        return "", False
    attributes = {
        name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(raw_attrs)
    }
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return _CAMEL_CASE_BOUNDARY.sub("-", names).lower(), hidden or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants.

    ``main``, an article's ``h1`` and their ancestors are unflagged first, unless they are an ``aside``,
    ``footer`` or ``nav``.
    """
    content_wrappers = set()
    for element in reversed(elements):
        if (
            element in content_wrappers
            or element.tag == "main"
            or (element.tag == "h1" and element.article)
        ):
            element.furniture = element.tag in ("aside", "footer", "nav")
            content_wrappers.add(element.parent)
    for element in elements[1:]:
        element.furniture |= element.parent.furniture


def _is_paragraph(element: _Element, text: str) -> bool:
    """Return whether the element is a paragraph, or a nested ``div`` with a single long text block."""
    if element.tag == "div":
        is_nested = element.parent.parent is not None
        return (
            element.chars == len(text) >= _MIN_SIBLING_PARAGRAPH_CHARS
            and is_nested
            and not element.declared
        )
    return element.tag in _PARAGRAPH_TAGS


def _is_article_sibling(sibling: _Element, best: _Element, min_points: float) -> bool:
    """Return whether a sibling of the highest-scoring container belongs to the same article."""
    if sibling.link_density > _LINK_LIST_DENSITY / 2:
        return False
    if best.tag in ("article", "main"):
        return sibling.tag == "h1" or (
            sibling.tag == best.tag and sibling.points >= min_points
        )
    if sibling.tag in _PARAGRAPH_TAGS:
        return (
            sibling.tag in _HEADING_TAGS
            or sibling.chars >= _MIN_SIBLING_PARAGRAPH_CHARS
        )
    same_markup = (sibling.tag, sibling.names) == (best.tag, best.names) and (
        best.names or best.tag == "section"
    )
    return bool(same_markup) or sibling.points >= min_points
