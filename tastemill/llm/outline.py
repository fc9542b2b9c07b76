"""A lenient, single-pass parser for the block structure of an HTML page."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import xxhash

PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption "
    "table caption thead tbody tfoot tr th td".split()
)
# Elements that are never main content, identified by tag, ARIA role, or class or id keyword.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog search button select label svg template object audio video "
    "canvas".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alert "
    "alertdialog".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination masthead footer sidebar widget related share social cookie "
    "cookies consent notice popup modal newsletter subscribe comment comments reply replies".split()
)
ARTICLE_NAMES = frozenset(
    "article article-body entry-content post-content story-body".split()
)
# Prefixes of classes and ids that describe an element's features or topic rather than its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_BLOCK_TAGS = PROSE_TAGS | set(
    "div section article main header address details summary center fieldset "
    "nav aside footer form menu dialog search".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Start tag -> (open tags it implicitly closes, ancestor tags that limit the scope of the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# Every branch also matches markup truncated by the end of the page, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass
class Element:
    """A block element, or an inline boilerplate element.

    Its subtree spans the elements from its own index up to ``end``, and ``digest`` is a hash of
    their tags and text. ``role`` is ``furniture`` (boilerplate by tag, ARIA role or visibility),
    ``named furniture`` (boilerplate by class or id), ``header``, ``article``, ``main``, ``prose``
    (a text element without class or id), or ``box`` (anything else).
    """

    tag: str
    role: str
    parent: int
    end: int = 0
    size: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


@dataclass
class TextBlock:
    """A run of text, the index of its containing element, and whether it is mostly link text."""

    owner: int
    text: str
    linked: bool


class Outline:
    """The ``elements`` and text ``blocks`` of a page, in document order. Element 0 is the root."""

    def __init__(self, page: str, seed: int = 0):
        self.elements = [Element("", "box", 0)]
        self.blocks: list[TextBlock] = []
        self._seed = seed
        self._open = [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._words: list[str] = []
        self._interrupted: list[tuple[list[str], int]] = []
        self._in_link, self._link_size = False, 0
        position = 0
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if is_end_tag:
                self._end(tag)
            else:
                self._start(tag, attributes)
        self._add_text(page[position:])
        self._close_through(0)

    def _add_text(self, raw: str) -> None:
        if raw:
            self._words.append(_unescape_html(raw) if "&" in raw else raw)
            self._link_size += len(self._words[-1].strip()) if self._in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        self._in_link = self._in_link or tag == "a"
        role = _classify_element(tag, attributes.lower())
        if tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
            if tags_to_close and self._innermost(*tags_to_close) > self._innermost(
                *scope_tags
            ):
                self._close_through(self._innermost(*tags_to_close))
            self._end("p")
            self._open_element(tag, role)
        elif role.endswith("furniture") or self._innermost(tag):
            # Inside a code block, a span with class "comment" is content, not boilerplate.
            if not attributes.endswith("/") and not self._innermost("pre"):
                self._interrupted.append((self._words, self._link_size))
                self._words, self._link_size = [], 0
                self._open_element(tag, role)

    def _open_element(self, tag: str, role: str) -> None:
        self.elements.append(Element(tag, role, self._open[-1]))
        self._open.append(len(self.elements) - 1)
        self._open_by_tag[tag].append(self._open[-1])

    def _end(self, tag: str) -> None:
        self._in_link = self._in_link and tag != "a"
        if self._open_by_tag.get(tag):
            self._close_through(self._open_by_tag[tag][-1])
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()

    def _innermost(self, *tags: str) -> int:
        return max((self._open_by_tag[tag] or [0])[-1] for tag in tags)

    def _close_through(self, element_index: int) -> None:
        while self._open and self._open[-1] >= element_index:
            self._end_block()
            element = self.elements[self._open.pop()]
            self._open_by_tag[element.tag].pop()
            element.end = len(self.elements)
            serialized = "\n".join([element.tag, *element.content])
            element.digest = xxhash.xxh64_intdigest(serialized, self._seed) >> 1
            if self._open and element.size:
                self.elements[element.parent].size += element.size
                self.elements[element.parent].content.append(f" {element.digest}")
            if self._open and element.tag not in _BLOCK_TAGS:
                self._words, self._link_size = self._interrupted.pop()
            else:
                self._in_link = False

    def _end_block(self) -> None:
        if self._words and (text := " ".join("".join(self._words).split())):
            self.blocks.append(
                TextBlock(self._open[-1], text, 2 * self._link_size > len(text))
            )
            self.elements[self._open[-1]].size += len(text)
            self.elements[self._open[-1]].content.append(text)
        self._words, self._link_size = [], 0


def _unescape_html(raw: str) -> str:
    """Unescape character references, truncating long numbers to avoid Python's int digit limit."""
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw))


def _classify_element(tag: str, attributes: str) -> str:
    if tag in BOILERPLATE_TAGS:
        return "furniture"
    default_role = tag if tag in ("article", "main", "header") else "box"
    if not re.search("class|id|role|itemprop|style|hidden", attributes):
        return "prose" if tag in PROSE_TAGS else default_role
    attr_map = {
        name: "".join(values) for name, *values in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attr_map.get('class', '')} {attr_map.get('id', '')}".split()
    semantic_names = [name for name in names if not name.startswith(_MODIFIER_PREFIXES)]
    words = set(re.findall("[a-z]+", " ".join(semantic_names)))
    is_hidden = "hidden" in attr_map or "display:none" in attr_map.get(
        "style", ""
    ).replace(" ", "")
    if is_hidden or attr_map.get("role") in BOILERPLATE_ROLES:
        return "furniture"
    if words & BOILERPLATE_WORDS and tag != "main":
        return "named furniture"
    if attr_map.get("role") in ("article", "main"):
        return attr_map["role"]
    if attr_map.get("itemprop") == "articlebody" or ARTICLE_NAMES.intersection(names):
        return "article"
    if "header" in words and default_role == "box":
        return "header"
    return "prose" if tag in PROSE_TAGS and not names else default_role
