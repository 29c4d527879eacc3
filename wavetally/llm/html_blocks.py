"""Parsing of HTML pages into text blocks and the element subtrees that contain them."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from enum import Enum
from functools import cached_property, lru_cache
from html import unescape
from itertools import accumulate

import xxhash

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements: their content is not parsed as markup and is excluded from the extracted text.
_RAW_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Optional end tags: maps a start tag to the open tags it implicitly closes and the tags that limit its scope.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate is identified by an element's tag, its ARIA role, or a keyword in its class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object search select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_MENU_LINK_DENSITY = 0.7

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | (?P<raw>{_RAW_TAGS})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
            | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
            | [!?/][^>]*+>? )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# No code point is this large, and Python raises an error when converting thousands of digits to an int.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


class ElementKind(Enum):
    """An element's classification, based on its tag and attributes."""

    PLAIN = "nothing"
    ARTICLE = "it is the article"
    MAIN = "it holds the article"
    SUSPECT = "it is furniture, unless it wraps the whole page"
    FURNITURE = "it is furniture"
    MUTED = "it is furniture within a block"


@dataclass(slots=True)
class Element:
    """An HTML element spanning the page's blocks from ``start`` (inclusive) to ``stop`` (exclusive).

    The digest hashes the tag followed by the text and child digests in order, and ignores attributes. Inline elements
    have no digest and share their parent's ``parts``, since a block may continue past their end tag.
    """

    tag: str
    kind: ElementKind
    start: int
    parts: list[bytes]
    stop: int = 0
    digest: int = 0


class Page:
    """A parsed page: its text blocks in document order and its non-empty block-level elements in post-order.

    Parsing takes linear time and tolerates malformed HTML. Unmatched end tags are ignored, and unclosed elements are
    closed with their parent.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self._menus: set[int] = set()
        self._open = [Element("", ElementKind.PLAIN, 0, [])]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._n_muted = self._n_linked = 0
        self._pending: list[str] = []

        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(html[position:])
        self._end_block()
        self._close_from(1)

    def main_text(
        self, templates: Container[int] = (), article_templates: Container[int] = ()
    ) -> str:
        """Return the article text, excluding subtrees whose digests are in ``templates``.

        ``article_templates`` is used instead within a marked article, and for ``p`` and ``h1`` in an unmarked one.
        """
        article_indices, is_marked = self._article_blocks
        template_indices = _get_block_indices(
            element
            for element in self.elements
            if element.digest
            in (
                article_templates
                if is_marked or element.tag in ("p", "h1")
                else templates
            )
        )
        return "\n".join(
            self.blocks[index] for index in sorted(article_indices - template_indices)
        )

    @property
    def marks_article(self) -> bool:
        """Whether the markup explicitly identifies the article, with an ``article`` or ``main`` tag or role."""
        return self._article_blocks[1]

    @cached_property
    def _article_blocks(self) -> tuple[set[int], bool]:
        """The indices of the candidate article blocks, and whether the markup explicitly marks them as the article."""
        candidates = set(range(len(self.blocks))) - _get_block_indices(
            self._of_kind(ElementKind.FURNITURE)
        )
        for likely_boilerplate in (
            self._of_kind(ElementKind.SUSPECT),
            self._suspects_but_wrappers(),
        ):
            remaining = candidates - _get_block_indices(likely_boilerplate)
            for kind in (ElementKind.ARTICLE, ElementKind.MAIN):
                if marked := remaining & _get_block_indices(self._of_kind(kind)):
                    return marked, True
        return remaining - self._menus, False

    def _of_kind(self, kind: ElementKind) -> Iterator[Element]:
        return (element for element in self.elements if element.kind is kind)

    def _suspects_but_wrappers(self) -> Iterator[Element]:
        """Yield likely boilerplate elements, excluding page wrappers, which contain a title and most of the text.

        Some sites wrap the whole page in a form, or in an element with a class such as "has-sidebar".
        """
        title_starts = sorted(
            element.start
            for element in self.elements
            if element.tag in ("article", "h1", "main")
        )
        char_offsets = [0, *accumulate(map(len, self.blocks))]
        for element in self._of_kind(ElementKind.SUSPECT):
            has_title = bisect_left(title_starts, element.start) < bisect_left(
                title_starts, element.stop
            )
            if not (
                has_title
                and 2 * (char_offsets[element.stop] - char_offsets[element.start])
                > char_offsets[-1]
            ):
                yield element

    def _add_text(self, text: str) -> None:
        if not self._n_muted:
            self._pending.append(
                unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._n_linked += len(self._pending[-1].strip()) if self._depths["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            if self._n_linked and self._n_linked > _MENU_LINK_DENSITY * sum(
                map(str.isalnum, text)
            ):
                self._menus.add(len(self.blocks))
            self.blocks.append(text)
            self._open[-1].parts.append(text.encode())
        self._pending, self._n_linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag not in _BLOCK_TAGS):
            return
        # Inside code blocks, classes such as "comment" are only for syntax highlighting.
        in_code = self._depths["pre"] or self._depths["code"]
        kind = _classify_element(
            tag,
            "" if in_code else attributes,
            bool(self._depths["article"] or self._depths["main"]),
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            Element(
                tag,
                kind,
                len(self.blocks),
                [] if tag in _BLOCK_TAGS else self._open[-1].parts,
            )
        )
        self._n_muted += kind is ElementKind.MUTED

    def _end(self, tag: str) -> None:
        if self._pending and tag in _BLOCK_TAGS:
            self._end_block()
        if depths := self._depths[tag]:
            element = self._open[depths[-1]]
            if element.parts is not self._open[-1].parts:
                # A misnested formatting end tag, as in <b><p>one</b> two, must not close the current block.
                if (
                    tag not in _BLOCK_TAGS
                    and tag != "a"
                    and element.kind is ElementKind.PLAIN
                ):
                    return
                self._end_block()
            self._close_from(depths[-1])

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            self._n_muted -= element.kind is ElementKind.MUTED
            if element.parts and element.tag in _BLOCK_TAGS:
                digest = xxhash.xxh3_64_digest(
                    b"\0".join([element.tag.encode(), *element.parts])
                )
                element.stop, element.digest, element.parts = (
                    len(self.blocks),
                    int.from_bytes(digest, signed=True),
                    [],
                )
                self.elements.append(element)
                self._open[-1].parts.append(digest)


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str, in_article: bool) -> ElementKind:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids: they are usually slugs of the heading text, so they can contain any keyword.
    class_and_id = f"{attrs.get('class', '')} {'' if tag in _HEADING_TAGS else attrs.get('id', '')}"
    words = {
        word.lower().rstrip(string.digits)
        for word in _NAME_WORD_PATTERN.findall(class_and_id)
    }
    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    is_site_header = (
        not in_article
        and (tag == "header" or "header" in words)
        and not words & _ARTICLE_KEYWORDS
    )
    is_boilerplate = is_hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    if tag not in _BLOCK_TAGS:
        return (
            ElementKind.MUTED
            if is_boilerplate or words & _BOILERPLATE_KEYWORDS
            else ElementKind.PLAIN
        )
    if tag in ("html", "body"):
        return ElementKind.PLAIN
    if is_boilerplate:
        return ElementKind.FURNITURE
    if "main" in (tag, role):
        return ElementKind.MAIN
    if tag == "form" or is_site_header or words & _BOILERPLATE_KEYWORDS:
        return ElementKind.SUSPECT
    return ElementKind.ARTICLE if "article" in (tag, role) else ElementKind.PLAIN


def _get_block_indices(elements: Iterable[Element]) -> set[int]:
    indices, max_stop = set(), 0
    for start, stop in sorted((element.start, element.stop) for element in elements):
        indices.update(range(max(start, max_stop), stop))
        max_stop = max(max_stop, stop)
    return indices
