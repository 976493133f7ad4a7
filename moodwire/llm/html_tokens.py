"""Tokenize HTML into a flat sequence of tags and text nodes, annotated with their context."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# Element names by their role in the HTML standard.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Boilerplate is detected by tag name, or by a keyword in the class, id or role attribute.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)
# Words after a qualifier describe an element's contents or topic, not its role, e.g. "has-sidebar".
_QUALIFIERS = frozenset("and category has no tag with without".split())
# Headings and table parts, for which the "header" keyword does not indicate boilerplate.
_HEADER_OWNER_TAGS = _HEADING_TAGS | frozenset("caption dt td th thead tr".split())
# These blocks are implicit menus if they contain several links and no other words.
_MENU_BLOCKS = frozenset("center div ol p section ul".split())
_MENU_LINKS = 3

# Matches a comment, declaration, raw text element or tag, even if truncated at the end of input.
_MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z) | <[!?][^>]*+>?
    | <(?P<raw>script|style|textarea|title)(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LETTER_OR_DIGIT = re.compile(r"\w")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Token(NamedTuple):
    """A tag (``text`` is None) or a text node.

    For a tag, ``kind`` is the tag name. For text, it is the name of the enclosing block, or ``a``
    inside a link. ``zone`` is ``inside`` or ``outside`` the content identified by article markup,
    or ``unmarked`` if the page has no reliable article markup.
    """

    kind: str
    zone: str
    text: str | None
    words: int = 0

    @property
    def breaks_block(self) -> bool:
        """Whether this token is a boundary between text blocks."""
        return self.text is None and (
            self.kind in _BLOCK_TAGS or self.kind == "furniture"
        )


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    parent: "_Element | None"
    block: str = "body"
    in_link: bool = False
    in_code: bool = False
    invisible: bool = False
    furniture: bool = False
    is_story: bool = False
    in_story: bool = False
    # These counts include descendants once _accumulate_element_counts has run.
    plain_words: int = 0
    links: int = 0
    headings: int = 0
    discussions: int = 0


class _ParsedPage:
    """A page's elements and its tag and text events, parsed in one pass regardless of nesting."""

    def __init__(self, html: str) -> None:
        self.elements = [_Element("", None)]
        self.events: list[tuple[_Element, str | None]] = []
        self._open = self.elements[:]
        self._open_names: Counter[str] = Counter()
        self._open_furniture: list[_Element] = []
        offset = 0
        for match in _MARKUP.finditer(html):
            self._text(html[offset : match.start()])
            offset = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["rest"])
        self._text(html[offset:])

    def _text(self, text: str) -> None:
        if text:
            self.events.append((self._open[-1], unescape(text)))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._text(" ")
            return
        while tag in _BLOCK_TAGS and self._open[-1].block in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end(self._open[-1].block)
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        element = _build_element(tag, attributes, self._open[-1])
        self._unwrap(element)
        self.elements.append(element)
        self.events.append((element, None))
        if tag not in _VOID_TAGS and not _SELF_CLOSED.search(raw_attrs):
            self._open.append(element)
            self._open_names[tag] += 1
            if element.furniture:
                self._open_furniture.append(element)

    def _end(self, tag: str) -> None:
        while self._open_names[tag]:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if self._open_furniture and self._open_furniture[-1] is element:
                self._open_furniture.pop()
            self.events.append((element, None))
            if element.name == tag:
                break

    def _unwrap(self, element: _Element) -> None:
        """Clear the boilerplate flag on ancestors that wrap the main element or article title."""
        in_article = self._open_names["article"] or self._open_names["main"]
        if element.name == "main" or (element.name == "h1" and in_article):
            while self._open_furniture:
                self._open_furniture.pop().furniture = False
        elif element.name in ("h1", "article"):
            while self._open_furniture and self._open_furniture[-1].name == "form":
                self._open_furniture.pop().furniture = False


def _build_element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
    element = _Element(tag, parent, tag if tag in _BLOCK_TAGS else parent.block)
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    element.in_code = parent.in_code or tag in ("code", "pre")
    element.invisible = parent.invisible or tag in _NON_PROSE_TAGS
    element.furniture = tag in _BOILERPLATE_TAGS
    element.is_story = tag in ("article", "main") or attributes.get("role") == "main"
    element.in_story = parent.in_story or element.is_story
    if attributes and tag not in ("html", "body", "main"):
        # Inside code blocks, class names such as "comment" come from syntax highlighting.
        hints = (
            set()
            if parent.in_code and tag not in _BLOCK_TAGS
            else _boilerplate_hints(tag, attributes)
        )
        element.furniture |= "comment" in hints if element.is_story else bool(hints)
        element.discussions = int("comments" in hints)
        hidden = "hidden" in attributes or _INVISIBLE.search(
            attributes.get("style", "")
        )
        element.invisible |= bool(hidden)
    return element


def _boilerplate_hints(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the boilerplate keywords in an element's class, id and role attributes."""
    hints = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = map(str.lower, _NAME_WORDS.findall(name))
        hints |= _BOILERPLATE_WORDS.intersection(
            takewhile(lambda w: w not in _QUALIFIERS, words)
        )
    return hints - {"header"} if tag in _HEADER_OWNER_TAGS else hints


def tokenize(html: str) -> list[Token]:
    """Tokenize HTML and decode character references, tolerating malformed input.

    Scripts, styles and other non-rendered content produce no tokens. Boilerplate elements, such as
    menus, ads and comment sections, produce only their start and end tags. The same applies to
    implicit link menus inside an article or main element.
    """
    page = _ParsedPage(html)
    _accumulate_element_counts(page)
    for element in page.elements:
        element.furniture |= _is_implicit_menu(element)
    events = _visible_events(page)
    title = next((element for element, _ in events if element.name == "h1"), None)
    content_elements, primary_article = _find_article_elements(page.elements, title)
    default_zone = "outside" if content_elements else "unmarked"
    tokens = []
    for element, text in events:
        is_boundary = element is primary_article and text is None
        zone = (
            "inside"
            if element in content_elements and not is_boundary
            else default_zone
        )
        tokens.append(
            Token(
                _token_kind(element, text), zone, text, len(text.split()) if text else 0
            )
        )
    return tokens


def _visible_events(page: _ParsedPage) -> list[tuple[_Element, str | None]]:
    """Return the events that are neither hidden nor inside boilerplate."""
    boilerplate_descendants = set()
    for element in page.elements[1:]:
        if element.parent.furniture or element.parent in boilerplate_descendants:
            boilerplate_descendants.add(element)
    return [
        (element, text)
        for element, text in page.events
        if not (
            element.invisible
            or element in boilerplate_descendants
            or (text and element.furniture)
        )
    ]


def _accumulate_element_counts(page: _ParsedPage) -> None:
    """Count non-link words, links, headings and comment sections in each element's subtree."""
    for element, text in _visible_events(page):
        if text is None:
            element.links = int(element.name == "a" and element.in_link)
            element.headings = int(element.name in _HEADING_TAGS)
        elif not element.in_link and _LETTER_OR_DIGIT.search(text):
            element.plain_words += len(text.split())
    for element in reversed(page.elements[1:]):
        element.parent.plain_words += element.plain_words
        element.parent.links += element.links
        element.parent.headings += element.headings
        element.parent.discussions += element.discussions


def _is_implicit_menu(element: _Element) -> bool:
    if element.links < _MENU_LINKS or element.plain_words or element.headings:
        return False
    return (
        element.name in _MENU_BLOCKS and element.parent.in_story and not element.in_code
    )


def _token_kind(element: _Element, text: str | None) -> str:
    if text is not None:
        return "a" if element.in_link else element.block
    return (
        "furniture"
        if element.furniture and element.name in _BLOCK_TAGS
        else element.name
    )


def _find_article_elements(
    elements: list[_Element], title: _Element | None
) -> tuple[set[_Element], _Element | None]:
    """Return the elements within article or main markup, and the primary article if there is one.

    Markup that contains neither the title nor half of the page's prose is ignored as a teaser.
    The primary article contains the title and most of the marked-up prose. If there is one, only
    article subtrees are included. If it also has a comment section, other articles without a
    heading are treated as user comments.
    """
    article_roots = (e for e in elements if e.is_story and not e.parent.in_story)
    word_count = sum(element.plain_words for element in article_roots)
    if not (title and title.in_story) and (
        not word_count or 2 * word_count < elements[0].plain_words
    ):
        return set(), None
    primary_article, ancestor = None, title
    while ancestor:
        if ancestor.name == "article" and 2 * ancestor.plain_words > word_count:
            primary_article = ancestor
        ancestor = ancestor.parent
    if primary_article is None:
        return {element for element in elements if element.in_story}, None
    content_elements = {primary_article}
    for element in elements:
        is_content = element.name == "article" and (
            element.headings or not primary_article.discussions
        )
        if is_content or element.parent in content_elements:
            content_elements.add(element)
    return content_elements, primary_article
