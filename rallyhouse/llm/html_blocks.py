"""Segmentation of HTML into text blocks with features derived from the markup.

Malformed markup is handled mostly as browsers handle it, in linear time.
"""

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Inline elements, void elements, and elements implicitly closed by another of the same tag.
_INLINE_TAGS = _name_set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark
    nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr button input"""
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_AUTO_CLOSED_TAGS = _name_set("a dd dt li option p td th tr")
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_HEAD_TAGS = _name_set("base link meta noscript template")
# Tags, and words in a class, id or role, that indicate boilerplate rather than article text.
_BOILERPLATE_TAGS = _name_set(
    """aside audio button canvas dialog footer head menu nav noscript object
    select svg template video"""
)
_BOILERPLATE_WORDS = _name_set(
    """ad ads advert adverts advertisement alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar social sponsor sponsored subscribe toolbar widget"""
)
# Boilerplate containers whose nested articles are never the page's main content.
_SECONDARY_CONTENT_NAMES = _name_set(
    "aside comment comments dialog footer related replies reply template"
)
# Words indicating that a class describes a layout or topic instead, as in `has-sidebar`.
_MODIFIER_WORDS = _name_set("category has layout no tag with without")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
    | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python refuses to parse integers with thousands of digits. Eight already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


class Region(IntEnum):
    """The page region containing a block. Higher values are more likely to be main content."""

    FURNITURE = 0
    BODY = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A paragraph, heading, list item or cell, with the fraction of its characters inside links."""

    text: str
    link_density: float
    region: Region
    is_heading: bool


class _Element(NamedTuple):
    tag: str = ""
    region: Region = Region.BODY
    in_link: bool = False
    in_heading: bool = False
    in_header: bool = False
    in_form: bool = False
    frees_articles: bool = False


def split_blocks(page: str, frees_articles: bool = False) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed.

    With `frees_articles`, an article is recognised even inside an unclosed menu or a wrapper with a
    boilerplate name, but not inside comments, teasers or hidden elements.
    """
    parser = _BlockParser(frees_articles)
    position = int(page.startswith("\ufeff"))
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks open elements and accumulates the text between block boundaries."""

    def __init__(self, frees_articles: bool):
        self.blocks: list[Block] = []
        self._stack = [_Element(frees_articles=frees_articles)]
        self._open = Counter()
        self._parts: list[str] = []
        self._home: _Element | None = None
        self._linked, self._after_break = 0, False

    def add_text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if element.region == Region.FURNITURE and element.tag in _INLINE_TAGS:
            return
        text = (
            html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        if text and not text.isspace():
            self._home, self._after_break = self._home or element, False
            self._linked += len(" ".join(text.split())) if element.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if self._open["head"] and tag not in _HEAD_TAGS:
            self.close("head")
        if tag in _AUTO_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _INLINE_TAGS:
            self.end_block()
            if self._open["p"] and tag not in _VOID_TAGS:
                self.close("p")
        if tag not in _VOID_TAGS and not (tag != "a" and attributes.endswith("/")):
            self._stack.append(_make_child_element(self._stack[-1], tag, attributes))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        remaining_open = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining_open:
            self._open[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if container := self._home:
            text = " ".join("".join(self._parts).split())
            # Everything in a header is boilerplate except an article's title.
            is_title = container.in_heading and container.region > Region.BODY
            is_boilerplate = container.in_form or (container.in_header and not is_title)
            region = Region.FURNITURE if is_boilerplate else container.region
            self.blocks.append(
                Block(text, self._linked / len(text), region, container.in_heading)
            )
        self._parts, self._home, self._linked = [], None, 0


def _make_child_element(parent: _Element, tag: str, raw_attributes: str) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    words = (
        _extract_attribute_words(attributes)
        if attributes and tag not in ("html", "body")
        else frozenset()
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    region = parent.region
    role = attributes.get("role")
    frees_articles = (
        parent.frees_articles
        and not is_hidden
        and _SECONDARY_CONTENT_NAMES.isdisjoint({tag, *words})
    )
    if "main" in (tag, role):
        region = max(region, Region.MAIN)
    elif frees_articles and "article" in (tag, role):
        return _Element(tag, Region.ARTICLE)
    elif is_hidden or tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        region = Region.FURNITURE
    elif "article" in (tag, role) and region != Region.FURNITURE:
        region = Region.ARTICLE
    return _Element(
        tag,
        region,
        parent.in_link or (tag == "a" and "href" in attributes),
        parent.in_heading or tag in _HEADING_TAGS,
        parent.in_header
        or tag == "header"
        or ("header" in words and tag not in _HEADING_TAGS),
        # Some sites wrap the whole page in a form, including the article.
        tag == "form" or (parent.in_form and region <= parent.region),
        frees_articles,
    )


def _extract_attribute_words(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    word_sets = ({word.lower() for word in _CLASS_WORD.findall(name)} for name in names)
    return frozenset().union(
        *(words for words in word_sets if not words & _MODIFIER_WORDS)
    )
