"""Split an HTML page into text blocks annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by their role in a page.
CONTAINER_TAGS = _names("article aside div footer form header main nav section td")
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = _names(
    "address blockquote body caption center dd details dl dt fieldset figcaption figure hr li ol p "
    "pre summary table th tr ul"
)
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | PARAGRAPH_TAGS
OPTIONAL_END_TAGS = _names("dd dt li td th tr")
VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_CONTENT_TAGS = _names(
    "button iframe noscript object script select style svg template textarea title"
)
BOILERPLATE_TAGS = _names("aside dialog footer form header menu nav")

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = _names(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus foot footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar topbar widget"
)
# Class names that describe an element's layout or topic, such as "has-sidebar".
MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(?:category|has|no|tag|with|without)[-_]\S*")
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# int() rejects strings with thousands of digits, and eight digits already exceed the Unicode range.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*")
MAX_ANCESTORS = 8


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    link_density: float
    is_furniture: bool
    heading: str | None  # enclosing heading tag, such as "h1"
    article: int  # ID of the innermost enclosing <article>, or 0 if there is none
    in_main: bool
    containers: tuple[
        int, ...
    ]  # nearest ancestor container IDs, innermost last; 0 is the page root


class _Element(NamedTuple):
    tag: str = ""
    is_unseen: bool = False
    is_furniture: bool = False
    is_link: bool = False
    heading: str | None = None
    article: int = 0
    in_main: bool = False
    containers: tuple[int, ...] = (0,)


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    matches = {tag} if tag in BOILERPLATE_TAGS else set()
    if attributes and tag not in ("html", "body"):
        identifiers = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        words = IDENTIFIER_WORD_PATTERN.findall(
            " ".join(
                n for n in identifiers.split() if not MODIFIER_CLASS_PATTERN.match(n)
            )
        )
        matches |= BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    # An article's header contains its title, so it is not boilerplate.
    return bool(matches - {"header"} if in_article else matches)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._containers = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close("p")
            if tag in OPTIONAL_END_TAGS and self._open[-1].tag == tag:
                self._close(tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            if element.is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, instead of failing on unknown types."""
        return self.parse_bogus_comment(i, report)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        is_main = tag == "main" or attributes.get("role") == "main"
        is_boilerplate = _is_boilerplate(tag, attributes, parent.article > 0)
        skip_text = (
            tag in NON_CONTENT_TAGS
            or _is_hidden(attributes)
            or is_boilerplate
            and tag not in BLOCK_TAGS
        )
        containers = parent.containers
        if tag in CONTAINER_TAGS:
            self._containers += 1
            containers = (*containers[-MAX_ANCESTORS:], self._containers)
        self._open_tags[tag] += 1
        self._open.append(
            _Element(
                tag,
                parent.is_unseen or skip_text,
                (parent.is_furniture or is_boilerplate) and not is_main,
                parent.is_link or tag == "a" and "href" in attributes,
                tag if tag in HEADING_TAGS else parent.heading,
                containers[-1] if tag == "article" else parent.article,
                parent.in_main or is_main,
                containers,
            )
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1]
            context = (
                element.is_furniture,
                element.heading,
                element.article,
                element.in_main,
                element.containers,
            )
            self.blocks.append(Block(text, self._link_chars / len(text), *context))
        self._pieces, self._link_chars = [], 0


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in document order."""
    parser = _BlockParser()
    parser.feed(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    # Unparsed input starting with "<" is truncated markup, so do not flush it as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.blocks
