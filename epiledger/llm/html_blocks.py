"""Split an HTML page into blocks of visible text and classify each block by its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Page zones, from least to most likely to contain the main text. FURNITURE is page chrome.
FURNITURE, ARTICLE_IN_FURNITURE, UNMARKED, MAIN, ARTICLE = range(5)

# Elements whose content is never rendered as text, void elements, and elements that start a block.
_NON_RENDERED_TAGS = "iframe noscript script style template textarea title".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

# Tags, and words in a class, id or role, that identify the page chrome around an article.
_PAGE_CHROME_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
_PAGE_CHROME_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)
# Names starting with one of these words are modifiers, such as "has-sidebar", and are ignored.
_QUALIFIERS = frozenset("category content has layout no tag with".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Keep at most eight digits: Python rejects integer strings with thousands of digits, and eight
# already exceed the Unicode range.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block with its tag and zone. Entities are decoded and whitespace is collapsed."""

    text: str
    tag: str
    zone: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    zone: int
    shown: bool
    in_link: bool


def extract_blocks(page: str) -> list[Block]:
    """Return the page's non-empty blocks in order. Accepts any string, including malformed HTML."""
    parser = _BlockParser()
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        if text:
            parser.add_text(text)
        if is_end_tag:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_block()
    return parser.blocks


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments and trailing text have an empty tag."""
    pos = 0
    while markup := _MARKUP_PATTERN.search(page, pos):
        end_slash, tag, attributes = markup.groups("")
        text = page[pos : markup.start()]
        tag = tag.lower()
        pos = markup.end()
        if tag in _CLOSING_TAG_PATTERNS:
            if not end_slash and not attributes.endswith("/"):
                pos = _CLOSING_TAG_PATTERNS[tag].search(page, pos).end()
            tag = ""
        yield text, bool(end_slash), tag, attributes
    yield page[pos:], False, "", ""


class _BlockParser:
    """Parser that tracks a page's open elements and collects its text into blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", "body", UNMARKED, shown=True, in_link=False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._only_links = True

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.shown:
            text = (
                html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._only_links &= element.in_link or not any(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            enclosing_tag = self._stack[-1].block_tag
            if tag != "br" and (
                enclosing_tag == "p" or enclosing_tag == tag in _CLOSED_BY_SIBLING
            ):
                self.close(enclosing_tag)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith(('"/', " /"))
        ):
            self._stack.append(_create_child_element(self._stack[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close an element and its unclosed descendants. An unmatched end tag closes no element."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            innermost = self._stack[-1].tag
            if innermost in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                return
            self._open_tags[self._stack.pop().tag] -= 1
            if innermost == tag:
                return

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            is_menu = self._only_links and element.zone != ARTICLE
            zone = FURNITURE if is_menu else element.zone
            self.blocks.append(Block(text, element.block_tag, zone))
        self._parts, self._only_links = [], True


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE_PATTERN.search(
        attr_values.get("style", "")
    )
    is_visible = parent.shown and not is_hidden
    in_link = parent.in_link or tag == "a"
    words = _extract_name_words(attr_values)
    # A header inside an article contains its title, so it is not page chrome.
    is_page_header = (tag == "header" or "header" in words) and parent.zone < MAIN
    is_page_chrome = (
        tag in _PAGE_CHROME_TAGS or is_page_header or bool(words & _PAGE_CHROME_WORDS)
    )
    if tag not in _BLOCK_TAGS:
        return _Element(
            tag,
            parent.block_tag,
            parent.zone,
            is_visible and not is_page_chrome,
            in_link,
        )

    if tag == "main" or attr_values.get("role") == "main":
        zone = max(parent.zone, MAIN)
    elif is_page_chrome and tag not in ("html", "body"):
        zone = FURNITURE
    elif tag == "article" or attr_values.get("itemprop") == "articleBody":
        zone = ARTICLE if parent.zone >= UNMARKED else ARTICLE_IN_FURNITURE
    else:
        zone = parent.zone
    return _Element(tag, tag, zone, is_visible, in_link)


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    name_words = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if words and words[0] not in _QUALIFIERS:
            name_words.update(words)
    return name_words
