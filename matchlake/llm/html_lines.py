"""Extract the visible text of an HTML page as lines, each annotated with its role in the markup.

This is a lenient single pass over the tags, not a full parser: it accepts any input and runs in linear time.
"""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Page zones, ordered from least to most likely to be main content. FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)


def _to_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
_VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_PROSE_TAGS = _to_name_set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th"
)
_BLOCK_TAGS = _PROSE_TAGS | _to_name_set(
    """address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr html
    legend main menu nav ol section summary table tbody tfoot thead tr ul"""
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_BOILERPLATE_TAGS = _to_name_set(
    "aside audio button canvas dialog footer form menu nav object select svg template video"
)
# Words in class names, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = _to_name_set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus foot footer gdpr menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget"""
)
_HEADER_WORDS = _to_name_set("header masthead")
# Class names with these prefixes describe an element's state or topic, as in "has-sidebar" or "tag-social".
_QUALIFIER_WORDS = _to_name_set("category has is no tag with without")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Block(NamedTuple):
    """A block element. ``slot`` hashes its tag and class path from the root, so it is comparable across pages."""

    tag: str = ""
    zone: int = UNMARKED
    has_class: bool = False
    slot: int = 0
    parent_slot: int = 0

    @property
    def is_prose(self) -> bool:
        return self.tag in _PROSE_TAGS

    def child(self, tag: str, zone: int, classes: str) -> "Block":
        # Strip digits, since class names like "post-17" vary between pages that share a template.
        signature = f"<{tag} {classes}>".encode().translate(None, b"0123456789")
        return Block(
            tag, zone, bool(classes), zlib.crc32(signature, self.slot), self.slot
        )


class Line(NamedTuple):
    text: str
    is_link: bool
    block: Block


class _Element(NamedTuple):
    """An open element and the block that contains its text."""

    tag: str
    zone: int
    block: Block


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    words = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = [part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if _QUALIFIER_WORDS.isdisjoint(parts[:-1]):
            words.update(parts)
    return words


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    """Return an element's zone, given its tag, attributes and ``parent_zone``."""
    if parent_zone < MAIN and (tag == "main" or attributes.get("role") == "main"):
        return MAIN
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    words = _extract_attribute_words(attributes) if attributes else set()
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_page_header = parent_zone < MAIN and (
        tag == "header" or not _HEADER_WORDS.isdisjoint(words)
    )
    if (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or is_page_header
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return FURNITURE
    return (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articleBody"
        else parent_zone
    )


class _LineParser:
    def __init__(self):
        self.stack = [_Element("", UNMARKED, Block())]
        self.open = Counter()
        self.lines = []
        self.parts = []
        self.is_link = True

    def text(self, text: str) -> None:
        element = self.stack[-1]
        # Drop inline boilerplate, such as a button in a paragraph, without breaking the line.
        if element.zone != FURNITURE or element.block.zone == FURNITURE:
            self.parts.append(_unescape_html(text))
            self.is_link = self.is_link and (
                self.open["a"] > 0 or not any(map(str.isalnum, self.parts[-1]))
            )

    def end_line(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.lines.append(Line(text, self.is_link, self.stack[-1].block))
            self.parts, self.is_link = [], True

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            current_tag = self.stack[-1].block.tag
            if (
                current_tag == "p" and tag != "br"
            ) or current_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.end(current_tag)
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self.stack[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        # Per the HTML standard, a nested article represents a comment on the outer article.
        zone = (
            FURNITURE
            if tag == "article" and self.open[tag]
            else _classify_zone(tag, attributes, parent.zone)
        )
        block = (
            parent.block.child(tag, zone, attributes.get("class", ""))
            if tag in _BLOCK_TAGS
            else parent.block
        )
        self.stack.append(_Element(tag, zone, block))
        self.open[tag] += 1

    def end(self, tag: str) -> None:
        # Browsers ignore unmatched end tags, except for these two.
        if tag in ("p", "br"):
            self.end_line()
        target_depth = self.open[tag] - 1
        while self.open[tag] > target_depth >= 0:
            if self.stack[-1].tag in _BLOCK_TAGS:
                self.end_line()
            self.open[self.stack.pop().tag] -= 1


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references to avoid Python's int parsing limit; eight digits already exceed the max code point.
    return html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))


def extract_text_lines(page: str) -> list[Line]:
    """Return one line per text block in page order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    tokens = _MARKUP_PATTERN.split(page)
    for text, closing_slash, tag, raw_attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            parser.text(text)
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attributes)
    parser.text(tokens[-1])
    parser.end_line()
    return parser.lines
