"""Parse an HTML page into text blocks, each with its tag path. Accepts any input, including malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements grouped by how the parser handles them. All others are treated as inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article aside body center details dialog div footer form header main nav section".split()
)
_LISTS_AND_TABLES = frozenset("caption dd dl dt li menu ol table td th tr ul".split())
_PARAGRAPHS = frozenset(
    "address blockquote fieldset figcaption figure p pre summary".split()
)
_BLOCKS = HEADINGS | CONTAINERS | _LISTS_AND_TABLES | _PARAGRAPHS
_LINE_BREAKS = frozenset("br hr".split())
_TEXTLESS_TAGS = frozenset(
    "area base col embed head html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Open elements that each start tag implicitly closes. Every block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt", "p"},
    "dt": {"dd", "dt", "p"},
    "li": {"li", "p"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate around the main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog discussion disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo recommended related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe) (?=[\s/>]) [^>]*+ (?:(?<=/)>|.*?(?:</\1[^>]*+>?|\Z))
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Names such as "has-sidebar" or "tag-cookies" do not describe the element itself.
_QUALIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8}+)[0-9]*+|&#0++")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of block tags from the root, distinguished by their class, id and role tokens."""

    tag: str
    parent: "TagPath | None"
    children: dict[tuple[str, str], "TagPath"] = field(default_factory=dict)


class Block(NamedTuple):
    """A span of text with no line breaks. ``furniture`` is true if the markup identifies it as boilerplate."""

    text: str
    link_chars: int
    path: TagPath
    in_article: bool
    furniture: bool


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    path: TagPath
    text_before: int = 0
    unread: bool = False
    in_article: bool = False
    named_furniture: bool = False
    holds: str = ""
    furniture_depth: int = 0
    in_title_area: bool = False


def parse_page_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the visible blocks in document order, and all tag paths with parents before children.

    Character references are decoded and whitespace is collapsed to single spaces. Missing end tags are inferred and
    unmatched ones are ignored. Runs in time linear in the page size, regardless of nesting.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position, (_, closing_slash, tag, attributes) = match.end(), match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.paths = [TagPath("body", None)]
        self.current = _Element("", None, self.paths[0])
        self.elements = []
        self.open_tags = Counter()
        self.blocks = []
        self.pieces = []
        self.link_chars = 0
        self.text_so_far = 0

    def add_text(self, text: str) -> None:
        if not self.current.unread:
            # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands.
            text = unescape(
                _OVERLONG_REFERENCE.sub(r"&#0\1", text) if "&#" in text else text
            )
            self.pieces.append(text)
            self.link_chars += len(text.strip()) if self.open_tags["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _LINE_BREAKS:
            self._end_block()
        elif tag in _BLOCKS:
            self._end_block()
            while self.current.path.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            self._push(tag, attributes)
        elif tag not in _TEXTLESS_TAGS and (tag == "a" or not attributes.endswith("/")):
            if tag == "a":
                self.close(tag)
            # Ignore plain formatting tags: they do not affect the output and are often misnested.
            if attributes or tag in _SKIPPED_TAGS or tag == "span":
                self._push(tag, attributes)

    def close(self, tag: str) -> None:
        target_depth = self.open_tags[tag] - 1
        while 0 <= target_depth < self.open_tags[tag]:
            self._pop()

    def finish(self) -> tuple[list[Block], list[TagPath]]:
        self._end_block()
        while self.current.parent:
            self._pop()
        for element, n_chars in reversed(self.elements):
            # A wrapper around the main content is not boilerplate, regardless of its class, id or role.
            wraps_content = (
                element.holds == "main"
                or element.holds == "h1"
                and 2 * n_chars > self.text_so_far
            )
            has_boilerplate_marker = (
                element.tag in _BOILERPLATE_TAGS
                or element.named_furniture
                and not wraps_content
            )
            element.furniture_depth = (
                element.parent.furniture_depth + has_boilerplate_marker
            )
            element.in_title_area = (
                element.parent.in_title_area
                or element.tag == "header"
                and element.in_article
            )
        blocks = []
        for text, link_chars, element in self.blocks:
            is_title = element.in_title_area and element.path.tag in HEADINGS
            is_boilerplate = element.furniture_depth > (1 if is_title else 0)
            blocks.append(
                Block(
                    text,
                    min(link_chars, len(text)),
                    element.path,
                    element.in_article,
                    is_boilerplate,
                )
            )
        return blocks, self.paths

    def _push(self, tag: str, attributes: str) -> None:
        parent, (names, is_hidden) = self.current, _parse_names_and_hidden_flag(
            tag, attributes
        )
        element = _Element(
            tag,
            parent,
            parent.path,
            self.text_so_far,
            parent.unread or is_hidden or tag in _SKIPPED_TAGS,
        )
        element.in_article = parent.in_article or tag in ("article", "main")
        element.holds = tag if tag in ("h1", "main") else ""
        if tag in _BLOCKS:
            element.named_furniture = (
                tag == "form"
                or tag != "body"
                and not _BOILERPLATE_WORDS.isdisjoint(names)
            )
            child_key = (tag, " ".join(names))
            if child_key not in parent.path.children:
                parent.path.children[child_key] = TagPath(tag, parent.path)
                self.paths.append(parent.path.children[child_key])
            element.path = parent.path.children[child_key]
        self.current = element
        self.open_tags[tag] += 1

    def _pop(self) -> None:
        element = self.current
        if element.tag in _BLOCKS:
            self._end_block()
        self.elements.append((element, self.text_so_far - element.text_before))
        self.open_tags[element.tag] -= 1
        self.current = element.parent
        if element.holds and self.current.holds != "main":
            self.current.holds = element.holds

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append((text, self.link_chars, self.current))
            self.text_so_far += len(text)
        self.pieces, self.link_chars = [], 0


def _parse_names_and_hidden_flag(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return the tokens in an element's class, id and role attributes, and whether the element is hidden."""
    if not attributes:
        return [], False
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore a heading's id, since it is generated from the heading text.
    name_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = _QUALIFIER.sub(
        "", " ".join(attr_values.get(name, "") for name in name_attrs)
    )
    is_hidden = "hidden" in attr_values or attr_values.get("aria-hidden") == "true"
    is_hidden = is_hidden or bool(_INVISIBLE_STYLE.search(attr_values.get("style", "")))
    return [token.lower() for token in _NAME_PART.findall(names)], is_hidden
