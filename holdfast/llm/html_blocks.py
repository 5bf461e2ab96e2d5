"""Parse HTML, including malformed markup, into text blocks attached to a tree of block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from holdfast.llm.html_names import (
    ADVERT_WORDS,
    LAYOUT_WORDS,
    NOISE_WORDS,
    split_name_words,
    strip_state_names,
)

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Tags for text structure and for page layout. Both kinds end the current block.
TEXT_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption details summary".split()
)
TABLE_TAGS = set("table caption thead tbody tfoot tr td th".split())
LAYOUT_TAGS = set(
    "div section article main center hgroup address header footer nav aside form fieldset menu".split()
)
BLOCK_TAGS = TEXT_TAGS | TABLE_TAGS | LAYOUT_TAGS
# Elements whose content is not readable text, and void elements, which have no content.
IGNORED_TAGS = set(
    "script style title noscript template iframe object svg canvas audio video dialog "
    "select datalist textarea button label legend".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, where HTML makes their end tags optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

DIGITS = re.compile(r"\d+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser raises on marked sections, which browsers treat as comments, and on overlong numeric character references.
MARKED_SECTION, OVERLONG_REFERENCE = "<![", re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. `names` holds its class, role and itemprop, and its id with digits removed."""

    tag: str
    names: str
    parent: "Element | None"


@dataclass
class Block:
    """A run of text between block-level tags. `link_chars` is the number of its characters inside links."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[str, list[Element], list[Block]]:
    """Return a page's title, its elements (parents before children) and its text blocks in document order."""
    parser = _BlockParser()
    parser.feed(OVERLONG_REFERENCE.sub("�", html.replace(MARKED_SECTION, "<! [")))
    parser.close()
    parser.end_block()
    return " ".join(parser.title.split()), parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.elements = [Element("body", "", None)]
        self.blocks = []
        self.current = self.elements[0]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.after_break = False
        self.silent_tag = None
        self.silent_open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if self.silent_tag:
            self.silent_open[tag] += 1
        elif tag == "hr" or tag == "br" and self.after_break:
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        elif tag in BLOCK_TAGS or _is_custom_boilerplate_tag(tag):
            self._open(tag, attributes)
        elif (
            tag in IGNORED_TAGS
            or tag not in VOID_TAGS | {"html", "body"}
            and _is_hidden_or_advert(attributes)
        ):
            self.silent_tag, self.silent_open = tag, Counter([tag])
        elif tag == "a":
            self.in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self.silent_tag and self.silent_open[tag]:
            self.silent_open[tag] -= 1
            self.silent_tag = (
                self.silent_tag if self.silent_open[self.silent_tag] else None
            )
        elif self.open_tags[tag]:
            self.end_block()
            self.silent_tag, self.in_link = None, False
            while self._close() != tag:
                pass
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if self.silent_tag == "title":
            self.title = self.title or data
        elif not self.silent_tag:
            self.pieces.append(data)
            self.after_break = self.after_break and data.isspace()
            self.link_chars += len(data.strip()) if self.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(
                Block(text, min(self.link_chars, len(text)), self.current)
            )
        self.pieces, self.link_chars, self.after_break = [], 0, False

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_block()
        while (
            self.current.tag == "p"
            or self.current.tag in HEADINGS
            or self.current.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        self.current = Element(tag, _element_names(tag, attributes), self.current)
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def _close(self) -> str:
        closed, self.current = self.current, self.current.parent
        self.open_tags[closed.tag] -= 1
        return closed.tag


def _element_names(tag: str, attributes: dict[str, str | None]) -> str:
    element_id = DIGITS.sub("", attributes.get("id") or "")
    # A heading id such as "search-and-rescue" is an anchor slug of its text and does not describe the element's role.
    is_anchor = tag in HEADINGS and "-" in element_id
    names = [
        *map(attributes.get, ("class", "role", "itemprop")),
        None if is_anchor else element_id,
    ]
    names += [
        None if tag in BLOCK_TAGS else tag,
        "hidden" if _is_hidden(attributes) else None,
    ]
    return strip_state_names(" ".join(filter(None, names)))


def _is_custom_boilerplate_tag(tag: str) -> bool:
    """Return whether `tag` is a custom element whose name suggests boilerplate, such as `site-footer`."""
    return "-" in tag and bool(split_name_words(tag) & (LAYOUT_WORDS | NOISE_WORDS))


def _is_hidden_or_advert(attributes: dict[str, str | None]) -> bool:
    """Return whether an inline element is hidden or an advert."""
    class_names = attributes.get("class")
    return _is_hidden(attributes) or bool(
        class_names and split_name_words(strip_state_names(class_names)) & ADVERT_WORDS
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(attributes.get("style") and HIDDEN_STYLE.search(attributes["style"]))
