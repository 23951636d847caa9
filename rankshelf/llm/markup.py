"""Tokenize a web page for template detection into elements, keyed by DOM path, and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Matches comments, raw-text elements, tags and declarations. Any of them may be truncated at the end of the page.
MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
FIRST_CHILD_PATTERN = re.compile(r"\s*<([a-zA-Z][a-zA-Z0-9]*)|")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
WHITESPACE_PATTERN = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")

# HTML elements by role: text flow, page layout, and elements treated as having no content.
FLOW_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption th summary".split()
)
LAYOUT_TAGS = set(
    """div section article main header footer nav aside form table tr td center details fieldset address menu
    dialog""".split()
)
VOID_TAGS = set(
    "br hr img input meta link area base col embed source track wbr html head body".split()
)
# Maps a start tag to the elements it implicitly closes when one of them is the innermost open element.
IMPLIED_END_TAGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}
# Inside a table, each of these start tags closes all open elements up to one of its listed parents.
TABLE_PARENTS = {"tr": ("table",), "td": ("table", "tr"), "th": ("table", "tr")}
# Tags, and keywords in classes, ids and roles, that mark an element as boilerplate rather than main content.
BOILERPLATE_TAGS = set(
    "header footer nav aside form menu dialog button select label svg template object".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager header masthead footer contentinfo copyright sidebar aside complementary
    widget related recommended share sharing social comment comments replies reply cookie cookies consent notice
    alert popup modal dialog newsletter subscribe signup login search""".split()
)
# Headings that introduce a boilerplate section.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\w+ )?(comments?|replies|responses)\W*\d*\W*|related (posts|stories|articles)",
    re.I,
)
SUBHEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")
# Classes with these prefixes describe an element's content or its neighbours, not its role.
DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

ROOT_PATH = 0
PLAIN, STYLED, LAYOUT, FURNITURE = range(4)


@dataclass
class Slot:
    """Element and character counts for one DOM path, on a single page or aggregated over a host's pages.

    `kind` is plain text (`PLAIN`), text with a class (`STYLED`), layout (`LAYOUT`) or explicit boilerplate
    (`FURNITURE`). `prose` and `linked` count the characters outside and inside links, excluding boilerplate
    descendants.
    """

    parent: int
    tag: str
    kind: int
    occurrences: int = 0
    prose: int = 0
    linked: int = 0
    pages: int = 1


class TextBlock(NamedTuple):
    """The text between two block boundaries, in the slot identified by `path`."""

    path: int
    text: str

    @property
    def token(self) -> int:
        """A hash that identifies the block by its slot and text."""
        return _hash_child_path(self.path, f">{self.text}")


class Page:
    """A parsed page: its `slots` keyed by path hash, parents first, and its text `blocks` in document order."""

    def __init__(self, html: str):
        self.slots = {ROOT_PATH: Slot(ROOT_PATH, "body", LAYOUT, occurrences=1)}
        self.blocks: list[TextBlock] = []
        self._html = html
        self._open = [ROOT_PATH]
        self._open_tags = Counter()
        self._pending = []
        self._linked = 0
        self._in_link = False
        self._muted_tag, self._muted_depth = None, 0
        self._first_block: dict[int, int] = {}

        offset = 0
        for match in MARKUP_PATTERN.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes, offset)
        self._add_text(html[offset:])
        self._end_block()
        for path, slot in reversed(self.slots.items()):
            if (
                slot.tag in ("div", "section")
                and slot.occurrences == 1
                and self._has_box_heading(path)
            ):
                slot.kind = FURNITURE
            if path != ROOT_PATH and slot.kind != FURNITURE:
                self.slots[slot.parent].prose += slot.prose
                self.slots[slot.parent].linked += slot.linked

    def _has_box_heading(self, path: int) -> bool:
        if self._first_block[path] == len(self.blocks):
            return False
        first_block = self.blocks[self._first_block[path]]
        heading = self.slots[first_block.path]
        return (
            heading.parent == path
            and heading.tag in SUBHEADING_TAGS
            and bool(BOILERPLATE_HEADING_PATTERN.fullmatch(first_block.text))
        )

    def _add_text(self, raw_text: str) -> None:
        if not self._muted_depth:
            self._pending.append(text := _decode_entities(raw_text))
            self._linked += len(text.strip()) if self._in_link else 0

    def _add_tag(
        self, tag: str, is_closing: bool, attributes: str, end_offset: int
    ) -> None:
        if tag in FLOW_TAGS or tag in LAYOUT_TAGS:
            if self._muted_depth and self._muted_tag == "template":
                return
            self._muted_depth = 0
            self._end_block()
            if is_closing:
                self._close(tag)
            else:
                self._enter(tag, attributes, end_offset)
        elif tag in ("br", "hr"):
            self._end_block()
        elif self._muted_depth:
            self._muted_depth += (tag == self._muted_tag) * (-1 if is_closing else 1)
        elif tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        elif not (is_closing or tag in VOID_TAGS or attributes.endswith("/")):
            self._muted_tag, self._muted_depth = tag, int(
                _classify_element(tag, attributes)[1] == FURNITURE
            )

    def _is_ended_by(self, innermost_tag: str, tag: str) -> bool:
        if tag in TABLE_PARENTS and self._open_tags["table"]:
            return innermost_tag not in TABLE_PARENTS[tag]
        return innermost_tag == "p" or innermost_tag in IMPLIED_END_TAGS.get(tag, ())

    def _enter(self, tag: str, attributes: str, end_offset: int) -> None:
        while self._is_ended_by(innermost_tag := self.slots[self._open[-1]].tag, tag):
            self._close(innermost_tag)
        parent = self._open[-1]
        # An article's header holds boilerplate such as the byline, but its headline is main content.
        if (
            tag == "h1"
            and self._open_tags["article"]
            and self.slots[parent].kind == FURNITURE
        ):
            parent = (
                self.slots[parent].parent
                if innermost_tag in ("header", "div")
                else parent
            )
        segment, kind = _classify_element(tag, attributes)
        # Siblings without a class or id can have different roles, distinguishable only by their first child tag.
        if tag in ("div", "td") and segment.endswith(" "):
            segment += f"<{FIRST_CHILD_PATTERN.match(self._html, end_offset)[1]}"
        path = _hash_child_path(parent, segment)
        if path not in self.slots:
            self.slots[path], self._first_block[path] = Slot(parent, tag, kind), len(
                self.blocks
            )
        self.slots[path].occurrences += 1
        self._open.append(path)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        self._in_link = False
        while self._open_tags[tag]:
            closed_tag = self.slots[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_block(self) -> None:
        if self._pending:
            text = WHITESPACE_PATTERN.sub(" ", "".join(self._pending)).strip()
            if text:
                slot = self.slots[self._open[-1]]
                link_chars = min(self._linked, len(text))
                slot.prose, slot.linked = (
                    slot.prose + len(text) - link_chars,
                    slot.linked + link_chars,
                )
                self.blocks.append(TextBlock(self._open[-1], text))
            self._pending, self._linked = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's path segment and kind.

    The segment combines the tag, the kind and the first class, role or id, with serial numbers stripped.
    """
    names, is_hidden = [], False
    if attributes:
        attr_map = {
            name.lower(): "".join(values)
            for name, *values in ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = " ".join(attr_map.get(name, "") for name in ("class", "role")).split()
        # Ids on text elements are anchors generated from the text, so they say nothing about the element's role.
        names += (
            attr_map.get("id", "").split()
            if tag in LAYOUT_TAGS or tag in ("ul", "ol")
            else []
        )
        is_hidden = "hidden" in attr_map or "display:none" in attr_map.get(
            "style", ""
        ).replace(" ", "")
    semantic_names = " ".join(
        name for name in names if not name.startswith(DESCRIPTIVE_PREFIXES)
    )
    words = {part.lower() for part in NAME_PART_PATTERN.findall(semantic_names)}
    if (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or (tag != "h1" and not words.isdisjoint(BOILERPLATE_KEYWORDS))
    ):
        kind = FURNITURE
    else:
        kind = LAYOUT if tag in LAYOUT_TAGS else STYLED if names else PLAIN
    return f"{tag} {kind} {_strip_serial_numbers(names[0]) if names else ''}", kind


def _strip_serial_numbers(name: str) -> str:
    return re.sub(r"[-_]\d+|\d{3,}", "", name)


def _decode_entities(raw_text: str) -> str:
    """Decode HTML character references.

    Oversized numeric references are replaced first: they are not valid code points, and Python refuses to parse
    integers with thousands of digits.
    """
    return (
        unescape(re.sub(r"&#\d{100,};?", "�", raw_text))
        if "&" in raw_text
        else raw_text
    )


def _hash_child_path(parent_path: int, segment: str) -> int:
    return xxh3_64_intdigest(segment.encode(), parent_path) >> 1
