"""Parse an HTML page into layout nodes and text blocks that can be merged into a site-level tree.

Paragraphs, headings and inline markup do not get their own nodes: their text belongs to the
enclosing container. Malformed markup is handled much as a browser would handle it.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import xxhash

TOKEN_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg|select|button
        |audio|video|canvas|object)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset("html head body".split())
CONTAINER_TAGS = frozenset("article center div main section".split())
LAYOUT_TAGS = frozenset("dl ol table td th tr ul".split())
PROSE_TAGS = frozenset(
    """address blockquote caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup legend li p pre summary tbody tfoot thead""".split()
)
# Tags, and keywords in classes, ids and roles, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
# Keywords that mark the article container, used to distinguish its header from the site header.
ARTICLE_WORDS = frozenset("article entry post story".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS | LAYOUT_TAGS | PROSE_TAGS | BOILERPLATE_TAGS
HEADING_RANKS = {"h1": 3, "h2": 2, "h3": 1}
# Siblings with these tags form a single text flow, regardless of their classes.
TEXT_FLOW_TAGS = PROSE_TAGS | frozenset("dl ol table ul".split())
# Without a class these tags can hold anything, so siblings may serve different purposes.
GENERIC_TAGS = frozenset("div td tr".split())
GENERIC_SERIES = -1
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


class _Tag(NamedTuple):
    """A parsed start tag: a ``label`` built from its name, classes and id, plus derived flags.

    ``is_furniture`` marks boilerplate. ``is_header`` is true if "header" is the tag's only
    boilerplate marker.
    """

    label: str
    first_class: str
    is_furniture: bool
    is_main: bool
    is_header: bool
    names_article: bool


def _words(identifiers: str) -> list[str]:
    return [word.lower() for word in NAME_WORD_PATTERN.findall(identifiers)]


@lru_cache(maxsize=4096)
def _parse_start_tag(name: str, attributes: str) -> _Tag:
    attrs = {
        key.lower(): "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    # A heading's id is usually just a slug of its text (e.g. "related-work"), not a layout hint.
    if name in HEADING_TAGS and not BOILERPLATE_WORDS.issuperset(
        _words(attrs.get("id", ""))
    ):
        del attrs["id"]
    words = _words(" ".join(attrs.get(key, "") for key in ("class", "id", "role")))
    markers = BOILERPLATE_WORDS.intersection(words) | (BOILERPLATE_TAGS & {name})
    if "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        markers |= {"hidden"}
    return _Tag(
        label=".".join([name, *words]),
        first_class=next(iter(attrs.get("class", "").split()), ""),
        is_furniture=bool(markers),
        is_main=name in ("article", "main") or attrs.get("role") == "main",
        is_header=markers == {"header"},
        names_article=not ARTICLE_WORDS.isdisjoint(words),
    )


@dataclass(slots=True)
class Node:
    """A container element. Its ``key`` is the same on every page that has it at the same path.

    Siblings share a ``series`` if they are part of the text flow or have the same tag and first
    class. ``heading`` is the highest ``HEADING_RANKS`` value in the node's own text.
    """

    key: int
    parent: int
    is_furniture: bool = False
    is_main: bool = False
    in_main: bool = False
    is_article: bool = False
    is_header: bool = False
    names_article: bool = False
    series: int = GENERIC_SERIES
    heading: int = 0
    children: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0

    @property
    def has_title(self) -> bool:
        return self.heading == HEADING_RANKS["h1"]


class PageTree:
    """The layout tree of a single page.

    ``nodes`` lists parents before their children. ``blocks`` holds ``(node index, text)`` pairs
    in document order.
    """

    def __init__(self, markup: str) -> None:
        self.nodes = [Node(key=0, parent=0)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("", 0)]
        self._open_counts = Counter()
        self._siblings = Counter()
        self._series: dict[tuple[int, str, str], int] = {}
        self._pieces: list[str] = []
        self._in_link = False
        offset = 0
        for token in TOKEN_PATTERN.finditer(markup):
            start, end = token.span()
            if start > offset:
                self._add_text(markup[offset:start])
            offset = end
            _, closing_slash, name, attributes = token.groups()
            if name and (name := name.lower()) not in IGNORED_TAGS:
                if closing_slash:
                    self._end(name)
                else:
                    self._start(name, attributes)
        self._add_text(markup[offset:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        self._pieces.append(text)
        if self._in_link:
            self.nodes[self._open[-1][1]].link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                node_idx = self._open[-1][1]
                self.blocks.append((node_idx, text))
                self.nodes[node_idx].chars += len(text)
            self._pieces = []

    def _start(self, name: str, attributes: str) -> None:
        if name in VOID_TAGS:
            if name in ("br", "hr"):
                self._end_block()
            return
        tag = _parse_start_tag(name, attributes)
        # Inside an article, a heading or table row marked "header" is content, not boilerplate.
        if (
            tag.is_header
            and name not in CONTAINER_TAGS
            and name not in BOILERPLATE_TAGS
        ):
            tag = tag._replace(is_furniture=not self.nodes[self._open[-1][1]].in_main)
        if name in BLOCK_TAGS:
            self._end_block()
            implicitly_closed = ("p", *IMPLIED_END_TAGS.get(name, ()))
            while self._open[-1][0] in implicitly_closed:
                self._pop()
        else:
            self._in_link |= name == "a" and "href" in attributes.lower()
            if not tag.is_furniture or self._open_counts["pre"]:
                if self._open_counts[name]:
                    self._push(name, self._open[-1][1])
                return
            self._end_block()

        node_idx = self._open[-1][1]
        parent = self.nodes[node_idx]
        parent.children.append(tag.label)
        is_layout = name in LAYOUT_TAGS or tag.label != name
        if (
            tag.is_furniture
            or name in CONTAINER_TAGS
            or (is_layout and not parent.in_main)
        ):
            node_idx = self._add_node(name, tag, node_idx)
        if name in HEADING_RANKS:
            self.nodes[node_idx].heading = max(
                self.nodes[node_idx].heading, HEADING_RANKS[name]
            )
        self._push(name, node_idx)

    def _add_node(self, name: str, tag: _Tag, parent_idx: int) -> int:
        parent = self.nodes[parent_idx]
        node_idx = len(self.nodes)
        self._siblings[parent_idx, tag.label] += 1
        path_segment = f"{tag.label}#{self._siblings[parent_idx, tag.label]}".encode()
        key = xxhash.xxh3_64_intdigest(path_segment, parent.key) >> 1
        node = Node(
            key,
            parent_idx,
            is_furniture=tag.is_furniture,
            is_main=tag.is_main,
            in_main=parent.in_main or tag.is_main,
            is_article=name == "article",
            is_header=tag.is_header,
            names_article=tag.names_article,
        )
        if name in TEXT_FLOW_TAGS and not tag.is_furniture:
            node.series = self._series.setdefault((parent_idx, "", ""), node_idx)
        elif tag.first_class or name not in GENERIC_TAGS:
            node.series = self._series.setdefault(
                (parent_idx, name, tag.first_class), node_idx
            )
        self.nodes.append(node)
        return node_idx

    def _end(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self._end_block()
        if name == "a" or name in BLOCK_TAGS:
            self._in_link = False
        if self._open_counts[name]:
            while self._pop() != name:
                pass

    def _push(self, name: str, node_idx: int) -> None:
        self._open.append((name, node_idx))
        self._open_counts[name] += 1

    def _pop(self) -> str:
        name, node_idx = self._open[-1]
        if node_idx != self._open[-2][1]:
            self._end_block()
        self._open.pop()
        self._open_counts[name] -= 1
        return name
