"""Parse HTML into a tree of block elements with text blocks as leaves. Accepts any string and runs in linear time.

Boilerplate that can be identified from the markup alone is removed here. Ads, menus and comments vary between
pages just as articles do, so cross-page comparison cannot distinguish them from the main content.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT = "#text"
MAX_DEPTH = 60

# Tags, ARIA roles and class name keywords, grouped by how they affect text extraction.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup li main menu nav ol p pre section summary table td th tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
DOCUMENT_TAGS = set("body head html".split())
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer masthead menu nav navbar navigation newsletter notice pagination popup promo related share sidebar
    social sponsor sponsored subscribe""".split()
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
_SHOWN, _HEADINGS_ONLY, _HIDDEN = range(3)


@dataclass
class Node:
    """An element whose ``label`` is its tag and first class, or a ``text`` block at index ``place`` in the page."""

    label: str
    children: list["Node"] = field(default_factory=list)
    suspect: bool = False
    text: str = ""
    link_chars: int = 0
    place: int = 0


class _OpenElement(NamedTuple):
    """An entry on the open element stack, with the node and depth of its nearest block (itself or an ancestor)."""

    tag: str
    node: Node
    block_depth: int
    tree_depth: int
    visibility: int
    in_article: bool


def get_tag(label: str) -> str:
    """Return the tag name from a node label."""
    return label.partition(".")[0]


class _TreeBuilder:
    def __init__(self):
        self.root = Node("page")
        self.open = [_OpenElement("page", self.root, 0, 0, _SHOWN, False)]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.link_chars = self.blocks = 0

    def text(self, raw_text: str) -> None:
        if self.open[-1].visibility == _SHOWN:
            # Truncate numeric references: eight digits is already out of range, and int() rejects thousands of digits.
            text = (
                unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.pieces.append(text)
            self.link_chars += len(text.strip()) if self.depths["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.open[-1].node.children.append(
                Node(TEXT, text=text, link_chars=self.link_chars, place=self.blocks)
            )
            self.blocks += 1
        self.pieces, self.link_chars = [], 0

    def close(self, depth: int) -> None:
        if self.open[-1].block_depth >= depth:
            self.end_block()
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()

    def end_tag(self, tag: str) -> None:
        if self.depths[tag]:
            depth = self.depths[tag][-1]
            # A misnested formatting end tag, as in <b><p>one</b> two, does not close the block opened inside it.
            changes_visibility = (
                self.open[depth].visibility != self.open[depth - 1].visibility
            )
            if (
                tag in BLOCK_TAGS
                or tag == "a"
                or changes_visibility
                or depth > self.open[-1].block_depth
            ):
                self.close(depth)
        elif tag in ("p", "br"):
            self.end_block()

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or (tag not in BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/"))
        ):
            return
        while tag in BLOCK_TAGS and self.open[self.open[-1].block_depth].tag in {
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        }:
            self.close(self.open[-1].block_depth)

        parent = self.open[-1]
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attrs)
        }
        classes = attributes.get("class", "")
        role = attributes.get("role", "").lower()
        names = (
            classes if tag in HEADING_TAGS else f"{classes} {attributes.get('id', '')}"
        )
        keywords = {word.lower() for word in _NAME_WORD.findall(names)}
        is_header = tag == "header" or "header" in keywords
        is_suspect = (
            tag == "form"
            or bool(keywords & BOILERPLATE_KEYWORDS)
            or (is_header and not parent.in_article)
        )
        has_node = tag in BLOCK_TAGS and parent.tree_depth < MAX_DEPTH
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")

        visibility = parent.visibility
        if (
            is_hidden
            or tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or (is_suspect and (tag == "header" or not has_node))
        ):
            visibility = _HIDDEN
        elif visibility != _HIDDEN and (
            tag in HEADING_TAGS or (is_header and parent.in_article)
        ):
            visibility = _SHOWN if tag in HEADING_TAGS else _HEADINGS_ONLY

        node = parent.node
        semantic_tag = role if role in ("article", "main") else tag
        if has_node:
            node = Node(
                ".".join([semantic_tag, *re.sub(r"\d+", "", classes).split()[:1]]),
                suspect=is_suspect,
            )
            parent.node.children.append(node)
        depth = len(self.open)
        in_article = parent.in_article or semantic_tag in ("article", "main")
        block_depth = depth if tag in BLOCK_TAGS else parent.block_depth
        self.open.append(
            _OpenElement(
                tag,
                node,
                block_depth,
                parent.tree_depth + has_node,
                visibility,
                in_article,
            )
        )
        self.depths[tag].append(depth)


def _count_chars(node: Node) -> int:
    return len(node.text) + sum(map(_count_chars, node.children))


def _contains_tag(node: Node, tag: str) -> bool:
    return get_tag(node.label) == tag or any(
        _contains_tag(child, tag) for child in node.children
    )


def _prune(node: Node, page_chars: int) -> bool:
    """Remove boilerplate and empty elements under ``node``, and return whether to keep ``node`` itself.

    A form or a class like ``has-sidebar`` may wrap the whole page, so suspected boilerplate is kept if it
    contains the ``main`` element, or an ``h1`` and more than half of the page's text.
    """
    if node.suspect and not (
        _contains_tag(node, "main")
        or (_contains_tag(node, "h1") and 2 * _count_chars(node) > page_chars)
    ):
        return False
    node.children = [
        child for child in node.children if child.text or _prune(child, page_chars)
    ]
    return bool(node.children)


def parse_page(html: str) -> Node:
    """Parse HTML into a block tree, decoding character references and collapsing whitespace in its text."""
    builder = _TreeBuilder()
    pos = int(html.startswith("\ufeff"))
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.text(html[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            builder.end_tag(tag)
        elif tag in RAW_TEXT_TAGS and not markup[3].endswith("/"):
            end_match = re.compile(rf"</{tag}\b|\Z", re.IGNORECASE).search(html, pos)
            pos = end_match.start()
        elif tag:
            builder.start_tag(tag, markup[3])
    builder.text(html[pos:])
    builder.end_block()
    _prune(builder.root, _count_chars(builder.root))
    return builder.root
