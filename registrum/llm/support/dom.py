"""Parse possibly malformed HTML into a tree of block elements, and align two such trees."""

import html
import re
from dataclasses import dataclass, field

PROSE_TAGS = {
    *"p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
}

# Boilerplate tags, and the class, id or role keywords that mark other elements as boilerplate.
_BOILERPLATE_TAGS = {*"nav header footer aside form menu dialog".split()}
_BOILERPLATE_KEYWORDS = {
    *"ad ads advert advertisement sponsored promo banner cookie cookies consent notice".split(),
    *"nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead".split(),
    *"footer contentinfo sidebar complementary related share social newsletter subscribe".split(),
    *"popup modal comment comments reply replies".split(),
}
_CONTAINER_TAGS = {
    *"body main article section div address details summary center fieldset".split()
}
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | {"table", "caption", "tr", "td", "th"}
)

# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements past these depth and width limits share nodes to keep alignment cheap. No text is lost.
_DEEPEST, _WIDEST = 100, 48

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe|svg|select|button)
             (?=[\s>]) (?![^<>]*/>) .*? (?:</\1\s*>|\Z)
           | [!?][^>]*>?
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a group of repeated sibling elements such as paragraphs."""

    number: int
    tag: str
    label: str
    parent: "Node | None" = None
    is_furniture: bool = False
    in_article: bool = False
    children: dict = field(default_factory=dict)

    def shape(self) -> list:
        """Return the subtree's structure, without text, as ``[label, number, child shapes]``."""
        return [
            self.label,
            self.number,
            [child.shape() for child in self.children.values()],
        ]


@dataclass(slots=True)
class Block:
    node: Node
    text: str
    link_chars: int


class Page:
    """A parsed page, with ``nodes`` ordered parents first and text ``blocks`` in reading order."""

    def __init__(self, source: str):
        self.nodes, self.blocks = [Node(0, "", "")], []
        self._open = [("", self.nodes[0])]
        self._open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
        parts = _MARKUP_PATTERN.split(source.removeprefix("\N{BYTE ORDER MARK}"))
        fragments = [parts[0]]
        link_chars = 0
        in_link = False
        for closing_slash, tag, attributes, text in zip(
            *(parts[group::5] for group in range(2, 6))
        ):
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS or tag == "hr":
                self._add_block("".join(fragments), link_chars)
                fragments, link_chars = [], 0
                if closing_slash:
                    self._end(tag)
                    in_link = False
                elif tag != "hr":
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = not closing_slash and "href" in attributes.lower()
            elif tag == "br":
                fragments.append(" ")
            fragments.append(text)
            link_chars += len(text) * in_link
        self._add_block("".join(fragments), link_chars)

    def _add_block(self, raw_text: str, link_chars: int) -> None:
        # bytes.split() splits only on ASCII whitespace, which preserves non-breaking spaces.
        if raw_text and (
            text := b" ".join(html.unescape(raw_text).encode().split()).decode()
        ):
            self.blocks.append(
                Block(self._open[-1][1], text, min(link_chars, len(text)))
            )

    def _start(self, tag: str, attributes: str) -> None:
        while (
            open_tag := self._open[-1][0]
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(open_tag)
        self._open.append((tag, self._node_for(tag, attributes)))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_counts.get(tag):
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def _node_for(self, tag: str, attributes: str) -> Node:
        parent = self._open[-1][1]
        if len(self._open) > _DEEPEST:
            return parent
        tokens = attributes and re.findall(
            "[a-z]+", " ".join(_ATTRIBUTE_PATTERN.findall(attributes)).lower()
        )
        markers = _BOILERPLATE_KEYWORDS.intersection(tokens) | _BOILERPLATE_TAGS & {tag}
        # A header inside an article contains its title, so it does not count as boilerplate.
        is_boilerplate = (
            bool(markers - {"header"} if parent.in_article else markers)
            and tag != "body"
        )
        label = tag if tag == "body" else ".".join([tag, *tokens[:2]])

        if len(parent.children) >= _WIDEST:
            label = tag
        merge_siblings = (
            label != tag
            or tag in PROSE_TAGS
            or tag == "tr"
            or len(parent.children) >= _WIDEST
        )
        child_key = (label, is_boilerplate) if merge_siblings else len(parent.children)
        if child_key not in parent.children:
            in_article = parent.in_article or tag == "article"
            self.nodes.append(
                Node(len(self.nodes), tag, label, parent, is_boilerplate, in_article)
            )
            parent.children[child_key] = self.nodes[-1]
        return parent.children[child_key]


def match_trees(left: list, right: list) -> list[tuple[int, int]]:
    """Match two shapes with simple tree matching (Yang, 1991) and return the paired node numbers.

    The result is a maximum matching of nodes with equal labels that preserves ancestry and order.
    """
    if left[0] != right[0]:
        return []
    prev_row = [[]] * (len(right[2]) + 1)
    for left_child in left[2]:
        row = [[]]
        for index, right_child in enumerate(right[2]):
            matches = prev_row[index] + match_trees(left_child, right_child)
            row.append(max(prev_row[index + 1], row[-1], matches, key=len))
        prev_row = row
    return [(left[1], right[1]), *prev_row[-1]]


def assign_slots(shape: list, template: list) -> list[str]:
    """Return slot names, by node number, that are consistent across pages aligned to ``template``.

    A node with no match in the template is named after its parent's slot and its own label.
    """
    matches = dict(match_trees(shape, template))
    slots = {}
    stack = [(shape, "")]
    while stack:
        (label, number, children), parent_slot = stack.pop()
        slots[number] = str(matches.get(number, f"{parent_slot}/{label}"))
        stack += ((child, slots[number]) for child in children)
    return [slots[number] for number in range(len(slots))]
