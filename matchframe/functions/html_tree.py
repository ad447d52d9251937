"""A small HTML element tree for the page extractors.

Pages are parsed with the standard library's tolerant ``html.parser`` into
nodes that keep tag, attributes, class tokens, children and text, in
document order. Character references are decoded by the parser.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
})


class Node:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent

    def text(self) -> str:
        """All descendant text joined, untrimmed."""
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self):
        """Descendant elements in document order (pre-order), self excluded."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))


class ElementsWithin:
    """Finds the first element with a class within another one, in a time that
    doesn't depend on how much there is within."""

    def __init__(self, root: Node):
        self.nodes = list(root.iter())
        self.place = {id(node): i for i, node in enumerate(self.nodes)}
        self.last = list(range(len(self.nodes)))  # the place of the last element within each
        self.with_class: dict[str, list[int]] = {}
        for i in range(len(self.nodes) - 1, -1, -1):
            above = self.place.get(id(self.nodes[i].parent))
            if above is not None:
                self.last[above] = max(self.last[above], self.last[i])
        for i, node in enumerate(self.nodes):
            for css_class in node.classes:
                self.with_class.setdefault(css_class, []).append(i)

    def first(self, node: Node, css_class: str) -> Node | None:
        at, places = self.place[id(node)], self.with_class.get(css_class, [])
        following = bisect_right(places, at)
        return self.nodes[places[following]] if following < len(places) and places[following] <= self.last[at] else None


def _attributes(pairs: list) -> dict:
    """A tag's attributes; of repeated ones the first counts."""
    attributes = {}
    for key, value in pairs:
        attributes.setdefault(key, "" if value is None else value)
    return attributes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.open = [self.root]
        self.open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, _attributes(attrs), self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Node(tag, _attributes(attrs), self.open[-1]))

    def handle_endtag(self, tag):
        # Ends the innermost such element and all within; a stray end tag ends nothing.
        while self.open_tags[tag]:
            closed = self.open.pop()
            self.open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str) -> Node:
    """Parse a page into its element tree (never raises on bad markup)."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


class _SeenEnough(Exception):
    pass


class _ElementScan(HTMLParser):
    def __init__(self, see: Callable[[Node], bool]):
        super().__init__(convert_charrefs=True)
        self.see = see

    def handle_starttag(self, tag, attrs):
        if self.see(Node(tag, _attributes(attrs), None)):
            raise _SeenEnough


def scan_html(html: str, see: Callable[[Node], bool]) -> None:
    """Show the elements of a page to ``see`` in document order, each without its
    content, until it returns true. What follows is not parsed."""
    scan = _ElementScan(see)
    try:
        scan.feed(html)
        scan.close()
    except _SeenEnough:
        pass
