"""A small HTML document tree on the standard library's html.parser.

Per-page helpers for the extraction jobs: they run inside Arrow batches on
executors. The tree is tolerant the way browsers' simplest builders are:
an end tag closes the nearest open element of that name and is ignored when
none is open, void elements never take children, and script and style
content is raw text."""

from __future__ import annotations

from collections import Counter
from html import escape
from html.parser import HTMLParser

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Elements whose text is not document text.
NON_TEXT_ELEMENTS = frozenset(["script", "style", "template"])


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, token: str) -> bool:
        return token in self.classes()

    def iter(self):
        """Descendant elements in document order (not self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str, class_token: str | None = None):
        for node in self.iter():
            if node.tag == tag and (class_token is None or node.has_class(class_token)):
                yield node

    def find(self, tag: str, class_token: str | None = None) -> "Element | None":
        return next(self.find_all(tag, class_token), None)

    def text(self) -> str:
        """All descendant text joined, script and style content excluded."""
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in NON_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def raw_text(self) -> str:
        """Direct text content, as for a script element."""
        return "".join(c for c in self.children if isinstance(c, str))

    def outer_html(self) -> str:
        out: list[str] = []
        # What is left to write, last first: text that is ready, or an element.
        # Pages nest deeper than Python may recurse.
        left: list = [self]
        while left:
            node = left.pop()
            if isinstance(node, str):
                out.append(node)
                continue
            attrs = "".join(
                f" {k}" if v is None else f' {k}="{escape(v, quote=True)}"' for k, v in node.attrs.items()
            )
            if node.tag in VOID_ELEMENTS:
                out.append(f"<{node.tag}{attrs}/>")
                continue
            out.append(f"<{node.tag}{attrs}>")
            left.append(f"</{node.tag}>")
            raw = node.tag in NON_TEXT_ELEMENTS
            left.extend(
                c if raw or not isinstance(c, str) else escape(c, quote=False) for c in reversed(node.children)
            )
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root
        #: Open elements by name, so that an end tag without one costs nothing.
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag, attrs):
        values: dict[str, str | None] = {}
        for k, v in attrs:
            values[k] = v
        node = Element(tag, values, self.current)
        self.current.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.current = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        values = {k: v for k, v in attrs}
        self.current.children.append(Element(tag, values, self.current))

    def handle_endtag(self, tag):
        closed = None
        while self.open[tag] and closed != tag:
            closed = self.current.tag
            self.open[closed] -= 1
            self.current = self.current.parent

    def parse_marked_section(self, i, report=1):
        """Sections of unknown kinds are comments, as browsers take them."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str | None) -> Element:
    """The document tree of a page; None gives an empty document. Parsing
    never raises on malformed markup."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root
