"""Web pages as trees of block elements with their texts, from whatever markup a page has."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that are part of the text around them; all others start a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts here ends an open one of these, as its end tag may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
# Elements that a p can't hold.
ENDS_P = frozenset("""address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header
hr main menu nav ol p pre section table ul""".split())
SCOPES = frozenset("ul ol dl table tr div section article main body td th".split())


@dataclass
class Node:
    """A block element: its tag, the words of its class and id, and its texts and child nodes in page order."""
    tag: str
    names: tuple[str, ...] = ()
    content: list = field(default_factory=list)

    @property
    def style(self) -> str:
        return ".".join((self.tag, *self.names))


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open = [self.root]  # block elements only
        self.text: list[str] = []

    def _flush(self) -> None:
        words = " ".join("".join(self.text).split())
        if words:
            self.open[-1].content.append(words)
        self.text = []

    def _close(self, tags: set[str] | frozenset[str], within: frozenset[str] = SCOPES) -> None:
        """Close the innermost open element of ``tags`` unless one of ``within`` lies in between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self._flush()
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        if tag in ENDS_P:
            self._close({"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag], SCOPES - CLOSES[tag])
        self._flush()
        if tag in VOID:
            return
        given = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        given = re.sub(r"\b(?:no|has|with|without)[-_]\S+", "", given)  # tells what else the page has, not what this element is
        # numbers in names, as of posts, differ from page to page and say nothing about the element
        node = Node(tag, tuple(dict.fromkeys(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", given).lower()))))
        self.open[-1].content.append(node)
        self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID:
            self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def parse_page(html: str | None) -> Node:
    """The tree of a page; texts have their character references decoded and white space turned into single spaces."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    builder._flush()
    return builder.root
