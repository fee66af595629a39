"""The text blocks of a web page, with what surrounds each in its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_SILENT = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "select", "textarea", "annotation"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img",
           "annotation", "object", "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "msqrt", "mstyle", "msub", "msubsup", "msup",
           "mtext", "munder", "munderover", "semantics"}
#: Elements that end when one of the same set begins beside them.
_SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
_ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3",
                   "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
_NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    tag: str  # the innermost element around it
    tags: frozenset[str]  # all elements around it
    names: frozenset[str]  # words in the class, id and role of the elements around it
    linked: float  # share of its characters inside links
    label: str | None  # nearest data-label around it


@dataclass(frozen=True)
class _Around:
    """What holds for all text inside an open block-level element."""

    tag: str = ""
    tags: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()
    label: str | None = None

    def inside(self, tag: str, names: set[str], label: str | None) -> _Around:
        return _Around(tag, self.tags if tag in self.tags else self.tags | {tag},
                       self.names if names <= self.names else self.names | names, label or self.label)


class _Reader(HTMLParser):
    """Open elements are counted by tag and know what is around them, so that
    neither text nor a stray end tag has to look through all of them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, _Around]] = []
        self.counts: Counter[str] = Counter()
        self.silent = 0
        self.text: list[str] = []
        self.in_links = 0

    def around(self) -> _Around:
        return self.open[-1][1] if self.open else _Around()

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            x = self.around()
            self.blocks.append(Block(text, x.tag, x.tags, x.names, min(1.0, self.in_links / len(text)), x.label))
        self.text, self.in_links = [], 0

    def _close(self, place: int) -> None:
        closed = [tag for tag, _ in self.open[place:]]
        if any(tag not in _INLINE for tag in closed):
            self.flush()
        self.silent -= sum(tag in _SILENT for tag in closed)
        self.counts.subtract(closed)
        del self.open[place:]

    def _last(self, tags: set[str], within: set[str]) -> int | None:
        if any(self.counts[tag] for tag in tags):
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] in tags:
                    return place
                if self.open[place][0] in within:
                    break
        return None

    def handle_starttag(self, tag, attrs):
        if tag == "body" and self.silent:  # a head that was never closed
            self._close(0)
        if tag in _VOID:
            if tag not in _INLINE:
                self.flush()
            self.text.append(" ")
            return
        if tag in _ENDS_PARAGRAPH and (place := self._last({"p"}, {"button", "td", "th", "li", "div"})) is not None:
            self._close(place)
        for tags in _SIBLINGS:
            if tag in tags and (place := self._last(tags, {"ul", "ol", "dl", "table"})) is not None:
                self._close(place)
        around = self.around()
        if tag not in _INLINE:
            self.flush()
            values = dict(attrs)
            named = " ".join(values.get(x) or "" for x in ("class", "id", "role")).lower()
            around = around.inside(tag, set(_NAME_PARTS.findall(named)), values.get("data-label"))
        self.open.append((tag, around))
        self.counts[tag] += 1
        self.silent += tag in _SILENT

    def handle_endtag(self, tag):
        if tag not in _VOID and (place := self._last({tag}, set())) is not None:
            self._close(place)

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)
            if self.counts["a"]:
                self.in_links += len(data)


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and
    white space made single; scripts, styles and the head have none."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks
