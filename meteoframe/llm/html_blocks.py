"""Cut a web page into its text blocks, each with the tags around it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Tags that stand inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose text is never shown as text.
HIDDEN = frozenset("head title script style noscript template select option textarea svg math iframe object canvas audio video datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no tags.
RAW = frozenset("script style title textarea xmp iframe noframes noembed".split())
# Tags that end an open paragraph or an open element of the same kind.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}


@dataclass
class Block:
    """One block's text, the tag, class and id names around it, and how many characters are links."""

    text: str
    path: tuple[str, ...]
    linked: int


# A comment, a tag with its attributes, or a declaration.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class _Blocks:
    """Follows the open elements of a page and collects the text between block tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.hidden = self.links = self.linked = 0

    def read(self, html: str) -> None:
        place = 0
        while found := _MARKUP.search(html, place):
            if found.start() > place:
                self.add(html[place : found.start()])
            place = found.end()
            closing, name, attributes = found.groups()
            if not name:
                continue
            name = name.lower()
            if closing:
                self.close_tag(name)
            elif name not in RAW:
                self.open_tag(name, attributes)
            elif end := re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, place):
                place = end.end()
            else:
                place = len(html)
        self.add(html[place:])
        self.end_block()

    def open_tag(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.end_block()
            self._close_implied(tag)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        names = [tag]
        if "=" in attributes and tag not in INLINE:
            for value in _NAMES.findall(attributes):
                names += re.split(r"[\s_-]+", "".join(value).lower().strip())
        self.open.append((tag, tuple(names)))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def close_tag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self._drop(place)
                break
            if tag in INLINE and self.open[place][0] not in INLINE:
                break

    def add(self, text: str) -> None:
        if text and not self.hidden:
            self.text.append(unescape(text) if "&" in text else text)
            self.linked += len(text) if self.links else 0

    def end_block(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            path = tuple(n for tag, names in self.open if tag not in INLINE for n in names)
            self.blocks.append(Block(text, path, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def _close_implied(self, tag: str) -> None:
        ended = CLOSES.get(tag, {"p"})
        for place in range(len(self.open) - 1, -1, -1):
            name = self.open[place][0]
            if name in ended:
                self._drop(place)
                return
            if name not in INLINE:
                return

    def _drop(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[place:]


def page_blocks(html: str) -> list[Block]:
    """All visible text blocks in page order, with white space reduced to single spaces.

    Character references are decoded. Broken markup never fails; an empty page has no blocks.
    """
    page = _Blocks()
    page.read(html)
    return page.blocks
