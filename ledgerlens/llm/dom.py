"""A tolerant tree of a web page's elements, their text blocks and features."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

#: Elements without content, without readable text, and within a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset(
    "annotation annotation-xml audio button canvas datalist head iframe noscript object script select style svg template textarea title video".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q ruby s samp small span strike"
    " strong sub sup time tt u var wbr br"
    " annotation annotation-xml maction math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms"
    " mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements that can stand in a page's head.
HEADED = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements whose open one of the same group ends where a new one begins.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_HOLDERS = frozenset("ul ol dl table tbody thead tfoot div section article aside nav form body blockquote".split())

SENTENCE_END = re.compile(r"\w[.!?\u3002](?:\s|$)")

#: Tags, and whole words of class, id and role values, that tell parts of a page.
TAG_GROUPS = [
    {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"}, {"table", "tbody", "tr", "td", "th"},
    {"article", "main"}, {"figure", "figcaption"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset"}, {"dialog"},
]
WORD_GROUPS = [
    set(words.split())
    for words in (
        "article articlebody content main post entry story body text prose artikel inhalt beitrag contenu contenido",
        "nav navbar navigation menu breadcrumb pagination pager toolbar skip tab",
        "header masthead topbar logo brand branding kopfzeile",
        "foot footer copyright colophon legal bottom impressum",
        "side sidebar aside widget rail complementary blogroll secondary seitenleiste",
        "cookie consent gdpr notice alert popup modal overlay toast notification privacy disclaimer paywall hinweis",
        "ad advert advertisement adsbygoogle adsense adslot sponsor sponsored promo banner commercial outbrain taboola werbung anzeige publicite",
        "form search login signup subscribe newsletter contact register suche",
        "comment commentlist disqus reply replie respond discussion response feedback guestbook kommentar kommentare commentaire comentario",
        "share sharing social related recommend recommended popular trending more tag bio",
    )
]
#: Places of the groups that name the article, and first place of those that name other parts.
_ARTICLE_TAG, _OTHER_TAGS, _ARTICLE_WORD = 5, 7, len(TAG_GROUPS)
_GROUPS = len(TAG_GROUPS) + len(WORD_GROUPS)
_NAMED = 1 << _ARTICLE_TAG | 1 << _ARTICLE_WORD
_OTHERS = sum(1 << place for place in range(_OTHER_TAGS, _GROUPS) if place != _ARTICLE_WORD)


@lru_cache(1 << 14)
def _groups(tag: str, words: str) -> int:
    """Bits of the groups that an element's tag and attribute words belong to."""
    found = {word.removesuffix("s") for word in re.findall(r"[^\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", words).lower())}
    found |= {word + "s" for word in found}
    return sum(1 << place for place, group in enumerate(TAG_GROUPS) if tag in group) + sum(
        1 << place for place, group in enumerate(WORD_GROUPS, len(TAG_GROUPS)) if not found.isdisjoint(group)
    )


class Page(HTMLParser):
    """Nodes of a page: ``parent``, ``tags`` and ``words`` (class, id, role) by
    number, and ``pieces``: (node, block, inside a link, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.words = [-1], ["html"], [""]
        self.pieces: list[tuple[int, int, bool, str]] = []
        self.controls = [0]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.block = self.links = self.silent = 0
        self.feed(html)
        self.close()

    def _close(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.links -= tag == "a"
            self.silent -= tag in SILENT
        del self.open[depth:]

    def _close_head(self) -> None:
        """End a head whose end tag was left out, if nothing in it is open."""
        if self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            heads = [depth for depth, (name, _) in enumerate(self.open) if name == "head"]
            self._close(heads[0] if heads else len(self.open))
        if tag in ("html", "body"):
            return
        if tag not in HEADED:
            self._close_head()
        if tag not in INLINE:
            self.block += 1
            ends = SIBLINGS.get(tag, ("p", "h1", "h2", "h3", "h4", "h5", "h6") if tag not in SILENT else ())
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in ends:
                    self._close(depth)
                    break
                if self.open[depth][0] in _HOLDERS:
                    break
        elif tag == "br":
            self.handle_data(" ")
        node = self.open[-1][1]
        if tag in ("input", "select", "textarea", "button"):
            self.controls[node] += 1
        if tag in VOID:
            return
        words = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        if tag not in INLINE or words:
            self.parent.append(node)
            self.tags.append(tag)
            self.words.append(words)
            self.controls.append(0)
            node = len(self.parent) - 1
        self.open.append((tag, node))
        self.links += tag == "a"
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return
            if self.open[depth][0] in _HOLDERS and tag in INLINE:
                return  # such an end belongs to nothing that is open here

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._close_head()
        if not self.silent:
            self.pieces.append((self.open[-1][1], self.block, self.links > 0, data))

    def features(self) -> np.ndarray:
        """One row per node: depth, text, links and elements of its subtree,
        its place among its siblings, tags and attribute words, and whether
        the page names its article at all."""
        size = len(self.parent)
        own = np.zeros((size, 6))  # characters, in links, sentence ends, nodes, controls, paragraphs
        begin = np.full(size, -1.0)
        at = 0
        for node, _, link, text in self.pieces:
            length = len(text.strip())
            if length and begin[node] < 0:
                begin[node] = at
            at += length
            own[node, 0] += length
            own[node, 1] += length * link
            own[node, 2] += text.count(". ") + text.count(", ") + text.rstrip().endswith(".")
        own[:, 3], own[:, 4], own[:, 5] = 1, self.controls, [t == "p" for t in self.tags]
        total, depth = own.copy(), np.zeros(size)
        groups = [_groups(tag, words) for tag, words in zip(self.tags, self.words)]
        above = [0] * size
        children: list[list[int]] = [[] for _ in range(size)]
        for node in range(1, size):
            up = self.parent[node]
            depth[node] = depth[up] + 1
            above[node] = above[up] | groups[up]
            children[up].append(node)
        for node in range(size - 1, 0, -1):
            up = self.parent[node]
            total[up] += total[node]
            if begin[node] >= 0 and (begin[up] < 0 or begin[node] < begin[up]):
                begin[up] = begin[node]
        siblings = np.zeros((size, 4))
        for group in children:
            if group:
                chars = total[group, 0]
                before, place = np.cumsum(chars) - chars, np.arange(len(group))
                siblings[group] = np.column_stack([place, len(group) - place, before, chars.sum() - before - chars])
        chars, up = total[:, 0], np.array(self.parent)
        numbers = np.column_stack([
            depth, np.log1p(chars), np.log1p(own[:, 0]), total[:, 1] / (chars + 1), np.log1p(chars / total[:, 3]), np.log1p(total[:, 3]),
            total[:, 2] / (chars + 1) * 100, total[:, 4], np.log1p(total[:, 5]), chars / (chars[up] + 1), chars / (at + 1), begin / (at + 1),
            siblings[:, 0], siblings[:, 1], np.log1p(siblings[:, 2]), np.log1p(siblings[:, 3]),
            np.full(size, float(any(bits & _NAMED for bits in groups))),
        ])
        bits = np.column_stack([groups, above])[:, :, None] >> np.arange(_GROUPS) & 1
        return np.hstack([numbers, bits.reshape(size, -1)])

    def prose(self) -> list[int]:
        """The elements, from the root down, that lead to the most sentences
        outside links and outside parts that are named as something other
        than an article, and the elements that hold these sentences; none on
        a page without such sentences."""
        other = [False] * len(self.parent)
        for node in range(1, len(other)):
            bits = _groups(self.tags[node], self.words[node])
            other[node] = other[self.parent[node]] or bool(bits & _OTHERS and not bits & _NAMED)
        held: dict[int, int] = {}
        for node, _, link, text in self.pieces:
            if not link and not other[node] and SENTENCE_END.search(text):
                held[node] = held.get(node, 0) + len(text)
        if not held:
            return []
        under: dict[int, int] = {}
        for node, length in held.items():
            up = max(self.parent[node], 0)
            under[up] = under.get(up, 0) + length
        best = max(under, key=lambda node: (under[node], -node))
        path = [node for node in held if max(self.parent[node], 0) == best]
        while best > 0:
            path.append(best)
            best = self.parent[best]
        return path

    def text(self, kept: np.ndarray) -> str:
        """Blocks of the kept nodes' text, one per line."""
        blocks, last = [], None
        for node, block, _, text in self.pieces:
            if kept[node]:
                if block != last:
                    blocks.append([])
                    last = block
                blocks[-1].append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks)
        return "\n".join(line for line in lines if line)


def decode(parent: list[int], dropped: np.ndarray) -> np.ndarray:
    """Most likely set of kept nodes such that nothing below a dropped node is
    kept, from each node's probability of being dropped. The root is kept."""
    p = np.clip(dropped, 1e-4, 1 - 1e-4)
    drop, keep = -np.log(p), -np.log(1 - p)
    for node in range(len(parent) - 1, 0, -1):  # children have higher numbers than their parents
        up = parent[node]
        keep[up] += min(keep[node], drop[node])
        drop[up] += drop[node]
    kept = np.ones(len(parent), bool)
    for node in range(1, len(parent)):
        kept[node] = kept[parent[node]] and keep[node] <= drop[node]
    return kept
