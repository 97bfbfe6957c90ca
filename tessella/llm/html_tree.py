"""Web pages as small trees of block elements with their visible text."""

from __future__ import annotations

import html
import re

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements whose text is no part of an article.
HIDDEN = frozenset("head script style noscript template textarea select button form nav footer aside menu dialog iframe object svg canvas audio video title xmp noembed noframes".split())
MAIN = frozenset(("article", "main"))
#: Words in a class, id or role that mark the same.
HIDDEN_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr login menu modal nav navbar navigation newsletter notice notices popup promo related replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Beside one of those words in a name, such as no-comments, these say how a page is laid out.
STATE_WORDS = frozenset("has is layout no not template with without".split())
#: How surely an element is hidden: by a part of a name, which a main or article element inside it disproves, or by all else.
DOUBTFUL, SURE = 1, 2
#: An open element of the first kind ends where one of the others opens; a paragraph ends at any block.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
#: The same where a quote stays open up to the end of the page: the tag ends at the next sign.
_BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""(?i)\b(class|id|role|hidden|lang)\b(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")


def hidden_by_name(names: str, words: frozenset[str]) -> int:
    """Whether a class, id or role is one of ``words``, or has one as a part."""
    level = 0
    for name in names.split():
        parts = set(re.split("[^a-z]+", name)) - {""}
        if not words.isdisjoint(parts) and STATE_WORDS.isdisjoint(parts):
            level = max(level, SURE if len(parts) == 1 else DOUBTFUL)
    return level


class Page:
    """Nodes by number (``parents``, ``labels``, ``main``) and the text ``blocks`` in page order, as ``(node, text)``.

    Neighbours with equal labels are one node: a list of paragraphs has one slot,
    however long it is. Hidden parts are left out. ``lang`` is what the html element declares.
    """

    def __init__(self, source: str) -> None:
        self.parents, self.labels, self.main, self.blocks, self.lang = [-1], [""], [False], [], None
        self._last: dict[int, int] = {}
        self._open: list[tuple[str | None, int, int, int]] = [("", 0, 0, 0)]  # name (none once ended), node, hidden, place of the innermost block
        self._places: dict[str, list[int]] = {}  # of the open elements, by name
        self._text: list[str] = []
        at, tags, last_end = 0, _TAG, source.rfind(">")
        while at < len(source):
            mark = source.find("<", at)
            mark = mark if mark >= 0 else len(source)
            self._add(source[at:mark])
            tag = tags.match(source, mark) if mark < last_end else None
            if not tag and tags is _TAG and mark < last_end and re.match("</?[a-zA-Z]", source[mark : mark + 3]):
                tags = _BROKEN_TAG  # searching the rest of the page again at every tag would take too long
                tag = tags.match(source, mark)
            if tag:
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self._end(name)
                elif name in VOID:
                    self._add(" " * (name in ("br", "hr")))
                else:
                    self._start(name, tag[3])
                    if name in RAW:
                        end = re.compile(f"(?i)</{re.escape(name)}").search(source, at)
                        at = end.start() if end else len(source)
            elif source.startswith("<!--", mark):
                end = source.find("-->", mark + 4)
                at = end + 3 if end >= 0 else len(source)
            elif source[mark + 1 : mark + 2] in ("!", "?", "/") and mark + 1 < len(source):
                end = source.find(">", mark)
                at = end + 1 if end >= 0 else len(source)
            else:  # a lone sign
                self._add(source[mark : mark + 1])
                at = mark + 1
        self._flush()

    def _add(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._text.append(html.unescape(text))

    def _flush(self) -> None:
        if joined := " ".join("".join(self._text).split()):
            self.blocks.append((self._open[-1][1], joined))
        self._text.clear()

    def _close(self, size: int) -> None:
        """End all elements from this place on, and those below that ended before."""
        while len(self._open) > size or self._open[-1][0] is None:
            if (name := self._open.pop()[0]) is not None:
                self._places[name].pop()

    def _end(self, name: str) -> None:
        places = self._places.get(name)
        if name not in INLINE:
            self._flush()
            if places:
                self._close(places[-1])
        elif places:
            at = places.pop()
            self._open[at] = (None, *self._open[at][1:])
            self._close(len(self._open))

    def _start(self, name: str, source: str) -> None:
        found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(source)} if source else {}
        if name == "html":
            self.lang = found.get("lang") or self.lang
        if name not in INLINE:
            self._flush()
            at = self._open[-1][3]
            if self._open[at][0] == "p" or name in CLOSED_BY.get(self._open[at][0], ()):
                self._close(at)
        _, node, hidden, block = self._open[-1]
        main = name in MAIN or "main" in found.get("role", "").split()
        if name in HIDDEN or "hidden" in found or name == "header" and not self.main[node]:
            hidden = SURE
        elif main or name in ("html", "body"):
            hidden = SURE * (hidden == SURE)
        elif found and hidden != SURE:
            names = " ".join(found.get(x, "") for x in ("class", "id", "role"))
            hidden = max(hidden, hidden_by_name(names, HIDDEN_WORDS if self.main[node] else HIDDEN_WORDS | {"header"}))
        if name not in INLINE and not hidden:
            label = re.sub("[0-9]+", "0", f"{name}.{found.get('class', '')}")
            node = self._node(node, label, self.main[node] or main)
        self._places.setdefault(name, []).append(len(self._open))
        self._open.append((name, node, hidden, block if name in INLINE else len(self._open)))

    def _node(self, parent: int, label: str, main: bool) -> int:
        last = self._last.get(parent)
        if last is not None and self.labels[last] == label:
            return last
        self.parents.append(parent)
        self.labels.append(label)
        self.main.append(main)
        self._last[parent] = len(self.labels) - 1
        return self._last[parent]


def children(parents: list[int]) -> list[list[int]]:
    below: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            below[parent].append(node)
    return below


def _shapes(labels: list[str], below: list[list[int]], known: dict[tuple, int]) -> tuple[list[int], list[int]]:
    """A number for each subtree, equal for equal ones, and the subtrees' sizes."""
    shapes, sizes = [0] * len(labels), [1] * len(labels)
    for node in reversed(range(len(labels))):
        shapes[node] = known.setdefault((labels[node], *[shapes[c] for c in below[node]]), len(known))
        sizes[node] += sum(sizes[c] for c in below[node])
    return shapes, sizes


def align(parents: list[int], labels: list[str], to_parents: list[int], to_labels: list[str]) -> dict[int, int]:
    """Simple tree matching: the largest mapping between two trees that keeps labels, parents and the order of siblings.

    Equal subtrees at either end of two rows of siblings always belong together, so only what lies between them is compared.
    """
    below, to_below, known = children(parents), children(to_parents), {}
    (shapes, sizes), (to_shapes, _) = _shapes(labels, below, known), _shapes(to_labels, to_below, known)
    pairs, parts = [(0, 0)], []
    for a, b in pairs:  # grows as it goes
        one, other = below[a], to_below[b]
        first = next((i for i, (x, y) in enumerate(zip(one, other)) if shapes[x] != to_shapes[y]), min(len(one), len(other)))
        one, other, sure = one[first:], other[first:], list(zip(one[:first], other[:first]))
        last = next((i for i, (x, y) in enumerate(zip(reversed(one), reversed(other))) if shapes[x] != to_shapes[y]), min(len(one), len(other)))
        one, other, sure = one[: len(one) - last], other[: len(other) - last], sure + list(zip(one[len(one) - last :], other[len(other) - last :]))
        parts.append((one, other, sure))
        pairs += [(x, y) for x in one for y in other if labels[x] == to_labels[y]]

    weights: dict[tuple[int, int], int] = {}
    chosen: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for pair, (one, other, sure) in zip(reversed(pairs), reversed(parts)):
        best = [[0] * (len(other) + 1)]
        for x in one:
            row, above = [0], best[-1]
            for j, y in enumerate(other):
                row.append(max(above[j + 1], row[j], above[j] + weights.get((x, y), 0)))
            best.append(row)
        i, j, picked = len(one), len(other), sure
        weights[pair] = 1 + best[i][j] + sum(sizes[x] for x, _ in sure)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                picked.append((one[i], other[j]))
        chosen[pair] = picked

    found = [(0, 0)]
    for a, b in found:  # pairs that weren't compared have equal subtrees
        found += chosen[a, b] if (a, b) in chosen else zip(below[a], to_below[b])
    return dict(found)
