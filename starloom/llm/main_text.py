"""The main text of web pages, found by a minimum cut.

A page becomes a row of text blocks. Where a block stands in the page and how
it reads say how likely it is content; these costs tie it to the two
terminals of a graph. Neighbouring blocks, and even more those inside the same
element, are tied to each other. The minimum cut then labels all blocks
at once: a short line inside an article stays with it, and a long notice in a
sidebar does not.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose content is never shown as text of the page.
UNSEEN = frozenset("script style noscript template svg math head title select button textarea iframe object canvas audio video datalist".split())
# Elements without content; wbr and img leave the text around them in one block.
VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
# Elements that may stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Elements of other languages, in which a tag can close itself.
FOREIGN = frozenset(("svg", "math"))
# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Start tags that end an open element of one of these kinds, as its end tag may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
CONTENT_TAGS = frozenset("article main".split())
# Words in the class, id or role of an element.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie "
    "cookies disclaimer discussion footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
COMMENT_WORDS = frozenset(("comment", "comments"))
# Words that articles also use for their own parts and topics. What pages mean by them otherwise holds links and buttons.
TOPIC_WORDS = frozenset("disclaimer discussion form header menu notice notices recommended related search share sharing social".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Evidence for content (above 0) or against it, as log-odds.
IN_CONTENT, IN_BOILERPLATE, CONTENT_IN_BOILERPLATE = 5.0, -8.0, -2.0
# Inside content, where an id or class may be a title or topic as well as a sign of boilerplate: the text and its neighbours decide.
IN_DOUBT = 0.5
START, EACH_WORD, MOST_WORDS, ALL_LINKS, SENTENCE, HEADING, LEGAL = -0.2, 0.08, 25, -4.0, 0.5, 1.0, -2.0
LEGAL_LINE = re.compile(r"©|\bcopyright\b|all rights reserved|privacy policy|terms of (use|service)", re.IGNORECASE)
SHORT_LINE = 200
# Strength of the ties between neighbouring blocks, and between blocks of the same element.
NEXT_TO, SAME_ELEMENT = 0.4, 0.9


class Block(NamedTuple):
    text: str
    element: int  # the element that holds the block's own element
    evidence: float


class _Open(NamedTuple):
    tag: str
    number: int
    place: float  # evidence from this element and those around it
    unseen: bool
    block: int = 0  # position of the innermost open element that starts a block, itself included
    title: str = ""  # the id, if it alone speaks against an element inside content


def place_evidence(tag: str, attributes: Sequence[tuple[str, str | None]], around: float) -> float:
    """Evidence from an element's tag and names, given that of the elements around it."""
    values = dict(attributes)
    if "hidden" in values or re.search(r"display:\s*none", values.get("style") or ""):
        return IN_BOILERPLATE
    if tag in ("html", "body"):
        return around
    # The id of a heading is its own text, made a target for links.
    names = " ".join(values.get(k) or "" for k in (("class", "role") if tag in HEADINGS else ("class", "id", "role")))
    words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())) if names else frozenset()
    against, speaks_for = words & BOILERPLATE_WORDS, words & CONTENT_WORDS
    if tag in BOILERPLATE_TAGS or tag == "header" and around <= 0 or against and not speaks_for or against & COMMENT_WORDS:
        if len(against) == 1 and not against & COMMENT_WORDS and only_id_against(tag, attributes, around):
            return IN_DOUBT
        if around > 0 and len(against) == 1 and against <= TOPIC_WORDS and tag not in BOILERPLATE_TAGS and not values.get("role"):
            return IN_DOUBT
        return IN_BOILERPLATE
    if tag in CONTENT_TAGS or speaks_for and not against:
        return max(around, CONTENT_IN_BOILERPLATE) if around < 0 else IN_CONTENT
    return around


def only_id_against(tag: str, attributes: Sequence[tuple[str, str | None]], around: float) -> bool:
    """Whether an element inside content would count as content but for its id."""
    others = [a for a in attributes if a[0] != "id"]
    return around > 0 and len(others) < len(attributes) and place_evidence(tag, others, around) > 0


def letters_of(text: str) -> str:
    return "".join(c for c in text.lower() if c.isalpha())


class BlockReader(HTMLParser):
    """Reads a page, however broken, into blocks of text in page order.

    Where the open elements of each tag and title stand is kept at hand, so
    the time grows with the page even if thousands of elements stay open.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Open("", 0, 0.0, False)]
        self.standing: dict[str, list[int]] = defaultdict(list)
        self.titled: dict[str, list[int]] = defaultdict(list)
        self.elements = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            inner = self.open[-1].block
            if self.open[inner].tag in HEADINGS:
                self.trust_titles(letters_of(text))
            words = text.count(" ") + 1
            evidence = self.open[inner].place + START + EACH_WORD * min(words, MOST_WORDS) + ALL_LINKS * min(1.0, self.linked / len(text))
            evidence += SENTENCE * text.endswith((".", "!", "?", ":", "…", "。")) + HEADING * (self.open[inner].tag in ("h1", "h2", "h3"))
            evidence += LEGAL * (len(text) < SHORT_LINE and LEGAL_LINE.search(text) is not None)
            self.blocks.append(Block(text, self.open[max(0, inner - 1)].number, evidence))
        self.parts, self.linked = [], 0

    def trust_titles(self, heading: str) -> None:
        """An id that repeats the heading of its element is a title and no sign of boilerplate."""
        places = self.titled.pop(heading, None)
        if places:
            self.open[places[0] :] = [
                e._replace(place=max(e.place, IN_DOUBT), title="" if e.title == heading else e.title) for e in self.open[places[0] :]
            ]

    def close_to(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.standing[element.tag].pop()
            if element.title:
                self.titled[element.title].pop()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_to(len(self.open) - 1)
        if tag in BLOCKS:
            self.end_block()
            inner = self.open[-1].block
            if self.open[inner].tag == "p" or self.open[inner].tag in CLOSES.get(tag, frozenset()):
                self.close_to(inner)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            self.elements += 1
            around = self.open[-1]
            place, title = place_evidence(tag, attrs, around.place), ""
            if place == IN_BOILERPLATE and only_id_against(tag, attrs, around.place):
                title = letters_of(dict(attrs)["id"] or "")
            title, position = "" if title in COMMENT_WORDS else title, len(self.open)
            self.open.append(_Open(tag, self.elements, place, around.unseen or tag in UNSEEN, position if tag in BLOCKS else around.block, title))
            self.standing[tag].append(position)
            if title:
                self.titled[title].append(position)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and any(self.standing[t] for t in FOREIGN):
            self.close_to(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        places = self.standing[tag]
        # An inline element does not end the blocks inside it.
        if places and (tag in BLOCKS or places[-1] > self.open[-1].block):
            self.close_to(places[-1])

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self.close_to(len(self.open) - 1)
        if not self.open[-1].unseen:
            self.parts.append(data)
            if self.standing["a"]:
                self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def minimum_cut(evidence: Sequence[float], ties: Sequence[tuple[int, int, float]]) -> list[bool]:
    """Label nodes true or false at the least cost: |evidence| for a label against it, the weight of each tie that is cut.

    Nodes surer than all their ties together keep their own label in any
    minimum, which settles most; the maximum flow decides the rest.
    """
    around: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, weight in ties:
        around[a][b] = around[a].get(b, 0.0) + weight
        around[b][a] = around[b].get(a, 0.0) + weight
    left, label = list(evidence), [None] * len(evidence)
    queue = deque(range(len(left)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(left[i]) >= sum(around[i].values()):
            label[i] = left[i] > 0
            for j, weight in around[i].items():
                del around[j][i]
                left[j] += weight if label[i] else -weight
                queue.append(j)
            around[i] = {}
    unsure = [i for i, known in enumerate(label) if known is None]
    if unsure:
        reached = _source_side(unsure, left, around)
        for i in unsure:
            label[i] = i in reached
    return label


def _source_side(nodes: Sequence[int], evidence: Sequence[float], around: Sequence[dict[int, float]]) -> set[int]:
    """Nodes still reachable from the content terminal after a maximum flow (Dinic's algorithm)."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {source: {}, sink: {}} | {i: dict(around[i]) for i in nodes}
    for i in nodes:
        a, b = (source, i) if evidence[i] > 0 else (i, sink)
        room[a][b], room[b][a] = abs(evidence[i]), 0.0
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return set(level)
        ways = {a: iter(list(room[a])) for a in level}
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:], strict=False))
                flow = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= flow
                    room[y][x] += flow
                full = next(k for k, (x, y) in enumerate(steps) if room[x][y] <= 1e-9)
                ways[path[full]] = iter([y for y in room[path[full]] if room[path[full]][y] > 1e-9])
                del path[full + 1 :]
                continue
            for b in ways[a]:
                if room[a][b] > 1e-9 and level.get(b) == level[a] + 1:
                    path.append(b)
                    break
            else:
                level[a] = -1  # leads nowhere in this phase
                path.pop()


def main_text(html: str) -> str:
    """The content blocks of a page, one per line."""
    blocks = read_blocks(html)
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, NEXT_TO))
        if block.element in last:
            ties.append((last[block.element], i, SAME_ELEMENT))
        last[block.element] = i
    return "\n".join(b.text for b, content in zip(blocks, minimum_cut([b.evidence for b in blocks], ties), strict=True) if content)


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Add text, the main text of the whole page, and n_chars, its length, to the columns `keep`.

    The column html holds the page; if it is null, empty or has no content,
    text is empty. Equal rows are read one by one. Columns outside `keep`
    are ignored; text and n_chars may not be among them.
    """
    kept = pages.select(*keep).schema
    names = [*kept.names, "text", "n_chars"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py() or "") for value in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names
            )

    return pages.select(*keep, pages["html"].alias("read_html")).mapInArrow(extract, kept.add("text", "string").add("n_chars", "long"))
