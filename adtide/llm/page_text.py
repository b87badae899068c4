"""Main text of web pages, with the template of each host deduced from its pages.

Every page becomes a sequence of tokens: the start and end of each block element, told apart by its path, and each
block of text.  The work then goes by host:

1. Tokens that occur equally often on every page (that share an occurrence vector) form an equivalence class.
2. A class is valid if its tokens keep their order on all pages and each occurrence lies within one gap of the classes around it.
3. The valid classes, nested into each other, are the template; texts that belong to it are dropped.
4. What lies between two template tokens is a slot.  A slot of which most words are links is a menu.

What remains is main text unless its elements say otherwise: headers, footers, asides, forms, adverts, notices and
reader comments are known by element, role or class name.  If a page has an ``article`` or ``main`` element, only its text counts.

Pages with the same main text count once for the template, so copies of an article are no template.  A text must be on nine
tenths of at least ten different pages of its host to belong to it.  Hosts with fewer than three pages, and pages without a host, have no template.
Null and empty pages have empty text.  Equal rows are kept, ids are not looked at, and other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import words
from adtide.session import run_dir

LEAST_PAGES = 3
LEAST_SHARE = 0.5
LEAST_TEXT_PAGES = 10
LEAST_TEXT_SHARE = 0.9
MENU_SHARE = 0.5

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead title tr ul".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never main text.
OUTSIDE = frozenset("aside button canvas datalist dialog footer head iframe label legend menu nav noscript object option search select svg template textarea title".split())
#: Words in class names, ids and roles of elements that are never main text.
OUTSIDE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising advertorial aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disqus footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notification pager pagination "
    "popup promo promoted promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Of these words, those that also hold for an article: it is a comment, an advert or a teaser.
OUTSIDE_ARTICLES = frozenset("ad ads advert advertisement comment comments promo promoted recommended related sponsored".split())
#: The start of the key ends the nearest open element of the value, as it ends a paragraph, unless it is beyond one of SCOPES.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = frozenset("article aside body div dl footer header main nav ol section table ul".split())
#: The start of the key ends an open element of the value wherever it is; all other blocks end the head.
BEYOND = {"article": ("head", "nav", "header"), "main": ("head", "nav", "header")}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S | re.I)
_NAME = re.compile(r"""(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=\s|/|$)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"(?:has|is|no|with|without)[-_]", re.I)

#: What an element may hold: main text for certain, text like any other, text that counts only if a page has no other, or none.
MAIN, OPEN, SPARE, OUT = 3, 2, 1, 0


class Element(NamedTuple):
    tag: str
    path: int
    state: int
    link: bool


class Token(NamedTuple):
    """The start or end of an element (an even number), or a text block."""

    token: int
    text: str = ""
    state: int = OUT
    words: int = 0
    links: int = 0


def hashed(text: str, path: int) -> int:
    """A number for what stands at a path, with two bits left for its kind."""
    return xxhash.xxh64_intdigest(f"{path} {text}") >> 3 << 2


def state_of(tag: str, names: list[str], hidden: bool, parent: int) -> int:
    """What an element holds, by its own tag and names and its parent's state."""
    known = {w.lower() for n in names if not _MODIFIER.match(n) for w in _WORD.findall(n)}
    if hidden or tag in OUTSIDE:
        return OUT
    if tag == "main" or (tag == "article" and not known & OUTSIDE_ARTICLES):
        return MAIN if parent or tag == "main" else SPARE
    if not parent or (parent != MAIN and (tag == "header" or "header" in known and tag != "body")):
        return OUT
    if tag not in ("html", "body") and known & OUTSIDE_NAMES:
        return OUT
    if tag == "form":
        return OUT if parent == MAIN else SPARE
    return parent


class Page:
    """Reads one page into its tokens."""

    def __init__(self, html: str | None):
        self.tokens: list[Token] = []
        self.stack = [Element("", 0, OPEN, False)]
        self.pieces: list[str] = []
        self.linked: list[str] = []
        self.state = OUT
        html, at = html or "", 0
        for found in _TAG.finditer(html):
            self.read(html[at:found.start()])
            at = found.end()
            if found[3] and found[2]:
                self.end(found[3].lower())
            elif found[3]:
                self.start(found[3].lower(), found[4])
        self.read(html[at:])
        self.close(1)
        self.flush()

    def read(self, text: str) -> None:
        top = self.stack[-1]
        if top.state and text:
            self.state = max(self.state, top.state)
            self.pieces.append(unescape(text))
            if top.link:
                self.linked.append(self.pieces[-1])

    def flush(self) -> None:
        """End the current text block."""
        text = " ".join("".join(self.pieces).split())
        if text:
            token = hashed(text, self.stack[-1].path) | 1
            self.tokens.append(Token(token, text, self.state, text.count(" ") + 1, len(" ".join(self.linked).split())))
        self.pieces, self.linked, self.state = [], [], OUT

    def close(self, index: int) -> None:
        """End this open element and all inside it."""
        while len(self.stack) > index:
            if self.stack[-1].tag in BLOCKS:
                self.flush()
                self.tokens.append(Token(self.stack[-1].path | 2))
            self.stack.pop()

    def end(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self.close(i)
                return

    def end_before(self, tag: str) -> None:
        """End open elements that the start of this one ends."""
        beyond = BEYOND.get(tag, ("head",) if tag not in ("head", "title") else ())
        for i, element in enumerate(self.stack):
            if element.tag in beyond:
                self.close(i)
                break
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == "p" or self.stack[i].tag in ENDS.get(tag, ()):
                self.close(i)
                break
            if self.stack[i].tag in SCOPES:
                break

    def start(self, tag: str, attributes: str) -> None:
        block = tag in BLOCKS
        if block:
            self.flush()
            self.end_before(tag)
        elif tag == "br":
            self.read(" ")
        if tag in VOID:
            return
        names, hidden = [], False
        for name, *values in _NAME.findall(attributes) if attributes else ():
            hidden |= name.lower() == "hidden"
            names += "".join(values).split()
        top = self.stack[-1]
        path = hashed(" ".join([tag, *(re.sub(r"\d+", "0", n) for n in names)]), top.path) if block else top.path
        self.stack.append(Element(tag, path, state_of(tag, names, hidden, top.state), top.link or tag == "a"))
        if block:
            self.tokens.append(Token(path))

    def candidates(self) -> list[Token]:
        """The text blocks of the best state on the page."""
        best = max((t.state for t in self.tokens), default=OUT)
        return [t for t in self.tokens if t.state == best] if best else []


# --- the template of each host ----------------------------------------------------------------

def host_of(url: str) -> F.Column:
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


SEQUENCES = "host string, content long, tokens array<long>, words array<int>, links array<int>, times array<struct<token: long, times: int>>"
_TIMES = pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int32())]))
_SEQUENCE_TYPES = (pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), _TIMES)


def sequences(pages: DataFrame) -> DataFrame:
    """The tokens of each page with a host, without its texts; ``content`` is a hash of its main text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches, "html"):
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                page = Page(html)
                tokens = [t.token for t in page.tokens]
                content = xxhash.xxh64_intdigest(" ".join(t.text for t in page.candidates())) >> 1
                # Links matter only where no element marks the main text.
                weigh = [t.state in (OPEN, SPARE) for t in page.tokens]
                rows.append((host, content, tokens, [t.words * w for t, w in zip(page.tokens, weigh)], [t.links * w for t, w in zip(page.tokens, weigh)],
                             [{"token": t, "times": n} for t, n in sorted(Counter(tokens).items())]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SEQUENCE_TYPES)], names=SEQUENCE_NAMES)

    return pages.select(host_of("url").alias("host"), "html").where("host is not null").mapInArrow(run, SEQUENCES)


SEQUENCE_NAMES = ["host", "content", "tokens", "words", "links", "times"]


def equivalence_classes(variants: DataFrame) -> DataFrame:
    """host and the (token, class) pairs of its frequent tokens; tokens of one class occur equally often on every page."""
    hosts = variants.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    vector = F.bit_xor(F.xxhash64("content", "times"))
    tokens = variants.select("host", "content", F.inline("times")).groupBy("host", "token").agg(
        F.count("*").alias("found"), F.sum("times").alias("total"), vector.alias("vector"))
    is_text = F.col("token") % 2 == 1
    frequent = F.when(is_text, (F.col("pages") >= LEAST_TEXT_PAGES) & (F.col("found") >= LEAST_TEXT_SHARE * F.col("pages"))) \
        .otherwise(F.col("found") >= LEAST_SHARE * F.col("pages"))
    # Only so many tokens can be on half of all pages, so a host's list is about as long as two pages.
    return tokens.join(hosts, "host").where(frequent).groupBy("host").agg(
        F.collect_list(F.struct("token", F.xxhash64("found", "total", "vector").alias("class"))).alias("classes"))


def arrangement(tokens: list[int], classes: dict[int, int]) -> dict[int, tuple[int, bool]]:
    """For each class on a page the order of its tokens, and whether all its occurrences are whole and nested."""
    order: dict[int, dict[int, int]] = {}
    for t in tokens:
        if t in classes:
            own = order.setdefault(classes[t], {})
            own.setdefault(t, len(own))
    wrong: set[int] = set()
    open_: list[list[int]] = []
    for t in tokens:
        c = classes.get(t)
        if c is None or c in wrong:
            continue
        place = order[c][t]
        if place == 0:
            open_.append([c, -1])
        while open_ and open_[-1][0] != c:
            # A class that is still open when the one around it goes on crosses a gap.
            wrong.add(open_.pop()[0])
        if not open_ or open_[-1][1] != place - 1:
            wrong.add(c)
            open_ = [o for o in open_ if o[0] != c]
            continue
        open_[-1][1] = place
        if place == len(order[c]) - 1:
            open_.pop()
    wrong.update(c for c, _ in open_)
    return {c: (xxhash.xxh64_intdigest(repr(list(own))) >> 1, c not in wrong) for c, own in order.items()}


def valid_tokens(variants: DataFrame, classes: DataFrame) -> DataFrame:
    """host and its template: the tokens of classes that are ordered and nested alike on nearly all pages that have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, tokens, own in zip(*(c.to_pylist() for c in batch.columns)):
                found = arrangement(tokens, {c["token"]: c["class"] for c in own})
                rows += [(host, c, order, nested) for c, (order, nested) in found.items()]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.bool_()))],
                                             names=["host", "class", "order", "nested"])

    found = variants.join(classes, "host").select("host", "tokens", "classes").mapInArrow(run, "host string, class long, order long, nested boolean")
    orders = found.groupBy("host", "class", "order").agg(F.count("*").alias("pages"), F.count_if("nested").alias("right"))
    valid = orders.groupBy("host", "class").agg((F.max("right") >= LEAST_TEXT_SHARE * F.sum("pages")).alias("valid")).where("valid")
    members = classes.select("host", F.inline("classes"))
    return members.join(valid, ["host", "class"]).groupBy("host").agg(F.collect_list("token").alias("template"))


def menu_slots(variants: DataFrame, template: DataFrame) -> DataFrame:
    """host and the template tokens after which most words are links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: Counter = Counter()
            linked: Counter = Counter()
            for host, tokens, sizes, links, own in zip(*(c.to_pylist() for c in batch.columns)):
                known, slot = set(own), 0
                for t, n, m in zip(tokens, sizes, links):
                    if t in known:
                        slot = t
                    elif n:
                        rows[host, slot] += n
                        linked[host, slot] += m
            columns = list(zip(*((h, s, n, linked[h, s]) for (h, s), n in rows.items()))) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                                             names=["host", "slot", "words", "links"])

    found = variants.join(template, "host").select("host", "tokens", "words", "links", "template")
    slots = found.mapInArrow(run, "host string, slot long, words long, links long").groupBy("host", "slot").agg(F.sum("words").alias("words"), F.sum("links").alias("links"))
    return slots.where(F.col("links") > MENU_SHARE * F.col("words")).groupBy("host").agg(F.collect_list("slot").alias("menus"))


def host_templates(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """host, the tokens of its template and the slots that hold menus; written, so that joins know its size."""
    path = run_dir(spark, "page_templates")
    sequences(pages).write.parquet(f"{path}/sequences")
    read = spark.read.schema(SEQUENCES).parquet(f"{path}/sequences")
    same = F.min(F.struct("tokens", "words", "links", "times"))
    read.groupBy("host", "content").agg(same.alias("page")).select("host", "content", "page.*").write.parquet(f"{path}/variants")
    variants = spark.read.schema(SEQUENCES).parquet(f"{path}/variants")
    equivalence_classes(variants).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    valid_tokens(variants, classes).write.parquet(f"{path}/valid")
    template = spark.read.parquet(f"{path}/valid")
    template.join(menu_slots(variants, template), "host", "left").write.parquet(f"{path}/templates")
    return spark.read.schema("host string, template array<long>, menus array<long>").parquet(f"{path}/templates")


# --- extraction -------------------------------------------------------------------------------

def main_text(html: str | None, template: frozenset[int] = frozenset(), menus: frozenset[int] = frozenset()) -> str:
    """The text blocks of a page that belong to neither the template nor a menu, joined by spaces."""
    page = Page(html)
    best = max((t.state for t in page.tokens), default=OUT)
    kept, slot = [], 0
    for t in page.tokens:
        if t.token in template:
            slot = t.token
        elif t.text and t.state == best and (best == MAIN or slot not in menus):
            kept.append(t.text)
    return " ".join(kept)


def extract_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches, "html"):
            templates: dict[str | None, tuple[frozenset, frozenset]] = {}
            texts = []
            hosts = batch.column("host").to_pylist()
            for i, (host, html) in enumerate(zip(hosts, batch.column("html").to_pylist())):
                if host not in templates:
                    templates[host] = tuple(frozenset(batch.column(c)[i].as_py() or ()) for c in ("template", "menus"))
                texts.append(main_text(html, *templates[host]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host_of("url").alias("host"))
    return rows.join(host_templates(spark, pages), "host", "left").mapInArrow(run, "page_id long, url string, text string")
