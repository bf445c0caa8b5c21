"""Main text of web pages, by comparing each page with its nearest neighbour on the same host.

Pages of one site share their frame: menus, notices, sidebars, footers.  Pages
are sorted by host and URL path, each is paired with its neighbour in that
order, their lines of text are aligned by longest common subsequence, and the
lines they share are deleted.

Markup that names its purpose decides first: the contents of ``<nav>``,
``<footer>``, forms, comments sections and the like are never text.  Of a page
with ``<article>`` or ``<main>`` only what these hold is compared.  There, a
shared line may also be a passage that two pages quote, so it is deleted only if
most pages of the host share it with their neighbour, as they do a call to
subscribe under every article.  Pages without such an element are compared with
the nearest page of that kind.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiroll.llm.text import written

#: Elements whose contents are not the page's text.
FRAME_TAGS = frozenset(
    "head script style noscript template nav header footer aside form button select textarea iframe svg canvas object dialog menu".split()
)
#: Words in class or role, and in the id of a container, that mark an element as part of the frame.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
BLOCK_TAGS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul caption".split()
)
MAIN_TAGS = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose id names a part of the page.  Other ids are link targets, often made from a heading's words, like all ids within a text.
CONTAINERS = frozenset("div section ul ol table td dl".split())
#: Frame words that also name parts of an article.
TEXT_WORDS = frozenset(["header", "search"])
#: Classes of an ``<article>`` that is a reader's comment.
COMMENT_CLASSES = frozenset("comment comments comment-body reply replies".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Comparisons that a host needs before a line inside its articles can count as part of the frame.
LEAST_COMPARISONS = 10
#: Elements that an opening tag closes: a paragraph ends at the next block, an item at the next item.
_CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Lines(HTMLParser):
    """Blocks of text in page order, each with whether it lies inside the main element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool]] = []  # open elements, and whether each starts a part of the frame
        self.frames = self.mains = 0
        self.text: list[str] = []
        self.lines: list[tuple[str, bool]] = []

    def end_block(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self.mains > 0))
        self.text = []

    def pop(self) -> None:
        tag, frame = self.stack.pop()
        if tag in BLOCK_TAGS or frame:
            self.end_block()
        self.frames -= frame
        self.mains -= tag in MAIN_TAGS

    def is_frame(self, tag: str, attrs: dict[str, str]) -> bool:
        if tag in ("html", "body") or tag in HEADINGS:
            return False
        if tag in MAIN_TAGS:
            return bool(COMMENT_CLASSES & {*attrs.get("class", "").split()})
        if tag in FRAME_TAGS:
            return not (self.mains and tag == "header")  # an article's own header holds its title
        names = f"{attrs.get('class', '')} {attrs.get('role', '')}"
        if tag in CONTAINERS and not self.mains:
            names += f" {attrs.get('id', '')}"
        return bool(FRAME_WORDS.difference(TEXT_WORDS if self.mains else ()) & {*re.split(r"[^a-z]+", names)})

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closes = _CLOSED_BY_NEXT.get(tag, set())
        if self.stack and (self.stack[-1][0] in closes or tag in BLOCK_TAGS and self.stack[-1][0] == "p"):
            self.pop()
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in VOID_TAGS:
            return
        frame = self.is_frame(tag, {k: (v or "").lower() for k, v in attrs})
        if frame:
            self.end_block()
        self.stack.append((tag, frame))
        self.frames += frame
        self.mains += tag in MAIN_TAGS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if any(name == tag for name, _ in self.stack):
            while self.stack[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data: str) -> None:
        if not self.frames:
            self.text.append(data)


def lines_of(html: str | None) -> list[tuple[str, bool]]:
    """The page's text blocks outside its marked frame, each with whether ``<article>`` or ``<main>`` holds it."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    while parser.stack:
        parser.pop()
    parser.end_block()
    return parser.lines


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Positions in ``one`` of a longest common subsequence with ``other``.

    The common start and end are matched first.  For the rest, each of its lines
    keeps a bit for every place in ``other`` (Hyyro's bit-parallel recurrence), so
    long pages take rows of machine words instead of a table of numbers.
    """
    start = 0
    while start < min(len(one), len(other)) and one[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(one), len(other)) - start and one[-1 - end] == other[-1 - end]:
        end += 1
    found = {*range(start), *range(len(one) - end, len(one))}
    middle, against = one[start:len(one) - end], other[start:len(other) - end]
    places: dict[str, int] = {}
    for k, line in enumerate(against):
        places[line] = places.get(line, 0) | 1 << k
    full = (1 << len(against)) - 1
    rows = [full]
    for line in middle:
        row = rows[-1]
        match = row & places.get(line, 0)
        rows.append((row + match | row - match) & full)
    column = len(against)
    for k in range(len(middle), 0, -1):
        length = column - (rows[k] & (1 << column) - 1).bit_count()
        if length > column - (rows[k - 1] & (1 << column) - 1).bit_count():
            found.add(start + k - 1)
            while column and column - (rows[k] & (1 << column) - 1).bit_count() == length:
                column -= 1
    return found


def own_text(page: list[str], neighbour: list[str] | None) -> str:
    """The page's lines without those it shares with its neighbour, joined by newlines.

    A page equal to its neighbour keeps its lines: there is no telling frame from text.
    """
    shared = shared_lines(page, neighbour or [])
    return "\n".join([line for k, line in enumerate(page) if k not in shared] or page)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page with its text if an element marks it, and with all its lines otherwise."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            pages = [lines_of(html.as_py()) for html in batch.column("html").slice(at, 200)]
            mains = [[line for line, main in page if main] for page in pages]
            texts = pa.array(["\n".join(main) if main else None for main in mains], pa.string())
            lines = pa.array([None if main else [line for line, _ in page] for page, main in zip(pages, mains)], pa.list_(pa.string()))
            kept = batch.drop_columns(["html"]).slice(at, 200)
            yield pa.RecordBatch.from_arrays([*kept.columns, texts, lines], [*kept.schema.names, "text", "lines"])


def _own_text(page: dict, neighbour: list[str] | None) -> list[tuple]:
    return [(page["page_id"], page["url"], own_text(page["lines"], neighbour))]


def _shared_in_article(page: dict, neighbour: list[int] | None) -> list[tuple]:
    """The host with each line that its page shares, and once without a line for the comparison itself.

    Pages that share half their lines or more are versions of one article and say nothing about the frame.
    """
    shared = {page["lines"][k] for k in shared_lines(page["lines"], neighbour or [])}
    if neighbour is None or 2 * len(shared) >= len({*page["lines"]}):
        return []
    return [(page["host"], line) for line in (None, *shared)]


def _compared(batches: Iterator[pa.RecordBatch], result: Callable[[dict, list | None], list[tuple]], schema: str) -> Iterator[pa.RecordBatch]:
    """``result`` of sorted pages: each is compared with the one before it, the first of a host with the one after."""
    last = waiting = None  # the page before, and a host's first page until the next one is read

    def compare(page: dict, neighbour: dict | None) -> list[tuple]:
        same = neighbour is not None and neighbour["host"] == page["host"]
        return [] if page["guest"] else result(page, neighbour["lines"] if same else None)

    for batch in batches:
        done = []
        for at in range(len(batch)):
            page = batch.slice(at, 1).to_pylist()[0]
            if waiting is not None:
                done += compare(waiting, page)
                waiting = None
            if last is not None and last["host"] == page["host"]:
                done += compare(page, last)
            else:
                waiting = page
            last = page
        yield _batch(done, schema)
    if waiting is not None:
        yield _batch(compare(waiting, None), schema)


def _beside_neighbours(pages: DataFrame, result: Callable[[dict, list | None], list[tuple]], schema: str) -> DataFrame:
    """The rows that ``result`` makes of each page and its neighbour's lines.

    Pages are range-partitioned by host and path, so a large host spreads over
    many tasks.  The last page of a partition and the first of the next visit
    each other, so the result doesn't depend on where partitions end.  Only two
    pages are in memory at a time.
    """
    place = ["host", "path", "page_id", "hash"]
    placed = written(pages.withColumn("hash", F.xxhash64("url", "lines")).repartitionByRange(*place)
                     .withColumn("part", F.spark_partition_id()).withColumn("guest", F.lit(False)), "placed-pages")
    page = F.struct(*placed.drop("part", "guest").columns)
    ends = placed.groupBy("part").agg(F.min_by(page, F.struct(*place)).alias("first"), F.max_by(page, F.struct(*place)).alias("last"))
    in_order = Window.orderBy("part")
    near = ends.select("part", F.array(F.lag("last").over(in_order), F.lead("first").over(in_order)).alias("pages"))
    near = near.select("part", F.explode("pages").alias("page")).where("page IS NOT NULL")
    every = placed.unionByName(near.select("page.*", "part", F.lit(True).alias("guest")))
    return every.repartition("part").sortWithinPartitions("part", *place).mapInArrow(partial(_compared, result=result, schema=schema), schema)


def _without_frame(marked: DataFrame) -> DataFrame:
    """Pages whose main element is marked, without the lines in it that most pages of their host share with their neighbour.

    Lines are compared by their hashes, so the texts themselves are not shuffled.
    """
    hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    shared = _beside_neighbours(marked.select("host", "path", "page_id", "url", hashes.alias("lines")), _shared_in_article, "host string, line long")
    counts = written(shared.groupBy("host", "line").count(), "shared-lines")
    compared = counts.where(F.col("line").isNull() & (F.col("count") >= LEAST_COMPARISONS)).select("host", F.col("count").alias("pages"))
    frames = written(counts.where("line IS NOT NULL").join(compared, "host").where("2 * count > pages")
                     .groupBy("host").agg(F.collect_set("line").alias("frame")), "frame-lines")
    if frames.isEmpty():
        return marked.select("page_id", "url", "text")
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("frame", F.xxhash64(line))), "\n")
    return marked.join(frames, "host", "left").select(
        "page_id", "url", F.when(F.col("frame").isNull() | (own == ""), F.col("text")).otherwise(own).alias("text"))


def main_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``; null HTML counts as empty."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    path = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"^[^/]*//[^/?#]*", "")
    read = written(pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
                   .mapInArrow(_extracted, "page_id long, url string, host string, path string, text string, lines array<string>"), "page-lines")
    marked, unmarked = _without_frame(read.where("lines IS NULL").drop("lines")), read.where("lines IS NOT NULL").drop("text")
    if unmarked.isEmpty():
        return marked
    return marked.unionByName(_beside_neighbours(unmarked, _own_text, "page_id long, url string, text string"))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])
