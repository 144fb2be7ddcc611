"""Main text of web pages by composite text density.

Running text has many characters for each tag and few of them in links. Each block of a page gets
such a density, and the part of the page whose blocks have the largest sum of densities holds the
article. Blocks as dense as the sparsest one on the way from there to the body belong to it as well.
"""

from __future__ import annotations

import math
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from oenolab.sources.tables import read_table

#: Elements whose text is never read.
UNREAD = frozenset("script style noscript template head title button select textarea iframe object svg canvas".split())
#: Elements that stand around an article.
SURROUNDING = frozenset("nav footer aside form dialog menu".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that flow inside a line of text. All others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that the start of another one of their kind, or of a block in a paragraph, ends.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LIST_EDGES = frozenset("ul ol dl table article section div main body".split())
#: Class names, ids and roles that mark everything around an article, also as the last part of a longer name.
AROUND = frozenset(
    "ad ads advert advertisement adverts sponsored sponsor promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar footer"
    " cookie cookies consent notice alert popup modal newsletter subscribe signup login search share sharing social related recommended"
    " comment comments reply replies respond disqus complementary contentinfo toolbar pagination".split()
)
#: What may follow such a name, as in ``comment-list``.
HOLDERS = frozenset("area bar block box button buttons container form group icons inner item items left link links list menu outer posts right section slot top unit widget wrap wrapper".split())
#: Words that turn a name's meaning, as in ``no-sidebar``.
TURNING = frozenset("has have no non not with without".split())
ARTICLE = frozenset(["article", "main"])


class Block:
    """A block element: its texts and blocks in page order, and what its whole subtree holds."""

    __slots__ = ("tag", "parent", "parts", "unread", "skipped", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Block | None, unread: bool, skipped: bool):
        self.tag, self.parent, self.parts, self.unread, self.skipped = tag, parent, [], unread, skipped
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _unread(tag: str, attrs: list) -> bool:
    return tag in UNREAD or any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)


def _names_surroundings(name: str) -> bool:
    parts = name.strip("-0123456789").split("-")
    if TURNING.intersection(parts):
        return False
    return parts[-1] in AROUND or parts[0] in AROUND and HOLDERS.issuperset(parts[1:])


def _marks_surroundings(tag: str, attrs: list, parent: Block) -> bool:
    if tag in SURROUNDING:
        return True
    if tag == "header":  # a page's own; an article's holds its headline
        while parent and parent.tag not in ARTICLE:
            parent = parent.parent
        return parent is None
    if tag in ("html", "body", "main"):
        return False
    names = (value.lower().replace("_", "-").split() for name, value in attrs if name in ("class", "id", "role") and value)
    return any(_names_surroundings(x) for value in names for x in value)


class PageParser(HTMLParser):
    """Builds the tree of blocks. Misplaced end tags are ignored, missing ones are implied."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.top = self.now = Block("html", None, False, False)
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        now = self.now
        now.tags += 1
        if tag == "a":
            self.links += 1
            now.link_tags += 1
        if tag in INLINE and not (attrs and (_unread(tag, attrs) or _marks_surroundings(tag, attrs, now))):
            return
        if tag in VOID:
            now.parts.append(" ")
            return
        if tag not in INLINE:
            self.links = 0
            self._imply_ends(tag)
        block = Block(tag, self.now, self.now.unread or _unread(tag, attrs), _marks_surroundings(tag, attrs, self.now))
        self.now.parts.append(block)
        self.now = block

    def _imply_ends(self, tag: str) -> None:
        if self.now.tag == "p":
            self.now = self.now.parent
        ended, block = SELF_CLOSING.get(tag), self.now
        while ended and block.parent and block.tag not in LIST_EDGES:
            if block.tag in ended:
                self.now = block.parent
                ended = ended if tag == "tr" else None
            block = block.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        block = self.now
        while block.parent and block.tag != tag:
            if tag in INLINE and block.tag not in INLINE:
                return
            block = block.parent
        if block.parent:
            self.now = block.parent

    def handle_data(self, data: str) -> None:
        now = self.now
        if now.unread:
            return
        now.parts.append(data)
        size = len(data) - data.count(" ")
        now.chars += size
        if self.links:
            now.link_chars += size


def _inside(block: Block | None, outer: Block) -> bool:
    while block and block is not outer:
        block = block.parent
    return block is outer


def _keep_main_wrappers(top: Block) -> None:
    """Keeps blocks that are marked as surroundings but hold most of the page's running text.

    If the page has an article elsewhere, such a block is long, like many comments, but no wrapper.
    """
    blocks = [top]
    for block in blocks:
        blocks += [x for x in block.parts if isinstance(x, Block) and not x.unread]
    running = {x: x.chars - x.link_chars for x in blocks}
    for block in reversed(blocks[1:]):
        running[block.parent] += running[block]
    for block in blocks:
        if block.skipped and 2 * running[block] > running[top]:
            articles = (x for x in blocks if x.tag in ARTICLE and running[x])
            block.skipped = any(not _inside(x, block) and not _inside(block, x) for x in articles)


def _measure(top: Block) -> list[Block]:
    """Sums up each subtree and gives each block its density; all kept blocks, parents before children."""
    blocks, stack = [], [top]
    while stack:
        block = stack.pop()
        if not (block.skipped or block.unread):
            blocks.append(block)
            stack += [x for x in reversed(block.parts) if isinstance(x, Block)]
    for block in reversed(blocks[1:]):
        up = block.parent
        up.chars, up.tags = up.chars + block.chars, up.tags + block.tags
        up.link_chars, up.link_tags = up.link_chars + block.link_chars, up.link_tags + block.link_tags
    share = top.link_chars / max(1, top.chars)
    for block in blocks:
        c, lc = block.chars, block.link_chars
        if c:
            base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
            spread = (c / max(1, lc)) * (max(1, block.tags) / max(1, block.link_tags))
            block.density = c / max(1, block.tags) * math.log(max(spread, 1)) / max(math.log(base + 1), 1e-9)
            if block.parent:
                block.parent.total += block.density
    return blocks


def _text(block: Block, out: list[str], least: float = 0.0) -> None:
    """Adds the block's text, without lists of links that are less dense than ``least``."""
    stack: list = [block]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            out.append(x)
        elif not (x.skipped or x.unread or x.density < least and 2 * x.link_chars > x.chars):
            edge = [] if x.tag in INLINE else [" "]
            stack += [*edge, *reversed(x.parts), *edge]


def main_text(html: str) -> str:
    """The article of a page as one line: blocks in page order, with single spaces within and between them."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    _keep_main_wrappers(parser.top)
    blocks = _measure(parser.top)
    best = max(blocks, key=lambda x: max(x.total, x.density))
    least, block = best.density, best
    while block.parent:
        least, block = min(least, block.density), block.parent
    most, holds = {}, set()
    for block in reversed(blocks):  # the largest sum within each subtree, and what lies around articles
        most[block] = max(most.get(block, 0.0), block.total, block.density)
        if block.parent:
            most[block.parent] = max(most.get(block.parent, 0.0), most[block])
            if block.chars and (block.tag in ARTICLE or block in holds):
                holds.add(block.parent)
    out: list[str] = []
    stack = [parser.top]
    while stack:
        block = stack.pop()
        if not block.chars or block.parent and block.density < least:
            continue
        # an article that is dense enough ends where its element does, and what holds articles is no article itself
        if block.tag == "article" or block not in holds and (block.tag == "main" or max(block.total, block.density) >= most[block]):
            _text(block, out, 0.0 if block.tag == "article" else least)
        else:
            stack += [x for x in reversed(block.parts) if isinstance(x, Block) and x in most]
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` but ``html``, with ``text``, the page's article, and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    left out. NULL html, and pages without an article, have empty text. Each row is read on its own, so
    repeated rows stay. Columns named ``text`` or ``n_chars`` are replaced.
    """
    pages = pages.drop("text", "n_chars")
    names = [x for x in pages.columns if x != "html"]

    def extract(batches):
        for batch in batches:
            texts = [main_text(x) if x else "" for x in batch.column("html").to_pylist()]
            made = [pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), *made], [*names, "text", "n_chars"])

    kept = [pages.schema[x] for x in names]
    return pages.mapInArrow(extract, StructType([*kept, StructField("text", StringType()), StructField("n_chars", LongType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
