"""Main text of web pages by a style tree of each site.

Pages of one host share their layout.  Their elements are merged into one tree: nodes
with the same path and class are one node, whatever page they come from.  A node whose
content differs from page to page carries content, a node that says the same on many
pages is part of the layout; the entropy of its contents over all pages measures this.
Being inside an article counts as much as a few pages and is overruled by more of them.
Branches of low importance are removed from each page, as are single blocks that nearly
all pages have in the same place.  Menus, comments and the like, which may differ from
page to page, are known by their tags and names.  The rest is the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import read_table, saved

THRESHOLD = 0.5
#: An element's role counts like this many pages.
ROLE_PAGES = 10
#: A block is layout if this share of at least ROLE_PAGES pages has it in the same place.
COMMON_SHARE = 0.8

#: Elements that hold branches of a page.
SECTIONS = frozenset("html body main article section div nav header footer aside form table ul ol dl dialog menu".split())
#: Elements that end a line of text, beside the sections.
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th br hr pre blockquote address figure figcaption fieldset legend option caption details summary head".split())
#: Elements whose content is never text of the page.
HIDDEN = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"

MAIN_TAGS = frozenset(("article", "main"))
LAYOUT_TAGS = frozenset("nav header footer aside form dialog menu".split())
#: Words in class names and ids of layout parts.
LAYOUT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+")
#: Names that tell what an element has or lacks, not what it is.
_TRAIT = re.compile(r"(?<![\w-])(?:has|have|no|with|without|show|hide)[-_][\w-]*")


def digest(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed & 2**64 - 1) - (1 << 63)


def _role(tag: str, names: list[str], parent: float) -> float:
    """1 for main content, 0 for layout; other elements take the role of what they stand in, 0.5 at the top."""
    own = {tag, *names} if tag not in ("html", "body") else set()
    if parent == 1:  # an article's header holds its title
        own.discard("header")
    if parent == 0 or tag in LAYOUT_TAGS & own or not LAYOUT_NAMES.isdisjoint(own):
        return 0.0
    return 1.0 if tag in MAIN_TAGS else parent


def page_blocks(html: str | None) -> list[tuple[int, float, str]]:
    """``(branch, role, text)`` of each block of text, in page order, white space reduced.

    A branch is a digest of the path of sections with their class names, digits left out, and 0
    outside of all.  Elements that are never closed end with the section around them.
    """
    blocks: list[tuple[int, float, str]] = []
    stack: list[tuple[str, int, float]] = [("", 0, 0.5)]
    text: list[str] = []
    html, last = html or "", 0

    def end_block() -> None:
        joined = "".join(text)
        text.clear()
        words = " ".join((unescape(joined) if "&" in joined else joined).split())
        if words:
            blocks.append((stack[-1][1], stack[-1][2], words))

    for token in _TOKEN.finditer(html):
        if token.start() > last:
            text.append(html[last : token.start()])
        last = token.end()
        tag = (token["tag"] or "").lower()
        if tag in BREAKS:
            end_block()
        elif tag in SECTIONS:
            end_block()
            if token["close"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), len(stack))
                del stack[depth:]
            else:
                said = " ".join(map("".join, _NAMES.findall(token["rest"]))).lower() if token["rest"] else ""
                names = _NAME_WORD.findall(_TRAIT.sub("", said)) if said else []
                stack.append((tag, digest(".".join([tag, *names]), stack[-1][1]), _role(tag, names, stack[-1][2])))
    text.append(html[last:])
    end_block()
    return blocks


def _sited(pages: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each page with its ``host``; pages without one form a site of their own."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    return pages.select(*columns, F.col("html").cast("string").alias("html"), host.alias("host"))


def page_nodes(pages: DataFrame) -> DataFrame:
    """``host, page, branch, role, content``: digests of every page and of its blocks outside known layout.

    Every branch of a page also has a row with content 0.
    """
    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("branch", pa.int64()), ("role", pa.float64()), ("content", pa.int64())])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                page = digest(html or "")
                blocks = {(branch, role, digest(text)) for branch, role, text in page_blocks(html) if role}
                blocks |= {(branch, role, 0) for branch, role, _ in blocks}
                rows += [(host, page, *block) for block in blocks]
            if rows:
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return _sited(pages).mapInArrow(parse, "host string, page long, branch long, role double, content long")


def layout_nodes(nodes: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``host, branch, content`` of each node that is layout; content 0 stands for the whole branch.

    A branch's content entropy is 1 if every block differs and 0 if all are equal; a single
    block counts as different, and copies of a page count once.  Blocks are counted by
    content first, so a site that holds a third of all pages is spread like any other.
    """
    contents = nodes.distinct().groupBy("host", "branch", "role", "content").agg(F.count("*").alias("n"))
    block = F.when(F.col("content") != 0, F.col("n"))
    sums = contents.groupBy("host", "branch", "role").agg(
        F.sum(block).alias("m"), F.sum(block * F.log(block)).alias("s"), F.max(F.when(F.col("content") == 0, F.col("n"))).alias("pages")
    )
    entropy = F.when(F.col("m") > 1, 1 - F.col("s") / (F.col("m") * F.log("m"))).otherwise(1.0)
    importance = (ROLE_PAGES * F.col("role") + F.col("pages") * entropy) / (ROLE_PAGES + F.col("pages"))
    branches = sums.filter(importance < threshold).select("host", "branch", F.lit(0).cast("long").alias("content"))
    shared = sums.filter(F.col("pages") >= ROLE_PAGES).select("host", "branch", "role", "pages")
    blocks = contents.filter(F.col("n") >= COMMON_SHARE * ROLE_PAGES).filter("content <> 0").join(shared, ["host", "branch", "role"])
    return branches.unionByName(blocks.filter(F.col("n") >= COMMON_SHARE * F.col("pages")).select("host", "branch", "content"))


def main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Blocks are joined by line feeds.  NULL or empty pages and pages without main text have
    an empty text; pages without a host form a site of their own; repeated rows stay; other
    columns are ignored; an empty table stays empty.  Very long and deeply nested pages are read whole.
    Pages are parsed twice, which is cheaper than keeping their parsed text in between.
    """
    found = layout_nodes(page_nodes(pages), threshold)
    layout = saved(found.groupBy("host").agg(F.collect_set(F.struct("branch", "content")).alias("layout")))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, removed in zip(batch["html"].to_pylist(), batch["layout"].to_pylist(), strict=True):
                removed = {(node["branch"], node["content"]) for node in removed or ()}
                kept = [
                    text for branch, role, text in page_blocks(html)
                    if role and (not removed or (branch, 0) not in removed and (branch, digest(text)) not in removed)
                ]
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = _sited(pages, "page_id", "url").join(layout, "host", "left").select("page_id", "url", "html", "layout")
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return main_text(read_table(spark, folder, "pages"))
