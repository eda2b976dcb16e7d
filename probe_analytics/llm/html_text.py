"""The main text of web pages, by a style tree for each site.

The pages of a host are merged into one tree, whose nodes are the paths of tags and classes that
their blocks stand at. A node matters if its content differs from page to page, and if its
layout (how many blocks a page has there) does: both are entropies over the host's pages,
normalised to 0 to 1. What tags and classes say of themselves is the prior: it shifts a branch's
importance, and decides alone where a host has too few pages. Branches of low importance are
removed from each page, and so are texts that most pages of a host have at the same node. Inside
an article, headings and items may well recur from page to page: only whole wrappers go there,
and only where most pages have all that is in them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probe_analytics.llm.batches import text_blocks, texts_of
from probe_analytics.sources.sinks import write_table

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style noscript template svg iframe object select button title textarea".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
AROUND = frozenset("nav footer aside menu dialog".split())
#: Elements whose names describe the page or its text, not what stands around it.
WHOLE = frozenset("html body main".split())
#: Parts of class names and ids that mark what stands around an article.
MARKS = re.compile(
    r"(?:^|[-_ ])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|login|masthead|menu|nav|navbar|"
    r"navigation|newsletter|notices?|pagination|popup|promo|related|reply|replies|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[-_ ])"
)
DIGITS = re.compile(r"\d+")
#: Closed by the start of another of the same kind.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Priors of what is not shown, and of what stands in an element of AROUND; each class name takes 1.
HIDDEN, OUTSIDE = -1000, -100
LEAST_PAGES = 4
LEAST_IMPORTANCE = 0.3
#: Elements that may wrap what a site repeats inside its articles.
WRAPPERS = frozenset("article div section".split())
#: Priors of blocks in an article, and of other main text.
IN_ARTICLE, IN_MAIN = 2, 1
#: What an article adds to a branch's importance, and what a class name of MARKS takes from it.
MAIN_SHIFT, MARK_SHIFT = 0.1, 0.5


class Blocks(HTMLParser):
    """Reads a page into blocks: (path, prior, text). Prior: above 0 main text, below 0 around it, 0 unknown.

    `wrappers` has the first and the end block of each element in an article that wraps others.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int]] = [("", "", 0)]  # tag, path, prior
        self.first: list[int] = [0]  # of each open element: blocks before it
        self.wraps: list[bool] = [False]  # and whether it has elements of its own
        self.wrappers: list[tuple[int, int]] = []
        self.text: list[str] = []
        self.found: list[tuple[str, int, str]] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            _, path, prior = self.open[-1]
            self.found.append((path, prior, text))
        self.text.clear()

    def leave(self, level: int) -> None:
        """Close all elements from this level on."""
        for (tag, _, prior), first, wraps in zip(self.open[level:], self.first[level:], self.wraps[level:]):
            if wraps and prior == IN_ARTICLE and tag in WRAPPERS and first < len(self.found):
                self.wrappers.append((first, len(self.found)))
        del self.open[level:], self.first[level:], self.wraps[level:]

    def end_head(self) -> None:
        """The end tag of a head may be left out: whatever can't stand in it ends it."""
        if self.open[-1][0] == "head":
            self.leave(len(self.open) - 1)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br" or tag in VOID and tag in INLINE:
            self.text.append(" ")
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        tags = [t for t, _, _ in self.open]
        closes = SELF_CLOSING.get(tag, {"p"} if tag not in UNSEEN else set())
        if tags[-1] in closes:
            self.leave(len(self.open) - 1)
        _, path, prior = self.open[-1]
        names = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v).lower()
        if tag in UNSEEN or prior == HIDDEN:
            prior = HIDDEN
        elif tag in AROUND:
            prior = min(prior, 0) + OUTSIDE
        elif tag == "form" or tag == "header" and prior <= 0 or tag not in WHOLE and MARKS.search(names):
            prior = min(prior, 0) - 1
        elif tag == "main" or tag == "article" and (prior >= 0 or prior > OUTSIDE and "article" not in tags):
            prior = IN_ARTICLE if tag == "article" or prior == IN_ARTICLE else IN_MAIN  # whatever the names of the elements around it
        names = DIGITS.sub("", names)  # pages number their articles: post-12
        self.wraps[-1] = True
        self.open.append((tag, f"{path}/{tag}" + (f".{names}" if names else ""), prior))
        self.first.append(len(self.found))
        self.wraps.append(False)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.leave(i)
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if self.open[-1][2] > HIDDEN:
            self.text.append(data)


def blocks_of(html: str) -> tuple[list[tuple[str, int, str]], list[tuple[int, int]]]:
    """A page's blocks and wrappers. Class names that nearly all of its text stands below don't count."""
    parser = Blocks()
    parser.feed(re.sub(r"<[!/a-zA-Z][^<>]*\Z", "", html))  # a page may end within a tag
    parser.close()
    parser.end_block()
    parser.leave(1)
    found = parser.found
    named = [prior for _, prior, _ in found if OUTSIDE < prior < 0]
    if named and not any(prior > 0 for _, prior, _ in found):
        free, below = (sum(len(text) for _, prior, text in found if low < prior <= high) for low, high in ((-1, 0), (OUTSIDE, -1)))
        if below > 9 * free:
            return [(path, min(prior - max(named), 0) if OUTSIDE < prior < 0 else prior, text) for path, prior, text in found], parser.wrappers
    return found, parser.wrappers


def _host(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)", 1)), F.lit(""))


def _node(path: str, prior: int) -> int:
    return xxhash.xxh64_intdigest(f"{prior} {path}") >> 1


def _text_at(node: int, text: str) -> int:
    return xxhash.xxh64_intdigest(text, node) >> 1


def _wrapped(found: list[tuple[str, int, str]], wrappers: list[tuple[int, int]]) -> list[int]:
    """A name for all texts in each wrapper."""
    if not wrappers:
        return []
    sums = [0, *accumulate(xxhash.xxh64_intdigest(text, 1) for _, _, text in found)]
    return [(sums[end] - sums[first]) % (1 << 63) for first, end in wrappers]


def _page_nodes(pages: DataFrame) -> DataFrame:
    """Columns host, page, nodes: what a page's nodes hold (kind 0), how many blocks it has there (1), the page itself (2), and what wrappers in its articles hold (3).

    `page` names the page's text. Nodes in an element of AROUND or below two marks are left out:
    no importance makes up for that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "html"):
                names, ends, nodes = [], [0], []
                for html in texts_of(block, "html"):
                    found, wrappers = blocks_of(html)
                    nodes += [(0, 0, 3, name, 1) for name in {*_wrapped(found, wrappers)}]
                    found = [(_node(path, prior), prior, text) for path, prior, text in found if prior >= -1]
                    names.append(xxhash.xxh64_intdigest("\n".join([t for _, prior, t in found if prior >= 0] or [t for _, _, t in found])) >> 1)
                    nodes += [(*at, n) for at, n in Counter((node, prior, 0, _text_at(node, text)) for node, prior, text in found if prior < IN_ARTICLE).items()]
                    nodes += [(*at, 1, n, 1) for at, n in Counter((node, prior) for node, prior, _ in found if prior < IN_ARTICLE).items()]
                    nodes.append((0, 0, 2, 0, 1))
                    ends.append(len(nodes))
                kinds = pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()
                held = pa.StructArray.from_arrays([*map(pa.array, zip(*nodes), kinds)], ["node", "prior", "kind", "value", "n"])
                yield pa.RecordBatch.from_arrays([block.column("host"), pa.array(names, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held)], ["host", "page", "nodes"])

    return pages.select("host", "html").mapInArrow(run, "host string, page bigint, nodes array<struct<node: bigint, prior: int, kind: int, value: bigint, n: bigint>>")


def turned_branches(pages: DataFrame) -> DataFrame:
    """Columns host, turned, for hosts of LEAST_PAGES pages or more: where the host's tree decides otherwise than the prior.

    These are nodes whose importance is too low, marked nodes whose importance makes up for the
    mark, and texts and wrappers that most pages have. A node's importance is the mean of its content's and its
    layout's entropy, each divided by the largest that so many blocks or pages could have.
    """
    distinct = _page_nodes(pages).dropDuplicates(["host", "page"])  # copies of a page would make its text look common
    values = distinct.select("host", F.inline("nodes")).groupBy("host", "node", "prior", "kind", "value").agg(F.sum("n").alias("n"), F.count("*").alias("pages"))
    values = write_table(values, "html_tree_values")
    hosts = values.where(f"kind = 2 AND pages >= {LEAST_PAGES}").select("host", F.col("pages").alias("all_pages"))
    nodes = values.where("kind < 2").groupBy("host", "node", "prior", "kind").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("same"))
    entropy = F.when(F.col("all") > 1, 1 - F.col("same") / F.col("all") / F.log("all")).otherwise(1.0)
    branches = nodes.groupBy("host", "node", "prior").agg(F.avg(entropy).alias("importance"), F.max(F.when(F.col("kind") == 1, F.col("all"))).alias("pages"))
    shift = F.when(F.col("prior") > 0, MAIN_SHIFT).when(F.col("prior") < 0, -MARK_SHIFT).otherwise(0.0)
    matters = F.col("importance") + shift >= LEAST_IMPORTANCE
    turned = branches.where((F.col("pages") >= LEAST_PAGES) & (matters != (F.col("prior") >= 0))).select("host", F.col("node").alias("name"))
    common = values.where(f"kind IN (0, 3) AND pages >= {LEAST_PAGES}").join(hosts, "host").where("2 * pages > all_pages").select("host", F.col("value").alias("name"))
    names = turned.unionByName(common).groupBy("host").agg(F.collect_set("name").alias("turned"))
    return hosts.join(names, "host", "left").select("host", F.coalesce("turned", F.array().cast("array<bigint>")).alias("turned"))


def _text(page: tuple[list[tuple[str, int, str]], list[tuple[int, int]]], turned: set[int] | None) -> str:
    found, wrappers = page
    if turned is None:  # no tree: an article decides, unless it is less than half of the text
        main, free = (sum(len(text) for _, prior, text in found if prior >= least) for least in (1, 0))
        least = 1 if main and 2 * main >= free else 0
        return "\n".join(text for _, prior, text in found if prior >= least)
    repeated = [span for span, name in zip(wrappers, _wrapped(found, wrappers)) if name in turned]
    gone = {i for first, end in repeated for i in range(first, end)}
    kept = []
    for i, (path, prior, text) in enumerate(found):
        if prior == IN_ARTICLE and i not in gone:
            kept.append(text)
        elif -1 <= prior < IN_ARTICLE:
            node = _node(path, prior)
            if (prior >= 0) != (node in turned) and _text_at(node, text) not in turned:
                kept.append(text)
    return "\n".join(kept)


def main_text(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, text: one row for each row of `pages` (page_id, url, html).

    Blocks are joined in page order by line feeds, with single spaces inside. The site's style
    tree decides which blocks stay; on hosts with too few pages, tags and class names do. A null
    or empty page has an empty text; pages without a host are taken as those of one site.
    """
    pages = pages.select("page_id", "url", "html").withColumn("host", _host())
    turned = write_table(turned_branches(pages), "html_turned_branches")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "html"):
                sites: dict[str, set[int] | None] = {}
                texts = []
                for i, (host, html) in enumerate(zip(block.column("host").to_pylist(), texts_of(block, "html"))):
                    if host not in sites:
                        names = block.column("turned")[i].as_py()
                        sites[host] = None if names is None else set(names)
                    texts.append(_text(blocks_of(html), sites[host]))
                yield pa.RecordBatch.from_arrays([block.column("page_id"), block.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    ids = pages.schema["page_id"].dataType.simpleString()
    return pages.join(turned, "host", "left").select("page_id", "url", "host", "html", "turned").mapInArrow(run, f"page_id {ids}, url string, text string")
