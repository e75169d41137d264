"""Main text of web pages by wrapper induction over the pages of each host.

Pages of one host come from a few layouts, told apart by the elements around the article. Their
element trees, with repeated siblings folded into one node, are aligned by simple tree matching
with the layout's most common tree. Nodes whose text is the same on every page are template; the
varying ones are slots. A slot is judged by figures of all pages: one that holds nothing but links is a
menu, whatever its name. Notices, adverts, forms or comments are told by their elements and names, and
what remains is the article. Only one small row per layout is gathered: its tree and template nodes.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import ship_library, written
from tidemark.llm.url_filter import host_and_path

#: Fewer pages than this do not tell a template from pages that happen to be copies. Hosts with fewer are judged by all hosts of their layout.
LEAST_PAGES = 8
#: A slot with at least this share of its characters in links is a menu.
MENU_SHARE = 0.9
#: Elements nested deeper belong to no template; their text is read like any other.
TREE_DEPTH = 100

BLOCKS = frozenset((
    "html head body title article main section nav header footer aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table "
    "caption thead tbody tfoot tr td th blockquote pre form fieldset figure figcaption address details summary button "
    "select option menu dialog hgroup center").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
RAW = "script|style|noscript|template|textarea|svg|math|iframe|object|video|audio|canvas"
NOT_ARTICLE = frozenset("head nav footer aside form button select menu dialog".split())
#: Words in an element's class, id or role that mark what is not the article.
NOT_ARTICLE_NAMES = frozenset((
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead topbar toolbar ad ads advert adverts advertisement "
    "adsense sponsor sponsored banner promo promotion cookie cookies consent gdpr notice notices notification alert popup modal "
    "overlay comment comments commentlist reply replies disqus respond share sharing social related recommended newsletter "
    "subscribe subscription signup login search pagination pager skip contentinfo complementary dialog").split())
#: An open element of the first kind ends where one of the second begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
        "option": {"option"}, "p": BLOCKS - {"html", "head", "body", "title", "option", "button", "select"}}

#: What stands in a tag after its name. A quote opens a value only right behind the equals sign.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{RAW})\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>{ATTRIBUTES})>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)", re.I | re.S)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?<![-\w])hidden(?![-\w])|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

Path = tuple[str, ...]
Block = tuple[Path, str, int, int]


@lru_cache(maxsize=20_000)
def _label(tag: str, attrs: str) -> tuple[str, bool]:
    """An element's label in the tree, and whether it is certainly not part of an article."""
    names = {kind.lower(): (a or b or c).lower() for kind, a, b, c in NAMED.findall(attrs)}
    label = ".".join([tag, *sorted({re.sub(r"\d+", "0", x) for x in names.get("class", "").split()})])
    said = set(re.split(r"[^a-z]+", " ".join(names.values())))
    outside = tag in NOT_ARTICLE or bool(HIDDEN.search(attrs))
    if tag not in ("html", "body", "main") and not (tag == "article" and not said & {"comment", "comments", "reply"}):
        outside |= bool(said & NOT_ARTICLE_NAMES)
    return label, outside


def read_blocks(source: str) -> list[Block]:
    """The page's text blocks in order: path of labels, text, place, and how many characters of the text are links.

    The place is 0 where no article can be, 3 inside an article element, 2 inside a main element and 1 elsewhere.
    """
    out: list[Block] = []
    stack: list[tuple[str, Path, bool, int]] = [("", (), False, 1)]
    held: list[str] = []
    links: list[str] = []
    link = False

    def flush() -> None:
        if held:
            text, linked = (" ".join(html.unescape("".join(x)).split()) for x in (held, links))
            held.clear()
            links.clear()
            if text:
                out.append((stack[-1][1], text, 0 if stack[-1][2] else stack[-1][3], len(linked)))

    def read(text: str) -> None:
        held.append(text)
        if link:
            links.append(text)

    def leave(k: int) -> None:
        flush()
        del stack[k:]

    at = 0
    for m in TOKEN.finditer(source):
        if m.start() > at:
            read(source[at:m.start()])
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            link = not m["close"]
        if m["close"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    leave(k)
                    break
        elif tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br":
                read(" ")
        else:
            label, outside = _label(tag, m["attrs"])
            if tag in BLOCKS or outside or any(x[0] == tag for x in stack):
                if tag in BLOCKS:
                    while tag in ENDS.get(stack[-1][0], ()):
                        leave(len(stack) - 1)
                    flush()
                header = tag == "header" and not any(x[0] == "article" for x in stack)
                place = max(stack[-1][3], {"article": 3, "main": 2}.get(tag, 1))
                stack.append((tag, (*stack[-1][1], label), stack[-1][2] or outside or header, place))
    if at < len(source):
        read(source[at:])
    flush()
    return out


def fold(paths: list[Path]) -> list:
    """The tree of the paths as [label, children], with equal siblings as one node, down to ``TREE_DEPTH``."""
    root: dict = {}
    for path in dict.fromkeys(p[:TREE_DEPTH] for p in paths):
        node = root
        for label in path:
            node = node.setdefault(label, {})
    unfold = lambda label, node: [label, [unfold(k, v) for k, v in node.items()]]
    return unfold("", root)


def match_trees(a: list, b: list) -> tuple[int, list[Path]]:
    """Simple tree matching: the most nodes that pair up in order under paired parents, and their paths."""
    if a[0] != b[0]:
        return 0, []
    x, y = a[1], b[1]
    best = [[(0, [])] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i, p in enumerate(x, 1):
        for j, q in enumerate(y, 1):
            options = [best[i - 1][j], best[i][j - 1]]
            if p[0] == q[0]:
                n, below = match_trees(p, q)
                options.append((best[i - 1][j - 1][0] + n, best[i - 1][j - 1][1] + below))
            best[i][j] = max(options, key=lambda o: o[0])
    n, below = best[-1][-1]
    return n + 1, [(a[0],), *((a[0], *path) for path in below)]


@lru_cache(maxsize=5_000)
def _template(tree: str, common: str, constant: str) -> frozenset[Path]:
    """Paths of the page's nodes that align with template nodes of the host's tree."""
    fixed = {tuple(x) for x in json.loads(constant)}
    return frozenset(p[1:] for p in match_trees(json.loads(tree), json.loads(common))[1] if p[1:] in fixed)


def article_text(blocks: list[Block], common: str | None = None, constant: str | None = None) -> str:
    """The article among a page's blocks, joined by line feeds, without template nodes."""
    drop = frozenset()
    if common and constant and constant != "[]":
        drop = _template(json.dumps(fold([b[0] for b in blocks])), common, constant)
    blocks = [b for b in blocks if b[2] and b[0] not in drop]
    place = max((b[2] for b in blocks), default=0)
    return "\n".join(b[1] for b in blocks if place == 1 or b[2] == place)


def main_text(source: str | None, common: str | None = None, constant: str | None = None) -> str:
    """The article of one page; see ``article_text``."""
    return article_text(read_blocks(source or ""), common, constant)


def layout_of(blocks: list[Block]) -> str:
    """The elements around most of the page's text, down to its article or main element if it has one."""
    sizes: Counter = Counter()
    for path, text, place, _ in blocks:
        if place:
            outer = next((k for k, x in enumerate(path, 1) if x.split(".")[0] in ("article", "main")), len(path) - 1) if place > 1 else len(path) - 1
            sizes[path[:min(max(outer, 0), TREE_DEPTH)]] += len(text)
    return " ".join(max(sizes, key=lambda path: (sizes[path], path), default=()))


def read_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (key, url, host, html) with their ``layout`` and their ``blocks`` as JSON in place of the html."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            read = [read_blocks(source) for source in b["html"]]
            # A path beyond the tree's depth is left out, since no template node can have it.
            rows = [[(" ".join(path) if len(path) <= TREE_DEPTH else "", *rest) for path, *rest in blocks] for blocks in read]
            yield pd.DataFrame({"key": b["key"], "url": b["url"], "host": b["host"], "layout": [layout_of(x) for x in read],
                                "blocks": [json.dumps(x, ensure_ascii=False) for x in rows]})
    return pages.mapInPandas(run, "key string, url string, host string, layout string, blocks string")


def _load(blocks: str) -> list[Block]:
    return [(tuple(path.split(" ")), *rest) for path, *rest in json.loads(blocks)]


def induce_wrappers(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Per ``host`` and ``layout``: the most common tree, and the nodes that are template or menu.

    Hosts with few pages of a layout take the wrapper that all hosts' pages of this layout yield.
    """
    columns = ["host", "layout", "is_tree", "name", "n", "low", "high", "chars", "linked"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, str, bool, str], list] = {}
        for batch in batches:
            for host, layout, blocks in zip(batch["host"], batch["layout"], map(_load, batch["blocks"])):
                nodes: dict[Path, list] = {}
                for path, text, _, linked in blocks:
                    node = nodes.setdefault(path, [[], 0])
                    node[0].append(text)
                    node[1] += linked
                seen = [(True, json.dumps(fold(list(nodes))), 0, 0, 0)]
                seen += [(False, " ".join(p), xxhash.xxh3_64_intdigest("\n".join(t)) >> 1, sum(map(len, t)), linked)
                         for p, (t, linked) in nodes.items() if p != ("",)]
                for is_tree, name, said, chars, linked in seen:
                    x = found.setdefault((host, layout, is_tree, name), [0, said, said, 0, 0])
                    x[:] = x[0] + 1, min(x[1], said), max(x[2], said), x[3] + chars, x[4] + linked
            if len(found) > 100_000:
                yield pd.DataFrame([(*k, *v) for k, v in found.items()], columns=columns)
                found.clear()
        yield pd.DataFrame([(*k, *v) for k, v in found.items()], columns=columns)

    def summed(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by, "is_tree", "name").agg(
            F.min("low").alias("low"), F.max("high").alias("high"), *[F.sum(c).alias(c) for c in ("n", "chars", "linked")])

    def wrappers(nodes: DataFrame, *by: str) -> DataFrame:
        often = ~F.col("is_tree") & (F.col("n") >= LEAST_PAGES)
        fixed = F.collect_list(F.when(often & (F.col("low") == F.col("high")), F.col("name")))
        menus = F.collect_list(F.when(often & (F.col("linked") >= MENU_SHARE * F.col("chars")), F.col("name")))
        # Where nothing varies, pages are copies, and what they share is not a template.
        varies = F.count(F.when(~F.col("is_tree") & (F.col("low") != F.col("high")), 1)) > 0
        paths = F.array_sort(F.array_union(F.when(varies, fixed).otherwise(F.array().cast("array<string>")), menus))
        return nodes.groupBy(*by).agg(F.struct(
            F.max_by("name", F.when(F.col("is_tree"), F.struct("n", "name"))).alias("common"),
            F.to_json(F.transform(paths, lambda p: F.split(p, " "))).alias("constant")).alias("wrapper"),
            F.sum(F.when(F.col("is_tree"), F.col("n"))).alias("pages"))
    fields = "host string, layout string, is_tree boolean, name string, n long, low long, high long, chars long, linked long"
    nodes = written(spark, summed(pages.mapInPandas(run, fields), "host", "layout"), "page-nodes")
    pool = wrappers(summed(nodes, "layout"), "layout").select("layout", F.col("wrapper").alias("pooled"))
    chosen = F.when(F.col("pages") >= LEAST_PAGES, F.col("wrapper")).otherwise(F.col("pooled"))
    return wrappers(nodes, "host", "layout").join(pool, "layout").select("host", "layout", chosen.alias("w")).select("host", "layout", "w.*")


def extract_main_text(spark: SparkSession, pages: DataFrame, page: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page: blocks in page order, one line each.

    Character references are decoded, and white space within a block becomes one space. A null or empty page, or one
    without an article, has an empty text. Pages without a host are read without a template. Hosts whose pages are
    all alike show no template but their menus, since nothing varies there.
    """
    ship_library(spark)
    kind = pages.select(key).schema[0].dataType.simpleString()
    rows = read_pages(pages.select(F.col(key).cast("string").alias("key"), F.col(url).alias("url"), host_and_path(F.col(url))[0].alias("host"),
                                   F.coalesce(F.col(page), F.lit("")).alias("html")))
    # Written first, so that the size of this small table is known when the join is planned.
    wrappers = written(spark, induce_wrappers(spark, rows.where("host <> ''")).where("constant <> '[]'"), "wrappers")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [article_text(_load(x), *w) for x, *w in zip(b["blocks"], b["common"], b["constant"])]
            yield pd.DataFrame({"key": b["key"], "url": b["url"], "text": texts})
    joined = rows.join(wrappers, ["host", "layout"], "left").select("key", "url", "blocks", "common", "constant")
    return joined.mapInPandas(run, "key string, url string, text string").select(F.col("key").cast(kind).alias(key), F.col("url").alias(url), "text")
