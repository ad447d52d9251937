"""Main text of web pages, with each site's template removed.

What a site repeats on its pages is template: all subtrees of every page, menus
and footers included, are hashed, the hashes are counted per host, and subtrees
that recur on many pages of a host are deleted, whatever their markup. Elements
whose tag or class says that they are no article text go as well, also on hosts
with few pages. Within
an ``article`` or ``main`` element only containers are judged by repetition: a
paragraph that many articles quote stays in all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.html_tree import Node, parse_html
from matchframe.sources.staging import stage

# A subtree is template if it is on so many pages of a host, however large that is.
MANY_PAGES = 20
# On fewer pages it must be on this share of them; so must one with fewer words
# and elements than LONG_SUBTREE, since short sentences recur by chance.
LEAST_PAGES = 5
LEAST_SHARE = 0.2
LONG_SUBTREE = 8

# Elements that are never shown as text.
UNSEEN_TAGS = frozenset("head title script style noscript template".split())
# Elements that hold no article text.
SKIPPED_TAGS = UNSEEN_TAGS | frozenset(
    "nav aside footer form button select textarea iframe object svg canvas audio video dialog menu".split())
# Classes and ids that mark an element as no article text.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner cookie cookies consent notice notices popup modal newsletter subscribe "
    "promo sponsored sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus related share "
    "social".split())
# An article's header has its title, but a page's header is none of the article.
HEADER_NAMES = frozenset(("header", "masthead"))
# Comments are often marked as articles within the article.
COMMENT_NAMES = frozenset(("comment", "comments"))
# Parts that such a name can have besides, as in "comments-area"; others, as in
# "no-sidebar" or "has-comments", describe an element that is not the thing itself.
NEUTRAL_PARTS = frozenset(
    "area articles bar block bottom box buttons container content form global google inner item items left links list main outer "
    "page posts primary reader readers right secondary section signup site slot stories thread top unit user users widget wrap "
    "wrapper".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog".split())
# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article blockquote body br caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
MAIN_TAGS = frozenset(("article", "main"))
PAGE_TAGS = frozenset(("html", "body"))
# Within an article, these can be template, but not inside of a quoted text.
CONTAINER_TAGS = frozenset("address center details div dl fieldset figure header hgroup ol section table ul".split())
QUOTE_TAGS = frozenset("blockquote p pre".split())


def _is_telling(name: str, telling: frozenset[str]) -> bool:
    """Whether a class or id says that an element is one of the things in ``telling``."""
    parts = name.replace("_", "-").split("-")
    return not telling.isdisjoint(parts) and all(part in telling or part in NEUTRAL_PARTS for part in parts)


def _is_boilerplate(node: Node, in_article: bool = False) -> bool:
    """Whether tag, role or names say that an element is no article text."""
    if node.tag in PAGE_TAGS:
        return False
    if node.tag in SKIPPED_TAGS or node.attrs.get("role", "").lower() in SKIPPED_ROLES or "hidden" in node.attrs:
        return True
    if node.tag == "header" and not in_article:
        return True
    if node.tag in MAIN_TAGS:
        telling = COMMENT_NAMES if in_article else frozenset()
    else:
        telling = SKIPPED_NAMES if in_article else SKIPPED_NAMES | HEADER_NAMES
    names = f"{node.attrs.get('class') or ''} {node.attrs.get('id') or ''}".lower()
    return any(_is_telling(name, telling) for name in names.split())


def _walk(root: Node) -> Iterator[tuple[object, bool]]:
    """Every node as it is entered (True) and left (False), and every text, in
    page order. A sent value of True skips the content of the node entered."""
    stack: list[tuple[object, bool]] = [(root, True)]
    while stack:
        node, entered = stack.pop()
        skip = yield node, entered
        if entered and isinstance(node, Node):
            stack.append((node, False))
            if not skip:
                stack.extend((child, True) for child in reversed(node.children))


def _outermost_main(root: Node, skipped: Callable[[Node], bool]) -> list[Node]:
    roots, walk = [], _walk(root)
    step = next(walk)
    try:
        while True:
            node, entered = step
            skip = False
            if entered and isinstance(node, Node):
                skip = skipped(node)
                if not skip and node.tag in MAIN_TAGS:
                    roots.append(node)
                    skip = True
            step = walk.send(skip)
    except StopIteration:
        return roots


def _content_roots(root: Node) -> list[Node]:
    """The outermost article or main elements outside boilerplate; if all are
    within, what holds them is none; without any, the page."""
    return (_outermost_main(root, _is_boilerplate)
            or _outermost_main(root, lambda node: node.tag in ("template", "noscript") or "hidden" in node.attrs) or [root])


def _digest(parts: list[bytes]) -> int:
    return xxhash.xxh64_intdigest(b"\0".join(parts)) - (1 << 63)


def _subtree_hashes(root: Node) -> dict[int, tuple[int, bool]]:
    """Of every element with text, by its identity: the hash of its tag, class and
    content, and whether it can be template. Articles and what holds them can't.

    The whole page is hashed, menus and footers included. What looks like
    boilerplate has a hash of its own, but is left out of those around it. The
    hashes of long subtrees are odd, those of others even."""
    hashes: dict[int, tuple[int, bool]] = {}
    parts_of: list[list[bytes]] = [[]]
    fixed = [False]  # by open element: whether it holds an article
    sizes = [0]  # by open element: the words in it, and the elements with words
    skipped: list[bool] = []
    quotes = articles = 0
    walk = _walk(root)
    step = next(walk)
    try:
        while True:
            node, entered = step
            unseen = False
            if isinstance(node, str):
                words = node.split()
                parts_of[-1].append(" ".join(words).encode("utf-8", "surrogatepass"))
                sizes[-1] += len(words)
            elif entered:
                unseen = node.tag in UNSEEN_TAGS
                skipped.append(unseen or _is_boilerplate(node, articles > 0))
                parts_of.append([f"<{node.tag} {' '.join(sorted(node.classes))}>".encode("utf-8", "surrogatepass")])
                fixed.append(node is root or node.tag in MAIN_TAGS or node.tag in PAGE_TAGS)
                sizes.append(0)
                quotes += node.tag in QUOTE_TAGS
                articles += node.tag in MAIN_TAGS
            else:
                quotes -= node.tag in QUOTE_TAGS
                articles -= node.tag in MAIN_TAGS
                parts, is_fixed, size, is_skipped = parts_of.pop(), fixed.pop(), sizes.pop(), skipped.pop()
                if size:
                    digest = _digest(parts)
                    can_be_template = not is_fixed and (not articles or node.tag in CONTAINER_TAGS and not quotes)
                    hashes[id(node)] = digest & ~1 | (size >= LONG_SUBTREE), can_be_template
                    if not is_skipped:
                        parts_of[-1].append(digest.to_bytes(8, "little", signed=True))
                        sizes[-1] += size + 1
                fixed[-1] |= is_fixed
            step = walk.send(unseen)
    except StopIteration:
        return hashes


def page_subtrees(html: str | None) -> tuple[int, list[int]]:
    """The hash of a page's content, and the distinct hashes of all subtrees of the
    page that can be template."""
    root = parse_html(html or "")
    hashes = _subtree_hashes(root)
    content = [hashes[id(node)][0].to_bytes(8, "little", signed=True) for node in _content_roots(root) if id(node) in hashes]
    return _digest(content), sorted({digest for digest, can_be_template in hashes.values() if can_be_template})


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The text of a page's content, a line per block, without ``template``
    subtrees. White space within a block becomes one space."""
    root = parse_html(html or "")
    hashes = _subtree_hashes(root) if template else {}
    deleted = {node for node, (digest, can_be_template) in hashes.items() if can_be_template and digest in template}
    blocks: list[str] = []
    parts: list[str] = []

    def close() -> None:
        if block := " ".join("".join(parts).split()):
            blocks.append(block)
        parts.clear()

    for node in _content_roots(root):
        in_article = node.tag in MAIN_TAGS
        walk = _walk(node)
        step = next(walk)
        try:
            while True:
                at, entered = step
                skip = False
                if isinstance(at, str):
                    parts.append(at)
                else:
                    skip = entered and at is not node and (id(at) in deleted or _is_boilerplate(at, in_article))
                    if skip or at.tag in BLOCK_TAGS:
                        close()
                step = walk.send(skip)
        except StopIteration:
            close()
    return "\n".join(blocks)


def page_host(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_templates(pages: DataFrame) -> DataFrame:
    """``template_host, template_page, template``: for each distinct page with
    template subtrees, by host and hash of its HTML, the hashes of these.

    Pages with the same content count once: an article under many addresses is
    no template.
    """
    @F.pandas_udf("content bigint, subtrees array<bigint>")
    def subtrees(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_subtrees(html) for html in htmls], columns=["content", "subtrees"])

    found = pages.select(page_host(F.col("url")).alias("host"), F.xxhash64("html").alias("page"), subtrees("html").alias("found"))
    hashed = stage(found.select("host", "page", "found.*").dropDuplicates(["host", "page"]), "page-subtrees")
    contents = hashed.dropDuplicates(["host", "content"])
    sizes = contents.groupBy("host").agg(F.count("*").alias("pages"))
    counts = contents.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("found"))
    is_long = F.col("subtree").bitwiseAND(F.lit(1)) == 1
    common = counts.filter(F.col("found") >= LEAST_PAGES).join(sizes, "host").filter(
        (F.col("found") >= LEAST_SHARE * F.col("pages")) | is_long & (F.col("found") >= MANY_PAGES))
    own = hashed.select("host", "page", F.explode("subtrees").alias("subtree")).join(common, ["host", "subtree"])
    return own.groupBy(F.col("host").alias("template_host"), F.col("page").alias("template_page")).agg(
        F.collect_list("subtree").alias("template"))


def extract_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the main text to every row of ``url, html``.

    A null or empty page has an empty text. Repeated rows stay; a column already
    called ``column`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(html, frozenset(() if template is None else template.tolist()))
                          for html, template in zip(htmls, templates)], dtype=object)

    templates = stage(page_templates(pages), "page-templates")
    kept = [name for name in pages.columns if name.lower() != column.lower()]
    packed = pages.select(F.struct(*kept).alias("page"), page_host(F.col("url")).alias("host"), F.xxhash64("html").alias("html_hash"))
    same = (F.col("host") == F.col("template_host")) & (F.col("html_hash") == F.col("template_page"))
    return packed.join(templates, same, "left").select(
        "page.*", extract("page.html", "template").alias(column))
